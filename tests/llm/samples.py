"""Small tables that the corpus tests build."""

from __future__ import annotations


def documents_of(spark, rows):
    """A documents table from (doc_id, text) pairs or (doc_id, text, source) triples."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
