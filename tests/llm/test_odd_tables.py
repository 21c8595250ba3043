"""Every document operator on repeated rows, NULLs, empty tables and columns that clash with its own.  All texts are invented."""

import os

import pytest
from pyspark.sql import functions as F

from depotflow.llm import exact_dedup, licences, line_dedup, mixing, packing, quality, similar, toxicity
from samples import documents_of

LABELS = "doc_id long, toxic int"
LINE = "A line of this invented text is long enough to count as one"
ROWS = [(i, f"{LINE}\nand here comes number {i} under the MIT license", "a") for i in range(1, 8)]
ROWS += [ROWS[0], ROWS[0], (2, "another text of the same document"), (20, None, None), (21, ""), (21, ""), (22, "x " * 50000, "b")]


def packed(docs):
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).select("doc_id", "start", "length", "ids", "doc_tokens")


def scored(docs):
    labels = docs.sparkSession.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (22, 0)], LABELS)
    return docs.select("doc_id", F.round(toxicity.train(docs, labels).score(), 6).alias("score"))


OPERATORS = {
    "copies": exact_dedup.exact_duplicates, "lines": line_dedup.dedup_lines, "similar": similar.similar_classes, "quality": quality.quality_verdicts,
    "licences": licences.find_licences, "sizes": mixing.document_sizes, "toxicity": scored, "packing": packed,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables(spark, name):
    if name == "packing" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    operator, docs = OPERATORS[name], documents_of(spark, ROWS)
    plain = operator(docs)
    names = [c for c in {*plain.columns, "words", "row", "lines", "places", "size", "member", "recipe", "hits", "version"} if c not in docs.columns]
    clashing = operator(docs.select("*", *[F.lit("own").alias(c) for c in names]))
    rows = sorted(map(str, plain.collect()))
    assert rows == sorted(map(str, clashing.collect()))
    assert len(rows) >= len(ROWS)
    assert operator(documents_of(spark, [])).count() == 0
