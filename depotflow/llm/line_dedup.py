"""Line deduplication over levelled sorted runs of line hashes.

Documents are taken in batches, largest doc_id first.  The runs hold every
line seen so far, as sorted files of (h1, h2, holder).  Each batch is
merge-anti-joined with them; what remains is new and becomes a run of its own,
held by its largest doc_id.  When a level has ``fanout`` runs they are compacted
into one run of the next level, so a line is rewritten a logarithmic number
of times.  A line that another document holds is a repeat, and the repeats of
lines found in enough documents are dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.common import BLANKS, lower_ascii, stored, text_of
from depotflow.sources.tables import read_table

KEY = ["h1", "h2"]


class LineRuns:
    """Sorted runs of line hashes by level; each line is in exactly one run."""

    def __init__(self, fanout: int = 3):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def all_lines(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.runs())

    def add(self, lines: DataFrame) -> None:
        """Store the lines (h1, h2, doc_id) that no run has yet, each held by its largest doc_id."""
        fresh = lines.groupBy(*KEY).agg(F.max("doc_id").alias("holder"))
        for run in self.runs():
            fresh = fresh.join(run.hint("merge"), KEY, "left_anti")
        self.levels[0].append(stored(fresh.sortWithinPartitions(*KEY), "line-run"))
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                merged = reduce(DataFrame.unionByName, runs).repartition(*KEY).sortWithinPartitions(*KEY)
                self.levels[level] = []
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(stored(merged, "line-run"))


def line_key(line: Column) -> Column:
    """What makes lines equal: the line without blanks at its ends, A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def version_of() -> Column:
    """Tells rows apart that share a doc_id but not their text."""
    return F.xxhash64(text_of())


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hashes of the lines whose key has ``min_chars`` code points or more: doc_id, version, place, h1, h2."""
    lines = docs.select("doc_id", version_of().alias("version"), F.posexplode(F.split(text_of(), "\n")).alias("place", "line"))
    keys = lines.where(F.length("line") >= min_chars).select("doc_id", "version", "place", line_key(F.col("line")).alias("key"))
    return keys.where(F.length("key") >= min_chars).select(
        "doc_id", "version", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Places of the lines to drop: doc_id, version and places, an array of line numbers from 0."""
    lines = long_lines(docs, min_chars)
    bounds = docs.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = reduce(lambda n, bound: n + (F.col("doc_id") <= bound).cast("int"), bounds, F.lit(0))
    lines = stored(lines.withColumn("batch", batch), "lines")
    runs = LineRuns()
    for number in range(batches):
        runs.add(lines.where(F.col("batch") == number))
    holders = runs.all_lines().withColumnRenamed("holder", "doc_id")
    repeats = stored(lines.drop("batch").join(holders, [*KEY, "doc_id"], "left_anti"), "repeats")
    common = (
        repeats.select(*KEY, "doc_id").distinct().groupBy(*KEY).count()
        .where(F.col("count") >= min_docs - 1).select(*KEY)
    )
    return repeats.join(common, KEY, "left_semi").groupBy("doc_id", "version").agg(F.collect_set("place").alias("places"))


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Drop lines that ``min_docs`` documents or more share, except in the largest doc_id holding them.

    Takes doc_id and text and returns doc_id, text without the dropped lines,
    n_lines (before) and n_dropped, one row per input row.  Lines with keys
    shorter than ``min_chars`` stay.  NULL and empty texts are one empty line.
    Rows that share a doc_id count as one document, and each loses its own lines.
    """
    texts = docs.select("doc_id", "text")
    lines = texts.withColumn("n_lines", F.size(F.split(text_of(), "\n")).cast("long"))
    shorter = without_lines(lines, repeated_lines(texts, min_chars, min_docs, batches), "n_dropped")
    return shorter.select("doc_id", "text", "n_lines", "n_dropped")


def without_lines(docs: DataFrame, drops: DataFrame, count: str | None = None) -> DataFrame:
    """``docs`` with the lines at ``places`` taken out of text, and their number in a new column named ``count``."""
    row = docs.select("doc_id", version_of().alias("version"), F.struct("*").alias("row"), F.split(text_of(), "\n").alias("lines"))
    found = row.join(drops, ["doc_id", "version"], "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("places", F.expr("array()")))
    text = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n").alias("text")
    dropped = [F.coalesce(F.array_size("places"), F.lit(0)).cast("long").alias(count)] if count else []
    return found.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns], *dropped)


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` without their common lines, as counts and the digest of what is left."""
    kept = dedup_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


DOCUMENT_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
common AS (
  SELECT key, max(doc_id) AS holder FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (
  SELECT k.*, c.holder IS NOT NULL AND c.holder <> k.doc_id AS dropped
  FROM keyed k LEFT JOIN common c USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
