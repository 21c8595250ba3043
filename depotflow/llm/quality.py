"""Text quality rules as one Spark projection.

``RULES`` is a table of measures and the range each may have.  The measures and
the verdict compile into column expressions over a text's words and lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.common import BLANKS, text_of, words_of
from depotflow.sources.tables import read_table

OTHER_THAN_SYMBOLS = "[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Very common short words of English, German, French and Spanish.
STOP_WORDS = ["the", "and", "of", "to", "in", "that", "is", "it", "der", "die", "und", "den", "das", "ist", "le", "la",
              "les", "des", "et", "de", "que", "el", "los", "y", "en", "un", "una"]

# Measure, least and greatest value that a good text has (None: no limit).
RULES = [
    ("mean_word_chars", 2, 15),
    ("symbols_per_word", None, 0.1),
    ("stop_words", 2, None),
    ("repeated_line_share", None, 0.5),
]


def windows_of(words: Column) -> Column:
    """The three-word windows with their starts, sorted, so that equal windows are neighbours."""
    n = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = [F.slice(words, first, n).alias(f"w{first}") for first in (1, 2, 3)]
    starts = F.slice(F.sequence(F.lit(0), n), F.lit(1), n)
    return F.sort_array(F.arrays_zip(F.arrays_zip(*shifted).alias("words"), starts.alias("start")))


def repeated_window_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more."""
    neighbours = F.arrays_zip(windows.alias("a"), F.slice(windows, F.lit(2), F.greatest(F.size(windows) - 1, F.lit(0))).alias("b"))
    same = lambda x: x["a"]["words"] == x["b"]["words"]
    starts = lambda x: [x["a"]["start"], x["b"]["start"]]
    places = F.transform(F.filter(neighbours, same), lambda x: F.array(*[s + i for s in starts(x) for i in range(3)]))
    return F.size(F.array_distinct(F.flatten(places)))


def counts_of(docs: DataFrame) -> DataFrame:
    """doc_id and the counts behind the rules, one row per input row.

    Arrays that several expressions use are columns of their own, so that
    each is built once per text.
    """
    parts = docs.select("doc_id", text_of().alias("text")).select(
        "doc_id", "text", words_of(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"),
    ).withColumn("windows", windows_of(F.col("words")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(F.regexp_replace("text", OTHER_THAN_SYMBOLS, "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_window_words(F.col("windows")),
        "n_stop_words": F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))),
    }
    return parts.select("doc_id", *[count.cast("long").alias(name) for name, count in counts.items()])


def verdict(rules: Sequence[tuple[str, float | None, float | None]] = RULES) -> Column:
    """Whether every measure in the table of rules is within its range."""
    words = F.greatest("n_words", F.lit(1))
    measures = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_words": F.col("n_stop_words"),
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    checks = [measures[name] >= least for name, least, _ in rules if least is not None]
    checks += [measures[name] <= most for name, _, most in rules if most is not None]
    return reduce(Column.__and__, checks, F.lit(True))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each text.

    Takes doc_id and text; other columns are ignored.  Returns doc_id, the
    counts, base_failed (too short or too repetitive) and kept, one row per
    input row.  NULL and empty texts have no words and fail.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    judged = counts_of(docs).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & verdict())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdicts of all documents under ``root``."""
    return quality_verdicts(read_table(spark, root, "documents"))
