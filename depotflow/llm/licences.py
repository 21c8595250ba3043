"""Finding licence notices with a positional index of rare words.

Licence phrases are templates.  The index lists, for the rarest words of each
template by document frequency in the corpus, the template and the word's
position in it.  A file looks up the indexed words that it holds; where the
positions agree, the template may start, and there the phrase itself is verified
word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.common import lower_ascii, text_of
from depotflow.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Licence label and a phrase that names it; the first three are the basic ones.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
    ("gpl-3", "gnu general public license version 3"),
    ("gpl-2", "gnu general public license version 2"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl-3", "gnu affero general public license"),
    ("mpl-2", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("mit", "permission is hereby granted free of charge to any person"),
    ("isc", "permission to use copy modify and or distribute this software"),
    ("epl", "eclipse public license"),
    ("unlicense", "free and unencumbered software released into the public domain"),
    ("cc-by", "creative commons attribution"),
    ("cc0", "cc0 1 0 universal"),
]
BASIC = 3
RARE_WORDS = 2


def template_words() -> list[str]:
    return sorted({word for _, phrase in PHRASES for word in phrase.split()})


def words_of_files(docs: DataFrame) -> DataFrame:
    """doc_id and the file's words, A-Z lower-cased."""
    return docs.select("doc_id", F.regexp_extract_all(lower_ascii(text_of()), F.lit(WORD), F.lit(0)).alias("words"))


def rarity(files: DataFrame) -> dict[str, int]:
    """In how many files each word of the phrases occurs: at most one row per such word."""
    known = F.array_intersect("words", F.array(*map(F.lit, template_words())))
    return {r.word: r["count"] for r in files.select(F.explode(known).alias("word")).groupBy("word").count().collect()}


def rare_places(counts: dict[str, int]) -> list[list[int]]:
    """For each phrase, the places in it of its ``RARE_WORDS`` rarest words."""
    phrases = [phrase.split() for _, phrase in PHRASES]
    return [sorted(range(len(p)), key=lambda i: (counts.get(p[i], 0), i))[:RARE_WORDS] for p in phrases]


def starts_of(phrase: list[str], places: list[int]) -> Column:
    """Where ``phrase`` may start in a file: its rare words' positions, less their places in it, agree there."""
    def starts_by(place: int) -> Column:
        return F.transform(F.filter("hits", lambda hit: hit["word"] == phrase[place]), lambda hit: hit["at"] - place)

    return F.filter(reduce(F.array_intersect, map(starts_by, places)), lambda start: start >= 0)


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases in each text.

    Takes doc_id and text; other columns are ignored.  Returns one row per
    input row: doc_id, n_words, found (array of label, start and basic, the
    word where a verified phrase starts, from 0) and score: 1 with a verified
    phrase, 0.5 when only rare words of one stand at their distance, else 0.
    NULL and empty texts have no words and no phrases.
    """
    files = words_of_files(docs)
    places = rare_places(rarity(files))
    phrases = [phrase.split() for _, phrase in PHRASES]
    rare = F.array(*map(F.lit, sorted({phrase[i] for phrase, own in zip(phrases, places) for i in own})))
    hits = F.filter(F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at"))),
                    lambda hit: F.array_contains(rare, hit["word"]))
    none = F.expr("cast(array() as array<struct<word:string,at:int>>)")
    looked_up = files.withColumn("hits", F.when(F.arrays_overlap("words", rare), hits).otherwise(none))
    with_starts = looked_up.select("doc_id", "words", *[starts_of(p, own).alias(f"s{k}") for k, (p, own) in enumerate(zip(phrases, places))])

    def verified(k: int) -> Column:
        label, phrase = F.lit(PHRASES[k][0]), F.array(*map(F.lit, phrases[k]))
        whole = F.filter(f"s{k}", lambda start: F.slice("words", start + 1, F.lit(len(phrases[k]))) == phrase)
        return F.transform(whole, lambda start: F.struct(label.alias("label"), start.cast("long").alias("start"), F.lit(k < BASIC).alias("basic")))

    numbers = range(len(PHRASES))
    near = F.greatest(*[F.size(f"s{k}") for k in numbers])
    found = with_starts.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), near.alias("near"), F.concat(*map(verified, numbers)).alias("found"))
    score = F.when(F.size("found") > 0, 1.0).when(F.col("near") > 0, 0.5).otherwise(0.0)
    return found.select("doc_id", "n_words", "found", score.alias("score"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases of all documents under ``root``, with labels joined by commas.

    n_base, first_word, last_word and base_labels cover the basic phrases.
    """
    files = find_licences(read_table(spark, root, "documents"))
    base = files.withColumn("base", F.filter("found", lambda f: f["basic"]))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.col(found)["label"])), ",")
    return base.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["start"]).alias("first_word"), F.array_max(F.col("base")["start"]).alias("last_word"),
        labels("base").alias("base_labels"), labels("found").alias("labels"), "score",
    )
