"""From raw documents to training windows, stage by stage.

Each stage takes (spark, documents, folder of the raw tables) and returns what it
keeps, which is written as Parquet and read again as the next stage's documents.
Run it with ``run(spark, root)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import line_dedup, mixing, packing, similar, toxicity
from depotflow.llm.common import stored
from depotflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier trained on the labels under ``root`` does not call toxic."""
    classifier = toxicity.train(docs, read_table(spark, root, "labels"))
    return docs.where(classifier.score() < 0.5)


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the long lines that five or more share, but for one holder of each line."""
    shorter = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs.select("doc_id", "text")))
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    classes = similar.similar_classes(docs.select("doc_id", "text"))
    return docs.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of the words."""
    return mixing.mix_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids in training windows, one row per piece."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
