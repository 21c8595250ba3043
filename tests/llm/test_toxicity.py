"""Toxicity classifier: held-out accuracy and odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from depotflow.llm import toxicity
from samples import documents_of


def test_held_out_accuracy(spark):
    root = os.path.join(data_dir(), "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = toxicity.document_toxicity(spark, root)
    assert scored.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    held = scored.where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in held.groupBy("toxic", "predicted").count().collect()}
    assert counts.get((1, 1), 0) >= 0.8 * (counts.get((1, 1), 0) + counts.get((1, 0), 0)) > 0
    assert counts.get((0, 1), 0) <= 0.01 * counts[(0, 0)]


def test_buckets_are_distinct():
    seen = np.zeros(toxicity.BUCKETS, dtype=np.int32)
    for text in ("", "a", "abcabcabc", "é\U0001F600 x" * 50):
        buckets = toxicity.ngram_buckets(text, seen)
        assert len(set(buckets.tolist())) == len(buckets)
    assert set(toxicity.ngram_buckets("ABC", seen).tolist()) == set(toxicity.ngram_buckets("abc", seen).tolist())


def test_odd_texts_and_missing_labels(spark):
    docs = documents_of(spark, [(1, None), (2, ""), (3, "word " * 50000), (4, "x")])
    for rows in ([], [(1, 0)], [(2, None)], [(1, 0), (2, 1)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        scores = docs.select(toxicity.train(docs, labels).score().alias("s")).collect()
        assert all(0 <= r.s <= 1 for r in scores)
    clean = toxicity.train(docs, spark.createDataFrame([(1, 0), (3, 0)], "doc_id long, toxic int"))
    assert docs.where(clean.score() >= 0.5).count() == 0
