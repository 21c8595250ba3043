"""Source targets against a plain water-filling loop, and the mix taken."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from depotflow.llm import mixing
from samples import documents_of


def expected_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, total = {}, sum(sizes.values())
    open_sources = set(order)
    while open_sources:
        rest = total - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] >= 3 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in full}
        open_sources -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100, None: 100},
    {"a": 1, "b": 1000, "c": 3, "d": 2, "Z": 500, "é": 7, "\U0001F600": 9, "￮": 4},
    {"only": 10}, {"a": 0, "b": 5},
])
def test_targets(spark, sizes):
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert got == pytest.approx(expected_targets(sizes))


def test_mix_of_all_documents(spark):
    root = os.path.join(data_dir(), "sf0.01")
    plan = mixing.document_mix(spark, root)
    rows = plan.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.document_mix(spark, root).collect()))
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert all(r.taken <= 3 * r["size"] for r in rows)
    sources = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source")
    for r in plan.join(sources, "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) < 0.05 * r.target


def test_mixed_rows_keep_their_columns(spark):
    docs = documents_of(spark, [(1, "a b c", "x"), (2, None, "x"), (3, "", None), (4, "d " * 300, "y")]).withColumn("copies", F.lit("own"))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts[1] == 3 and counts[3] == 1
    assert mixing.mix_documents(documents_of(spark, [])).count() == 0
