"""Ranked search against reference SQL over whole tables, and small invented texts."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir
from depotflow.llm import search
from samples import documents_of


def tables(root):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_search_matches_sql(spark, scale):
    root = os.path.join(data_dir(), scale)
    assert_same(search.benchmark_search(spark, root), tables(root), search.BENCHMARK_SEARCH_SQL)


def ranked(spark, docs, queries, k=50):
    found = search.search(documents_of(spark, docs), spark.createDataFrame(queries, "item_id long, text string, score int"), k)
    return [tuple(r) for r in found.orderBy("item_id", "rank").select("item_id", "rank", "doc_id").collect()]


def test_small_blocks_rounds_and_lists(spark, monkeypatch):
    """Many queries and documents in small portions give the same ranks as in large ones."""
    root = os.path.join(data_dir(), "sf0.001")
    docs, queries = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "benchmark"))
    whole = sorted(search.search(docs, queries, 3).collect())
    assert len(whole) == 3 * queries.count()
    monkeypatch.setattr(search, "ROUND_DOCS", 7)
    assert sorted(search.search(docs.repartition(5), queries, 3).collect()) == whole
    blocks = list(search.query_blocks(queries, 500))
    assert len(blocks) > 3 and sum(len(b.ids) for b in blocks) == queries.count()
    parts = [search.search_block(docs, b, 3).collect() for b in blocks[:3]]
    assert {r for part in parts for r in part} <= set(whole)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "..."), (4, "Rare term"), (5, "rare TERM"), (5, "rare, term"), (6, "É"), (7, "é"), (8, "filler " * 50000), (None, "rare")]
    docs += [(10 + i, "filler words only") for i in range(9)]
    queries = [(1, "rare rare RARE", 0), (2, None, 0), (3, "?!", 0), (4, "É", 0), (5, "unknown", 0), (6, "rare", 0), (6, "é", 0), (6, "rare", 1)]
    assert ranked(spark, docs, queries) == [
        (1, 1, 4), (1, 2, 5), (1, 3, 5), (4, 1, 6), (6, 1, 4), (6, 1, 7), (6, 2, 5), (6, 3, 5)]
    assert ranked(spark, docs, queries[:1], 1) == [(1, 1, 4)]
    assert ranked(spark, [], queries) == [] and ranked(spark, docs, []) == []


def test_very_long_and_repeated_texts(spark):
    """Equal documents rank by their id, however many there are."""
    docs = [(i, "one common passage") for i in range(300, 0, -1)] + [(0, "common " + "noise " * 200000)] + [(i, "other") for i in range(400, 900)]
    assert ranked(spark, docs, [(1, "common passage", 0)]) == [(1, i, i) for i in range(1, 51)]
