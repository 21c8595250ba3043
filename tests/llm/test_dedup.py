"""Exact and line deduplication against reference SQL and small invented texts."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir
from depotflow.llm import exact_dedup, line_dedup
from samples import documents_of


def llm_tables(root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_copies_match_sql(spark, scale):
    root = os.path.join(data_dir(), scale)
    assert_same(exact_dedup.document_copies(spark, root), llm_tables(root), exact_dedup.DOCUMENT_COPIES_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_lines_match_sql(spark, scale):
    root = os.path.join(data_dir(), scale)
    assert_same(line_dedup.document_lines(spark, root), llm_tables(root), line_dedup.DOCUMENT_LINES_SQL)


def test_chunks_cover_every_text(spark):
    texts = ["", "a", "no end " * 5000, "One. Two! " * 900, "\U0001F600." * 3000, "\n" * 9000, "x" * 20000]
    docs = documents_of(spark, list(enumerate(texts)))
    chunks = docs.select("text", F.regexp_extract_all("text", F.lit(exact_dedup.CHUNK), F.lit(0)).alias("c"))
    for text, parts in chunks.collect():
        assert "".join(parts) == text
        assert all(len(p) <= exact_dedup.MAX_CHUNK for p in parts)


def test_copies_of_odd_texts(spark):
    long = "word " * 40000
    rows = [(1, None), (2, ""), (3, long), (4, long), (5, long + "x"), (6, "A"), (7, "a"), (8, " a")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(documents_of(spark, rows)).collect()}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True),
                   6: (6, 1, True), 7: (7, 1, True), 8: (8, 1, True)}


def test_chunks_that_share_a_hash_get_different_identifiers(spark):
    """Invented digests: chunks b"x" and b"y" share the hash 7, as real chunks almost never do."""
    rows = [(1, "s1", [(7, b"x")]), (2, "s2", [(7, b"y")]), (3, "s1", [(7, b"x")]), (4, "s4", [(9, b"z")])]
    digests = spark.createDataFrame(rows, "doc_id long, text_sha256 string, chunks array<struct<hash:long,digest:binary>>")
    lists = exact_dedup.recipes(digests, exact_dedup.shared_hashes(digests))
    groups = lists.groupBy("recipe").agg(F.sort_array(F.collect_list("doc_id")).alias("ids")).collect()
    assert sorted(r.ids for r in groups) == [[1, 3], [2], [4]]


def test_empty_tables(spark):
    empty = documents_of(spark, [])
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert line_dedup.dedup_lines(empty).count() == 0


def test_line_rules(spark):
    shared = "This invented line is long enough to be found in many texts"
    rows = [(i, f"start {i}\n  {shared.upper() if i % 2 else shared}\t\nend") for i in range(1, 6)]
    rows += [(6, None), (7, ""), (8, "\n\n"), (9, "short\nshort")]
    rows[0] = (1, f"{shared}\n{shared}\nrest")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.dedup_lines(documents_of(spark, rows)).collect()}
    assert got[1] == ("rest", 3, 2)
    assert got[4] == ("start 4\nend", 3, 1)
    assert got[5] == (rows[4][1], 3, 0)
    assert got[6] == got[7] == ("", 1, 0)
    assert got[8] == ("\n\n", 3, 0) and got[9] == ("short\nshort", 2, 0)


def test_four_documents_are_not_enough(spark):
    line = "Another invented line that is long enough to count here"
    kept = line_dedup.dedup_lines(documents_of(spark, [(i, line) for i in range(4)]))
    assert {r.text for r in kept.collect()} == {line}


def test_runs_hold_each_line_once_and_are_compacted(spark):
    runs = line_dedup.LineRuns(fanout=2)
    for batch in ([(1, 1, 9), (2, 2, 9)], [(1, 1, 8), (3, 3, 8)], [(3, 3, 7), (4, 4, 7)]):
        runs.add(spark.createDataFrame(batch, "h1 long, h2 long, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 1]
    assert sorted(map(tuple, runs.all_lines().collect())) == [(1, 1, 9), (2, 2, 9), (3, 3, 8), (4, 4, 7)]


def test_rows_that_share_an_id_lose_only_their_own_lines(spark):
    shared = "A third invented line that is long enough to be counted"
    rows = [(i, f"{shared}\nown {i}") for i in range(1, 7)] + [(1, f"first stays\n{shared}"), (1, f"{shared}\nown 1"), (2, "no such line\nat all")]
    got = sorted((r.doc_id, r.text, r.n_dropped) for r in line_dedup.dedup_lines(documents_of(spark, rows)).collect())
    assert got == sorted([(i, f"own {i}", 1) for i in range(1, 6)] + [(6, f"{shared}\nown 6", 0), (1, "first stays", 1), (1, "own 1", 1),
                                                                    (2, "no such line\nat all", 0)])
