"""Reading landing files however they are laid out.  All records here are invented, the faulty ones on purpose."""

from __future__ import annotations

import pytest

from depotflow import contracts as C
from depotflow.plans import ingest

SUPPLIERS = C.contract("suppliers")
SHIPMENTS = C.contract("shipments")
HEADER = ",".join(SUPPLIERS.names)


def test_header_alone_replaces_earlier_rows(spark, tmp_path):
    work, source = str(tmp_path / "work"), tmp_path / "landing" / "suppliers.csv"
    source.parent.mkdir()
    other = source.with_name("suppliers b+c%20 (1).csv")
    other.write_text(f"{HEADER}\nS9,a,b,c\n")
    for text, rows in ((f"{HEADER}\nS1,a,b,c\nS1,d,e,f\n", 2), (f"{HEADER}\n", 1)):
        source.write_text(text)
        ingest.ingest_run(spark, str(source.parent), f"{work}/lake", f"{work}/ledger")
        assert ingest.read_lake(spark, f"{work}/lake", SUPPLIERS).count() == rows
    report = ingest.read_report(spark, f"{work}/lake", ingest.DUPLICATES).collect()
    assert [(r.entity, r._file, r._line, r.kind) for r in sorted(report)] == [("suppliers", "suppliers.csv", n, "repeated_key") for n in (1, 2)]
    counts = {r._file: (r.delivered_rows, r.dropped_rows) for r in ingest.read_report(spark, f"{work}/lake", ingest.DELIVERIES).collect()}
    assert counts == {"suppliers.csv": (2, 1), other.name: (1, 0)}


@pytest.mark.parametrize("value,kind,expected", [
    ("2.0", "long", 2), ("1.0E7", "long", 10**7), ("-9223372036854775808", "long", -(2**63)), ("2.00000000001", "long", None), ("2.7", "long", None),
    ("9223372036854775808", "long", None), ("3L", "long", None), ("1.5", "double", 1.5), (".5e1", "double", 5.0), ("1.5d", "double", None),
    ("2f", "double", None), ("Infinity", "double", float("inf"))])
def test_numbers_are_read_strictly(spark, value, kind, expected):
    from pyspark.sql import types as T

    row = spark.createDataFrame([("a.csv", 7, value)], "_location string, _line long, n string")
    typed = row.select(ingest.cast_value("n", T.LongType() if kind == "long" else T.DoubleType(), None))
    if expected is None:
        with pytest.raises(Exception, match="a.csv line 7"):
            typed.collect()
    else:
        assert typed.first().n == expected


def test_few_duplicates_move_no_other_records(spark):
    """Records without duplicates reach the lake without a shuffle; the first of equal keys stays, also of missing ones."""
    rows = [("S1", 1), ("S1", 2), (None, 3), (None, 4), ("S2", 5)]
    typed = spark.createDataFrame(rows, "supplier_id string, _line long").selectExpr(
        "*", "'suppliers.csv' as path", "timestamp'2026-03-02 00:00:00' as _ingested_at", "'a' as supplier_name", "'b' as category", "'c' as country")
    found = ingest.Duplicates.among(typed, SUPPLIERS)
    kept = found.kept()
    assert sorted(r._line for r in kept.collect()) == [1, 3, 5]
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r._line for r in found.report().collect()) == [1, 2, 3, 4]
    assert [(r.delivered_rows, r.dropped_rows) for r in found.counts().collect()] == [(5, 2)]
