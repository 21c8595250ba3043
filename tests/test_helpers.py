"""Small helpers: names, quantities, publishing, strict duplicates."""

import tempfile

import pytest

from depotflow import contracts as C
from depotflow.functions.columns import shard_file_name, to_quantity
from depotflow.plans import ingest, staging
from depotflow.sources.tables import materialize_table


def test_shard_file_name_and_quantity(spark):
    row = spark.createDataFrame([("sales_2026_03_10", 2)], "n string, q int").select(
        shard_file_name("n").alias("n"), to_quantity("q").alias("q")).first()
    assert row.n == "sales_2026-03-10" and row.q == 2


def test_staging_views_are_published(spark, sf0001):
    names = staging.publish_staging_views(spark, sf0001)
    assert "stg_stores_sales" in names
    assert spark.sql("SELECT count(*) FROM stg_stores_sales").first()[0] == spark.read.parquet(f"{sf0001}/stores_sales.parquet").count()
    cols = spark.table("stg_stores_sales").columns
    assert cols[:8] == C.STORES_SALES.names and "file_date" in cols and "_source_table" in cols


def test_materialize_table_replaces_whole(spark):
    root = tempfile.mkdtemp(prefix="layer-")
    materialize_table(spark.range(5), root, "marts", "t")
    path = materialize_table(spark.range(2), root, "marts", "t")
    assert spark.read.parquet(path).count() == 2


def test_strict_duplicates_fail_naming_the_file(spark):
    # Three identical records made up for the test.
    rows = [("W1", "P1", 1, 2, None, "inventory/00/inventory_2026-03-10.csv", line) for line in (1, 2, 3)]
    typed = spark.createDataFrame(rows, "warehouse_id string, product_id string, quantity_available bigint, "
                                        "reorder_threshold bigint, snapshot_date date, _location string, _line bigint")
    report = ingest.duplicate_report(typed, C.INVENTORY, ["_location"])
    assert sorted(r._line for r in report.collect()) == [2, 3]
    kept = ingest.apply_duplicate_rule(typed, C.INVENTORY, ["_location"]).collect()
    assert [r._line for r in kept] == [1]
    with pytest.raises(ingest.IngestError, match="inventory_2026-03-10.csv"):
        ingest.reject_duplicates(typed, C.INVENTORY)
