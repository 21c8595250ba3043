"""Streams split into several micro-batches, restarted from their checkpoint
halfway, end equal to the batch builds."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from depotflow.plans import intermediate as I
from depotflow.plans import stock
from depotflow.streaming import jobs as J

from conftest import rows_of_spark


def _split(spark, root, table, work, parts=4):
    """Write a raw table as two chunks of several files each, in shuffled order."""
    df = spark.read.parquet(f"{root}/{table}.parquet")
    first = df.where(F.abs(F.hash("_file")) % 2 == 0)
    second = df.where(F.abs(F.hash("_file")) % 2 == 1)
    first.repartition(parts).write.parquet(f"{work}/src/chunk-0")
    return second, f"{work}/src/chunk-*/*.parquet"


def _same(a, b, drop=("_transformed_at",)):
    ca, ra = rows_of_spark(a, drop)
    cb, rb = rows_of_spark(b, drop)
    assert ca == cb
    assert ra == rb


def test_sales_stream_restart_equals_full_build(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-sales-")
    second, source = _split(spark, odd, "stores_sales", work)
    J.run_sales_stream(spark, source, f"{work}/job", max_files_per_trigger=1)
    second.repartition(3).write.parquet(f"{work}/src/chunk-1")
    table = J.run_sales_stream(spark, source, f"{work}/job", max_files_per_trigger=2)
    assert table.read() is not None
    _same(J.finish_stream_sales(table.read()), I.int_stores_sales(spark, odd))


def test_shipments_stream_restart_equals_full_build(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-ship-")
    second, source = _split(spark, odd, "shipments", work)
    J.run_shipments_stream(spark, source, f"{work}/job", max_files_per_trigger=1)
    second.repartition(2).write.parquet(f"{work}/src/chunk-1")
    table = J.run_shipments_stream(spark, source, f"{work}/job", max_files_per_trigger=1)
    _same(J.finish_stream_shipments(table.read()), I.int_shipments(spark, odd))


def test_stockout_alerts_equal_batch_set(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-alerts-")
    second, source = _split(spark, odd, "inventory", work)
    J.run_stockout_alerts(spark, source, f"{work}/job", max_files_per_trigger=1)
    second.repartition(2).write.parquet(f"{work}/src/chunk-1")
    table = J.run_stockout_alerts(spark, source, f"{work}/job", max_files_per_trigger=1)
    inv = I.int_inventory(spark, odd).where(F.col("snapshot_date").isNotNull())
    expected = J.alert_set(stock.latest_snapshot_per_pair(inv))
    _same(J.alert_set(table.read()), expected)
    changes = spark.read.parquet(f"{work}/job/changes")
    assert changes.where("change = 'raised'").count() >= expected.count()


def test_hourly_store_sales_equal_batch_aggregate(spark, sf0001):
    got = J.stream_hourly_store_sales(spark, sf0001)
    _same(got, J.hourly_of(I.int_stores_sales(spark, sf0001)))


def test_hourly_store_sales_with_corrections_across_batches(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-hourly-")
    second, source = _split(spark, odd, "stores_sales", work)
    J.run_hourly_stream(spark, source, f"{work}/job", max_files_per_trigger=1)
    second.repartition(3).write.parquet(f"{work}/src/chunk-1")
    hourly = J.run_hourly_stream(spark, source, f"{work}/job", max_files_per_trigger=1)
    _same(hourly.read(), J.hourly_of(I.int_stores_sales(spark, odd)))


def test_alerts_stopped_before_their_log_are_logged_after_the_restart(spark, odd, monkeypatch):
    work = tempfile.mkdtemp(prefix="alerts-stop-")
    _, source = _split(spark, odd, "inventory", work, parts=1)
    around = J.versions_around
    monkeypatch.setattr(J, "versions_around", lambda *args: 1 / 0)
    with pytest.raises(StreamingQueryException):
        J.run_stockout_alerts(spark, source, f"{work}/job")
    monkeypatch.setattr(J, "versions_around", around)
    table = J.run_stockout_alerts(spark, source, f"{work}/job")
    alerts = J.alert_set(table.read()).count()
    assert alerts and spark.read.parquet(f"{work}/job/changes").where("change = 'raised'").count() == alerts
