"""Streaming jobs over the landing records of sales, shipments and inventory.

Each job reads its raw table (or landing folder) as a file stream, keeps a
keyed table current micro-batch by micro-batch, and returns the table once
all available input is processed.  State lives in the shared checkpoint
folder, so a restarted job resumes where its checkpoint stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.columns import normalize_id
from depotflow.operators.dedup import latest_per_key
from depotflow.plans import staging
from depotflow.plans.intermediate import (
    SALE_COLUMNS,
    SHIPMENT_COLUMNS,
    fact_order,
    inventory_rows,
    sale_values,
    shipment_values,
)
from depotflow.session import new_work_dir
from depotflow.sources.runs import RunTable
from depotflow.sources.tables import table_path
from depotflow.streaming.keyed import keep_latest_by_key


def _schema(spark: SparkSession, path: str):
    return spark.read.parquet(path).schema


def clean_sales_batch(raw: DataFrame) -> DataFrame:
    """One micro-batch of sale records: newest version per transaction within
    the batch, cleaned, with its ranking columns kept for later merges."""
    keyed = staging.stg_stores_sales(raw).withColumn("transaction_id", normalize_id("transaction_id"))
    best = latest_per_key(keyed, ["transaction_id"], fact_order())
    return sale_values(best).withColumn("_transformed_at", F.current_timestamp())


def clean_shipments_batch(raw: DataFrame) -> DataFrame:
    keyed = staging.stg_shipments(raw).withColumn("shipment_id", normalize_id("shipment_id"))
    best = latest_per_key(keyed, ["shipment_id"], fact_order())
    return shipment_values(best).withColumn("_transformed_at", F.current_timestamp())


def finish_stream_sales(table: DataFrame) -> DataFrame:
    return table.select(*SALE_COLUMNS, "_transformed_at", F.col("file_date").alias("_file_date"))


def finish_stream_shipments(table: DataFrame) -> DataFrame:
    return table.select(*SHIPMENT_COLUMNS, "_transformed_at", F.col("file_date").alias("_file_date"))


def run_sales_stream(spark: SparkSession, source: str, work: str, max_files_per_trigger=None, on_added=None):
    return keep_latest_by_key(
        spark, source, _schema(spark, source), clean_sales_batch, ["transaction_id"], fact_order,
        f"{work}/table", f"{work}/checkpoint", max_files_per_trigger, on_added,
    )


def run_shipments_stream(spark: SparkSession, source: str, work: str, max_files_per_trigger=None):
    return keep_latest_by_key(
        spark, source, _schema(spark, source), clean_shipments_batch, ["shipment_id"], fact_order,
        f"{work}/table", f"{work}/checkpoint", max_files_per_trigger,
    )


def stream_sales_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales kept current from a stream of sale records, newest version winning."""
    table = run_sales_stream(spark, table_path(root, "stores_sales"), new_work_dir(spark, "stream-sales"))
    return finish_stream_sales(table.read())


def stream_shipment_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Each shipment's newest status, kept current from a stream of shipment records."""
    table = run_shipments_stream(spark, table_path(root, "shipments"), new_work_dir(spark, "stream-shipments"))
    return finish_stream_shipments(table.read())


# Stockout alerts: the latest known snapshot of each warehouse and product.

PAIR = ["warehouse_id", "product_id"]


def snapshot_order():
    return [F.col("snapshot_date").desc(), F.col("_ingested_at").desc(), F.col("_line").asc()]


def latest_snapshot_batch(raw: DataFrame) -> DataFrame:
    rows = inventory_rows(staging.stg_inventory(raw)).where(F.col("snapshot_date").isNotNull())
    return latest_per_key(rows, PAIR, snapshot_order())


def alert_set(latest: DataFrame) -> DataFrame:
    out = latest.where(F.col("quantity_available") == 0)
    return out.select("warehouse_id", "product_id", "snapshot_date", "reorder_threshold")


def versions_around(table: RunTable, batch_id: int, keys) -> tuple[DataFrame, DataFrame]:
    """The stored rows of a batch's keys before and after that batch."""
    batch = table.rows_of(batch_id)
    touched = batch.select(*keys).distinct()
    earlier = table.rows(before=batch_id)
    earlier = batch.limit(0) if earlier is None else _semi(earlier, touched, keys)
    return table.combine(earlier), table.combine(earlier.unionByName(batch))


def run_stockout_alerts(spark: SparkSession, source: str, work: str, max_files_per_trigger=None):
    """Keep each pair's latest snapshot current and log the alerts that every
    micro-batch raised or cleared under ``changes``."""
    def record_changes(table, batch_id):
        before, after = [alert_set(rows).select(*PAIR) for rows in versions_around(table, batch_id, PAIR)]
        raised = after.exceptAll(before).withColumn("change", F.lit("raised"))
        cleared = before.exceptAll(after).withColumn("change", F.lit("cleared"))
        log = raised.unionByName(cleared).withColumn("batch_id", F.lit(batch_id).cast("long"))
        log.write.mode("overwrite").parquet(f"{work}/changes/batch={batch_id}")

    return keep_latest_by_key(
        spark, source, _schema(spark, source), latest_snapshot_batch, PAIR, snapshot_order,
        f"{work}/table", f"{work}/checkpoint", max_files_per_trigger, record_changes,
    )


def stream_stockout_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse-product pairs whose latest known snapshot is out of stock."""
    table = run_stockout_alerts(spark, table_path(root, "inventory"), new_work_dir(spark, "stream-alerts"))
    return alert_set(table.read())


# Hourly sales per store, corrected as late and replacing records arrive.

HOUR_KEYS = ["store_id", "hour_start"]


def hourly_of(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store_id", hour_of().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity_sold").cast("long").alias("units"),
        F.sum("net_sale_amount").cast("decimal(25,2)").alias("net_revenue"),
    )


def hour_of(col: str = "transaction_at"):
    return F.date_trunc("hour", F.col(col)).cast("timestamp_ntz")


def _semi(df: DataFrame, groups: DataFrame, keys) -> DataFrame:
    g = groups.select(*[F.col(k).alias(f"_g_{k}") for k in keys])
    return df.join(g, [df[k].eqNullSafe(g[f"_g_{k}"]) for k in keys], "left_semi")


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select(
        "store_id", hour_of().alias("hour_start"),
        F.lit(sign).cast("long").alias("transactions"),
        (F.col("quantity_sold") * sign).cast("long").alias("units"),
        (F.col("net_sale_amount") * sign).cast("decimal(25,2)").alias("net_revenue"),
    )


def sum_hours(moves: DataFrame) -> DataFrame:
    """Store-hours with at least one transaction, from the moves of all batches."""
    return moves.groupBy(*HOUR_KEYS).agg(
        F.sum("transactions").cast("long").alias("transactions"),
        F.sum("units").cast("long").alias("units"),
        F.sum("net_revenue").cast("decimal(25,2)").alias("net_revenue"),
    ).where(F.col("transactions") > 0)


def hourly_moves(sales: RunTable, batch_id: int) -> DataFrame:
    """What a batch of sales adds to each store-hour, less what the versions it replaced had added."""
    before, after = versions_around(sales, batch_id, ["transaction_id"])
    return _contributions(after, 1).unionByName(_contributions(before, -1)).groupBy(*HOUR_KEYS).agg(
        F.sum("transactions").alias("transactions"), F.sum("units").alias("units"), F.sum("net_revenue").alias("net_revenue"))


def run_hourly_stream(spark: SparkSession, source: str, work: str, max_files_per_trigger=None) -> RunTable:
    """Keep clean sales and their hourly totals per store current from a sales stream.

    Every batch stores its moves as a run of the totals, numbered like the
    batch, so a batch repeated after a failure counts once.
    """
    hourly = RunTable(spark, f"{work}/hourly", sum_hours)
    run_sales_stream(spark, source, work, max_files_per_trigger,
                     on_added=lambda sales, batch_id: hourly.add(hourly_moves(sales, batch_id), batch_id))
    return hourly


def stream_hourly_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Hourly sales per store from the sales stream; a correction moves its
    amounts to its own hour and never counts twice."""
    hourly = run_hourly_stream(spark, table_path(root, "stores_sales"), new_work_dir(spark, "stream-hourly"))
    return hourly.read()
