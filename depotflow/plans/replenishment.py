"""Keeping warehouses supplied: transfers between them, pairs about to run short, and how stock moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.plans.intermediate import Clean, with_clean_tables
from depotflow.plans.stock import latest_snapshot_per_pair

PAIR = ["warehouse_id", "product_id"]
RISK_DAYS = 7


def known_snapshots(inventory: DataFrame) -> DataFrame:
    """Snapshots that name their warehouse, product and day."""
    return inventory.dropna(subset=[*PAIR, "snapshot_date"])


def shipped_per_day(shipments: DataFrame) -> DataFrame:
    """Units shipped out per warehouse, product and day."""
    return shipments.groupBy(*PAIR, F.to_date("shipment_date").alias("day")).agg(F.sum("quantity_shipped").alias("shipped"))


def stock_transfer_plan_of(inventory: DataFrame) -> DataFrame:
    """Which warehouse sends how many units of a product to which other one.

    Per product, the spare units of all warehouses and the missing ones are laid out on two
    lines, largest amounts first.  Units at the same place belong together.  Sender and
    receiver change only where an amount begins, so sorting these places gives all
    transfers without pairing warehouses.
    """
    latest = latest_snapshot_per_pair(known_snapshots(inventory))
    balance = F.col("quantity_available") - F.col("reorder_threshold")
    amounts = latest.select("product_id", "warehouse_id", F.abs(balance).alias("amount"), (balance > 0).alias("spare")).where("amount > 0")
    line = Window.partitionBy("product_id", "spare")
    laid_out = amounts.select(
        "product_id",
        (F.sum("amount").over(line.orderBy(F.desc("amount"), "warehouse_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("amount")).alias("start"),
        F.sum("amount").over(line).alias("total"),
        F.when(F.col("spare"), F.col("warehouse_id")).alias("sender"),
        F.when(~F.col("spare"), F.col("warehouse_id")).alias("receiver"),
        "spare",
    )
    product = Window.partitionBy("product_id")
    so_far = product.orderBy("start", "spare").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    places = laid_out.select(
        "product_id", "start",
        F.last("sender", ignorenulls=True).over(so_far).alias("from_warehouse_id"),
        F.last("receiver", ignorenulls=True).over(so_far).alias("to_warehouse_id"),
        F.lead("start").over(product.orderBy("start", "spare")).alias("next_start"),
        F.least(F.max(F.when(F.col("spare"), F.col("total"))).over(product), F.max(F.when(~F.col("spare"), F.col("total"))).over(product)).alias("end"),
        (F.count("sender").over(product) * F.count("receiver").over(product)).alias("both"),
    ).where("both > 0")
    units = F.least("next_start", "end") - F.col("start")
    return places.select("product_id", "from_warehouse_id", "to_warehouse_id", units.alias("units")).where("units > 0")


def stock_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """Transfers that move overstock to the warehouses that miss it."""
    return stock_transfer_plan_of(Clean(spark, root).inventory)


def stockout_risk_forecast_of(inventory: DataFrame, shipments: DataFrame, days: int = RISK_DAYS) -> DataFrame:
    """Pairs that fall below their reorder point within ``days`` days if they ship as in the last ``days``.

    The days end with the pair's own latest snapshot.
    """
    latest = latest_snapshot_per_pair(known_snapshots(inventory)).select(
        *PAIR, "snapshot_date", F.col("quantity_available").alias("on_hand"), "reorder_threshold"
    ).where("on_hand >= reorder_threshold")
    recent = (F.col("day") <= F.col("snapshot_date")) & (F.col("day") > F.date_sub("snapshot_date", days))
    shipped = latest.join(shipped_per_day(shipments), PAIR).where(recent).groupBy(
        *PAIR, "snapshot_date", "on_hand", "reorder_threshold").agg(F.sum("shipped").alias("recent_units"))
    margin = F.col("on_hand") - F.col("reorder_threshold")
    return shipped.where(margin < F.col("recent_units")).withColumn("days_to_reorder_point", margin / (F.col("recent_units") / days))


def stockout_risk_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse-product pairs whose stock will fall below the reorder point within a week."""
    c = Clean(spark, root)
    return stockout_risk_forecast_of(c.inventory, c.shipments)


def stock_movement_reconciliation_of(inventory: DataFrame, shipments: DataFrame) -> DataFrame:
    """What each pair must have received or lost between two snapshots, given what it shipped.

    Snapshots and shipping days are put in one order per pair.  Running totals of
    shipped units then give the units between two snapshots without a range join.
    """
    snapshots = known_snapshots(inventory).select(*PAIR, F.col("snapshot_date").alias("day"), F.col("quantity_available").alias("units"))
    days = snapshots.withColumn("shipped", F.lit(0).cast("long")).unionByName(
        shipped_per_day(shipments).dropna().withColumn("units", F.lit(None).cast("long")))
    merged = days.groupBy(*PAIR, "day").agg(F.max("units").alias("closing_units"), F.sum("shipped").alias("shipped"))
    pair = Window.partitionBy(*PAIR).orderBy("day")
    totals = merged.withColumn("shipped_until", F.sum("shipped").over(pair)).where("closing_units is not null")
    shipped = F.col("shipped_until") - F.lag("shipped_until").over(pair)
    moved = totals.select(
        *PAIR, F.col("day").alias("snapshot_date"), F.lag("day").over(pair).alias("previous_date"),
        F.lag("closing_units").over(pair).alias("opening_units"), "closing_units", shipped.alias("shipped_units"),
    ).where("previous_date is not null")
    balance = F.col("closing_units") - F.col("opening_units") + F.col("shipped_units")
    zero = F.lit(0).cast("long")
    return moved.withColumn("received_units", F.greatest(balance, zero)).withColumn("missing_units", F.greatest(-balance, zero))


def stock_movement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse stock against outgoing shipments: units received and units gone missing between snapshots."""
    c = Clean(spark, root)
    return stock_movement_reconciliation_of(c.inventory, c.shipments)


# Reference SQL (DuckDB) over the raw tables as views of the same names.

LATEST_STOCK_SQL = """
, latest AS (
  SELECT warehouse_id, product_id, snapshot_date, quantity_available AS on_hand, reorder_threshold
  FROM int_inventory WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date DESC) = 1)
"""

# Numbers every single spare and missing unit and joins them by their number.
STOCK_TRANSFER_PLAN_SQL = with_clean_tables(f"""
{LATEST_STOCK_SQL}
, spare AS (
  SELECT product_id, warehouse_id, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, warehouse_id) AS unit
  FROM (SELECT *, on_hand - reorder_threshold AS n FROM latest WHERE on_hand > reorder_threshold), range(n)),
missing AS (
  SELECT product_id, warehouse_id, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, warehouse_id) AS unit
  FROM (SELECT *, reorder_threshold - on_hand AS n FROM latest WHERE on_hand < reorder_threshold), range(n))
SELECT product_id, s.warehouse_id AS from_warehouse_id, m.warehouse_id AS to_warehouse_id, count(*) AS units
FROM spare s JOIN missing m USING (product_id, unit) GROUP BY ALL
""")

STOCKOUT_RISK_FORECAST_SQL = with_clean_tables(f"""
{LATEST_STOCK_SQL}
, recent AS (
  SELECT l.*, CAST(coalesce((SELECT sum(quantity_shipped) FROM int_shipments s
                             WHERE s.warehouse_id = l.warehouse_id AND s.product_id = l.product_id
                               AND CAST(s.shipment_date AS DATE) BETWEEN l.snapshot_date - 6 AND l.snapshot_date), 0) AS BIGINT) AS recent_units
  FROM latest l)
SELECT *, (on_hand - reorder_threshold) / (recent_units / 7) AS days_to_reorder_point
FROM recent WHERE on_hand >= reorder_threshold AND on_hand - recent_units < reorder_threshold
""")

STOCK_MOVEMENT_RECONCILIATION_SQL = with_clean_tables("""
, pairs AS (
  SELECT warehouse_id, product_id, snapshot_date, lag(snapshot_date) OVER w AS previous_date,
         lag(quantity_available) OVER w AS opening_units, quantity_available AS closing_units
  FROM int_inventory WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL
  WINDOW w AS (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date)),
shipped AS (
  SELECT p.*, CAST(coalesce((SELECT sum(quantity_shipped) FROM int_shipments s
                             WHERE s.warehouse_id = p.warehouse_id AND s.product_id = p.product_id
                               AND CAST(s.shipment_date AS DATE) > p.previous_date AND CAST(s.shipment_date AS DATE) <= p.snapshot_date), 0) AS BIGINT) AS shipped_units
  FROM pairs p WHERE previous_date IS NOT NULL)
SELECT *, greatest(closing_units - opening_units + shipped_units, 0) AS received_units,
       greatest(opening_units - closing_units - shipped_units, 0) AS missing_units
FROM shipped
""")
