"""What prices and stock are worth: earned prices, idle surplus and missed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.columns import normalize_id, to_money
from depotflow.functions.status import OUT_OF_STOCK
from depotflow.operators.dedup import latest_per_key
from depotflow.plans import staging
from depotflow.plans.demand import money_sum
from depotflow.plans.intermediate import Clean, with_clean_tables
from depotflow.plans.replenishment import LATEST_STOCK_SQL, PAIR, known_snapshots, shipped_per_day
from depotflow.plans.stock import latest_snapshot_per_pair
from depotflow.sources.tables import read_table

# Percentages of all revenue that products ranked above a class earn at most.
FAST_SHARE, MEDIUM_SHARE = 80, 95


def price_periods(staged_products: DataFrame) -> DataFrame:
    """List prices by period: product_id, list_price, and the first and the next price's day (NULL for open ends).

    A list counts from its day of delivery, the latest of a day wins, and the first one
    also covers the time before it.
    """
    priced = staged_products.where("unit_price is not null").select(
        normalize_id("product_id").alias("product_id"), to_money("unit_price", 12).alias("list_price"),
        F.to_date("_ingested_at").alias("since"), "_ingested_at", "_line").where("product_id is not null")
    first = latest_per_key(priced, ["product_id"], [F.col("_ingested_at"), F.col("_line")]).select(
        "product_id", "list_price", F.lit(None).cast("date").alias("since"), F.col("since").alias("until"))
    daily = latest_per_key(priced, ["product_id", "since"], [F.desc("_ingested_at"), F.col("_line")])
    later = F.lead("since").over(Window.partitionBy("product_id").orderBy("since"))
    return first.unionByName(daily.select("product_id", "list_price", "since", later.alias("until")))


def list_price_realisation_of(sales: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Net revenue of each product against its list price in force on each day of sale."""
    per_day = sales.where("product_id is not null and transaction_date is not null").groupBy("product_id", "transaction_date").agg(
        F.sum("quantity_sold").alias("units"), F.sum("net_sale_amount").alias("net"))
    day = F.col("transaction_date")
    in_force = (F.col("since").isNull() | (day >= F.col("since"))) & (F.col("until").isNull() | (day < F.col("until")))
    earned = per_day.join(price_periods(staged_products), "product_id").where(in_force).groupBy("product_id").agg(
        F.sum("units").alias("units_sold"),
        F.sum(F.col("units").cast("decimal(12,0)") * F.col("list_price")).cast("decimal(25,2)").alias("list_revenue"), money_sum("net", "net_revenue"))
    ratio = F.try_divide(F.col("net_revenue").cast("double"), F.col("list_revenue").cast("double"))
    return earned.withColumn("realisation", ratio)


def list_price_realisation(spark: SparkSession, root: str) -> DataFrame:
    """How much of its list price each product really earns."""
    return list_price_realisation_of(Clean(spark, root).sales, staging.stg_products(read_table(spark, root, "products")))


def sales_classes(sales: DataFrame) -> DataFrame:
    """Products in classes by revenue: the few that earn most are FAST, the next MEDIUM, the rest SLOW.

    One row per product is ranked over the whole catalogue.
    """
    revenue = sales.where("product_id is not null").groupBy("product_id").agg(F.sum("net_sale_amount").alias("net"))
    ranked = Window.orderBy(F.desc("net"), "product_id").rowsBetween(Window.unboundedPreceding, -1)
    before, total = F.coalesce(F.sum("net").over(ranked), F.lit(0)) * 100, F.sum("net").over(Window.partitionBy())
    return revenue.select("product_id", F.when(before < total * FAST_SHARE, "FAST").when(before < total * MEDIUM_SHARE, "MEDIUM").otherwise("SLOW").alias("sales_class"))


def slow_moving_overstock_of(inventory: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Surplus above the reorder point per warehouse and sales class, in units and at list price."""
    surplus = F.greatest(F.col("quantity_available") - F.col("reorder_threshold"), F.lit(0))
    stock = latest_snapshot_per_pair(known_snapshots(inventory)).select(*PAIR, surplus.alias("surplus"))
    priced = stock.join(sales_classes(sales), "product_id", "left").join(products.select("product_id", "unit_price"), "product_id", "left")
    value = F.col("surplus").cast("decimal(12,0)") * F.coalesce("unit_price", F.lit(0))
    return priced.groupBy("warehouse_id", F.coalesce("sales_class", F.lit("SLOW")).alias("sales_class")).agg(
        F.count("*").alias("products"), F.sum("surplus").alias("surplus_units"), F.sum(value).cast("decimal(25,2)").alias("surplus_value"))


def slow_moving_overstock(spark: SparkSession, root: str) -> DataFrame:
    """Surplus stock in fast, medium and slow-selling products, and what it is worth."""
    c = Clean(spark, root)
    return slow_moving_overstock_of(c.inventory, c.sales, c.products)


def stockout_cost_estimate_of(inventory: DataFrame, shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue that a pair probably missed on days out of stock, at its daily rate of the other days."""
    out = F.col("stock_status") == OUT_OF_STOCK
    days = known_snapshots(inventory).select(*PAIR, F.col("snapshot_date").alias("day"), out.alias("out"))
    per_pair = days.join(shipped_per_day(shipments), [*PAIR, "day"], "left").groupBy(*PAIR).agg(
        F.count_if("out").alias("stockout_days"), F.count_if(~F.col("out")).alias("stocked_days"),
        F.coalesce(F.sum(F.when(~F.col("out"), F.col("shipped"))), F.lit(0)).alias("shipped_units")).where("stockout_days > 0")
    missed = F.try_divide((F.col("stockout_days") * F.col("shipped_units")).cast("double"), F.col("stocked_days"))
    return per_pair.withColumn("missed_units", missed).join(products.select("product_id", "unit_price"), "product_id", "left").select(
        *PAIR, "stockout_days", "stocked_days", "shipped_units", "missed_units",
        (F.col("missed_units") * F.col("unit_price").cast("double")).alias("missed_revenue"))


def stockout_cost_estimate(spark: SparkSession, root: str) -> DataFrame:
    """What stockouts cost per warehouse and product."""
    c = Clean(spark, root)
    return stockout_cost_estimate_of(c.inventory, c.shipments, c.products)


# Reference SQL (DuckDB) over the raw tables as views of the same names.

LIST_PRICE_REALISATION_SQL = with_clean_tables("""
, prices AS (SELECT upper(trim(product_id)) AS pid, CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(12,2)) AS price,
                    CAST(timezone('UTC', _ingested_at) AS DATE) AS since, _ingested_at, _line FROM products WHERE unit_price IS NOT NULL),
days AS (SELECT product_id, transaction_date, sum(quantity_sold) AS units, sum(net_sale_amount) AS net FROM int_stores_sales
         WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL),
priced AS (SELECT d.*, coalesce(
    (SELECT price FROM prices WHERE pid = product_id AND since <= transaction_date ORDER BY _ingested_at DESC, _line LIMIT 1),
    (SELECT price FROM prices WHERE pid = product_id ORDER BY _ingested_at, _line LIMIT 1)) AS price FROM days d)
SELECT product_id, CAST(sum(units) AS BIGINT) AS units_sold, CAST(sum(CAST(units AS BIGINT) * price) AS DECIMAL(25,2)) AS list_revenue,
       CAST(sum(net) AS DECIMAL(25,2)) AS net_revenue,
       CAST(sum(net) AS DOUBLE) / nullif(CAST(sum(CAST(units AS BIGINT) * price) AS DOUBLE), 0) AS realisation
FROM priced WHERE price IS NOT NULL GROUP BY product_id
""")

SLOW_MOVING_OVERSTOCK_SQL = with_clean_tables(f"""
{LATEST_STOCK_SQL}
, revenue AS (SELECT product_id, sum(net_sale_amount) AS net FROM int_stores_sales WHERE product_id IS NOT NULL GROUP BY ALL),
classes AS (SELECT product_id, coalesce((SELECT sum(net) FROM revenue b WHERE b.net > a.net OR (b.net = a.net AND b.product_id < a.product_id)), 0)
                               / (SELECT sum(net) FROM revenue) AS before FROM revenue a)
SELECT warehouse_id, CASE WHEN before < 0.8 THEN 'FAST' WHEN before < 0.95 THEN 'MEDIUM' ELSE 'SLOW' END AS sales_class, count(*) AS products,
       CAST(sum(greatest(on_hand - reorder_threshold, 0)) AS BIGINT) AS surplus_units,
       CAST(sum(greatest(on_hand - reorder_threshold, 0) * coalesce(unit_price, 0)) AS DECIMAL(25,2)) AS surplus_value
FROM latest LEFT JOIN classes USING (product_id) LEFT JOIN int_products USING (product_id) GROUP BY ALL
""")

STOCKOUT_COST_ESTIMATE_SQL = with_clean_tables("""
, days AS (SELECT warehouse_id, product_id, snapshot_date, stock_status = 'OUT_OF_STOCK' AS gone FROM int_inventory
           WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL),
pairs AS (SELECT warehouse_id, product_id, count(*) FILTER (gone) AS stockout_days, count(*) FILTER (NOT gone) AS stocked_days
          FROM days GROUP BY ALL HAVING count(*) FILTER (gone) > 0),
shipped AS (SELECT d.warehouse_id, d.product_id, sum(quantity_shipped) AS units FROM days d JOIN int_shipments s
            ON s.warehouse_id = d.warehouse_id AND s.product_id = d.product_id AND CAST(s.shipment_date AS DATE) = d.snapshot_date WHERE NOT gone GROUP BY ALL)
SELECT p.warehouse_id, p.product_id, stockout_days, stocked_days, CAST(coalesce(units, 0) AS BIGINT) AS shipped_units,
       stockout_days * coalesce(units, 0) / nullif(stocked_days, 0) AS missed_units,
       stockout_days * coalesce(units, 0) / nullif(stocked_days, 0) * CAST(unit_price AS DOUBLE) AS missed_revenue
FROM pairs p LEFT JOIN shipped s ON s.warehouse_id = p.warehouse_id AND s.product_id = p.product_id
LEFT JOIN int_products i ON i.product_id = p.product_id
""")
