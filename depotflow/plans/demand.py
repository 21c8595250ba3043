"""Demand analytics over the clean sales, stores and products.

Sales are the largest table and one store holds about a tenth of them.  Every
query here first sums sales to the grain it needs (store and day, product and
week, ...) with map-side partial aggregation, and only then joins the store
or product dimension; the hot store is collapsed before any shuffle by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.columns import week_start
from depotflow.operators.dedup import top_n_per_group
from depotflow.plans.intermediate import Clean, with_clean_tables
from depotflow.plans.marts import REGIONAL_DEMAND_BODY

TOP_PRODUCTS_PER_REGION = 5
# Base-2 logarithm of how many values a distinct-count sketch keeps.
SKETCH_SIZE = 14
QUANTILE_ACCURACY = 10000


def money_sum(col: str, alias: str) -> F.Column:
    return F.sum(col).cast("decimal(25,2)").alias(alias)


def sales_by_store_day(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store_id", "transaction_date").agg(
        F.sum("quantity_sold").alias("units"),
        F.sum("gross_sale_amount").alias("gross"),
        F.sum("net_sale_amount").alias("net"),
    )


def with_store(df: DataFrame, stores: DataFrame, cols=("region", "state", "city")) -> DataFrame:
    """Attach store attributes by equal store_id; unmatched rows get NULLs."""
    st = stores.select(F.col("store_id").alias("_sid"), *cols)
    return df.join(st, df["store_id"] == st["_sid"], "left").drop("_sid")


def regional_daily_demand_of(sales: DataFrame, stores: DataFrame) -> DataFrame:
    located = with_store(sales_by_store_day(sales), stores, ("region",))
    return located.groupBy("region", "transaction_date").agg(
        F.sum("units").cast("long").alias("total_qty_sold"),
        money_sum("gross", "total_gross_revenue"),
        money_sum("net", "total_net_revenue"),
    )


def regional_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units and gross / net revenue by region and transaction date."""
    c = Clean(spark, root)
    return regional_daily_demand_of(c.sales, c.stores)


def top_products_per_region_of(sales: DataFrame, stores: DataFrame, n: int = TOP_PRODUCTS_PER_REGION) -> DataFrame:
    per_store = sales.where(F.col("product_id").isNotNull()).groupBy("store_id", "product_id").agg(
        F.sum("quantity_sold").alias("units"), F.sum("net_sale_amount").alias("net")
    )
    per_region = with_store(per_store, stores, ("region",)).groupBy("region", "product_id").agg(
        F.sum("units").cast("long").alias("units"), money_sum("net", "net_revenue")
    )
    order = [F.col("units").desc(), F.col("net_revenue").desc(), F.col("product_id").asc()]
    top = top_n_per_group(per_region, ["region"], order, n, "rank_no")
    return top.select("region", F.col("rank_no").cast("int"), "product_id", "units", "net_revenue")


def top_products_per_region(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling products by units in each region."""
    c = Clean(spark, root)
    return top_products_per_region_of(c.sales, c.stores)


def daily_stock_vs_demand_of(sales: DataFrame, shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units sold, shipped and on hand per product and day.

    A union of the three facts followed by one grouping replaces a chain of
    full outer joins: no join, no skew-prone key matching, partial sums map-side.
    """
    zero = F.lit(0).cast("long")
    sold = sales.select("product_id", F.col("transaction_date").alias("day"),
                        F.col("quantity_sold").alias("sold"), zero.alias("shipped"), zero.alias("on_hand"))
    shipped = shipments.select("product_id", F.to_date("shipment_date").alias("day"),
                               zero.alias("sold"), F.col("quantity_shipped").alias("shipped"), zero.alias("on_hand"))
    stock = inventory.select("product_id", F.col("snapshot_date").alias("day"),
                             zero.alias("sold"), zero.alias("shipped"), F.col("quantity_available").alias("on_hand"))
    rows = sold.unionByName(shipped).unionByName(stock).where(F.col("product_id").isNotNull())
    return rows.groupBy("product_id", "day").agg(
        F.sum("sold").cast("long").alias("units_sold"),
        F.sum("shipped").cast("long").alias("units_shipped"),
        F.sum("on_hand").cast("long").alias("units_on_hand"),
    )


def daily_stock_vs_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per product and day: units sold, units shipped to stores, units on hand."""
    c = Clean(spark, root)
    return daily_stock_vs_demand_of(c.sales, c.shipments, c.inventory)


def store_sell_through_of(shipments: DataFrame, sales: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    delivered = shipments.select(
        "store_id", "product_id",
        F.when(F.col("actual_delivery_date").isNotNull(), F.col("quantity_shipped")).otherwise(zero).alias("delivered"),
        zero.alias("sold"),
    )
    sold = sales.select("store_id", "product_id", zero.alias("delivered"), F.col("quantity_sold").alias("sold"))
    rows = delivered.unionByName(sold).where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    totals = rows.groupBy("store_id", "product_id").agg(
        F.sum("delivered").cast("long").alias("units_delivered"), F.sum("sold").cast("long").alias("units_sold")
    )
    return totals.select(
        "store_id", "product_id", "units_delivered", "units_sold",
        F.when(F.col("units_delivered") != 0, F.col("units_sold") / F.col("units_delivered")).alias("sell_through"),
    )


def store_sell_through(spark: SparkSession, root: str) -> DataFrame:
    """Per store and product: units delivered by shipments against units sold."""
    c = Clean(spark, root)
    return store_sell_through_of(c.shipments, c.sales)


def namesake_stores_of(stores: DataFrame) -> DataFrame:
    keys = ["region", "state", "city", "store_name"]
    counted = stores.groupBy(*keys).agg(
        F.count_distinct("store_id").alias("store_count"),
        F.array_sort(F.collect_set("store_id")).alias("store_ids"),
    )
    return counted.where(F.col("store_count") >= 2)


def namesake_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores sharing region, state, city and name, which the demand mart merges."""
    return namesake_stores_of(Clean(spark, root).stores)


def weekly_category_demand_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    per_product = sales.groupBy("product_id", week_start("transaction_date").alias("week_start")).agg(
        F.sum("quantity_sold").alias("units"), F.sum("net_sale_amount").alias("net")
    )
    p = products.select(F.col("product_id").alias("_pid"), "category")
    joined = per_product.join(p, per_product["product_id"] == p["_pid"], "left")
    weekly = joined.groupBy("category", "week_start").agg(
        F.sum("units").cast("long").alias("units"), money_sum("net", "net_revenue")
    )
    w = Window.partitionBy("category").orderBy("week_start")
    prev_week, prev_units = F.lag("week_start").over(w), F.lag("units").over(w)
    change = F.when(prev_week == F.date_sub("week_start", 7), F.col("units") - prev_units)
    return weekly.select("category", "week_start", "units", "net_revenue", change.cast("long").alias("units_change"))


def weekly_category_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units and net revenue per category and week, with the change from the previous week."""
    c = Clean(spark, root)
    return weekly_category_demand_of(c.sales, c.products)


def approx_distinct_products_sold_of(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct products sold per region and day, from theta sketches.

    Each store and day is sketched first and the sketches are united per
    region, so single sales never meet the store table.  A sketch is exact up
    to its size of 2^14 products.
    """
    per_store = sales.groupBy("store_id", "transaction_date").agg(
        F.theta_sketch_agg("product_id", SKETCH_SIZE).alias("products"), F.count(F.lit(1)).alias("sales"))
    return with_store(per_store, stores, ("region",)).groupBy("region", "transaction_date").agg(
        F.theta_sketch_estimate(F.theta_union_agg("products", SKETCH_SIZE)).cast("long").alias("est_products"),
        F.sum("sales").cast("long").alias("sales"))


def approx_distinct_products_sold(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products sold per region and day."""
    c = Clean(spark, root)
    return approx_distinct_products_sold_of(c.sales, c.stores)


def net_sale_amount_quantiles_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select(F.col("product_id").alias("_pid"), "category")
    joined = sales.select("product_id", "net_sale_amount").join(p, F.col("product_id") == F.col("_pid"), "left")
    q = F.percentile_approx("net_sale_amount", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    agg = joined.groupBy("category").agg(F.count(F.lit(1)).alias("sales"), q.alias("q"))
    return agg.select(
        "category", "sales",
        *[F.col("q")[i].cast("decimal(15,2)").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))],
    )


def net_sale_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of net sale amount per product category."""
    c = Clean(spark, root)
    return net_sale_amount_quantiles_of(c.sales, c.products)


def regional_demand_rollup_of(sales: DataFrame, stores: DataFrame) -> DataFrame:
    located = with_store(sales_by_store_day(sales), stores)
    rolled = located.rollup("region", "state", "city").agg(
        F.sum("units").cast("long").alias("units"),
        money_sum("net", "net_revenue"),
        (F.grouping("region") + F.grouping("state") + F.grouping("city")).alias("_rolled"),
    )
    return rolled.select((F.lit(3) - F.col("_rolled")).cast("int").alias("level"), "region", "state", "city", "units", "net_revenue")


def regional_demand_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue and units with subtotals by region, state and city, plus a grand total."""
    c = Clean(spark, root)
    return regional_demand_rollup_of(c.sales, c.stores)


# Reference SQL (DuckDB) over the raw tables as views of the same names.

REGIONAL_DAILY_DEMAND_SQL = with_clean_tables(f"""
, mart AS ({REGIONAL_DEMAND_BODY})
SELECT region, transaction_date, CAST(sum(total_qty_sold) AS BIGINT) AS total_qty_sold,
       CAST(sum(total_gross_revenue) AS DECIMAL(25,2)) AS total_gross_revenue,
       CAST(sum(total_net_revenue) AS DECIMAL(25,2)) AS total_net_revenue
FROM mart GROUP BY ALL
""")

TOP_PRODUCTS_PER_REGION_SQL = with_clean_tables("""
, per_region AS (
  SELECT st.region, s.product_id, CAST(sum(s.quantity_sold) AS BIGINT) AS units,
         CAST(sum(s.net_sale_amount) AS DECIMAL(25,2)) AS net_revenue
  FROM int_stores_sales s LEFT JOIN int_stores_details st ON s.store_id = st.store_id
  WHERE s.product_id IS NOT NULL GROUP BY ALL)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY units DESC, net_revenue DESC, product_id) AS INTEGER) AS rank_no,
       product_id, units, net_revenue
FROM per_region
QUALIFY rank_no <= 5
""")

DAILY_STOCK_VS_DEMAND_SQL = with_clean_tables("""
SELECT product_id, day, CAST(sum(sold) AS BIGINT) AS units_sold, CAST(sum(shipped) AS BIGINT) AS units_shipped,
       CAST(sum(on_hand) AS BIGINT) AS units_on_hand
FROM (SELECT product_id, transaction_date AS day, quantity_sold AS sold, 0 AS shipped, 0 AS on_hand FROM int_stores_sales
      UNION ALL SELECT product_id, CAST(shipment_date AS DATE), 0, quantity_shipped, 0 FROM int_shipments
      UNION ALL SELECT product_id, snapshot_date, 0, 0, quantity_available FROM int_inventory)
WHERE product_id IS NOT NULL GROUP BY ALL
""")

STORE_SELL_THROUGH_SQL = with_clean_tables("""
SELECT store_id, product_id, CAST(sum(delivered) AS BIGINT) AS units_delivered, CAST(sum(sold) AS BIGINT) AS units_sold,
       sum(sold) / nullif(sum(delivered), 0) AS sell_through
FROM (SELECT store_id, product_id, CASE WHEN actual_delivery_date IS NOT NULL THEN quantity_shipped ELSE 0 END AS delivered,
             0 AS sold FROM int_shipments
      UNION ALL SELECT store_id, product_id, 0, quantity_sold FROM int_stores_sales)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
""")

NAMESAKE_STORES_SQL = with_clean_tables("""
SELECT region, state, city, store_name, count(DISTINCT store_id) AS store_count,
       list_sort(list_distinct(list(store_id))) AS store_ids
FROM int_stores_details GROUP BY region, state, city, store_name HAVING count(DISTINCT store_id) >= 2
""")

WEEKLY_CATEGORY_DEMAND_SQL = with_clean_tables("""
, weekly AS (
  SELECT p.category, CAST(date_trunc('week', s.transaction_date) AS DATE) AS week_start,
         CAST(sum(s.quantity_sold) AS BIGINT) AS units, CAST(sum(s.net_sale_amount) AS DECIMAL(25,2)) AS net_revenue
  FROM int_stores_sales s LEFT JOIN int_products p ON s.product_id = p.product_id GROUP BY ALL)
SELECT w.category, w.week_start, w.units, w.net_revenue, w.units - prev.units AS units_change
FROM weekly w LEFT JOIN weekly prev
  ON prev.category IS NOT DISTINCT FROM w.category AND prev.week_start = w.week_start - 7
""")

REGIONAL_DEMAND_ROLLUP_SQL = with_clean_tables(f"""
, mart AS ({REGIONAL_DEMAND_BODY})
SELECT CAST(3 - grouping(region) - grouping(state) - grouping(city) AS INTEGER) AS level, region, state, city,
       CAST(sum(total_qty_sold) AS BIGINT) AS units, CAST(sum(total_net_revenue) AS DECIMAL(25,2)) AS net_revenue
FROM mart GROUP BY ROLLUP (region, state, city)
""")
