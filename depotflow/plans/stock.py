"""Stock analytics over the clean inventory, product, supplier and warehouse tables.

Facts are aggregated to the grain of the answer (per product, per warehouse,
per warehouse and day) before they meet a dimension, so each join sees one
row per group instead of one per snapshot row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.status import CRITICAL, LOW_STOCK, OUT_OF_STOCK, URGENT, WARNING, replenishment_priority
from depotflow.operators.dedup import latest_per_key
from depotflow.plans.intermediate import Clean, with_clean_tables
from depotflow.plans.marts import WAREHOUSE_PERFORMANCE_BODY, warehouse_performance

TOP_STOCKOUT_PRODUCTS = 20

# Base-2 logarithm of how many values a distinct-count sketch keeps.
SKETCH_SIZE = 14


def is_out_of_stock() -> F.Column:
    return F.col("stock_status") == OUT_OF_STOCK


def top_stockout_products_of(inventory: DataFrame, products: DataFrame, n: int = TOP_STOCKOUT_PRODUCTS) -> DataFrame:
    per_product = (
        inventory.where(is_out_of_stock())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("stockout_rows"), F.count_distinct("warehouse_id").alias("warehouses_affected"))
    )
    named = per_product.join(products.select("product_id", "product_name"), "product_id", "inner")
    order = [F.col("stockout_rows").desc(), F.col("product_id").asc()]
    # A top-n report: Spark keeps the best n rows per partition and merges them,
    # so the ranking below runs over at most n rows.
    top = named.orderBy(*order).limit(n)
    ranked = top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank_no", "product_id", "product_name", "stockout_rows", "warehouses_affected")


def top_stockout_products(spark: SparkSession, root: str) -> DataFrame:
    """The twenty products with the most out-of-stock snapshot rows."""
    c = Clean(spark, root)
    return top_stockout_products_of(c.inventory, c.products)


def warehouse_stock_health_of(warehouses: DataFrame, inventory: DataFrame) -> DataFrame:
    per_wh = inventory.groupBy("warehouse_id").agg(
        F.count_distinct("snapshot_date").alias("snapshot_days"),
        F.count(F.lit(1)).alias("stock_rows"),
        F.count_if(F.col("stock_status") == OUT_OF_STOCK).alias("out_of_stock_rows"),
        F.count_if(F.col("stock_status") == LOW_STOCK).alias("low_stock_rows"),
        F.sum("quantity_available").alias("units"),
    )
    w, a = warehouses.alias("w"), per_wh.alias("a")
    joined = w.join(a, F.col("w.warehouse_id") == F.col("a.warehouse_id"), "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        F.col("w.warehouse_id").alias("warehouse_id"),
        F.col("w.city").alias("city"),
        F.col("w.state").alias("state"),
        F.coalesce(F.col("a.snapshot_days"), zero).alias("snapshot_days"),
        F.coalesce(F.col("a.stock_rows"), zero).alias("stock_rows"),
        F.coalesce(F.col("a.out_of_stock_rows"), zero).alias("out_of_stock_rows"),
        F.coalesce(F.col("a.low_stock_rows"), zero).alias("low_stock_rows"),
        F.try_divide(F.col("a.units").cast("double"), F.col("a.snapshot_days")).alias("avg_units_on_hand"),
        F.try_divide(F.col("a.out_of_stock_rows").cast("double"), F.col("a.stock_rows")).alias("stockout_rate"),
    )


def warehouse_stock_health(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse over the whole span: snapshot counts and shares of out-of-stock and low-stock rows."""
    c = Clean(spark, root)
    return warehouse_stock_health_of(c.warehouses, c.inventory)


def latest_snapshot_per_pair(inventory: DataFrame) -> DataFrame:
    """The newest snapshot row of each warehouse and product (NULL ids equal, NULL dates last)."""
    return latest_per_key(inventory, ["warehouse_id", "product_id"], [F.col("snapshot_date").desc_nulls_last()])


def days_of_cover_of(inventory: DataFrame, shipments: DataFrame) -> DataFrame:
    pairs = inventory.where(F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull())
    latest = latest_snapshot_per_pair(pairs).select(
        "warehouse_id", "product_id",
        F.col("snapshot_date").alias("latest_snapshot_date"),
        F.col("quantity_available").alias("on_hand"),
    )
    shipped = shipments.groupBy("warehouse_id", "product_id").agg(F.sum("quantity_shipped").alias("shipped"))
    ship_days = shipments.agg(F.count_distinct(F.to_date("shipment_date"))).scalar()
    joined = latest.join(shipped, ["warehouse_id", "product_id"], "left")
    shipped_units = F.coalesce(F.col("shipped"), F.lit(0)).cast("long")
    daily = F.try_divide(shipped_units.cast("double"), ship_days)
    cover = F.when(shipped_units == 0, F.lit(None).cast("double")).otherwise(F.try_divide(F.col("on_hand").cast("double"), daily))
    return joined.select(
        "warehouse_id", "product_id", "latest_snapshot_date", "on_hand",
        shipped_units.alias("shipped_units"), cover.alias("days_of_cover"),
    )


def days_of_cover(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse and product: latest stock on hand over average daily units shipped out."""
    c = Clean(spark, root)
    return days_of_cover_of(c.inventory, c.shipments)


def stockout_streaks_of(inventory: DataFrame) -> DataFrame:
    """Gaps and islands: consecutive out-of-stock days share (date - position)."""
    oos = inventory.where(
        F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("snapshot_date").isNotNull() & is_out_of_stock()
    ).select("warehouse_id", "product_id", "snapshot_date")
    position = F.row_number().over(Window.partitionBy("warehouse_id", "product_id").orderBy("snapshot_date"))
    islands = oos.withColumn("_island", F.date_sub("snapshot_date", position))
    runs = islands.groupBy("warehouse_id", "product_id", "_island").agg(
        F.count(F.lit(1)).alias("length"), F.min("snapshot_date").alias("start")
    )
    return runs.groupBy("warehouse_id", "product_id").agg(
        F.max("length").cast("int").alias("longest_streak_days"),
        F.min_by("start", F.struct((-F.col("length")).alias("l"), F.col("start").alias("s"))).alias("streak_start"),
        F.sum("length").cast("long").alias("stockout_days"),
    )


def stockout_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive out-of-stock days per warehouse and product."""
    return stockout_streaks_of(Clean(spark, root).inventory)


def open_replenishment_needs_of(inventory: DataFrame, products: DataFrame) -> DataFrame:
    latest = latest_snapshot_per_pair(inventory).alias("i")
    p = products.select("product_id", "price_segment").alias("p")
    joined = latest.join(p, F.col("i.product_id") == F.col("p.product_id"), "left")
    priority = replenishment_priority(F.col("i.stock_status"), F.col("p.price_segment"))
    return (
        joined.select(
            F.col("i.warehouse_id").alias("warehouse_id"),
            F.col("i.product_id").alias("product_id"),
            F.col("i.snapshot_date").alias("snapshot_date"),
            F.col("i.quantity_available").alias("quantity_available"),
            F.col("i.reorder_threshold").alias("reorder_threshold"),
            priority.alias("replenishment_priority"),
            (F.col("i.reorder_threshold") - F.col("i.quantity_available")).alias("shortfall"),
        )
        .where(F.col("replenishment_priority").isin(CRITICAL, URGENT, WARNING))
    )


def open_replenishment_needs(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse-product pairs whose latest snapshot needs replenishment, with the shortfall."""
    c = Clean(spark, root)
    return open_replenishment_needs_of(c.inventory, c.products)


def supplier_stockout_exposure_of(inventory: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    per_product = inventory.groupBy("product_id").agg(F.count_if(is_out_of_stock()).alias("oos_rows"))
    p = products.select("product_id", "supplier_id").alias("p")
    tracked = per_product.alias("i").join(p, F.col("i.product_id") == F.col("p.product_id"), "inner")
    su = suppliers.select("supplier_id", "supplier_name").alias("su")
    joined = tracked.join(su, F.col("p.supplier_id") == F.col("su.supplier_id"), "left")
    return joined.groupBy(F.col("su.supplier_id").alias("supplier_id"), F.col("su.supplier_name").alias("supplier_name")).agg(
        F.count_distinct(F.col("i.product_id")).alias("products_tracked"),
        F.count_distinct(F.when(F.col("oos_rows") > 0, F.col("i.product_id"))).alias("stockout_products"),
        F.coalesce(F.sum("oos_rows"), F.lit(0)).cast("long").alias("stockout_rows"),
    )


def supplier_stockout_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: products tracked in stock, products that ran out, out-of-stock rows."""
    c = Clean(spark, root)
    return supplier_stockout_exposure_of(c.inventory, c.products, c.suppliers)


def price_segment_mix_of(products: DataFrame) -> DataFrame:
    return products.groupBy("category", "price_segment").agg(
        F.count(F.lit(1)).alias("products"),
        # Exact decimal sum over the count, so no intermediate rounding of the mean.
        F.try_divide(F.sum("unit_price").cast("double"), F.count("unit_price")).alias("avg_unit_price"),
    )


def price_segment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Products per category and price segment with their average price."""
    return price_segment_mix_of(Clean(spark, root).products)


def approx_unique_products_per_warehouse_of(warehouses: DataFrame, inventory: DataFrame) -> DataFrame:
    """As the warehouse mart, with a theta-sketch estimate of distinct products.

    Sketches are merged map-side, so no task holds a full product set.  A
    sketch is exact up to its size of 2^14 products.
    """
    counted = inventory.groupBy("warehouse_id", "snapshot_date").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("product_id", SKETCH_SIZE)).alias("est"),
        F.sum("quantity_available").cast("long").alias("total_units_on_hand"),
    )
    w, a = warehouses.alias("w"), counted.alias("a")
    joined = w.join(a, F.col("w.warehouse_id") == F.col("a.warehouse_id"), "left")
    return joined.select(
        F.col("w.warehouse_id").alias("warehouse_id"),
        F.col("w.city").alias("city"),
        F.col("w.state").alias("state"),
        F.col("a.snapshot_date").alias("snapshot_date"),
        F.coalesce(F.col("a.est"), F.lit(0)).cast("long").alias("est_unique_products"),
        F.col("a.total_units_on_hand").alias("total_units_on_hand"),
    )


def approx_unique_products_per_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products per warehouse and snapshot day."""
    c = Clean(spark, root)
    return approx_unique_products_per_warehouse_of(c.warehouses, c.inventory)


def warehouse_daily_trend_of(performance: DataFrame) -> DataFrame:
    rows = performance.where(F.col("snapshot_date").isNotNull())
    w = Window.partitionBy("warehouse_id").orderBy("snapshot_date")
    return rows.select(
        "warehouse_id",
        "snapshot_date",
        "total_units_on_hand",
        (F.col("total_units_on_hand") - F.lag("total_units_on_hand").over(w)).alias("units_change"),
        "unique_products_stored",
        (F.col("unique_products_stored") - F.lag("unique_products_stored").over(w)).alias("products_change"),
    )


def warehouse_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse and day: units on hand and the change since its previous snapshot day."""
    c = Clean(spark, root)
    return warehouse_daily_trend_of(warehouse_performance(c.warehouses, c.inventory))


# Reference SQL (DuckDB) over the raw tables as views of the same names.

TOP_STOCKOUT_PRODUCTS_SQL = with_clean_tables("""
SELECT CAST(row_number() OVER (ORDER BY stockout_rows DESC, product_id) AS INTEGER) AS rank_no, *
FROM (SELECT p.product_id, p.product_name, count(*) AS stockout_rows, count(DISTINCT i.warehouse_id) AS warehouses_affected
      FROM int_inventory i JOIN int_products p ON i.product_id = p.product_id
      WHERE i.stock_status = 'OUT_OF_STOCK' GROUP BY ALL)
ORDER BY stockout_rows DESC, product_id LIMIT 20
""")

WAREHOUSE_STOCK_HEALTH_SQL = with_clean_tables("""
SELECT w.warehouse_id, w.city, w.state,
       count(DISTINCT i.snapshot_date) AS snapshot_days, count(i.warehouse_id) AS stock_rows,
       coalesce(count_if(i.stock_status = 'OUT_OF_STOCK'), 0) AS out_of_stock_rows,
       coalesce(count_if(i.stock_status = 'LOW_STOCK'), 0) AS low_stock_rows,
       sum(i.quantity_available) / nullif(count(DISTINCT i.snapshot_date), 0) AS avg_units_on_hand,
       count_if(i.stock_status = 'OUT_OF_STOCK') / nullif(count(i.warehouse_id), 0) AS stockout_rate
FROM int_warehouses w LEFT JOIN int_inventory i ON w.warehouse_id = i.warehouse_id
GROUP BY w.warehouse_id, w.city, w.state
""")

DAYS_OF_COVER_SQL = with_clean_tables("""
, latest AS (SELECT warehouse_id, product_id, snapshot_date AS latest_snapshot_date, quantity_available AS on_hand
             FROM int_inventory WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date DESC NULLS LAST) = 1)
, shipped AS (SELECT warehouse_id, product_id, sum(quantity_shipped) AS units FROM int_shipments GROUP BY ALL)
, days AS (SELECT count(DISTINCT CAST(shipment_date AS DATE)) AS n FROM int_shipments)
SELECT l.warehouse_id, l.product_id, l.latest_snapshot_date, l.on_hand,
       CAST(coalesce(s.units, 0) AS BIGINT) AS shipped_units,
       CASE WHEN coalesce(s.units, 0) = 0 THEN NULL ELSE l.on_hand / (s.units / (SELECT n FROM days)) END AS days_of_cover
FROM latest l LEFT JOIN shipped s ON l.warehouse_id = s.warehouse_id AND l.product_id = s.product_id
""")

STOCKOUT_STREAKS_SQL = with_clean_tables("""
, oos AS (SELECT warehouse_id, product_id, snapshot_date,
                 snapshot_date - CAST(row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date) AS INTEGER) AS island
          FROM int_inventory WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL
            AND stock_status = 'OUT_OF_STOCK')
, runs AS (SELECT warehouse_id, product_id, island, count(*) AS len, min(snapshot_date) AS start FROM oos GROUP BY ALL)
SELECT warehouse_id, product_id, CAST(max(len) AS INTEGER) AS longest_streak_days,
       arg_min(start, (-len, start)) AS streak_start, CAST(sum(len) AS BIGINT) AS stockout_days
FROM runs GROUP BY warehouse_id, product_id
""")

OPEN_REPLENISHMENT_NEEDS_SQL = with_clean_tables("""
, latest AS (SELECT * FROM int_inventory
             QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date DESC NULLS LAST) = 1)
SELECT * FROM (
  SELECT l.warehouse_id, l.product_id, l.snapshot_date, l.quantity_available, l.reorder_threshold,
         CASE WHEN l.stock_status = 'OUT_OF_STOCK' AND p.price_segment = 'HIGH_VALUE' THEN 'CRITICAL'
              WHEN l.stock_status = 'OUT_OF_STOCK' THEN 'URGENT'
              WHEN l.stock_status = 'LOW_STOCK' THEN 'WARNING' ELSE 'STABLE' END AS replenishment_priority,
         l.reorder_threshold - l.quantity_available AS shortfall
  FROM latest l LEFT JOIN int_products p ON l.product_id = p.product_id)
WHERE replenishment_priority IN ('CRITICAL', 'URGENT', 'WARNING')
""")

SUPPLIER_STOCKOUT_EXPOSURE_SQL = with_clean_tables("""
SELECT su.supplier_id, su.supplier_name, count(DISTINCT i.product_id) AS products_tracked,
       count(DISTINCT CASE WHEN i.stock_status = 'OUT_OF_STOCK' THEN i.product_id END) AS stockout_products,
       count_if(i.stock_status = 'OUT_OF_STOCK') AS stockout_rows
FROM int_inventory i JOIN int_products p ON i.product_id = p.product_id
LEFT JOIN int_suppliers su ON p.supplier_id = su.supplier_id
GROUP BY su.supplier_id, su.supplier_name
""")

PRICE_SEGMENT_MIX_SQL = with_clean_tables("""
SELECT category, price_segment, count(*) AS products, avg(unit_price) AS avg_unit_price FROM int_products GROUP BY ALL
""")

WAREHOUSE_DAILY_TREND_SQL = with_clean_tables(f"""
, perf AS ({WAREHOUSE_PERFORMANCE_BODY})
SELECT warehouse_id, snapshot_date, total_units_on_hand,
       total_units_on_hand - lag(total_units_on_hand) OVER w AS units_change,
       unique_products_stored,
       unique_products_stored - lag(unique_products_stored) OVER w AS products_change
FROM perf WHERE snapshot_date IS NOT NULL
WINDOW w AS (PARTITION BY warehouse_id ORDER BY snapshot_date)
""")


def product_price_changes_of(staged_products: DataFrame) -> DataFrame:
    """Per product, each delivery of the product list whose rounded price
    differs from the product's previous delivery.

    One row per (product, delivery) is kept first (the earliest line, as the
    clean dimension does within a delivery), so the window per product holds
    one row per delivery of the list.
    """
    from depotflow.functions.columns import normalize_id, to_money

    rows = staged_products.select(
        normalize_id("product_id").alias("product_id"),
        normalize_id("supplier_id").alias("supplier_id"),
        to_money("unit_price", 12).alias("unit_price"),
        "_ingested_at", "_line",
    )
    per_delivery = latest_per_key(rows, ["product_id", "_ingested_at"], [F.col("_line").asc()])
    w = Window.partitionBy("product_id").orderBy("_ingested_at")
    with_prev = per_delivery.select(
        "product_id", "supplier_id", F.col("_ingested_at").alias("delivered_at"),
        F.lag("unit_price").over(w).alias("old_price"), F.col("unit_price").alias("new_price"),
        F.lag("_ingested_at").over(w).alias("_prev"),
    )
    changed = with_prev.where(F.col("_prev").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    return changed.select("product_id", "supplier_id", "delivered_at", "old_price", "new_price",
                          (F.col("new_price") - F.col("old_price")).alias("price_change"))


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products whose price changed between deliveries of the product list."""
    from depotflow.plans import staging
    from depotflow.sources.tables import read_table

    return product_price_changes_of(staging.stg_products(read_table(spark, root, "products")))


PRODUCT_PRICE_CHANGES_SQL = """
WITH per_delivery AS (
  SELECT upper(trim(product_id)) AS product_id, upper(trim(supplier_id)) AS supplier_id,
         CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(12,2)) AS unit_price, _ingested_at
  FROM products
  QUALIFY row_number() OVER (PARTITION BY upper(trim(product_id)), _ingested_at ORDER BY _line) = 1),
prev AS (
  SELECT product_id, supplier_id, _ingested_at AS delivered_at,
         lag(unit_price) OVER (PARTITION BY product_id ORDER BY _ingested_at) AS old_price,
         unit_price AS new_price,
         lag(_ingested_at) OVER (PARTITION BY product_id ORDER BY _ingested_at) AS p
  FROM per_delivery)
SELECT product_id, supplier_id, delivered_at, old_price, new_price, new_price - old_price AS price_change
FROM prev WHERE p IS NOT NULL AND old_price IS DISTINCT FROM new_price
"""
