"""Intermediate models: one clean row per key.

Each model normalises ids (trim, upper-case), trims labels, keeps the newest
version of every key and stamps ``_transformed_at``.  Ties are broken
deterministically: newest file date (facts), then newest ``_ingested_at``,
then lowest ``_line``; rows still tied are copies of one record.

The ``clean_*`` functions take a staged DataFrame and are reused by the
incremental, streaming and analytic jobs.  The ``int_*`` jobs read raw tables
from a root folder and run a full build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.columns import (
    clean_text,
    default_discount,
    delivery_delay_days,
    net_sale_amount,
    normalize_id,
    surrogate_key,
    to_money,
    to_quantity,
)
from depotflow.functions.status import delivery_status, price_segment, stock_status
from depotflow.operators.dedup import latest_per_key
from depotflow.plans import staging
from depotflow.sources.tables import read_table



def dimension_order():
    """Newest delivery first, then the earliest line of that file."""
    return [F.col("_ingested_at").desc(), F.col("_line").asc()]


def fact_order():
    """Newest file date first, then newest delivery, then earliest line."""
    return [F.col("file_date").desc(), F.col("_ingested_at").desc(), F.col("_line").asc()]


def transformed_at():
    return F.current_timestamp().alias("_transformed_at")


def clean_suppliers(stg: DataFrame) -> DataFrame:
    kept = latest_per_key(stg.withColumn("_key", normalize_id("supplier_id")), ["_key"], dimension_order())
    return kept.select(
        F.col("_key").alias("supplier_id"),
        clean_text("supplier_name").alias("supplier_name"),
        clean_text("category").alias("category"),
        clean_text("country").alias("country"),
        transformed_at(),
    )


def clean_products(stg: DataFrame) -> DataFrame:
    kept = latest_per_key(stg.withColumn("_key", normalize_id("product_id")), ["_key"], dimension_order())
    price = to_money("unit_price", 12)
    return kept.select(
        F.col("_key").alias("product_id"),
        normalize_id("supplier_id").alias("supplier_id"),
        clean_text("product_name").alias("product_name"),
        clean_text("category").alias("category"),
        clean_text("brand").alias("brand"),
        price.alias("unit_price"),
        price_segment(price).alias("price_segment"),
        transformed_at(),
    )


def clean_warehouses(stg: DataFrame) -> DataFrame:
    kept = latest_per_key(stg.withColumn("_key", normalize_id("warehouse_id")), ["_key"], dimension_order())
    return kept.select(
        F.col("_key").alias("warehouse_id"),
        clean_text("city").alias("city"),
        clean_text("state").alias("state"),
        transformed_at(),
    )


def clean_stores_details(stg: DataFrame) -> DataFrame:
    kept = latest_per_key(stg.withColumn("_key", normalize_id("store_id")), ["_key"], dimension_order())
    return kept.select(
        F.col("_key").alias("store_id"),
        clean_text("store_name").alias("store_name"),
        clean_text("city").alias("city"),
        clean_text("state").alias("state"),
        clean_text("region").alias("region"),
        F.col("store_open_date"),
        transformed_at(),
    )


def inventory_rows(stg: DataFrame) -> DataFrame:
    """Per-row cleaning of stock snapshots, before choosing one row per key."""
    return stg.select(
        normalize_id("warehouse_id").alias("warehouse_id"),
        normalize_id("product_id").alias("product_id"),
        "quantity_available",
        "reorder_threshold",
        "snapshot_date",
        "_file",
        "_line",
        "_ingested_at",
    )


def finish_inventory(rows: DataFrame) -> DataFrame:
    return rows.select(
        surrogate_key("warehouse_id", "product_id", "snapshot_date").alias("inventory_sk"),
        "warehouse_id",
        "product_id",
        "quantity_available",
        "reorder_threshold",
        "snapshot_date",
        stock_status("quantity_available", "reorder_threshold").alias("stock_status"),
        transformed_at(),
    )


def clean_inventory(stg: DataFrame) -> DataFrame:
    rows = inventory_rows(stg)
    kept = latest_per_key(rows, ["warehouse_id", "product_id", "snapshot_date"], dimension_order())
    return finish_inventory(kept)


def shipment_rows(stg: DataFrame) -> DataFrame:
    """Per-row cleaning of shipment records: ids, dates, delay and status."""
    return shipment_values(stg.withColumn("shipment_id", normalize_id("shipment_id")))


def shipment_values(rows: DataFrame) -> DataFrame:
    """Cleaned shipment columns from records whose shipment_id is already normalised."""
    expected = F.to_date("expected_delivery_date")
    actual = F.to_date("actual_delivery_date")
    return rows.select(
        "shipment_id",
        normalize_id("warehouse_id").alias("warehouse_id"),
        normalize_id("store_id").alias("store_id"),
        normalize_id("product_id").alias("product_id"),
        to_quantity("quantity_shipped").alias("quantity_shipped"),
        clean_text("carrier").alias("carrier"),
        F.col("shipment_date"),
        expected.alias("expected_delivery_date"),
        actual.alias("actual_delivery_date"),
        delivery_delay_days(expected, actual).alias("delivery_delay_days"),
        delivery_status(expected, actual).alias("delivery_status"),
        "file_date",
        "_ingested_at",
        "_line",
    )


SHIPMENT_COLUMNS = [
    "shipment_id", "warehouse_id", "store_id", "product_id", "quantity_shipped", "carrier", "shipment_date",
    "expected_delivery_date", "actual_delivery_date", "delivery_delay_days", "delivery_status",
]


def finish_shipments(kept: DataFrame) -> DataFrame:
    return kept.select(*SHIPMENT_COLUMNS, transformed_at(), F.col("file_date").alias("_file_date"))


def clean_shipments(stg: DataFrame) -> DataFrame:
    """Newest version per shipment.  The version is chosen on the raw record
    (only the key is normalised before the shuffle) and the surviving rows are
    cleaned after it, in parallel across the shuffle partitions."""
    keyed = stg.withColumn("shipment_id", normalize_id("shipment_id"))
    kept = latest_per_key(keyed, ["shipment_id"], fact_order())
    return finish_shipments(shipment_values(kept))


def sale_rows(stg: DataFrame) -> DataFrame:
    """Per-row cleaning of sale records: ids, money as decimals, net amount."""
    return sale_values(stg.withColumn("transaction_id", normalize_id("transaction_id")))


def sale_values(rows: DataFrame) -> DataFrame:
    """Cleaned sale columns from records whose transaction_id is already normalised."""
    return rows.select(
        "transaction_id",
        normalize_id("store_id").alias("store_id"),
        normalize_id("product_id").alias("product_id"),
        to_quantity("quantity_sold").alias("quantity_sold"),
        to_money("unit_price", 12).alias("unit_price"),
        default_discount("discount_pct").alias("discount_pct"),
        to_money("sale_amount", 15).alias("gross_sale_amount"),
        net_sale_amount("sale_amount", "discount_pct").alias("net_sale_amount"),
        F.col("transaction_timestamp").alias("transaction_at"),
        F.to_date("transaction_timestamp").alias("transaction_date"),
        "file_date",
        "_ingested_at",
        "_line",
    )


SALE_COLUMNS = [
    "transaction_id", "store_id", "product_id", "quantity_sold", "unit_price", "discount_pct",
    "gross_sale_amount", "net_sale_amount", "transaction_at", "transaction_date",
]


def finish_sales(kept: DataFrame) -> DataFrame:
    return kept.select(*SALE_COLUMNS, transformed_at(), F.col("file_date").alias("_file_date"))


def clean_stores_sales(stg: DataFrame) -> DataFrame:
    """Newest version per transaction, chosen on the raw record; money and ids
    are cleaned on the surviving rows only, after the shuffle."""
    keyed = stg.withColumn("transaction_id", normalize_id("transaction_id"))
    kept = latest_per_key(keyed, ["transaction_id"], fact_order())
    return finish_sales(sale_values(kept))


# Full builds over the raw tables under ``root``.

def int_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Clean supplier dimension: one row per normalised supplier_id."""
    return clean_suppliers(staging.stg_suppliers(read_table(spark, root, "suppliers")))


def int_products(spark: SparkSession, root: str) -> DataFrame:
    """Clean product dimension: latest delivery per product, price in cents and its segment."""
    return clean_products(staging.stg_products(read_table(spark, root, "products")))


def int_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Clean warehouse dimension: one row per normalised warehouse_id."""
    return clean_warehouses(staging.stg_warehouses(read_table(spark, root, "warehouses")))


def int_stores_details(spark: SparkSession, root: str) -> DataFrame:
    """Clean store dimension: latest delivered version per store; dropped stores stay."""
    return clean_stores_details(staging.stg_stores_details(read_table(spark, root, "stores_details")))


def int_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Clean stock snapshots: one row per warehouse, product and day, with hashed key and status."""
    return clean_inventory(staging.stg_inventory(read_table(spark, root, "inventory")))


def int_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Clean shipments: newest version per shipment, delivery dates, signed delay and status."""
    return clean_shipments(staging.stg_shipments(read_table(spark, root, "shipments")))


def int_stores_sales(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales: newest version per transaction, money as decimals, net after discount."""
    return clean_stores_sales(staging.stg_stores_sales(read_table(spark, root, "stores_sales")))


class Clean:
    """Lazily built intermediate tables over one root, each built once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build(self.spark, self.root)
        return self._cache[name]

    @property
    def suppliers(self) -> DataFrame:
        return self._get("suppliers", int_suppliers)

    @property
    def products(self) -> DataFrame:
        return self._get("products", int_products)

    @property
    def warehouses(self) -> DataFrame:
        return self._get("warehouses", int_warehouses)

    @property
    def stores(self) -> DataFrame:
        return self._get("stores", int_stores_details)

    @property
    def inventory(self) -> DataFrame:
        return self._get("inventory", int_inventory)

    @property
    def shipments(self) -> DataFrame:
        return self._get("shipments", int_shipments)

    @property
    def sales(self) -> DataFrame:
        return self._get("sales", int_stores_sales)


# Reference SQL (DuckDB, over the raw tables as views of the same names) for
# the clean tables, without the run-time column ``_transformed_at``.  Tests
# compare each full build with it; other reference queries build on it.

FILE_DATE_SQL = r"TRY_CAST(regexp_extract(_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE)"


def money_sql(expr: str, precision: int) -> str:
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL({precision},2))"


CLEAN_SUPPLIERS_SQL = """
SELECT upper(trim(supplier_id)) AS supplier_id, trim(supplier_name) AS supplier_name,
       trim(category) AS category, trim(country) AS country
FROM suppliers
QUALIFY row_number() OVER (PARTITION BY upper(trim(supplier_id)) ORDER BY _ingested_at DESC, _line) = 1
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT upper(trim(product_id)) AS product_id, upper(trim(supplier_id)) AS supplier_id,
       trim(product_name) AS product_name, trim(category) AS category, trim(brand) AS brand,
       {money_sql('unit_price', 12)} AS unit_price,
       CASE WHEN {money_sql('unit_price', 12)} > 500 THEN 'HIGH_VALUE'
            WHEN {money_sql('unit_price', 12)} > 100 THEN 'MEDIUM_VALUE'
            ELSE 'STANDARD_VALUE' END AS price_segment
FROM products
QUALIFY row_number() OVER (PARTITION BY upper(trim(product_id)) ORDER BY _ingested_at DESC, _line) = 1
"""

CLEAN_WAREHOUSES_SQL = """
SELECT upper(trim(warehouse_id)) AS warehouse_id, trim(city) AS city, trim(state) AS state
FROM warehouses
QUALIFY row_number() OVER (PARTITION BY upper(trim(warehouse_id)) ORDER BY _ingested_at DESC, _line) = 1
"""

CLEAN_STORES_DETAILS_SQL = """
SELECT upper(trim(store_id)) AS store_id, trim(store_name) AS store_name, trim(city) AS city,
       trim(state) AS state, trim(region) AS region, store_open_date
FROM stores_details
QUALIFY row_number() OVER (PARTITION BY upper(trim(store_id)) ORDER BY _ingested_at DESC, _line) = 1
"""

CLEAN_INVENTORY_SQL = """
SELECT md5(concat_ws('-', coalesce(upper(trim(CAST(w AS VARCHAR))), '__NULL__'),
                          coalesce(upper(trim(CAST(p AS VARCHAR))), '__NULL__'),
                          coalesce(upper(trim(CAST(snapshot_date AS VARCHAR))), '__NULL__'))) AS inventory_sk,
       w AS warehouse_id, p AS product_id, quantity_available, reorder_threshold, snapshot_date,
       CASE WHEN quantity_available = 0 THEN 'OUT_OF_STOCK'
            WHEN quantity_available <= reorder_threshold THEN 'LOW_STOCK'
            ELSE 'HEALTHY' END AS stock_status
FROM (SELECT *, upper(trim(warehouse_id)) AS w, upper(trim(product_id)) AS p FROM inventory)
QUALIFY row_number() OVER (PARTITION BY w, p, snapshot_date ORDER BY _ingested_at DESC, _line) = 1
"""

CLEAN_SHIPMENTS_SQL = f"""
SELECT upper(trim(shipment_id)) AS shipment_id, upper(trim(warehouse_id)) AS warehouse_id,
       upper(trim(store_id)) AS store_id, upper(trim(product_id)) AS product_id,
       quantity_shipped, trim(carrier) AS carrier, shipment_date,
       CAST(expected_delivery_date AS DATE) AS expected_delivery_date,
       CAST(actual_delivery_date AS DATE) AS actual_delivery_date,
       CAST(date_diff('day', CAST(expected_delivery_date AS DATE), CAST(actual_delivery_date AS DATE)) AS INTEGER)
           AS delivery_delay_days,
       CASE WHEN actual_delivery_date IS NULL THEN 'IN_TRANSIT'
            WHEN CAST(actual_delivery_date AS DATE) <= CAST(expected_delivery_date AS DATE) THEN 'ON_TIME'
            ELSE 'LATE' END AS delivery_status,
       {FILE_DATE_SQL} AS _file_date
FROM shipments
QUALIFY row_number() OVER (PARTITION BY upper(trim(shipment_id))
                           ORDER BY {FILE_DATE_SQL} DESC NULLS LAST, _ingested_at DESC, _line) = 1
"""

CLEAN_STORES_SALES_SQL = f"""
SELECT upper(trim(transaction_id)) AS transaction_id, upper(trim(store_id)) AS store_id,
       upper(trim(product_id)) AS product_id, quantity_sold,
       {money_sql('unit_price', 12)} AS unit_price,
       {money_sql('coalesce(discount_pct, 0)', 5)} AS discount_pct,
       {money_sql('sale_amount', 15)} AS gross_sale_amount,
       CAST(CAST(CAST(sale_amount AS VARCHAR) AS DECIMAL(26,16))
            * CAST(1 - CAST(CAST(coalesce(discount_pct, 0) AS VARCHAR) AS DECIMAL(12,9)) AS DECIMAL(12,9))
            AS DECIMAL(15,2)) AS net_sale_amount,
       transaction_timestamp AS transaction_at,
       CAST(transaction_timestamp AS DATE) AS transaction_date,
       {FILE_DATE_SQL} AS _file_date
FROM stores_sales
QUALIFY row_number() OVER (PARTITION BY upper(trim(transaction_id))
                           ORDER BY {FILE_DATE_SQL} DESC NULLS LAST, _ingested_at DESC, _line) = 1
"""

CLEAN_TABLES_SQL = {
    "int_suppliers": CLEAN_SUPPLIERS_SQL,
    "int_products": CLEAN_PRODUCTS_SQL,
    "int_warehouses": CLEAN_WAREHOUSES_SQL,
    "int_stores_details": CLEAN_STORES_DETAILS_SQL,
    "int_inventory": CLEAN_INVENTORY_SQL,
    "int_shipments": CLEAN_SHIPMENTS_SQL,
    "int_stores_sales": CLEAN_STORES_SALES_SQL,
}


def with_clean_tables(body: str) -> str:
    """Prefix a reference query with CTEs for the clean tables it may use."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in CLEAN_TABLES_SQL.items())
    return f"WITH {ctes}\n{body}"
