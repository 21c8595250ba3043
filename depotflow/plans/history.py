"""How stores and reported sales changed from one delivery to the next.

Both jobs read each table once and compare neighbouring versions of a key, so no
earlier state is ever rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.columns import clean_text, net_sale_amount, normalize_id, to_quantity
from depotflow.operators.dedup import latest_per_key
from depotflow.plans import staging
from depotflow.plans.intermediate import FILE_DATE_SQL, fact_order
from depotflow.sources.tables import read_table

STORE_VALUES = ["store_name", "city", "state", "region", "store_open_date"]
LIST = ["_file", "_ingested_at"]


def store_history_of(staged: DataFrame) -> DataFrame:
    """Versions of each store over the complete lists of a path.

    A version lasts as long as consecutive lists hold the store with equal values; a list
    without the store ends it.  ``valid_to`` is the time of the first list that no longer
    holds the version, NULL while it is current.
    """
    per_path = Window.partitionBy("_file").orderBy("_ingested_at")
    lists = staged.select(*LIST).distinct().select(
        *LIST, F.row_number().over(per_path).alias("_list"), F.lead("_ingested_at").over(per_path).alias("_next_list"))
    keyed = staged.withColumn("store_id", normalize_id("store_id")).where(F.col("store_id").isNotNull())
    listed = latest_per_key(keyed, [*LIST, "store_id"], [F.col("_line").asc()])
    texts = [clean_text(c).alias(c) for c in STORE_VALUES if c != "store_open_date"]
    values = F.struct(*STORE_VALUES)
    store = Window.partitionBy("_file", "store_id").orderBy("_list")
    begins = ~(F.lag("_list").over(store).eqNullSafe(F.col("_list") - 1) & F.lag("_values").over(store).eqNullSafe(F.col("_values")))
    rows = listed.select(*LIST, "store_id", *texts, "store_open_date").join(lists, LIST).withColumn("_values", values)
    versions = rows.withColumn("_begins", begins.cast("int")).withColumn("_version", F.sum("_begins").over(store))
    return versions.groupBy("_file", "store_id", "_version", "_values").agg(
        F.min("_ingested_at").alias("valid_from"), F.max_by("_next_list", "_list").alias("valid_to"),
    ).select("_file", "store_id", "_values.*", "valid_from", "valid_to")


def store_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each store's details with its period of validity."""
    return store_history_of(staging.stg_stores_details(read_table(spark, root, "stores_details")))


def sales_restatements_of(staged: DataFrame) -> DataFrame:
    """What each file day changes in the totals of a sales date.

    A transaction's newest version of a file day takes the place of its version from the
    file day before: the old one is taken off its sales date and the new one added to its own.
    Running totals of these changes are the reported figures before and after the file day.
    """
    keyed = staged.withColumn("transaction_id", normalize_id("transaction_id")).where(F.col("file_date").isNotNull())
    versions = latest_per_key(keyed, ["transaction_id", "file_date"], fact_order()).select(
        "transaction_id", "file_date",
        F.struct(
            F.to_date("transaction_timestamp").alias("transaction_date"),
            to_quantity("quantity_sold").alias("units"),
            net_sale_amount("sale_amount", "discount_pct").alias("net")).alias("new"))
    before = F.lag("new").over(Window.partitionBy("transaction_id").orderBy("file_date"))
    taken_off = F.struct(F.col("old.transaction_date"), (-F.col("old.units")).alias("units"), (-F.col("old.net")).cast("decimal(15,2)").alias("net"))
    moves = versions.withColumn("old", before).select(
        "file_date", F.explode(F.when(F.col("old").isNull(), F.array("new")).otherwise(F.array("new", taken_off))).alias("move"))
    changes = moves.groupBy("file_date", "move.transaction_date").agg(F.sum("move.units").alias("units"), F.sum("move.net").alias("net"))
    day = Window.partitionBy("transaction_date").orderBy("file_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    units, net = F.sum("units").over(day), F.sum("net").over(day)
    zero = F.lit(0).cast("decimal(25,2)")
    return changes.select(
        "file_date", "transaction_date",
        (F.coalesce(units, F.lit(0)) - F.coalesce("units", F.lit(0))).alias("units_before"),
        F.coalesce(units, F.lit(0)).alias("units_after"),
        (F.coalesce(net, zero) - F.coalesce("net", zero)).cast("decimal(25,2)").alias("net_revenue_before"),
        F.coalesce(net, zero).cast("decimal(25,2)").alias("net_revenue_after"),
    ).where("units_before <> units_after or net_revenue_before <> net_revenue_after")


def sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each day's sales files change the units and net revenue reported for earlier days."""
    return sales_restatements_of(staging.stg_stores_sales(read_table(spark, root, "stores_sales")))


# Reference SQL (DuckDB) over the raw tables as views of the same names.

STORE_HISTORY_SQL = """
WITH lists AS (SELECT _file, _ingested_at, row_number() OVER (PARTITION BY _file ORDER BY _ingested_at) AS n
               FROM (SELECT DISTINCT _file, _ingested_at FROM stores_details)),
rows AS (
  SELECT _file, n, upper(trim(store_id)) AS store_id, trim(store_name) AS store_name, trim(city) AS city, trim(state) AS state,
         trim(region) AS region, store_open_date
  FROM stores_details JOIN lists USING (_file, _ingested_at) WHERE store_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _file, n, upper(trim(store_id)) ORDER BY _line) = 1),
islands AS (
  SELECT *, n - row_number() OVER (PARTITION BY _file, store_id, store_name, city, state, region, store_open_date ORDER BY n) AS island
  FROM rows)
SELECT i._file, store_id, store_name, city, state, region, store_open_date, f._ingested_at AS valid_from, t._ingested_at AS valid_to
FROM (SELECT _file, store_id, store_name, city, state, region, store_open_date, min(n) AS first, max(n) AS last, island FROM islands GROUP BY ALL) i
JOIN lists f ON f._file = i._file AND f.n = i.first
LEFT JOIN lists t ON t._file = i._file AND t.n = i.last + 1
"""

# Builds the whole state after every file date and compares neighbours.
SALES_RESTATEMENTS_SQL = f"""
WITH rows AS (SELECT *, {FILE_DATE_SQL} AS fd, upper(trim(transaction_id)) AS tid FROM stores_sales),
days AS (SELECT fd AS day, lag(fd) OVER (ORDER BY fd) AS previous FROM (SELECT DISTINCT fd FROM rows)),
states AS (
  SELECT day, CAST(transaction_timestamp AS DATE) AS transaction_date, quantity_sold,
         CAST(CAST(CAST(sale_amount AS VARCHAR) AS DECIMAL(26,16))
              * CAST(1 - CAST(CAST(coalesce(discount_pct, 0) AS VARCHAR) AS DECIMAL(12,9)) AS DECIMAL(12,9)) AS DECIMAL(15,2)) AS net
  FROM days JOIN rows ON fd <= day
  QUALIFY row_number() OVER (PARTITION BY day, tid ORDER BY fd DESC, _ingested_at DESC, _line) = 1),
totals AS (SELECT day, transaction_date, CAST(sum(quantity_sold) AS BIGINT) AS units, coalesce(sum(net), 0) AS net FROM states GROUP BY ALL),
keys AS (SELECT DISTINCT days.day, previous, transaction_date FROM days JOIN totals t ON t.day IN (days.day, previous))
SELECT k.day AS file_date, k.transaction_date, coalesce(b.units, 0) AS units_before, coalesce(a.units, 0) AS units_after,
       CAST(coalesce(b.net, 0) AS DECIMAL(25,2)) AS net_revenue_before, CAST(coalesce(a.net, 0) AS DECIMAL(25,2)) AS net_revenue_after
FROM keys k
LEFT JOIN totals a ON a.day = k.day AND a.transaction_date IS NOT DISTINCT FROM k.transaction_date
LEFT JOIN totals b ON b.day = k.previous AND b.transaction_date IS NOT DISTINCT FROM k.transaction_date
WHERE coalesce(b.units, 0) <> coalesce(a.units, 0) OR coalesce(b.net, 0) <> coalesce(a.net, 0)
"""
