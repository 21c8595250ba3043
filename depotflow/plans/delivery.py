"""Delivery analytics over the clean shipments.

Shipments are the large side: they are reduced to one row per product (or
carrier) before meeting the product and supplier dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.status import IN_TRANSIT, LATE, ON_TIME
from depotflow.operators.dedup import latest_per_key
from depotflow.plans import staging
from depotflow.plans.intermediate import FILE_DATE_SQL, Clean, shipment_rows, with_clean_tables
from depotflow.plans.marts import SUPPLIERS_PERFORMANCE_BODY
from depotflow.sources.tables import read_table

STATUSES = (IN_TRANSIT, ON_TIME, LATE)
QUANTILE_ACCURACY = 10000


def status_counts() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("delivery_status") == LATE).alias("late_shipments"),
        F.count_if(F.col("delivery_status") == ON_TIME).alias("on_time_shipments"),
        F.count_if(F.col("delivery_status") == IN_TRANSIT).alias("in_transit"),
        F.sum("delivery_delay_days").alias("delay_sum"),
        F.count("delivery_delay_days").alias("delay_n"),
    ]


def rates() -> list[F.Column]:
    decided = F.col("late_shipments") + F.col("on_time_shipments")
    return [
        F.when(decided > 0, F.col("late_shipments") / decided).alias("late_rate"),
        F.when(F.col("delay_n") > 0, F.col("delay_sum") / F.col("delay_n")).alias("avg_delay_days"),
    ]


def supplier_delivery_scorecard_of(shipments: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier of the shipped product: counts by status, late rate, average delay.

    Equivalent to grouping the supplier performance mart, but shipments are
    summed per product first, so the joins see one row per product.
    """
    per_product = shipments.groupBy("product_id").agg(*status_counts()).alias("s")
    p = products.select("product_id", "supplier_id").alias("p")
    su = suppliers.select("supplier_id", "supplier_name").alias("su")
    joined = per_product.join(p, F.col("s.product_id") == F.col("p.product_id"), "left").join(
        su, F.col("p.supplier_id") == F.col("su.supplier_id"), "left"
    )
    totals = joined.groupBy(F.col("su.supplier_id").alias("supplier_id"), F.col("su.supplier_name").alias("supplier_name")).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("shipments", "late_shipments", "on_time_shipments", "in_transit", "delay_sum", "delay_n")]
    )
    return totals.select(
        "supplier_id", "supplier_name", "shipments", "late_shipments", "on_time_shipments", "in_transit", *rates()
    )


def supplier_delivery_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Which suppliers deliver late: shipment counts by status, late rate and average delay."""
    c = Clean(spark, root)
    return supplier_delivery_scorecard_of(c.shipments, c.products, c.suppliers)


def carrier_delivery_performance_of(shipments: DataFrame) -> DataFrame:
    totals = shipments.groupBy("carrier").agg(*status_counts())
    return totals.select("carrier", "shipments", "late_shipments", "on_time_shipments", "in_transit", *rates())


def carrier_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier: shipments by status, late rate and average signed delay."""
    return carrier_delivery_performance_of(Clean(spark, root).shipments)


def delivery_delay_quantiles_of(shipments: DataFrame) -> DataFrame:
    delayed = shipments.where(F.col("delivery_delay_days").isNotNull())
    q = F.percentile_approx("delivery_delay_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = delayed.groupBy("carrier").agg(F.count(F.lit(1)).alias("delivered"), q.alias("q"))
    return agg.select(
        "carrier", "delivered",
        F.col("q")[0].cast("int").alias("p50_delay_days"),
        F.col("q")[1].cast("int").alias("p90_delay_days"),
        F.col("q")[2].cast("int").alias("p99_delay_days"),
    )


def delivery_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of signed delivery delay per carrier."""
    return delivery_delay_quantiles_of(Clean(spark, root).shipments)


def daily_delivery_status_counts_of(staged_shipments: DataFrame) -> DataFrame:
    """Shipments per status as known at the end of each file day.

    Each shipment's best version per file day holds from that day until the
    shipment's next file day.  The version's status is counted +1 on its first
    day and -1 on the next version's day; a running sum of these deltas over
    the (few) file days gives the counts, with no per-day rebuild of the table.
    """
    rows = shipment_rows(staged_shipments).where(F.col("file_date").isNotNull())
    per_day = latest_per_key(
        rows, ["shipment_id", "file_date"], [F.col("_ingested_at").desc(), F.col("_line").asc()]
    ).select("shipment_id", "file_date", "delivery_status")
    nxt = F.lead("file_date").over(Window.partitionBy("shipment_id").orderBy("file_date"))
    versions = per_day.withColumn("next_date", nxt)
    starts = versions.select(F.col("file_date").alias("day"), "delivery_status", F.lit(1).alias("delta"))
    ends = versions.where(F.col("next_date").isNotNull()).select(
        F.col("next_date").alias("day"), "delivery_status", F.lit(-1).alias("delta")
    )
    days = rows.select(F.col("file_date").alias("day")).distinct()
    zeros = days.select("day", F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("delivery_status"), F.lit(0).alias("delta"))
    deltas = starts.unionByName(ends).unionByName(zeros).groupBy("day", "delivery_status").agg(F.sum("delta").alias("delta"))
    running = F.sum("delta").over(
        Window.partitionBy("delivery_status").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counts = deltas.select(F.col("day").alias("as_of_date"), "delivery_status", running.cast("long").alias("shipments"))
    return counts.where(F.col("shipments") > 0)


def daily_delivery_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """As known at the end of each file day: shipments in transit, on time or late."""
    return daily_delivery_status_counts_of(staging.stg_shipments(read_table(spark, root, "shipments")))


def overdue_shipments_of(shipments: DataFrame) -> DataFrame:
    """Shipments in transit whose expected day is before the latest file date, with the days since."""
    today = shipments.agg(F.max("_file_date")).scalar()
    late = shipments.where((F.col("delivery_status") == IN_TRANSIT) & (F.col("expected_delivery_date") < today))
    return late.select(
        "shipment_id", "warehouse_id", "store_id", "product_id", "carrier", "quantity_shipped", "expected_delivery_date",
        F.datediff(today, "expected_delivery_date").alias("days_overdue"))


def overdue_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipments still on their way after their expected delivery date."""
    return overdue_shipments_of(Clean(spark, root).shipments)


def open_shipment_arrival_forecast_of(shipments: DataFrame) -> DataFrame:
    """When shipments in transit will probably arrive, from the delays of their carrier.

    Only deliveries that came later than a shipment is already late tell about it.  They are counted
    by carrier and delay first, so each carrier and age needs a few rows however many shipments there are.
    """
    carrier = F.coalesce(F.lower("carrier"), F.lit("")).alias("_carrier")
    named = F.col("carrier").isNotNull().alias("_named")
    today = shipments.agg(F.max("_file_date")).scalar()
    waiting = shipments.where((F.col("delivery_status") == IN_TRANSIT) & F.col("expected_delivery_date").isNotNull()).select(
        "shipment_id", "carrier", "expected_delivery_date", carrier, named, F.datediff(today, "expected_delivery_date").alias("_age"))
    delays = shipments.where("delivery_delay_days is not null").groupBy(carrier, named, F.col("delivery_delay_days").alias("delay")).agg(F.count("*").alias("n"))
    case = ["_carrier", "_named", "_age"]
    so_far = Window.partitionBy(*case).orderBy("delay")
    comparable = waiting.select(*case).distinct().join(delays, ["_carrier", "_named"]).where("delay > _age").select(
        *case, "delay", "n", F.sum("n").over(so_far).alias("until"), F.sum("n").over(Window.partitionBy(*case)).alias("total"))
    outlook = comparable.groupBy(*case).agg(
        F.sum("n").alias("comparable_shipments"), (F.sum(F.when(F.col("delay") > 0, F.col("n")).otherwise(0)) / F.sum("n")).alias("late_share"),
        F.min(F.when(F.col("until") * 2 >= F.col("total"), F.col("delay"))).alias("likely_delay_days"))
    return waiting.join(outlook, case, "left").select(
        "shipment_id", "carrier", "expected_delivery_date", F.coalesce("comparable_shipments", F.lit(0)).alias("comparable_shipments"),
        "late_share", "likely_delay_days", F.date_add("expected_delivery_date", F.col("likely_delay_days")).alias("likely_delivery_date"))


def open_shipment_arrival_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Probable arrival and risk of lateness of every shipment still on its way."""
    return open_shipment_arrival_forecast_of(Clean(spark, root).shipments)


# Reference SQL (DuckDB) over the raw tables as views of the same names.

_STATUS_MEASURES = """
       count(*) AS shipments,
       count_if(delivery_status = 'LATE') AS late_shipments,
       count_if(delivery_status = 'ON_TIME') AS on_time_shipments,
       count_if(delivery_status = 'IN_TRANSIT') AS in_transit,
       count_if(delivery_status = 'LATE') / nullif(count_if(delivery_status IN ('LATE', 'ON_TIME')), 0) AS late_rate,
       avg(delivery_delay_days) AS avg_delay_days"""

SUPPLIER_DELIVERY_SCORECARD_SQL = with_clean_tables(f"""
, mart AS ({SUPPLIERS_PERFORMANCE_BODY})
SELECT supplier_id, supplier_name, {_STATUS_MEASURES}
FROM mart GROUP BY supplier_id, supplier_name
""")

CARRIER_DELIVERY_PERFORMANCE_SQL = with_clean_tables(f"""
SELECT carrier, {_STATUS_MEASURES}
FROM int_shipments GROUP BY carrier
""")

DAILY_DELIVERY_STATUS_COUNTS_SQL = f"""
WITH rows AS (
  SELECT upper(trim(shipment_id)) AS sid, {FILE_DATE_SQL} AS fd, _ingested_at, _line,
         CASE WHEN actual_delivery_date IS NULL THEN 'IN_TRANSIT'
              WHEN CAST(actual_delivery_date AS DATE) <= CAST(expected_delivery_date AS DATE) THEN 'ON_TIME'
              ELSE 'LATE' END AS delivery_status
  FROM shipments),
days AS (SELECT DISTINCT fd AS d FROM rows WHERE fd IS NOT NULL),
known AS (
  SELECT d.d AS as_of_date, r.delivery_status
  FROM days d JOIN rows r ON r.fd <= d.d
  QUALIFY row_number() OVER (PARTITION BY d.d, r.sid ORDER BY r.fd DESC, r._ingested_at DESC, r._line) = 1)
SELECT as_of_date, delivery_status, count(*) AS shipments FROM known GROUP BY ALL
"""


def carrier_weekly_trend_of(shipments: DataFrame) -> DataFrame:
    """Per carrier and shipping week: shipments, late rate and average delay,
    with the late-rate change from the carrier's previous week present."""
    from depotflow.functions.columns import week_start

    weekly = shipments.groupBy("carrier", week_start(F.to_date("shipment_date")).alias("week_start")).agg(*status_counts())
    # Shipments without a date form their own week, last and without a change.
    w = Window.partitionBy("carrier").orderBy(F.col("week_start").asc_nulls_last())
    rated = weekly.select("carrier", "week_start", "shipments", *rates())
    change = F.when(F.col("week_start").isNotNull(), F.col("late_rate") - F.lag("late_rate").over(w))
    return rated.select(
        "carrier", "week_start", "shipments", "late_rate", "avg_delay_days", change.alias("late_rate_change"),
    )


def carrier_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier and week: shipments, late rate, average delay and the late-rate change."""
    return carrier_weekly_trend_of(Clean(spark, root).shipments)


CARRIER_WEEKLY_TREND_SQL = with_clean_tables(f"""
, weekly AS (SELECT carrier, CAST(date_trunc('week', CAST(shipment_date AS DATE)) AS DATE) AS week_start, {_STATUS_MEASURES}
             FROM int_shipments GROUP BY ALL)
SELECT carrier, week_start, shipments, late_rate, avg_delay_days,
       CASE WHEN week_start IS NOT NULL
            THEN late_rate - lag(late_rate) OVER (PARTITION BY carrier ORDER BY week_start NULLS LAST) END AS late_rate_change
FROM weekly
""")


def lane_delivery_performance_of(shipments: DataFrame, warehouses: DataFrame, stores: DataFrame) -> DataFrame:
    """Per lane (warehouse to the region of the receiving store): shipments,
    late rate, average delay and units shipped.

    Shipments are summed per warehouse and store first, so the store
    dimension meets one row per warehouse-store pair; unknown stores form the
    NULL region.  Warehouses without a clean row keep their id with NULL city.
    """
    per_pair = shipments.groupBy("warehouse_id", "store_id").agg(
        *status_counts(), F.sum("quantity_shipped").alias("units")
    )
    st = stores.select(F.col("store_id").alias("_sid"), "region")
    located = per_pair.join(st, per_pair["store_id"] == st["_sid"], "left")
    lanes = located.groupBy("warehouse_id", "region").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("shipments", "late_shipments", "on_time_shipments", "in_transit",
                                                     "delay_sum", "delay_n", "units")]
    )
    wh = warehouses.select(F.col("warehouse_id").alias("_wid"), F.col("city").alias("warehouse_city"))
    named = lanes.join(wh, lanes["warehouse_id"] == wh["_wid"], "left")
    return named.select(
        "warehouse_id", "warehouse_city", F.col("region").alias("store_region"), "shipments",
        "late_shipments", "on_time_shipments", "in_transit", *rates(), F.col("units").alias("units_shipped"),
    )


def lane_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Delivery performance per lane: warehouse to store region."""
    c = Clean(spark, root)
    return lane_delivery_performance_of(c.shipments, c.warehouses, c.stores)


LANE_DELIVERY_PERFORMANCE_SQL = with_clean_tables(f"""
SELECT s.warehouse_id, w.city AS warehouse_city, st.region AS store_region, {_STATUS_MEASURES},
       CAST(sum(s.quantity_shipped) AS BIGINT) AS units_shipped
FROM int_shipments s
LEFT JOIN int_stores_details st ON s.store_id = st.store_id
LEFT JOIN int_warehouses w ON s.warehouse_id = w.warehouse_id
GROUP BY s.warehouse_id, w.city, st.region
""")

OVERDUE_SHIPMENTS_SQL = with_clean_tables("""
, today AS (SELECT max(_file_date) AS day FROM int_shipments)
SELECT shipment_id, warehouse_id, store_id, product_id, carrier, quantity_shipped, expected_delivery_date,
       CAST(date_diff('day', expected_delivery_date, day) AS INTEGER) AS days_overdue
FROM int_shipments, today WHERE delivery_status = 'IN_TRANSIT' AND expected_delivery_date < day
""")

OPEN_SHIPMENT_ARRIVAL_FORECAST_SQL = with_clean_tables("""
, today AS (SELECT max(_file_date) AS day FROM int_shipments),
waiting AS (SELECT shipment_id, carrier, expected_delivery_date, date_diff('day', expected_delivery_date, day) AS age
            FROM int_shipments, today WHERE delivery_status = 'IN_TRANSIT' AND expected_delivery_date IS NOT NULL),
known AS (SELECT w.shipment_id, s.delivery_delay_days AS delay FROM waiting w JOIN int_shipments s
          ON lower(s.carrier) IS NOT DISTINCT FROM lower(w.carrier) AND s.delivery_delay_days > w.age),
outlook AS (SELECT shipment_id, count(*) AS n, count(*) FILTER (delay > 0) / count(*) AS late_share, CAST(quantile_disc(delay, 0.5) AS INTEGER) AS likely
            FROM known GROUP BY shipment_id)
SELECT w.shipment_id, carrier, expected_delivery_date, coalesce(n, 0) AS comparable_shipments, late_share, likely AS likely_delay_days,
       expected_delivery_date + likely AS likely_delivery_date
FROM waiting w LEFT JOIN outlook o ON o.shipment_id IS NOT DISTINCT FROM w.shipment_id
""")
