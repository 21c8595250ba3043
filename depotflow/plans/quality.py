"""Data-quality checks over raw (staged) tables.

The declared checks compare values exactly as stored: no trimming or case
change, so a lower-cased or padded id counts as a different value.  Each
check returns the offending rows or a count; none stops the run.

Relationship checks aggregate the child column to its distinct values before
the anti join, so the join sees one row per value rather than one per fact;
a hot value (one store holding a tenth of all sales) is collapsed map-side.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow import contracts as C
from depotflow.functions.columns import epoch_nanos_to_timestamp, file_date, timestamp_to_epoch_nanos
from depotflow.operators.dedup import distinct_records
from depotflow.sources.tables import RawTables


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_values(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value held by more than one row, with its row count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def orphan_values(child: DataFrame, col: str, parent: DataFrame) -> DataFrame:
    """Distinct non-NULL child values with no equal parent value, with their row counts."""
    values = child.where(F.col(col).isNotNull()).groupBy(col).count()
    parent_keys = parent.select(col).where(F.col(col).isNotNull()).distinct()
    return values.join(parent_keys, col, "left_anti")


def key_checks(df: DataFrame, table: str, key: str) -> DataFrame:
    """The unique and not-null checks of one key from a single grouping: the
    non-NULL groups holding more than one row, and the size of the NULL group."""
    counts = df.groupBy(key).count()
    totals = counts.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("count") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("count"))), F.lit(0)).cast("long").alias("not_null"),
    )
    return totals.select(F.explode(F.array(
        F.struct(F.lit(f"unique_{table}_{key}").alias("check_name"), F.col("unique").alias("failures")),
        F.struct(F.lit(f"not_null_{table}_{key}").alias("check_name"), F.col("not_null").alias("failures")),
    )).alias("c")).select("c.check_name", "c.failures")


def quality_report_of(raw: Callable[[str], DataFrame]) -> DataFrame:
    """The declared checks over the raw tables that ``raw`` gives by name."""
    checks = [key_checks(raw(c.name), c.name, c.key[0]) for c in C.KEYED]
    for child, col, parent in C.RELATIONSHIPS:
        orphans = orphan_values(raw(child), col, raw(parent))
        checks.append(
            orphans.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("failures"))
            .select(F.lit(f"relationships_{child}_{col}").alias("check_name"), "failures")
        )
    return union_all(checks)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The twenty declared checks and the failure count of each."""
    return quality_report_of(RawTables(spark, root).get)


def duplicate_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated value of the six declared unique keys with its row count."""
    raw = RawTables(spark, root)
    frames = []
    for contract in C.KEYED:
        key = contract.key[0]
        frames.append(
            repeated_values(raw.get(contract.name), key).select(
                F.lit(contract.name).alias("table_name"),
                F.col(key).alias("key_value"),
                F.col("count").alias("occurrences"),
            )
        )
    return union_all(frames)


def null_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Every row whose declared key is NULL, with its landing file and line."""
    raw = RawTables(spark, root)
    frames = [
        raw.get(c.name).where(F.col(c.key[0]).isNull())
        .select(F.lit(c.name).alias("table_name"), "_file", "_line", "_ingested_at")
        for c in C.KEYED
    ]
    return union_all(frames)


def orphan_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, for the eight relationships.

    Orphan values are found on distinct values first; the child rows are then
    picked with a semi join against that (usually small) set.
    """
    raw = RawTables(spark, root)
    frames = []
    for child, col, parent in C.RELATIONSHIPS:
        orphans = orphan_values(raw.get(child), col, raw.get(parent)).select(col)
        rows = raw.get(child).join(orphans, col, "left_semi")
        frames.append(
            rows.select(
                F.lit(f"{child}.{col}").alias("relationship"),
                F.col(col).alias("child_value"),
                "_file",
                "_line",
            )
        )
    return union_all(frames)


def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each raw table, repeats and NULLs included."""
    raw = RawTables(spark, root)
    frames = [
        raw.get(c.name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(c.name).alias("table_name"), "row_count")
        for c in C.ALL
    ]
    return union_all(frames)


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Newest date present in each incremental fact: file date for sales and
    shipments, snapshot date for inventory; NULL for an empty table."""
    raw = RawTables(spark, root)
    return union_all([
        raw.stores_sales.agg(F.max(file_date("_file")).alias("mark")).select(F.lit("stores_sales").alias("table_name"), "mark"),
        raw.shipments.agg(F.max(file_date("_file")).alias("mark")).select(F.lit("shipments").alias("table_name"), "mark"),
        raw.inventory.agg(F.max("snapshot_date").alias("mark")).select(F.lit("inventory").alias("table_name"), "mark"),
    ])


def sales_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Rows per file day and lag in days between the sale and the file that delivered it."""
    raw = RawTables(spark, root).stores_sales
    fd = file_date("_file")
    lag = F.datediff(fd, F.to_date("transaction_timestamp")).cast("int")
    return raw.groupBy(fd.alias("file_date"), lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def epoch_nanos_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Sale times delivered as epoch nanoseconds, turned back into zoneless
    timestamps and dates.  The nanosecond input is derived from each row's
    timestamp plus (_line mod 1000) nanoseconds, as a warehouse export would
    deliver it."""
    raw = RawTables(spark, root).stores_sales
    with_nanos = raw.select(
        "transaction_id",
        (timestamp_to_epoch_nanos("transaction_timestamp") + F.pmod(F.col("_line"), F.lit(1000))).alias("nanos"),
    )
    return nanos_to_times(with_nanos)


def nanos_to_times(df: DataFrame) -> DataFrame:
    ts = epoch_nanos_to_timestamp("nanos")
    return df.select("transaction_id", "nanos", ts.alias("transaction_at"), F.to_date(ts).alias("transaction_date"))


# Duplicates that ingest removes or flags inside each delivery.

DELIVERY = ["_file", "_ingested_at"]


def identical_row_copies(df: DataFrame, contract: C.Contract, within: list[str] = DELIVERY) -> DataFrame:
    """Within a delivery, rows equal in every contract column except the lowest line.

    The first line of each group of copies is found by a grouping (combined
    map-side), then joined back NULL-safe; a large group of copies is a hot
    join key that adaptive execution splits, never a single window partition.
    """
    group = [*within, *contract.names]
    first = df.groupBy(*group).agg(F.min("_line").alias("_first"))
    f = first.select(*[F.col(c).alias(f"_g_{c}") for c in group], "_first")
    cond = [df[c].eqNullSafe(f[f"_g_{c}"]) for c in group]
    return df.join(f, cond, "inner").where(F.col("_line") > F.col("_first")).select(*df.columns)


def repeated_key_rows(df: DataFrame, contract: C.Contract, within: list[str] = DELIVERY) -> DataFrame:
    """Within a delivery, every row whose key (exact text, NULLs equal) occurs more than once."""
    group = [*within, contract.key[0]]
    repeated = df.groupBy(*group).count().where(F.col("count") > 1).select(*[F.col(c).alias(f"_r{c}") for c in group])
    return df.join(repeated, [df[c].eqNullSafe(repeated[f"_r{c}"]) for c in group], "left_semi")


def duplicate_report(rows: DataFrame, contract: C.Contract, within: list[str] = DELIVERY) -> DataFrame:
    """What an entity's duplicate rule removes or flags in each delivery: copies of identical
    records after the first, or every record of a repeated key."""
    if contract.duplicate_rule == "identical_rows":
        found, kind = identical_row_copies(rows, contract, within), "identical_row"
    else:
        found, kind = repeated_key_rows(rows, contract, within), "repeated_key"
    return found.select(F.lit(contract.name).alias("entity"), *within, "_line", F.lit(kind).alias("kind"))


def ingest_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The duplicates ingest removes or flags inside each landing delivery, per entity rule."""
    raw = RawTables(spark, root)
    return union_all([duplicate_report(distinct_records(raw.get(c.name)), c) for c in C.ALL])


def strict_violations(rows: DataFrame, contract: C.Contract, within: list[str] = DELIVERY) -> DataFrame:
    """Per delivery and failing strict rule, the number of offending rows."""
    too_long = F.lit(False)
    for col, limit in contract.text_limits.items():
        too_long = too_long | F.coalesce(F.length(col) > limit, F.lit(False))
    out_of_range = F.lit(False)
    for col in contract.int32_columns:
        out_of_range = out_of_range | F.coalesce(~F.col(col).between(-(2**31), 2**31 - 1), F.lit(False))
    for col, (precision, scale) in contract.money_types.items():
        out_of_range = out_of_range | (F.col(col).isNotNull() & F.col(col).try_cast(f"decimal({precision},{scale})").isNull())
    per_rule = rows.groupBy(*within).agg(
        F.count_if(too_long).alias("text_too_long"),
        F.count_if(out_of_range).alias("out_of_range"),
    )
    # As many as the duplicate report lists: copies after the first, or every record of a repeated key.
    identical = contract.duplicate_rule == "identical_rows"
    groups = rows.groupBy(*within, *(contract.names if identical else contract.key[:1])).agg(F.count("*").alias("_n")).where("_n > 1")
    duplicates = groups.groupBy(*within).agg(F.sum(F.col("_n") - int(identical)).alias("offending_rows"))
    rules = per_rule.unpivot(within, ["text_too_long", "out_of_range"], "rule", "offending_rows")
    return (
        rules.unionByName(duplicates.withColumn("rule", F.lit("duplicate")))
        .where("offending_rows > 0")
        .select(F.lit(contract.name).alias("entity"), *within, "rule", F.col("offending_rows").cast("long"))
    )


def strict_ingest_validation(spark: SparkSession, root: str) -> DataFrame:
    """Strict ingest rules per delivery: duplicates, over-long text, numbers outside their sized types."""
    raw = RawTables(spark, root)
    return union_all([strict_violations(distinct_records(raw.get(c.name)), c) for c in C.ALL])


# Reference SQL (DuckDB) over the raw tables as views of the same names.

def _quality_report_sql() -> str:
    parts = []
    for c in C.KEYED:
        k = c.key[0]
        parts.append(
            f"SELECT 'unique_{c.name}_{k}' AS check_name, (SELECT count(*) FROM (SELECT {k} FROM {c.name} "
            f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS failures"
        )
        parts.append(f"SELECT 'not_null_{c.name}_{k}', (SELECT count(*) FROM {c.name} WHERE {k} IS NULL)")
    for child, col, parent in C.RELATIONSHIPS:
        parts.append(
            f"SELECT 'relationships_{child}_{col}', (SELECT count(*) FROM {child} x WHERE x.{col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} y WHERE y.{col} = x.{col}))"
        )
    return "\nUNION ALL\n".join(parts)


QUALITY_REPORT_SQL = _quality_report_sql()

DUPLICATE_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.name}' AS table_name, {c.key[0]} AS key_value, count(*) AS occurrences FROM {c.name} "
    f"WHERE {c.key[0]} IS NOT NULL GROUP BY {c.key[0]} HAVING count(*) > 1"
    for c in C.KEYED
)

NULL_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.name}' AS table_name, _file, _line, _ingested_at FROM {c.name} WHERE {c.key[0]} IS NULL"
    for c in C.KEYED
)

ORPHAN_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}' AS relationship, x.{col} AS child_value, x._file, x._line FROM {child} x "
    f"WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} y WHERE y.{col} = x.{col})"
    for child, col, parent in C.RELATIONSHIPS
)

ROW_COUNT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.name}' AS table_name, count(*) AS row_count FROM {c.name}" for c in C.ALL
)

_FILE_DATE = r"TRY_CAST(regexp_extract(_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE)"

HIGH_WATER_MARKS_SQL = f"""
SELECT 'stores_sales' AS table_name, max({_FILE_DATE}) AS mark FROM stores_sales
UNION ALL SELECT 'shipments', max({_FILE_DATE}) FROM shipments
UNION ALL SELECT 'inventory', max(snapshot_date) FROM inventory
"""

SALES_ARRIVAL_LAG_SQL = f"""
SELECT {_FILE_DATE} AS file_date,
       CAST(date_diff('day', CAST(transaction_timestamp AS DATE), {_FILE_DATE}) AS INTEGER) AS lag_days,
       count(*) AS rows
FROM stores_sales GROUP BY ALL
"""

EPOCH_NANOS_CONVERSION_SQL = """
SELECT transaction_id, nanos,
       CAST(make_timestamp(nanos // 1000) AS TIMESTAMP) AS transaction_at,
       CAST(make_timestamp(nanos // 1000) AS DATE) AS transaction_date
FROM (SELECT transaction_id, epoch_ns(transaction_timestamp) + (_line % 1000) AS nanos FROM stores_sales)
"""


def _ingest_duplicate_report_sql() -> str:
    parts = []
    for c in C.ALL:
        distinct = f"(SELECT DISTINCT ON (_file, _ingested_at, _line) * FROM {c.name})"
        if c.duplicate_rule == "identical_rows":
            cols = ", ".join(c.names)
            parts.append(
                f"SELECT '{c.name}' AS entity, _file, _ingested_at, _line, 'identical_row' AS kind FROM {distinct} "
                f"QUALIFY row_number() OVER (PARTITION BY _file, _ingested_at, {cols} ORDER BY _line) > 1"
            )
        else:
            k = c.key[0]
            parts.append(
                f"SELECT '{c.name}' AS entity, _file, _ingested_at, _line, 'repeated_key' AS kind FROM {distinct} "
                f"QUALIFY count(*) OVER (PARTITION BY _file, _ingested_at, {k}) > 1"
            )
    return "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)


INGEST_DUPLICATE_REPORT_SQL = _ingest_duplicate_report_sql()


def _strict_ingest_validation_sql() -> str:
    parts = []
    for c in C.ALL:
        distinct = f"(SELECT DISTINCT ON (_file, _ingested_at, _line) * FROM {c.name})"
        long_text = " OR ".join(f"coalesce(length({col}) > {n}, false)" for col, n in c.text_limits.items()) or "false"
        ranges = [f"coalesce({col} NOT BETWEEN -2147483648 AND 2147483647, false)" for col in c.int32_columns]
        ranges += [
            f"({col} IS NOT NULL AND TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL({p},{s})) IS NULL)"
            for col, (p, s) in c.money_types.items()
        ]
        out = " OR ".join(ranges) or "false"
        parts.append(
            f"SELECT '{c.name}' AS entity, _file, _ingested_at, 'text_too_long' AS rule, count_if({long_text}) AS offending_rows "
            f"FROM {distinct} GROUP BY _file, _ingested_at"
        )
        parts.append(
            f"SELECT '{c.name}', _file, _ingested_at, 'out_of_range', count_if({out}) FROM {distinct} GROUP BY _file, _ingested_at"
        )
    dup = f"SELECT entity, _file, _ingested_at, 'duplicate' AS rule, count(*) AS offending_rows FROM ({INGEST_DUPLICATE_REPORT_SQL}) GROUP BY ALL"
    body = "\nUNION ALL\n".join(parts + [dup])
    return f"SELECT entity, _file, _ingested_at, rule, CAST(offending_rows AS BIGINT) AS offending_rows FROM ({body}) WHERE offending_rows > 0"


STRICT_INGEST_VALIDATION_SQL = _strict_ingest_validation_sql()
