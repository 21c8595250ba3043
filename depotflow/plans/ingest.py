"""Landing files to the Parquet lake.

One ingest run lists the landing folders, keeps files that are new or changed
since the ledger recorded them, routes each file to its entity by file-name
prefix, and per entity:

1. checks that each file can be read, and its header (CSV) or keys (JSON) against the
   contract: names, case and order must match, or the run fails naming the files;
2. casts the text values: text stays text (``007`` and ``NA`` too) and only an
   empty field is NULL; integers accept ``2.0`` but not ``2.7`` or an empty
   field; temporal columns parse with the contract's pattern.  A bad value
   fails the run naming the file and line;
3. applies the entity's duplicate rule inside each file: the first record
   per key, or one copy of identical records;
4. appends the file date for daily facts;
5. writes the lake partitioned by source file with dynamic partition
   overwrite, so a re-sent file replaces exactly its own earlier output, also
   when it has nothing but a header;
6. keeps a report of the duplicates that it found, by delivery.

In strict mode the lake holds sized types, and a file with duplicates, over-long texts or
numbers out of range is refused as a whole: the run takes in all other files and
then fails, naming the refused ones.

The ledger is written last.  A stop between the lake write and the ledger
write makes the next run pick the same files again, and since each file's
output is replaced rather than appended, the replay changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow import contracts as C
from depotflow.functions.columns import file_date
from depotflow.operators.dedup import latest_per_key
from depotflow.plans.quality import duplicate_report, strict_violations
from depotflow.session import in_parallel, stored
from depotflow.sources import jdbc, landing
from depotflow.sources.files import read_landing
from depotflow.sources.versioned import is_present

SOURCE_FILE = "_source_file"


class IngestError(RuntimeError):
    """A landing file broke its contract; the message names the file(s)."""


def _fail(message: str, names: list[str]) -> None:
    raise IngestError(f"{message}: {', '.join(sorted(names))}")


ACCEPTED, DRIFT, UNREADABLE = "accepted", "drift", "unreadable"


def file_outcomes(headers: DataFrame, contract: C.Contract) -> DataFrame:
    """Whether each file can be read and has the contract's columns: spelling, case and order count.

    A JSON file without records has no names that could differ.
    """
    expected = F.array(*[F.lit(c) for c in contract.names])
    same = (F.col("found") == expected) | (F.size("found") == 0)
    outcome = F.when(F.col("fault").isNotNull(), UNREADABLE).when(same, ACCEPTED).otherwise(DRIFT)
    return headers.select("_location", outcome.alias("outcome"), "found", "records", "fault", expected.alias("expected"))


def drifted_files(headers: DataFrame, contract: C.Contract) -> DataFrame:
    """Files whose column names or keys differ from the contract in spelling, case or order."""
    return file_outcomes(headers, contract).where(F.col("outcome") == DRIFT).select("_location", "expected", "found")


def faults_of(headers: DataFrame, contract: C.Contract) -> tuple[list[str], list[str]]:
    """Files that can't be read or whose columns have drifted, with the reason; and the locations of files without records."""
    noted = file_outcomes(headers, contract).where((F.col("outcome") != ACCEPTED) | (F.col("records") == 0)).collect()
    faults = [f"{r._location} ({r.fault or 'column drift'})" for r in noted if r.outcome != ACCEPTED]
    return faults, [r._location for r in noted if r.outcome == ACCEPTED]


def check_drift(headers: DataFrame, contract: C.Contract) -> None:
    """Fail for files that can't be read or whose columns have drifted, naming all of them."""
    faults, _ = faults_of(headers, contract)
    if faults:
        _fail("unreadable or drifted landing files", faults)


def _where(col: str) -> F.Column:
    return F.format_string("%s line %d column %s", F.col("_location"), F.col("_line"), F.lit(col))


def _reject(bad: F.Column, value: F.Column, col: str, what: str) -> F.Column:
    return F.when(bad, F.raise_error(F.concat(F.lit(f"{what} in "), _where(col)))).otherwise(value)


# How numbers may be written; a type letter behind them is not part of it.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
WHOLE_NUMBER = r"^\s*[+-]?\d+(\.0*)?\s*$"
NOT_FINITE = r"(?i)^\s*(nan|[+-]?inf(inity)?)\s*$"


def cast_value(col: str, data_type: T.DataType, pattern: str | None) -> F.Column:
    """Strict cast of one text column; failures name file and line."""
    text = F.col(col)
    if isinstance(data_type, T.StringType):
        return text.alias(col)
    if isinstance(data_type, T.LongType):
        exact = text.try_cast("decimal(38,18)")
        exponent = text.rlike(NUMBER) & F.contains(F.lower(text), F.lit("e")) & (exact == F.floor(exact))
        value = F.when(text.rlike(WHOLE_NUMBER), text.try_cast("decimal(38,0)").try_cast("long")).when(exponent, exact.try_cast("long"))
        return _reject(value.isNull(), value, col, "missing or non-integer value").alias(col)
    if isinstance(data_type, T.DoubleType):
        value = F.when(text.rlike(NUMBER) | text.rlike(NOT_FINITE), text.try_cast("double"))
        return _reject(text.isNotNull() & value.isNull(), value, col, "non-numeric value").alias(col)
    if isinstance(data_type, T.DateType):
        value = F.try_to_date(text, pattern or "yyyy-MM-dd")
        return _reject(text.isNotNull() & value.isNull(), value, col, f"date not in {pattern}").alias(col)
    if isinstance(data_type, T.TimestampNTZType):
        fmt = pattern or "yyyy-MM-dd HH:mm:ss"
        valid = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
        return _reject(text.isNotNull() & ~valid, F.to_timestamp_ntz(text, F.lit(fmt)), col, f"timestamp not in {fmt}").alias(col)
    raise TypeError(f"unsupported contract type {data_type}")


def cast_records(records: DataFrame, contract: C.Contract) -> DataFrame:
    typed = [cast_value(c, t, contract.temporal_formats.get(c)) for c, t in contract.columns]
    return records.select(*typed, "_location", "_line")


def apply_duplicate_rule(typed: DataFrame, contract: C.Contract, within: list[str]) -> DataFrame:
    """Inside each file: first record per key, or one copy of identical records."""
    return latest_per_key(typed, duplicate_groups(contract, within), [F.col("_line").asc()])


def iso_date_text(col: str) -> F.Column:
    """A date written as yyyy-MM-dd text (strict mode stores dates this way)."""
    return F.date_format(F.col(col), "yyyy-MM-dd")


def sized_value(col: str, data_type: T.DataType, contract: C.Contract) -> F.Column:
    """A value in the sized type of strict mode: INT, DECIMAL rounded half away from zero, dates as text."""
    if col in contract.int32_columns:
        return F.col(col).cast("int").alias(col)
    if col in contract.money_types:
        precision, scale = contract.money_types[col]
        return F.col(col).cast(f"decimal({precision},{scale})").alias(col)
    return iso_date_text(col).alias(col) if isinstance(data_type, T.DateType) else F.col(col)


def to_lake_rows(kept: DataFrame, contract: C.Contract, strict: bool = False) -> DataFrame:
    """Lake rows: contract columns, the file date for daily facts, and the
    lineage of each record (landing path, line, landing time of the file)."""
    cols = [sized_value(c, t, contract) if strict else F.col(c) for c, t in contract.columns]
    if contract.dated_files:
        cols.append(file_date("path").alias("file_date"))
    return kept.select(*cols, "_line", "_ingested_at", F.col("path").alias(SOURCE_FILE))


def lake_path(lake_root: str, entity: str) -> str:
    return f"{lake_root.rstrip('/')}/{entity}"


def write_lake(rows: DataFrame, lake_root: str, entity: str, empty: DataFrame | None = None) -> None:
    """Write an entity's lake rows; each source file's earlier output is replaced.

    ``empty`` lists (path, _ingested_at) of files without records.  Each gets one row with
    line 0 and no values, which readers leave out, so that it replaces earlier output too.
    """
    if empty is not None:
        marks = empty.select(F.col("path").alias(SOURCE_FILE), "_ingested_at", F.lit(0).cast("long").alias("_line"))
        rows = rows.unionByName(marks, allowMissingColumns=True)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SOURCE_FILE)
        .parquet(lake_path(lake_root, entity))
    )


def read_lake(spark: SparkSession, lake_root: str, contract: C.Contract) -> DataFrame:
    df = spark.read.parquet(lake_path(lake_root, contract.name))
    cols = contract.names + (["file_date"] if contract.dated_files else [])
    return df.where("_line > 0").select(*cols)


DUPLICATES, DELIVERIES = "_duplicates", "_deliveries"
DELIVERY = ["path", "_ingested_at"]
REPORT_SCHEMAS = {
    DUPLICATES: "entity string, _file string, _ingested_at timestamp, _line bigint, kind string",
    DELIVERIES: "entity string, _file string, _ingested_at timestamp, delivered_rows bigint, dropped_rows bigint",
}


def duplicate_groups(contract: C.Contract, within: list[str]) -> list[str]:
    """Columns whose equal values make records duplicates of each other."""
    return [*within, *(contract.names if contract.duplicate_rule == "identical_rows" else contract.key)]


@dataclass(frozen=True)
class Duplicates:
    """The groups of records that are duplicates of each other, and the records they are found among.

    Only these groups are stored.  They are few as a rule, and then no step that needs them moves the other records.
    """

    typed: DataFrame
    contract: C.Contract
    groups: DataFrame

    @classmethod
    def among(cls, typed: DataFrame, contract: C.Contract) -> Duplicates:
        keys = [F.col(c).alias(f"_g_{c}") for c in duplicate_groups(contract, DELIVERY)]
        groups = typed.groupBy(*keys).agg(F.min("_line").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
        return cls(typed, contract, stored(groups, f"duplicates-{contract.name}"))

    def _join(self, how: str, later_only: bool) -> DataFrame:
        cond = [self.typed[c].eqNullSafe(self.groups[f"_g_{c}"]) for c in duplicate_groups(self.contract, DELIVERY)]
        return self.typed.join(self.groups, cond + [self.typed["_line"] > self.groups["_first"]] * later_only, how)

    def kept(self) -> DataFrame:
        """The first record of each group, and all records that have no duplicates."""
        return self._join("left_anti", True)

    def report(self) -> DataFrame:
        """Copies of identical records after the first, or every record of a repeated key."""
        identical = self.contract.duplicate_rule == "identical_rows"
        return self._join("left_semi", identical).select(*DELIVERY, "_line", F.lit("identical_row" if identical else "repeated_key").alias("kind"))

    def counts(self) -> DataFrame:
        """Per delivery, how many records it held and how many of them the duplicate rule drops."""
        held = self.typed.groupBy(*DELIVERY).agg(F.count("*").alias("delivered_rows"), F.lit(0).cast("long").alias("dropped_rows"))
        dropped = self.groups.select(*[F.col(f"_g_{c}").alias(c) for c in DELIVERY], F.lit(0).cast("long").alias("delivered_rows"), (F.col("_n") - 1).alias("dropped_rows"))
        return held.unionByName(dropped).groupBy(*DELIVERY).agg(F.sum("delivered_rows").alias("delivered_rows"), F.sum("dropped_rows").alias("dropped_rows"))


def write_report(rows: DataFrame, lake_root: str, report: str, entity: str) -> None:
    """Store report rows by delivery; a delivery taken in again replaces its own part."""
    # A database table is read once, so its path alone stands for it, however often the read is repeated.
    once = F.startswith("path", F.lit(f"{jdbc.DATABASE}/"))
    delivery = F.when(once, F.col("path")).otherwise(F.concat_ws("@", "path", F.col("_ingested_at").cast("string")))
    (
        rows.withColumn("entity", F.lit(entity)).withColumn("_delivery", delivery).withColumnRenamed("path", "_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_delivery")
        .parquet(f"{lake_path(lake_root, report)}/{entity}")
    )


def read_report(spark: SparkSession, lake_root: str, report: str) -> DataFrame:
    """A report over all deliveries that ever entered this lake.

    ``DUPLICATES`` lists every record that a duplicate rule dropped or flagged, with its landing file or
    database table; ``DELIVERIES`` has the record counts of each file or table.
    """
    schema = REPORT_SCHEMAS[report]
    path = lake_path(lake_root, report)
    folders = [f"{path}/{c.name}" for c in C.ALL if is_present(spark, f"{path}/{c.name}")]
    parts = [spark.read.schema(schema).parquet(p).select(*[c.split()[0] for c in schema.split(", ")]) for p in folders]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema))


def write_deliveries(typed: DataFrame, contract: C.Contract, lake_root: str, strict: bool = False, empty: DataFrame | None = None) -> None:
    """Put typed records (with path, _line and _ingested_at) into the lake and enter them in the reports."""
    duplicates = Duplicates.among(typed, contract)
    in_parallel(typed.sparkSession, lambda write: write(), [
        lambda: write_report(duplicates.report(), lake_root, DUPLICATES, contract.name),
        lambda: write_report(duplicates.counts(), lake_root, DELIVERIES, contract.name),
        lambda: write_lake(to_lake_rows(duplicates.kept(), contract, strict), lake_root, contract.name, empty),
    ])


@dataclass(frozen=True)
class CheckedFiles:
    """The typed records of one entity's files, what is wrong with the files, and those without records."""

    contract: C.Contract
    typed: DataFrame
    faults: list[str]
    empty: DataFrame | None


def check_entity(spark: SparkSession, contract: C.Contract, files: list[tuple]) -> CheckedFiles:
    """Read and check the given files of one entity.

    ``files`` holds (relative path, location, landing time) of each file;
    the landing time becomes the records' ``_ingested_at``.
    """
    headers, records = read_landing(spark, [location for _, location, _ in files], contract)
    faults, empty = faults_of(headers, contract)
    paths = spark.createDataFrame(files, "path string, _location string, _ingested_at timestamp")
    typed = cast_records(records, contract).join(F.broadcast(paths), "_location")
    return CheckedFiles(contract, typed, faults, paths.where(F.col("_location").isin(empty)) if empty else None)


def ingest_entity(spark: SparkSession, files: CheckedFiles, lake_root: str, strict: bool = False) -> list[str]:
    """Deduplicate and write the checked files of one entity.  Returns the paths that strict mode refused."""
    typed, refused = files.typed, []
    if strict:
        broken = strict_violations(typed, files.contract, ["path"]).select("path").distinct()
        refused = [r.path for r in broken.collect()]
        typed = typed.join(F.broadcast(spark.createDataFrame([(p,) for p in refused], "path string")), "path", "left_anti")
    write_deliveries(typed, files.contract, lake_root, strict, files.empty)
    return refused


def plan_ingest(spark: SparkSession, landing_root: str, ledger_path: str) -> list:
    """Files under the landing root that are new or changed since the ledger
    recorded them (file metadata only: path, location, entity, size, time)."""
    listing = landing.route_by_prefix(landing.list_landing_files(spark, landing_root))
    listing = listing.withColumn("fingerprint", landing.fingerprint(listing))
    picked = landing.changed_files(listing, landing.read_ledger(spark, ledger_path))
    return picked.select("path", "location", "entity", "modified", "fingerprint", "reason").orderBy("path").collect()


def ingest_files(spark: SparkSession, chosen: list, lake_root: str, strict: bool = False) -> list[str]:
    """Take in the chosen files; returns the paths that strict mode refused.

    All files are checked before any is written.  If some are faulty, the run fails and names every one.
    """
    by_entity: dict[str, list[tuple]] = {}
    for r in chosen:
        by_entity.setdefault(r.entity, []).append((r.path, r.location, r.modified))
    checked = in_parallel(spark, lambda e: check_entity(spark, C.contract(e), by_entity[e]), sorted(by_entity))
    faults = [fault for files in checked for fault in files.faults]
    if faults:
        _fail("unreadable or drifted landing files", faults)
    refused = in_parallel(spark, lambda files: ingest_entity(spark, files, lake_root, strict), checked)
    return [path for paths in refused for path in paths]


def ingest_shards(spark: SparkSession, database: jdbc.SalesDatabase, lake_root: str, ledger_path: str) -> DataFrame:
    """Take the database's new daily sales tables into the lake as if each were a landing file.

    Returns what to enter in the ledger: path, entity, fingerprint and reason of each table.
    """
    catalog = jdbc.list_tables(spark, database.url, database.catalog_query, database.properties)
    todo = jdbc.new_shards(catalog, landing.read_ledger(spark, ledger_path)).select("*", jdbc.shard_path("table_name").alias("path")).collect()
    if todo:
        read = jdbc.read_shards(spark, database.url, [(r.table_name, r.file_date) for r in todo], database.properties)
        rows = stored(read.withColumn("path", jdbc.shard_path("_shard")).withColumn("_row", F.monotonically_increasing_id()), "sales-tables")
        first = rows.groupBy("path").agg(F.min("_row").alias("_first"))
        numbered = rows.join(F.broadcast(first), "path").withColumn("_line", F.col("_row") - F.col("_first") + 1)
        at = dt.datetime.now(dt.timezone.utc)
        write_deliveries(numbered.withColumn("_ingested_at", F.lit(at)), C.STORES_SALES, lake_root)
    return spark.createDataFrame([(r.path, C.STORES_SALES.name, "table", "new") for r in todo], PROCESSED)


PROCESSED = "path string, entity string, fingerprint string, reason string"


def processed_files(spark: SparkSession, chosen: list) -> DataFrame:
    return spark.createDataFrame([(r.path, r.entity, r.fingerprint, r.reason) for r in chosen], PROCESSED)


def ingest_run(spark: SparkSession, landing_root: str, lake_root: str, ledger_path: str,
               strict: bool = False) -> DataFrame:
    """One ingest run over the landing root.  Returns the files it processed
    (path, entity, fingerprint, reason).

    File metadata (not data) of the picked files is collected to plan one read
    per entity; every record is processed on the executors.  The ledger is
    written after the lake.  Files that strict mode refuses don't enter the ledger, and the
    run fails for them at its end.
    """
    chosen = plan_ingest(spark, landing_root, ledger_path)
    refused = ingest_files(spark, chosen, lake_root, strict)
    processed = processed_files(spark, [r for r in chosen if r.path not in refused])
    if len(chosen) > len(refused):
        landing.record_in_ledger(processed, ledger_path)
    if refused:
        _fail("strict ingest rules broken in landing files", refused)
    return processed


def landing_outcomes_of(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every landing file under a root, checked before ingest: _file, landed_at, outcome, found and records.

    The outcome is accepted, drift (column names differ from the contract) or
    unreadable; found lists the column names as written, and records counts all records,
    duplicates included.  Both are NULL for unreadable files.
    """
    files = landing.route_by_prefix(landing.list_landing_files(spark, landing_root)).collect()
    checked = []
    for contract in C.ALL:
        own = [r for r in files if r.entity == contract.name]
        if own:
            headers, _ = read_landing(spark, [r.location for r in own], contract)
            paths = spark.createDataFrame([(r.path, r.location, r.modified) for r in own], "_file string, _location string, landed_at timestamp")
            checked.append(file_outcomes(headers, contract).join(paths, "_location").select("_file", "landed_at", "outcome", "found", "records"))
    nothing = spark.createDataFrame([], "_file string, landed_at timestamp, outcome string, found array<string>, records bigint")
    return reduce(DataFrame.unionByName, checked, nothing)


def schema_drift_check_of(spark: SparkSession, landing_root: str, contract: C.Contract | None = None) -> DataFrame:
    """Landing files whose column names, case or order differ from their
    entity's contract: the file, the expected names and the names found."""
    listing = landing.route_by_prefix(landing.list_landing_files(spark, landing_root))
    if contract is not None:
        listing = listing.where(F.col("entity") == contract.name)
    files = listing.select("path", "location", "entity").collect()
    out = []
    for entity in sorted({r.entity for r in files}):
        c = C.contract(entity)
        pairs = [(r.path, r.location) for r in files if r.entity == entity]
        headers, _ = read_landing(spark, [loc for _, loc in pairs], c)
        paths = spark.createDataFrame(pairs, "path string, _location string")
        out.append(drifted_files(headers, c).join(paths, "_location")
                   .select(F.col("path").alias("_file"), "expected", "found"))
    if not out:
        return spark.createDataFrame([], "_file string, expected array<string>, found array<string>")
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def reject_duplicates(typed: DataFrame, contract: C.Contract) -> None:
    """Strict mode: any duplicate inside a file fails it, naming the file."""
    bad = [r[0] for r in duplicate_report(typed, contract, ["_location"]).select("_location").distinct().collect()]
    if bad:
        _fail(f"duplicate records in {contract.name} landing file", bad)
