"""Landing area: listing files, routing them to entities, and the ledger of
files already processed.

The listing is a Spark scan of file metadata (the ``binaryFile`` source
without its content column reads no file bodies), so listing scales with the
number of files and runs on the executors.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("modified", T.TimestampType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

# File-name prefix of each entity's landing files (case-sensitive).
PREFIXES = (
    ("shipments", "shipments"),
    ("warehouses", "warehouses"),
    ("suppliers", "suppliers"),
    ("products", "products"),
    ("inventory_", "inventory"),
    ("sales_", "stores_sales"),
    ("stores_details", "stores_details"),
)

# The file of a row as listings write it: the metadata column encodes blanks and other characters.
FILE_LOCATION = "url_decode(replace(_metadata.file_path, '+', '%2B'))"

DATA_FILE_GLOB = "*.{csv,json}"


def _qualified_root(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def file_names(files: DataFrame) -> DataFrame:
    """``location`` of every file that a file source was given, empty ones included.

    Spark's readers leave out files of zero bytes, so their names come from the listing
    that the driver holds anyway.
    """
    names = [(re.sub("^file:///", "file:/", unquote(name)),) for name in files.inputFiles()]
    return files.sparkSession.createDataFrame(names, "location string")


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Every .csv and .json file under ``root`` (recursively) with its path
    relative to the root, size and modification time.  Other files are
    skipped; a missing or empty root gives an empty listing.  Files of zero
    bytes are listed without a modification time."""
    try:
        source = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", DATA_FILE_GLOB).load(root)
        stamped = source.select(F.col("path").alias("location"), "length", F.col("modificationTime").alias("modified"))
        files = file_names(source).join(stamped, "location", "left").select("location", F.coalesce("length", F.lit(0)).alias("size"), "modified")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], LISTING_SCHEMA)
        raise
    prefix = _qualified_root(spark, root) + "/"
    relative = F.when(F.col("location").startswith(prefix), F.expr(f"substring(location, {len(prefix) + 1})")).otherwise(F.col("location"))
    return files.select(
        relative.alias("path"),
        F.element_at(F.split("location", "/"), -1).alias("name"),
        "location",
        "size",
        "modified",
    )


def entity_of(name_col: str = "name") -> F.Column:
    """Entity named by a file-name prefix; an unknown prefix fails the run, naming the file."""
    name = F.col(name_col)
    expr = None
    for prefix, entity in PREFIXES:
        cond = name.startswith(prefix)
        expr = F.when(cond, F.lit(entity)) if expr is None else expr.when(cond, F.lit(entity))
    return expr.otherwise(F.raise_error(F.concat(F.lit("unknown landing file prefix: "), name)).cast("string"))


def route_by_prefix(listing: DataFrame) -> DataFrame:
    return listing.withColumn("entity", entity_of("name"))


def landing_file_routing(spark: SparkSession, root: str) -> DataFrame:
    """Landing files under ``root`` with the entity each belongs to."""
    return route_by_prefix(list_landing_files(spark, root)).select("path", "entity")


def fingerprint(listing: DataFrame) -> F.Column:
    """Size and modification time: cheap to list and changes when a file is
    re-sent, without reading the file body."""
    return F.concat_ws(":", F.col("size").cast("string"), F.date_format("modified", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def changed_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files whose fingerprint is not recorded for their path:
    ``new`` when the path was never recorded, else ``changed``."""
    known_paths = ledger.select(F.col("path").alias("_known")).distinct()
    unseen = listing.join(ledger.select("path", "fingerprint"), ["path", "fingerprint"], "left_anti")
    flagged = unseen.join(known_paths, unseen["path"] == known_paths["_known"], "left")
    reason = F.when(F.col("_known").isNull(), F.lit("new")).otherwise(F.lit("changed"))
    return flagged.select(*[c for c in unseen.columns], reason.alias("reason"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def record_in_ledger(picked: DataFrame, path: str) -> None:
    """Append processed files to the ledger.  Written after the data, so a stop
    in between makes the next run process those files again (the data writes
    replace their own output, so the replay is harmless)."""
    picked.select("path", "fingerprint", F.current_timestamp().alias("recorded_at")).write.mode("append").parquet(path)
