"""Reading raw tables.

A raw table is a Parquet dataset named after its entity under a root folder
(``<root>/<name>.parquet``), holding the contract columns and the lineage
columns.  Reads are lazy; Catalyst prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class RawTables:
    """Lazy accessor for the raw tables under one root: ``RawTables(spark, root).stores_sales``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a (staging) model as a temporary view; it stays lazy."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Rebuild a table of a layer (``<root>/<layer>/<name>``), replacing it whole."""
    path = f"{root.rstrip('/')}/{layer}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path
