"""Keeping one row per key.

``latest_per_key`` is the ``row_number() = 1`` shape.  Spark turns it into a
WindowGroupLimit that keeps the best row per key inside each map partition
before the shuffle, so even a key holding a third of all rows reaches the
final window as at most one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_COLUMN = "_rank_in_key"


def latest_per_key(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.  NULL keys form one group."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(RANK_COLUMN, F.row_number().over(window)).where(F.col(RANK_COLUMN) == 1).drop(RANK_COLUMN)


def top_n_per_group(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column], n: int, rank_col: str) -> DataFrame:
    """Keep ranks 1..n per group and expose the rank as ``rank_col``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (_file, _ingested_at, _line): rows equal in these three are copies of one record."""
    return df.dropDuplicates(["_file", "_ingested_at", "_line"])
