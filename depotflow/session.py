"""Session helpers: a local session for development and a shared work folder.

Jobs that cut lineage (incremental replays, streaming merges) write their
intermediate tables under ``spark.checkpoint.dir``.  On a cluster that setting
must name a shared folder (HDFS, S3, ...); only a local-mode session without
the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item, Result = TypeVar("Item"), TypeVar("Result")
# Independent jobs that run at the same time.
PARALLEL_JOBS = 8

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "depotflow") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage-cutting tables.

    Uses the session's checkpoint directory or ``spark.checkpoint.dir``.  A
    local-mode session with neither gets a new temporary folder; a cluster
    session without the setting is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.startswith("local-cluster") or not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="depotflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, *by: str) -> DataFrame:
    """``df`` written as Parquet in the shared work folder and read again.

    The written copy cuts the lineage and survives the loss of executors.  With columns in ``by``,
    which get a folder per value and come last, a read of some of their values leaves out all others.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_parallel(spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """Run ``job`` for each item and return the results in order.

    Daily jobs on single tables are too small to fill a cluster, so a few are submitted at once.
    """
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        return list(pool.map(inheritable_thread_target(spark)(job), items))


__all__ = ["local_session", "checkpoint_root", "new_work_dir", "cut_lineage", "stored", "in_parallel"]
