"""Keeping a keyed table current from a file stream.

Landing records arrive as a file stream (any split into micro-batches, any
arrival order, restarts from the checkpoint).  Each micro-batch becomes a run of
its own in the table, numbered by its batch id, and the best row per key survives,
ranked by the record's own version columns (file date, load time, line).  The
table therefore does not depend on how the input was split or ordered, and a batch
repeated after a failure adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from depotflow.sources.runs import RunTable, newest_by_key
from depotflow.sources.versioned import stream_source_path


def keep_latest_by_key(
    spark: SparkSession,
    source_path: str,
    schema,
    prepare: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    order: Callable[[], Sequence[Column]],
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    on_added: Callable[[RunTable, int], None] | None = None,
) -> RunTable:
    """Run the stream until all available input is processed and return the table.

    ``prepare`` turns raw batch records into rows holding the key and the
    ranking columns; ``order`` ranks the rows of one key, best first.
    ``on_added(table, batch_id)`` lets a caller keep a derived table current.  It
    runs again when a batch is repeated, and sees the same earlier batches then.
    Table and checkpoint belong together: a new checkpoint needs a new table.
    """
    table = RunTable(spark, table_root, newest_by_key(keys, order))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        table.add(prepare(batch), batch_id)
        if on_added is not None:
            on_added(table, batch_id)

    query = (
        reader.parquet(stream_source_path(spark, source_path))
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table
