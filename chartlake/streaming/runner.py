"""Running a stream to completion with a checkpoint."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartlake.sources import fs, tables


def has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """True when the checkpoint has recorded at least one micro-batch."""
    return bool([n for n in fs.list_names(spark, os.path.join(checkpoint, "offsets")) if n.isdigit()])


def refuse_orphan_table(spark: SparkSession, table_path: str, checkpoint: str) -> None:
    """A stream restarts its batch ids at 0 without its checkpoint, which would clash
    with the batches already in the table; refuse to run then."""
    if tables.has_data_batches(spark, table_path) and not has_progress(spark, checkpoint):
        raise tables.MissingCheckpoint(f"{table_path} has batches but {checkpoint} holds no progress")


def drain(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
          name: str | None = None) -> int:
    """Process everything available now through ``on_batch``, then stop.

    Returns the number of micro-batches committed by this run.
    """
    spark = stream.sparkSession
    before = _committed(spark, checkpoint)
    writer = (stream.writeStream.foreachBatch(on_batch).outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return _committed(spark, checkpoint) - before


def _committed(spark: SparkSession, checkpoint: str) -> int:
    return len([n for n in fs.list_names(spark, os.path.join(checkpoint, "commits")) if n.isdigit()])


def capture(stream: DataFrame, output: str, checkpoint: str | None = None) -> None:
    """Append everything available in ``stream`` to a Parquet file sink (exactly
    once, through the sink's own log), then stop."""
    checkpoint = checkpoint or os.path.join(output, "_checkpoint")
    query = (stream.writeStream.format("parquet").option("path", output)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
