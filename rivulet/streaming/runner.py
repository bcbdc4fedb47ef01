"""Start streaming queries against a folder layout that survives restarts.

Each job writes below one folder: ``checkpoint/`` for Spark's offsets and state,
``out/`` (or named sub-folders) for its results. Re-running a job on the same folder
resumes from its checkpoint and reads only new input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _started(df: DataFrame, launch: Callable[[], StreamingQuery], state_partitions: int | None) -> StreamingQuery:
    """Start a query with ``state_partitions`` shuffle (and state store) partitions.

    A stateful query keeps the partition count it was first started with (it is stored in
    the checkpoint), and adaptive execution does not coalesce it, so the count is chosen
    at start: by default one partition per core of the cluster. The session's own
    setting is restored once the query has started.
    """
    spark = df.sparkSession
    count = state_partitions or spark.sparkContext.defaultParallelism
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(count))
    try:
        return launch()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def start(df: DataFrame, folder: str, name: str = "out", output_mode: str = "append", fmt: str = "parquet",
          available_now: bool = True, processing_time: str | None = None,
          state_partitions: int | None = None) -> StreamingQuery:
    """Write a streaming frame to ``folder/name`` with its checkpoint in ``folder/checkpoint/name``.

    ``available_now`` runs until the input present at start is processed and stops (a
    bounded run); otherwise the query keeps running with ``processing_time`` triggers.
    """
    writer = (df.writeStream.format(fmt).outputMode(output_mode)
              .option("checkpointLocation", f"{folder}/checkpoint/{name}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 second")
    return _started(df, lambda: writer.start(f"{folder}/{name}"), state_partitions)


def start_each_batch(df: DataFrame, folder: str, handler: Callable[[DataFrame, int], None], name: str = "batches",
                     output_mode: str = "append", available_now: bool = True,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch (``foreachBatch``)."""
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", f"{folder}/checkpoint/{name}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _started(df, writer.start, state_partitions)


def run(*queries: StreamingQuery) -> None:
    """Wait for bounded (available-now) queries to finish; re-raise the first failure."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
