"""Windows on streams: whole windows for a user's function, and the commonest items of overlapping windows.

Both keep what they need in tables written per batch id, so that micro-batches, replays and
restarts do not change the result.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.windows import apply_per_window, duration_ms, time_window_start
from rivulet.streaming.sinks import BATCH, read_batches, read_table_state, table_handler, write_batch

WindowFunction = Callable[[pa.Table], pa.Table]


class WholeWindows:
    """Hand each key's whole time window to ``fn`` once it is complete.

    ``fn`` gets the rows of a window with its bounds and may return any rows of ``schema``,
    which must hold the key and ``window_start``. Rows wait in ``folder/open`` until the largest
    ``time`` seen lies ``hold`` beyond the end of their window. A row that comes still later
    brings its window back: the earlier rows are read from ``folder/rows``, and the new result
    replaces the old one.
    """

    def __init__(self, folder: str, fn: WindowFunction, schema: str, key: str = "id", time: str = "arrival_ts",
                 size: str | int = "15 seconds", hold: str | int = "1 minute") -> None:
        self.folder, self.fn, self.schema, self.key, self.time = folder, fn, schema, key, time
        self.size, self.hold_us = size, duration_ms(hold) * 1000
        self.closes_us = F.unix_micros(time_window_start(time, duration_ms(size))) + duration_ms(size) * 1000 + self.hold_us

    def _apply(self, rows: DataFrame) -> DataFrame:
        return apply_per_window(rows, self.fn, self.schema, self.key, self.time, self.size)

    def _window(self) -> list[Column]:
        return [F.col(self.key), time_window_start(self.time, duration_ms(self.size)).alias("window_start")]

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """A ``foreachBatch`` handler."""
        spark, folder = batch.sparkSession, self.folder
        write_batch(batch, f"{folder}/rows", batch_id)
        rows = spark.read.schema(batch.schema).parquet(f"{folder}/rows/{BATCH}={batch_id}")
        before = spark.read.parquet(f"{folder}/clock/{BATCH}={batch_id - 1}").first()[0] if batch_id else None
        newest = rows.agg(F.max(F.unix_micros(self.time)), F.min(self.closes_us)).first()
        clock = max((t for t in (before, newest[0]) if t is not None), default=None)

        waiting = rows
        if batch_id:
            waiting = waiting.unionByName(spark.read.schema(batch.schema).parquet(f"{folder}/open/{BATCH}={batch_id - 1}"))
        complete = waiting.filter(self.closes_us <= F.lit(clock))
        if before is not None and newest[1] is not None and newest[1] <= before:
            late = rows.filter(self.closes_us <= F.lit(before)).select(*self._window()).distinct()
            earlier = read_batches(spark, f"{folder}/rows").filter(F.col(BATCH) < batch_id).drop(BATCH)
            start = time_window_start(self.time, duration_ms(self.size))
            complete = complete.unionByName(earlier.withColumn("window_start", start).join(
                late, [self.key, "window_start"], "left_semi").select(*batch.columns))
        write_batch(self._apply(complete), f"{folder}/results", batch_id)
        write_batch(complete.select(*self._window()).distinct(), f"{folder}/handed_over", batch_id)
        write_batch(waiting.filter(self.closes_us > F.lit(clock)), f"{folder}/open", batch_id)
        write_batch(spark.createDataFrame([(clock,)], "clock bigint"), f"{folder}/clock", batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest result of every window; those still open are handed over as they stand."""
        window = [self.key, "window_start"]
        last = read_batches(spark, f"{self.folder}/handed_over").groupBy(*window).agg(F.max(BATCH).alias(BATCH))
        results = read_batches(spark, f"{self.folder}/results")
        done = results.join(last, [*window, BATCH], "left_semi").drop(BATCH)
        clocks = read_batches(spark, f"{self.folder}/clock").agg(F.max(BATCH)).first()[0]
        return done.unionByName(self._apply(spark.read.parquet(f"{self.folder}/open/{BATCH}={clocks}")))


def commonest_handler(folder: str, item: str, time: str = "timestamp", size: str | int = "1 hour", step: str | int = "10 minutes",
                      top: int = 10) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that keeps the ``top`` commonest items of overlapping windows.

    Windows of ``size`` start every ``step``. Items are counted once, in panes of one step
    (``folder/panes``), and a window adds up its panes. Only windows with new items are
    ranked again, and their rows in ``folder/top`` replaced; equal counts rank by item.
    """
    step_ms, size_ms = duration_ms(step), duration_ms(size)
    if size_ms % step_ms:
        raise ValueError(f"a window of {size!r} does not consist of whole steps of {step!r}")
    add_counts, replace_top = table_handler(f"{folder}/panes", ["pane_us", item], "sum"), table_handler(f"{folder}/top", ["window_us"])
    step_us = step_ms * 1000
    windows = F.explode(F.sequence(F.col("pane_us") - (size_ms - step_ms) * 1000, F.col("pane_us"), F.lit(step_us))).alias("window_us")

    def handle(batch: DataFrame, batch_id: int) -> None:
        pane = F.unix_micros(time_window_start(time, step_ms))
        add_counts(batch.groupBy(pane.alias("pane_us"), item).agg(F.count(F.lit(1)).alias("n")), batch_id)
        spark = batch.sparkSession
        changed = spark.read.parquet(f"{folder}/panes/log/{BATCH}={batch_id}").select(windows).distinct()
        first, last = changed.agg(F.min("window_us"), F.max("window_us")).first()
        counts = read_table_state(spark, f"{folder}/panes", ["pane_us", item], "sum", upto=batch_id)
        if first is not None:
            counts = counts.filter(F.col("pane_us").between(first, last + (size_ms - step_ms) * 1000))
        sums = (counts.select(item, "n", windows).join(changed, "window_us", "left_semi")
                .groupBy("window_us", item).agg(F.sum("n").alias("n")))
        rank = F.row_number().over(Window.partitionBy("window_us").orderBy(F.desc("n"), item))
        ranked = sums.withColumn("rank", rank).filter(F.col("rank") <= top)
        replace_top(ranked.groupBy("window_us").agg(F.sort_array(F.collect_list(F.struct("rank", item, "n"))).alias("items")), batch_id)
    return handle


def read_commonest(spark: SparkSession, folder: str) -> DataFrame:
    """The table kept by :func:`commonest_handler`: ``window_start``, ``rank``, the item and ``n``."""
    rows = read_table_state(spark, f"{folder}/top", ["window_us"])
    return rows.select(F.timestamp_micros("window_us").alias("window_start"), F.inline("items"))
