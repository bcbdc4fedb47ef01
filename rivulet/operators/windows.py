"""Tumbling time windows and sliding count windows.

Time windows are epoch-aligned ``[start, start + size)``, computed with integer
arithmetic on epoch milliseconds or microseconds (a ``pmod``, which is also right
before 1970), so grouping needs no array expansion. Empty windows produce no row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import _col
from rivulet.operators.ordered import BUCKET, DEFAULT_ROWS_PER_BUCKET, add_order_buckets, running_count
from rivulet.session import ship_code

ship_code()

_UNITS_MS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
    "min": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}


#: Event times further than this from 1970, in ms, fit no timestamp (64-bit microseconds) together with their window.
LAST_EVENT_MS = 9_200_000_000_000_000


def has_event_time(ts_ms: Column | str) -> Column:
    """Whether ``ts_ms`` can be placed in a window: not null, and within what a timestamp holds."""
    return F.coalesce(_col(ts_ms).between(-LAST_EVENT_MS, LAST_EVENT_MS), F.lit(False))


def duration_ms(value: str | int) -> int:
    """Milliseconds in ``value``: an int (already ms) or text such as ``"15 seconds"``."""
    if isinstance(value, int):
        return value
    match = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", value)
    if not match or match.group(2).lower() not in _UNITS_MS:
        raise ValueError(f"cannot read duration {value!r}")
    return int(match.group(1)) * _UNITS_MS[match.group(2).lower()]


def interval(ms: int) -> Column:
    return F.expr(f"INTERVAL {ms} MILLISECONDS")


def event_window_start_ms(ts_ms: Column | str, size_ms: int) -> Column:
    """Start (epoch ms) of the tumbling window holding ``ts_ms``."""
    t = _col(ts_ms)
    return t - F.pmod(t, F.lit(size_ms).cast("long"))


def time_window_start(time: Column | str, size_ms: int) -> Column:
    """Start timestamp of the tumbling window holding the timestamp ``time``."""
    us = F.unix_micros(_col(time).cast("timestamp"))
    size_us = F.lit(size_ms * 1000).cast("long")
    return F.timestamp_micros(us - F.pmod(us, size_us))


def with_event_window(df: DataFrame, size: str | int = "15 seconds", ts_ms: str = "ts_ms") -> DataFrame:
    """Add ``window_start``/``window_end`` for event time ``ts_ms`` (epoch ms); rows with null
    ``ts_ms`` get null windows."""
    size_ms = duration_ms(size)
    start = event_window_start_ms(ts_ms, size_ms)
    return (df.withColumn("window_start", F.timestamp_millis(start))
              .withColumn("window_end", F.timestamp_millis(start + F.lit(size_ms))))


def with_time_window(df: DataFrame, time: str = "arrival_ts", size: str | int = "15 seconds") -> DataFrame:
    """Add ``window_start``/``window_end`` for the timestamp column ``time``."""
    size_ms = duration_ms(size)
    start = time_window_start(time, size_ms)
    return df.withColumn("window_start", start).withColumn("window_end", start + interval(size_ms))


def tumbling_count(df: DataFrame, key: str = "id", time: str = "arrival_ts", size: str | int = "15 seconds") -> DataFrame:
    """Rows per key and processing-time window of the stored timestamp ``time``."""
    windowed = with_time_window(df.select(key, time), time, size)
    return (windowed.groupBy(key, "window_start", "window_end").agg(F.count(F.lit(1)).alias("n")))


def event_time_tumbling_count(df: DataFrame, key: str = "id", ts_ms: str = "ts_ms",
                              size: str | int = "15 seconds") -> DataFrame:
    """Rows per key and event-time window of ``ts_ms``, however late they arrive."""
    rows = with_event_window(df.select(key, ts_ms).filter(has_event_time(ts_ms)), size, ts_ms)
    return rows.groupBy(key, "window_start", "window_end").agg(F.count(F.lit(1)).alias("n"))


def tumbling_sum(df: DataFrame, key: str = "id", ts_ms: str = "ts_ms", value: str = "temperature",
                 order: str = "seq", size: str | int = "15 seconds") -> DataFrame:
    """Sum of ``value`` per key and event-time window; ``ts_ms`` is that of the window's
    earliest row in ``order`` (the other fields keep the first row's values)."""
    rows = with_event_window(df.select(key, ts_ms, value, order).filter(has_event_time(ts_ms)), size, ts_ms)
    return rows.groupBy(key, "window_start", "window_end").agg(
        F.min_by(ts_ms, order).alias("ts_ms"), F.sum(value).alias("temperature_sum"))


def window_rows(df: DataFrame, key: str = "id", time: str = "arrival_ts", size: str | int = "15 seconds",
                fields: tuple[str, ...] = ("seq", "ts_ms", "temperature")) -> DataFrame:
    """Each key's whole window: ``n`` and ``rows``, all its rows as structs sorted by the first
    field. The list is built by partial ``collect_list`` per task and merged once, so the
    single window row is the only place the group is held whole."""
    windowed = with_time_window(df.select(key, time, *fields), time, size)
    grouped = windowed.groupBy(key, "window_start", "window_end").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("rows"))
    return grouped.select(key, "window_start", "window_end", F.size("rows").cast("long").alias("n"), "rows")


#: Rows of results that are handed back at once.
RESULT_ROWS = 5000

#: Gets the key, start and number of rows of a window, and its rows as often as asked for, each time in order and in
#: pieces. It may return any number of batches.
PieceFunction = Callable[[dict, Iterator[Iterator[pa.RecordBatch]]], Iterator[pa.RecordBatch]]


def apply_in_pieces(df: DataFrame, fn: PieceFunction, schema: str, sort: list[Column | str], passes: int = 1, key: str = "id",
                    time: str = "arrival_ts", size: str | int = "1 day") -> DataFrame:
    """Run a user's function over whole windows that need not fit in memory.

    The rows of each key and window are sorted by ``sort`` and handed over in pieces of an
    Arrow batch at most, ``passes`` times over, so the function can look at the whole window
    before it returns rows. One task handles a window, but holds one piece of it at a time.
    """
    columns = df.columns
    start = time_window_start(time, duration_ms(size))
    placed = df.withColumn("_start", start).repartition(key, "_start")
    placed = placed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key, "_start")))
    again = placed.withColumn("_pass", F.explode(F.sequence(F.lit(1), F.lit(passes))))
    ordered = again.sortWithinPartitions(key, "_start", "_pass", *sort)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, pa.RecordBatch]]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).dictionary_encode()
            marks = [keys.indices.fill_null(-1), batch.column("_start").cast(pa.int64()), batch.column("_pass")]
            new = np.any([np.diff(mark.to_numpy(zero_copy_only=False)) != 0 for mark in marks], axis=0)
            bounds = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
            first = pa.array(bounds[:-1])
            windows = zip(*[batch.column(c).take(first).to_pylist() for c in (key, "_start", "_n")])
            rows, times = batch.select(columns), batch.column("_pass").take(first).to_pylist()
            for window, time_over, at, stop in zip(windows, times, bounds, bounds[1:]):
                yield window, time_over, rows.slice(at, stop - at)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, n_made = [], 0  # small results of many windows leave together
        for window, rows in groupby(pieces(batches), itemgetter(0)):
            times = ((piece for _, _, piece in one) for _, one in groupby(rows, itemgetter(1)))
            for result in fn(dict(zip((key, "window_start", "n"), window)), times):
                made.append(result)
                n_made += result.num_rows
                if n_made >= RESULT_ROWS or len(made) >= RESULT_ROWS:
                    yield from pa.Table.from_batches(made).combine_chunks().to_batches()
                    made, n_made = [], 0
        if made:
            yield from pa.Table.from_batches(made).combine_chunks().to_batches()

    return ordered.mapInArrow(run, schema)


def apply_per_window(df: DataFrame, fn: Callable[[pa.Table], pa.Table], schema: str, key: str = "id", time: str = "arrival_ts",
                     size: str | int = "15 seconds") -> DataFrame:
    """Run a user's function on every (key, window) group; ``fn(pyarrow.Table) -> pyarrow.Table``
    receives the group's rows with ``window_start`` and ``window_end`` and may return any rows."""
    def whole(_: dict, passes: Iterator[Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
        yield from fn(pa.Table.from_batches(list(next(passes)))).to_batches()

    return apply_in_pieces(with_time_window(df, time, size), whole, schema, [], 1, key, time, size)


def count_window_mean(df: DataFrame, key: str = "id", value: str = "temperature", order: str = "seq",
                      size: int = 10, slide: int = 2, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Sliding count window: number each key's rows n = 1, 2, ... in ``order``; at every n
    divisible by ``slide`` emit the mean of the non-null values of rows max(1, n-size+1)..n.

    Early partial windows fire; trailing rows that complete no slide do not. A streaming
    frame is handled with keyed state (the counter and the last ``size - 1`` values per key).

    When the input spans several order buckets, the data is shuffled once, by (key,
    bucket): each bucket's rows get their number from the count of the key's earlier
    buckets (carried in as a leading row) and every frame that lies inside the bucket is
    computed there. Only the first ``size - 1`` rows of a bucket reach back into earlier
    buckets; they are recomputed from a small set: those head rows plus the last
    ``size - 1`` rows of the key's preceding buckets (at most ``size - 1`` buckets back).
    A hot key is therefore split over as many tasks as it has buckets.
    """
    if df.isStreaming:
        from rivulet.streaming import state
        return state.count_window_mean(df, key, value, order, size, slide)
    rows = df.select(key, order, value)
    bucketed, n_buckets = add_order_buckets(rows, order, rows_per_bucket)
    if n_buckets <= 1:
        # Both windows order by ``order`` (n grows with it), so one sort serves both.
        numbered = running_count(bucketed, [key], [order], "n", n_buckets)
        frame = Window.partitionBy(key, BUCKET).orderBy(order).rowsBetween(-(size - 1), 0)
        means = numbered.withColumn("avg_temperature", F.avg(value).over(frame))
        fired = means.filter(F.col("n") % slide == 0)
        return fired.select(key, F.col("n").cast("long").alias("n"), "avg_temperature")

    group = [key, BUCKET]
    counts = bucketed.groupBy(*group).agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(key).orderBy(BUCKET)
    buckets = counts.select(*group, F.coalesce(F.sum("_c").over(earlier.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0)).alias("_before"))
    carry = buckets.select(*group, "_before", F.lit(True).alias("_carry"))
    both = bucketed.withColumn("_carry", F.lit(False)).unionByName(carry, allowMissingColumns=True)
    ordered = Window.partitionBy(*group).orderBy(F.col("_carry").desc(), order)
    whole = Window.partitionBy(*group)
    passed = both.select(
        key, BUCKET, order, value, "_carry",
        (F.max("_before").over(whole) + F.row_number().over(ordered) - 1).alias("n"),
        (F.row_number().over(ordered) - 1).alias("_p"),
        (F.count(F.lit(1)).over(whole) - 1).alias("_cnt"),
        F.avg(value).over(ordered.rowsBetween(-(size - 1), 0)).alias("avg_temperature"))
    data = passed.filter(~F.col("_carry"))
    body = data.filter((F.col("_p") >= size) & (F.col("n") % slide == 0)).select(key, "n", "avg_temperature")
    if size == 1:
        return body.select(key, F.col("n").cast("long").alias("n"), "avg_temperature")

    heads = data.filter(F.col("_p") < size).select(key, BUCKET, "n", value, F.lit(False).alias("_halo"))
    tails = data.filter(F.col("_cnt") - F.col("_p") < size - 1).select(key, BUCKET, "n", value)
    following = earlier.rowsBetween(1, size - 1)
    targets = buckets.select(
        F.col(key).alias("_k"), F.col(BUCKET).alias("_b"),
        F.collect_list(F.struct(F.col(BUCKET).alias("b"), (F.col("_before") + 1).alias("first"))).over(following)
        .alias("_next"))
    halo = (tails.join(targets, F.col(key).eqNullSafe(F.col("_k")) & (F.col(BUCKET) == F.col("_b")))
            .select(key, "n", value, F.explode("_next").alias("_t"))
            .filter(F.col("n") >= F.col("_t.first") - (size - 1))
            .select(key, F.col("_t.b").alias(BUCKET), "n", value, F.lit(True).alias("_halo")))
    frame = Window.partitionBy(*group).orderBy("n").rowsBetween(-(size - 1), 0)
    recomputed = (heads.unionByName(halo).withColumn("avg_temperature", F.avg(value).over(frame))
                  .filter(~F.col("_halo") & (F.col("n") % slide == 0)).select(key, "n", "avg_temperature"))
    return body.unionByName(recomputed).select(key, F.col("n").cast("long").alias("n"), "avg_temperature")
