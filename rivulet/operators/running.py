"""Per-key running maximum in arrival order: emit-each forms and final (one row per key) forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import BUCKET, DEFAULT_ROWS_PER_BUCKET, add_order_buckets, running


def _hottest_rank(value: str, order: str, ts_ms: str):
    # Struct order: the value first (Spark ranks NaN above every number), then the
    # negated order so that the earliest of equal values wins; null values never rank.
    return F.when(F.col(value).isNotNull(),
                  F.struct(F.col(value).alias("v"), (-F.col(order)).alias("o"), F.col(ts_ms).alias("ts")))


def running_max_by(df: DataFrame, key: str = "id", value: str = "temperature", order: str = "seq",
                   ts_ms: str = "ts_ms", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, emit: str = "each") -> DataFrame:
    """After each row, the key's hottest row so far: ``order``, key, and that row's
    ``ts_ms`` and ``value`` (null until the key has a non-null value). A streaming frame
    is handled with keyed state (see :mod:`rivulet.streaming.state`).

    ``emit="latest"`` gives only each key's current hottest row instead (one row per key,
    a native aggregate that a stream keeps up to date in update mode).
    """
    if emit == "latest":
        return hottest_per_key(df, key, value, order, ts_ms)
    if df.isStreaming:
        from rivulet.streaming import state
        return state.running_max_by(df, key, value, order, ts_ms)
    rows = df.select(order, key, ts_ms, value).withColumn("_rank", _hottest_rank(value, order, ts_ms))
    bucketed, n_buckets = add_order_buckets(rows, order, rows_per_bucket)
    best = running(bucketed, [key], [order], F.col("_rank"), "max", "_best", n_buckets)
    return best.select(order, key, F.col("_best.ts").alias(ts_ms), F.col("_best.v").alias(value))


def running_max_latest(df: DataFrame, key: str = "id", value: str = "temperature", order: str = "seq",
                       ts_ms: str = "ts_ms", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                       emit: str = "each") -> DataFrame:
    """After each row: its own ``ts_ms`` and the key's maximum ``value`` so far (keyed
    state on a streaming frame). ``emit="latest"`` gives one row per key: its last row's
    ``order`` and ``ts_ms`` with the maximum."""
    if emit == "latest":
        return latest_with_max(df, key, value, order, ts_ms)
    if df.isStreaming:
        from rivulet.streaming import state
        return state.running_max_latest(df, key, value, order, ts_ms)
    rows = df.select(order, key, ts_ms, value)
    bucketed, n_buckets = add_order_buckets(rows, order, rows_per_bucket)
    best = running(bucketed, [key], [order], F.col(value), "max", "_max", n_buckets)
    return best.select(order, key, ts_ms, F.col("_max").alias(value))


def hottest_per_key(df: DataFrame, key: str = "id", value: str = "temperature", order: str = "seq",
                    ts_ms: str = "ts_ms") -> DataFrame:
    """One row per key with its hottest row (NaN highest, earliest wins ties); keys whose
    values are all null give no row. Partial aggregation per task keeps hot keys cheap."""
    rows = df.select(key, order, ts_ms, value).filter(F.col(value).isNotNull())
    best = rows.groupBy(key).agg(F.max(_hottest_rank(value, order, ts_ms)).alias("_best"))
    return best.select(key, (-F.col("_best.o")).alias(order), F.col("_best.ts").alias(ts_ms),
                       F.col("_best.v").alias(value))


def latest_with_max(df: DataFrame, key: str = "id", value: str = "temperature", order: str = "seq",
                    ts_ms: str = "ts_ms") -> DataFrame:
    """One row per key: its last row's ``order`` and ``ts_ms`` and the maximum ``value``."""
    return df.groupBy(key).agg(
        F.max(order).alias(order), F.max_by(ts_ms, order).alias(ts_ms), F.max(value).alias(value))


def previous_value(bucketed: DataFrame, key: str, value: str, order: str, n_buckets: int) -> DataFrame:
    """Add ``previous_<value>``: that of the key's row before this one in ``order`` (null for the first).

    ``bucketed`` comes from :func:`rivulet.operators.ordered.add_order_buckets`."""
    latest = running(bucketed, [key], [order], F.struct(F.col(order).alias("o"), F.col(value).alias("v")), "max",
                     "_latest", n_buckets, exclusive=True)
    return latest.withColumn(f"previous_{value}", F.col("_latest.v")).drop("_latest", BUCKET)


def key_by(df: DataFrame, key: str | int | Column = "id", order: str = "seq",
           num_partitions: int | None = None) -> DataFrame:
    """Hash-partition by ``key`` and sort each partition by (key, ``order``), adding ``key``.

    ``key`` is a column name, a 0-based column position or any Column expression. All rows
    of a key land in one partition in arrival order, ready for a per-key fold.
    """
    if isinstance(key, int):
        key = df.columns[key]
    expr = F.col(key) if isinstance(key, str) else key
    keyed = df.withColumn("key", expr.cast("string"))
    parted = keyed.repartition(num_partitions, "key") if num_partitions else keyed.repartition("key")
    return parted.sortWithinPartitions("key", order)
