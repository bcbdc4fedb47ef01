"""Operators over each key's readings in event-time order, whatever order they arrived in.

Neighbouring readings are found with running aggregates over ranges of event time, so a hot
key is spread over many tasks (see :mod:`rivulet.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, add_order_buckets, running
from rivulet.operators.windows import duration_ms

HOUR_MS = 3_600_000


def activity_sessions(df: DataFrame, key: str = "id", ts_ms: str = "ts_ms", gap: str | int = "1 hour",
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per session of each key: ``start_ms``, ``end_ms``, ``n`` and ``silence_ms``, the time to the next one.

    A reading more than ``gap`` after the one before starts a session. Rows without a key or time are left out.
    """
    rows = df.select(key, ts_ms).filter(F.col(key).isNotNull() & F.col(ts_ms).isNotNull())
    bucketed, n_buckets = add_order_buckets(rows, ts_ms, rows_per_bucket)
    timed = running(bucketed, [key], [ts_ms], F.col(ts_ms), "max", "_before", n_buckets, exclusive=True)
    silence = F.try_subtract(ts_ms, "_before")
    timed = timed.withColumn("_silence", silence).withColumn("_starts", F.coalesce(silence > duration_ms(gap), F.lit(True)))
    # Of readings with equal times the one that starts the session comes first.
    numbered = running(timed, [key], [ts_ms, F.desc("_starts")], F.col("_starts").cast("int"), "sum", "_session", n_buckets)

    def part(session: Column, at: Column, n: int, silence: Column) -> Column:
        return F.struct(session.alias("session"), at.alias("at"), F.lit(n).alias("n"), silence.alias("silence"))

    nothing = F.lit(None).cast("long")
    own = part(F.col("_session"), F.col(ts_ms), 1, nothing)
    before = part(F.col("_session") - 1, nothing, 0, F.col("_silence"))
    parts = numbered.select(key, F.inline(F.when(F.col("_starts") & F.col("_before").isNotNull(), F.array(own, before)).otherwise(F.array(own))))
    return parts.groupBy(key, "session").agg(
        F.min("at").alias("start_ms"), F.max("at").alias("end_ms"), F.sum("n").alias("n"), F.max("silence").alias("silence_ms")).drop("session")


def latest_before(left: DataFrame, right: DataFrame, values: list[str], ties: list[str], key: str = "id", ts_ms: str = "ts_ms",
                  within: str | int = "1 hour", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add to each row of ``left`` the ``values`` of the same key's latest row of ``right`` at that time.

    ``right`` rows may lie at most ``within`` before; of those with equal times the last by
    ``ties`` counts. The values come as one struct ``latest`` (null without such a row), with
    the time first. Both sides are merged in order of time, so no pairs are built.
    """
    latest = F.struct(ts_ms, *ties, *values)
    # A row of the right side serves rows of the left with the same time, so it comes first.
    both = left.withColumn("_left", F.lit(True)).unionByName(
        right.select(key, ts_ms, latest.alias("_row"), F.lit(False).alias("_left")), allowMissingColumns=True)
    bucketed, n_buckets = add_order_buckets(both, ts_ms, rows_per_bucket)
    merged = running(bucketed, [key], [ts_ms, "_left"], F.col("_row"), "max", "_latest", n_buckets).filter("_left")
    near = F.try_subtract(F.col(ts_ms), F.col(f"_latest.{ts_ms}")) <= duration_ms(within)
    return merged.select(*left.columns, F.when(near, F.struct(*[f"_latest.{c}" for c in (ts_ms, *values)])).alias("latest"))


def hourly_means(df: DataFrame, key: str = "id", ts_ms: str = "ts_ms", value: str = "temperature", order: str = "seq",
                 longest: str | int = "1 hour", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Mean ``value`` per key and UTC hour, weighted by how long each reading held.

    A reading holds until the key's next one, ``longest`` at most. Of readings with equal times the last by
    ``order`` counts. ``covered_ms`` is the time for which the hour has a value.
    """
    longest_ms = duration_ms(longest)
    rows = df.groupBy(key, ts_ms).agg(F.max_by(value, order).alias("_value")).withColumn("_back", -F.col(ts_ms))
    bucketed, n_buckets = add_order_buckets(rows, "_back", rows_per_bucket)
    # Seen from the end, the next reading is the latest of those before.
    held = running(bucketed, [key], ["_back"], F.col("_back"), "max", "_next", n_buckets, exclusive=True)
    end = F.least(F.col(ts_ms) + longest_ms, F.coalesce(-F.col("_next"), F.col(ts_ms) + longest_ms))
    held = held.select(key, ts_ms, "_value", end.alias("_end"))
    hour = F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(HOUR_MS))
    parts = held.select(key, ts_ms, "_value", "_end", F.explode(F.sequence(hour, F.col("_end") - 1, F.lit(HOUR_MS))).alias("_hour"))
    ms = F.least(F.col("_end"), F.col("_hour") + HOUR_MS) - F.greatest(F.col(ts_ms), F.col("_hour"))
    sums = parts.select(key, "_hour", "_value", ms.alias("_ms")).groupBy(key, "_hour").agg(
        F.sum("_ms").alias("covered_ms"), F.sum(F.col("_value") * F.col("_ms")).alias("_sum"))
    return sums.select(key, F.timestamp_millis("_hour").alias("hour"), "covered_ms", (F.col("_sum") / F.col("covered_ms")).alias("avg_temperature"))
