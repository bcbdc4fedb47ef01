"""Operators over each key's history: ranges of event time, windows in pieces, and repeated reports."""

import os
import random
from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rivulet.operators.history import activity_sessions, latest_before
from rivulet.operators.windows import apply_in_pieces
from rivulet.plans.history import SENSOR_HOURLY_MEANS_SQL, far_from_median, sensor_daily_report, sensor_hourly_means
from tests.test_streaming import SCHEMA, canon

HOUR = 3_600_000


def readings(n=300):
    # Made-up readings for this test: equal times, long gaps and a hot sensor, in no order.
    rng = random.Random(11)
    rows, clock = [], 1_700_000_000_000
    for i in range(n):
        clock += rng.choice([0, 1000, 600_000, HOUR, HOUR + 1, 5 * HOUR])
        rows.append((i, rng.choice(["hot", "hot", "hot", "s2", None]), rng.choice([clock] * 9 + [None]), float(rng.randrange(60)), None))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 17])
def test_sessions_across_ranges_come_out_whole(spark, rows_per_bucket):
    rows = readings()
    found = activity_sessions(spark.createDataFrame(rows, SCHEMA), rows_per_bucket=rows_per_bucket).collect()
    want = []
    for key in ("hot", "s2"):
        sessions = []
        for ts in sorted(r[2] for r in rows if r[1] == key and r[2] is not None):
            if sessions and ts - sessions[-1][-1] <= HOUR:
                sessions[-1].append(ts)
            else:
                sessions.append([ts])
        want += [(key, s[0], s[-1], len(s), after[0] - s[-1] if after else None) for s, after in zip(sessions, [*sessions[1:], None])]
    assert canon(found) == canon(want)


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 17])
def test_latest_row_of_the_other_side(spark, rows_per_bucket):
    rows = [r for r in readings() if r[2] is not None]
    left, right = rows[:150], rows[150:]
    frames = [spark.createDataFrame(part, SCHEMA) for part in (left, right)]
    found = latest_before(*frames, ["temperature"], ["seq"], rows_per_bucket=rows_per_bucket).select("seq", "latest.ts_ms", "latest.temperature")
    want = []
    for seq, key, ts, *_ in left:
        near = [(r[2], r[0], r[3]) for r in right if r[1] == key and ts - HOUR <= r[2] <= ts]
        want.append((seq, max(near)[0], max(near)[2]) if near and key else (seq, None, None))
    assert canon((r if r[0] in {x[0] for x in left if x[1]} else (r[0], None, None)) for r in found.collect()) == canon(want)


def test_a_day_larger_than_a_batch_is_handed_over_in_pieces(spark):
    # Made-up day of a hot sensor: 35,000 readings, with a few far from the others.
    days = spark.range(35_000).select(
        F.col("id").alias("seq"), F.lit("hot").alias("id"), F.lit(datetime(2024, 5, 6, 12, tzinfo=timezone.utc)).alias("arrival_ts"),
        F.when(F.col("id") % 5000 == 7, 99.0).otherwise(F.col("id") % 10 + 0.5).alias("temperature"))
    other = days.limit(3).withColumn("id", F.lit(None).cast("string"))
    outliers = apply_in_pieces(days.unionByName(other), far_from_median(10.0), "seq bigint, id string, window_start timestamp, temperature double, median double",
                               ["temperature"], passes=2).collect()
    assert sorted((r.seq, r.id, r.median) for r in outliers) == [(k * 5000 + 7, "hot", 4.5) for k in range(7)]

    def sizes(window, passes):
        pieces = [piece.num_rows for piece in next(passes)]  # the second pass is left unread
        yield pa.RecordBatch.from_pydict({"n": [window["n"]], "rows": [sum(pieces)], "largest": [max(pieces)]})

    found = apply_in_pieces(days.unionByName(other), sizes, "n bigint, rows bigint, largest bigint", ["seq"], passes=2)
    assert sorted(map(tuple, found.select("n", "rows").collect())) == [(3, 3), (35_000, 35_000)]
    assert found.agg(F.max("largest")).first()[0] <= 10_000


def test_a_repeated_report_replaces_only_its_days(spark, scratch):
    day = 24 * HOUR
    rows = [(1, "a", day, 1.0, None), (2, "a", day + 5, 3.0, None), (3, "a", 2 * day, 5.0, None), (4, "b", 3 * day, 7.0, None), (5, "a", 3 * day, 9.0, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/t/sensor_readings")
    out = f"{scratch}/report"
    first = canon(sensor_daily_report(spark, f"{scratch}/t", out).collect())
    assert canon(sensor_daily_report(spark, f"{scratch}/t", out).collect()) == first
    assert first == canon([("a", date(1970, 1, 2), 2, 1.0, 3.0, 2.0, None), ("a", date(1970, 1, 3), 1, 5.0, 5.0, 5.0, 2.0),
                           ("a", date(1970, 1, 4), 1, 9.0, 9.0, 9.0, 5.0), ("b", date(1970, 1, 4), 1, 7.0, 7.0, 7.0, None)])
    late = [(6, "a", 2 * day, 7.0, None), (7, "a", 3 * day, 1.0, None)]
    spark.createDataFrame(late, SCHEMA).write.mode("append").parquet(f"{scratch}/t/sensor_readings")
    again = sensor_daily_report(spark, f"{scratch}/t", out, first=date(1970, 1, 3), last=date(1970, 1, 3))
    assert {(r.id, r.day.day): (r.n, r.avg_day_before) for r in again.collect()} == {
        ("a", 2): (2, None), ("a", 3): (2, 2.0), ("a", 4): (1, 5.0), ("b", 4): (1, None)}
