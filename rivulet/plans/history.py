"""Jobs over the whole history of the sensors: one history of all feeds, sessions of activity, daily
reports and outliers, hourly means, and the comparison of two feeds."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.history import activity_sessions, hourly_means, latest_before
from rivulet.operators.readings import READING_COLUMNS, write_parsed
from rivulet.operators.windows import PieceFunction, apply_in_pieces, has_event_time
from rivulet.plans.sql_parts import parsed_sql
from rivulet.session import run_dir
from rivulet.sources.tables import read_table
from rivulet.streaming.sinks import BATCH, last_batch


def sensor_activity_sessions(spark: SparkSession, tables: str, gap: str = "1 hour") -> DataFrame:
    """When each sensor was active, and how long it was silent afterwards."""
    sessions = activity_sessions(read_table(spark, tables, "sensor_readings"), gap=gap)
    return sessions.select("id", "start_ms", "end_ms", "n", "silence_ms")


SENSOR_ACTIVITY_SESSIONS_SQL = """
WITH used AS (SELECT id, ts_ms, lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS before FROM sensor_readings
              WHERE id IS NOT NULL AND ts_ms IS NOT NULL),
     numbered AS (SELECT *, count(*) FILTER (before IS NULL OR ts_ms - before > 3600000)
                            OVER (PARTITION BY id ORDER BY ts_ms, before NULLS FIRST ROWS UNBOUNDED PRECEDING) AS session FROM used),
     sessions AS (SELECT id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS n FROM numbered GROUP BY id, session)
SELECT *, lead(start_ms) OVER (PARTITION BY id ORDER BY start_ms) - end_ms AS silence_ms FROM sessions"""


def _feeds(spark: SparkSession, tables: str, out: str) -> tuple[DataFrame, DataFrame]:
    """The valid readings of files and topic. Rejected ones are kept, by feed, below ``out``."""
    lines = write_parsed(read_table(spark, tables, "sensor_lines", spread=True), f"{out}/feed=file", keep=("seq", "arrival_ts"))
    messages = read_table(spark, tables, "sensor_topic", spread=True).withColumn("value", F.col("value").cast("string"))
    return lines, write_parsed(messages, f"{out}/feed=topic", keep=("partition", "offset", "timestamp"))


def sensor_history_merge(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One history of the readings of all feeds, each once, with its first arrival and how often each feed delivered it.

    The history is written to ``out/history``; rows that are no readings stay below ``out/feeds``."""
    out = out or run_dir(spark, "sensor_history_merge")
    lines, messages = _feeds(spark, tables, f"{out}/feeds")
    stored = read_table(spark, tables, "sensor_readings")
    complete = F.col("id").isNotNull() & F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull()
    stored.filter(~complete).write.parquet(f"{out}/feeds/feed=table")

    feeds = {"n_table": stored.filter(complete).withColumnRenamed("arrival_ts", "_at"), "n_file": lines.withColumnRenamed("arrival_ts", "_at"),
             "n_topic": messages.withColumnRenamed("timestamp", "_at")}
    every = None
    for name, rows in feeds.items():
        marked = rows.select(*READING_COLUMNS, "_at", *[F.lit(int(n == name)).alias(n) for n in feeds])
        every = marked if every is None else every.unionByName(marked)
    merged = every.groupBy(*READING_COLUMNS).agg(F.min("_at").alias("first_arrival"), *[F.sum(n).alias(n) for n in feeds])
    merged.write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


_LINES = f"SELECT p.*, arrival_ts FROM ({parsed_sql('sensor_lines', 'value', 'seq')}) p JOIN sensor_lines USING (seq) WHERE valid"
_MESSAGES = "SELECT * FROM ({}) p WHERE valid".format(parsed_sql(
    '(SELECT partition, "offset", timestamp, decode(value) AS line FROM sensor_topic)', "line", 'partition, "offset", timestamp'))
SENSOR_HISTORY_MERGE_SQL = f"""
SELECT id, ts_ms, temperature + 0.0 AS temperature, min(arrived) AS first_arrival, count(*) FILTER (feed = 0) AS n_table,
       count(*) FILTER (feed = 1) AS n_file, count(*) FILTER (feed = 2) AS n_topic
FROM (SELECT id, ts_ms, temperature, arrival_ts AS arrived, 0 AS feed FROM sensor_readings
      WHERE id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL
      UNION ALL SELECT id, ts_ms, temperature, arrival_ts, 1 FROM ({_LINES}) l
      UNION ALL SELECT id, ts_ms, temperature, timestamp, 2 FROM ({_MESSAGES}) m) f
GROUP BY id, ts_ms, temperature + 0.0"""


def sensor_feed_comparison(spark: SparkSession, tables: str, out: str | None = None, within: str = "1 hour") -> DataFrame:
    """Each reading from the files beside the same sensor's latest topic reading at that time, ``within`` before at most."""
    lines, messages = _feeds(spark, tables, out or run_dir(spark, "sensor_feed_comparison"))
    paired = latest_before(lines, messages, ["temperature"], ["timestamp", "partition", "offset"], within=within)
    other = F.col("latest.temperature")
    return paired.select("seq", *READING_COLUMNS, F.col("latest.ts_ms").alias("topic_ts_ms"), other.alias("topic_temperature"),
                         (F.col("temperature") - other).alias("difference"))


SENSOR_FEED_COMPARISON_SQL = f"""
WITH last AS (SELECT id, ts_ms, arg_max(temperature, (timestamp, partition, "offset")) AS temperature FROM ({_MESSAGES}) m GROUP BY id, ts_ms)
SELECT l.seq, l.id, l.ts_ms, l.temperature, CASE WHEN near THEN t.ts_ms END AS topic_ts_ms,
       CASE WHEN near THEN t.temperature END AS topic_temperature, CASE WHEN near THEN l.temperature - t.temperature END AS difference
FROM ({_LINES}) l ASOF LEFT JOIN last t ON l.id = t.id AND l.ts_ms >= t.ts_ms, LATERAL (SELECT l.ts_ms - t.ts_ms <= 3600000 AS near)"""


def sensor_hourly_means(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly mean temperature per sensor, weighted by how long each reading held."""
    readings = read_table(spark, tables, "sensor_readings")
    usable = F.col("id").isNotNull() & has_event_time("ts_ms") & (F.abs("temperature") < float("inf"))
    return hourly_means(readings.filter(usable))


SENSOR_HOURLY_MEANS_SQL = """
WITH used AS (SELECT id, ts_ms, arg_max(temperature, seq) AS t FROM sensor_readings
              WHERE id IS NOT NULL AND ts_ms IS NOT NULL AND isfinite(temperature) GROUP BY id, ts_ms),
     held AS (SELECT *, least(ts_ms + 3600000, coalesce(lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms), ts_ms + 3600000)) AS until FROM used),
     parts AS (SELECT *, (ts_ms // 3600000 + k) * 3600000 AS h FROM held, range(2) r(k)),
     weighed AS (SELECT *, least(until, h + 3600000) - greatest(ts_ms, h) AS ms FROM parts WHERE h < until)
SELECT id, epoch_ms(h) AS hour, sum(ms)::BIGINT AS covered_ms, sum(t * ms) / sum(ms) AS avg_temperature FROM weighed GROUP BY id, h"""


def sensor_daily_report(spark: SparkSession, tables: str, out: str | None = None, first: date | None = None,
                        last: date | None = None) -> DataFrame:
    """Readings, lowest, highest and mean temperature per sensor and day, with the mean of the day before.

    The report is a table separated by run and day, of which the latest run of each day counts. So a repeated run
    replaces the days it covers, ``first`` to ``last`` (default: all), and leaves the others as they are."""
    out = out or run_dir(spark, "sensor_daily_report")
    readings = read_table(spark, tables, "sensor_readings").filter(F.col("id").isNotNull() & has_event_time("ts_ms"))
    readings = readings.filter(F.col("temperature").isNotNull() & ~F.isnan("temperature")).withColumn("day", F.to_date(F.timestamp_millis("ts_ms")))
    if first is not None:
        readings = readings.filter(F.col("day") >= F.date_sub(F.lit(first), 1))
    if last is not None:
        readings = readings.filter(F.col("day") <= F.lit(last))
    days = readings.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"))
    before = Window.partitionBy("id").orderBy("day")
    follows = F.date_diff("day", F.lag("day").over(before)) == 1
    report = days.withColumn("avg_day_before", F.when(follows, F.lag("avg_temperature").over(before)))
    if first is not None:
        report = report.filter(F.col("day") >= F.lit(first))
    number = last_batch(spark, out)
    report.repartition("day").write.partitionBy("day").parquet(f"{out}/{BATCH}={0 if number is None else number + 1}")
    runs = spark.read.schema(report.select("*", F.lit(0).alias(BATCH)).schema).parquet(out)
    newest = runs.groupBy("day").agg(F.max(BATCH).alias(BATCH))
    return runs.join(newest, ["day", BATCH], "left_semi").select(*report.columns)


SENSOR_DAILY_REPORT_SQL = """
WITH days AS (SELECT id, CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*) AS n, min(temperature) AS min_temperature,
                     max(temperature) AS max_temperature, avg(temperature) AS avg_temperature
              FROM sensor_readings WHERE id IS NOT NULL AND ts_ms IS NOT NULL AND NOT isnan(temperature) GROUP BY id, day)
SELECT d.*, b.avg_temperature AS avg_day_before FROM days d LEFT JOIN days b ON d.id = b.id AND b.day = d.day - 1"""


def far_from_median(least: float) -> PieceFunction:
    """A function over a day's readings, sorted by temperature, that returns those more than ``least`` from the median."""
    def fn(window: dict, passes: Iterator[Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
        middle, median = (window["n"] + 1) // 2, 0.0
        for piece in next(passes):
            if 0 < middle <= piece.num_rows:
                median = piece["temperature"][middle - 1].as_py()
            middle -= piece.num_rows
        for piece in next(passes):
            far = piece.filter(pa.array(np.abs(piece["temperature"].to_numpy() - median) > least))
            yield pa.RecordBatch.from_arrays(
                [far["seq"], far["id"], pa.array([window["window_start"]] * far.num_rows, pa.timestamp("us", "UTC")), far["temperature"],
                 pa.array(np.full(far.num_rows, median))], ["seq", "id", "window_start", "temperature", "median"])
    return fn


OUTLIERS = "seq bigint, id string, window_start timestamp, temperature double, median double"


def sensor_daily_outliers(spark: SparkSession, tables: str, out: str | None = None, fn: PieceFunction | None = None, schema: str = OUTLIERS,
                          least: float = 10.0) -> DataFrame:
    """Hand each sensor's whole day of readings, sorted by temperature, to a user's function; by default it returns
    the readings more than ``least`` degrees from the day's median. Lines that do not parse stay in ``out``."""
    lines = read_table(spark, tables, "sensor_lines", spread=True)
    readings = write_parsed(lines, out or run_dir(spark, "sensor_daily_outliers"), keep=("seq", "arrival_ts"))
    finite = readings.filter(F.abs("temperature") < float("inf"))
    return apply_in_pieces(finite, fn or far_from_median(least), schema, ["temperature"], passes=2)


SENSOR_DAILY_OUTLIERS_SQL = f"""
WITH days AS (SELECT *, date_trunc('day', arrival_ts) AS window_start FROM ({_LINES}) l WHERE isfinite(temperature)),
     medians AS (SELECT id, window_start, list_sort(list(temperature))[CAST(ceil(count(*) / 2) AS INTEGER)] AS median FROM days GROUP BY ALL)
SELECT seq, id, window_start, temperature, median FROM days JOIN medians USING (id, window_start) WHERE abs(temperature - median) > 10.0"""
