"""Keyed sensor jobs over typed readings: running maxima, folds, user aggregates, count
windows and tumbling windows."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import running as running_ops
from rivulet.operators import windows
from rivulet.operators.custom import Accumulator, aggregate, keyed_reduce, map_with_lifecycle
from rivulet.operators.readings import write_parsed
from rivulet.plans.sql_parts import window_start_sql
from rivulet.session import run_dir
from rivulet.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def running_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """After each reading, the sensor's hottest reading so far (earliest wins ties)."""
    return running_ops.running_max_by(_readings(spark, folder))


RUNNING_MAX_BY_SQL = """
SELECT seq, id, best.ts AS ts_ms, best.v AS temperature
FROM (SELECT seq, id, max(CASE WHEN temperature IS NOT NULL THEN {'v': temperature, 'o': -seq, 'ts': ts_ms} END)
        OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
      FROM sensor_readings) t"""


def running_max_latest(spark: SparkSession, folder: str) -> DataFrame:
    """After each reading, its own timestamp and the sensor's maximum temperature so far."""
    return running_ops.running_max_latest(_readings(spark, folder))


RUNNING_MAX_LATEST_SQL = """
SELECT seq, id, ts_ms, max(temperature) OVER (PARTITION BY id ORDER BY seq
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM sensor_readings"""


def running_max_by_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's current hottest reading, one row per sensor."""
    return running_ops.hottest_per_key(_readings(spark, folder)).select("id", "seq", "ts_ms", "temperature")


RUNNING_MAX_BY_LATEST_SQL = """
SELECT id, -best.o AS seq, best.ts AS ts_ms, best.v AS temperature
FROM (SELECT id, max({'v': temperature, 'o': -seq, 'ts': ts_ms}) AS best
      FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY id) t"""


def running_max_latest_final(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: the last arrival's seq and timestamp and the maximum temperature."""
    return running_ops.latest_with_max(_readings(spark, folder)).select("id", "seq", "ts_ms", "temperature")


RUNNING_MAX_LATEST_FINAL_SQL = """
SELECT id, max(seq) AS seq, arg_max_null(ts_ms, seq) AS ts_ms, max(temperature) AS temperature
FROM sensor_readings GROUP BY id"""


def key_by(spark: SparkSession, folder: str) -> DataFrame:
    """Readings partitioned by sensor, each partition sorted by arrival (``key`` = id)."""
    return running_ops.key_by(_readings(spark, folder), "id", "seq").select(
        "seq", "id", "ts_ms", "temperature", "arrival_ts", "key")


KEY_BY_SQL = "SELECT seq, id, ts_ms, temperature, arrival_ts, id AS key FROM sensor_readings"


def keep_max_temperature(acc: dict, row: dict) -> dict:
    """Example fold: the row's id and timestamp with the larger temperature (a null side
    is skipped; NaN ranks highest)."""
    a, b = acc.get("temperature"), row.get("temperature")
    if a is None:
        best = b
    elif b is None:
        best = a
    elif math.isnan(a) or math.isnan(b):
        best = math.nan
    else:
        best = max(a, b)
    return {"id": row["id"], "ts_ms": row["ts_ms"], "temperature": best}


def keyed_reduce_job(spark: SparkSession, folder: str) -> DataFrame:
    """A user's two-argument fold over each sensor's readings in arrival order."""
    return keyed_reduce(_readings(spark, folder), keep_max_temperature, "id", "seq")


KEYED_REDUCE_SQL = RUNNING_MAX_LATEST_SQL

COUNT = Accumulator(create=lambda: 0, add=lambda acc, _v: acc + 1, merge=lambda a, b: a + b, result=lambda acc: acc)


def _mean_add(acc, value):
    if value is None:
        return acc
    return (acc[0] + value, acc[1] + 1)


MEAN = Accumulator(create=lambda: (0.0, 0), add=_mean_add,
                   merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
                   result=lambda acc: acc[0] / acc[1] if acc[1] else None)


def udaf_accumulator(spark: SparkSession, folder: str) -> DataFrame:
    """Two user aggregates per sensor, merged across tasks: a count and a mean."""
    return aggregate(_readings(spark, folder), "id",
                     {"n": (COUNT, "seq", "bigint"), "avg_temperature": (MEAN, "temperature", "double")})


UDAF_ACCUMULATOR_SQL = "SELECT id, count(*) AS n, avg(temperature) AS avg_temperature FROM sensor_readings GROUP BY id"


def open_task(task_index: int) -> dict:
    """Setup of a task: a context that counts the rows it maps."""
    return {"task_index": task_index, "rows": 0}


def close_task(context: dict) -> None:
    """Teardown of a task: log how many rows it mapped."""
    logging.getLogger("rivulet").info("task %d mapped %d rows", context["task_index"], context["rows"])


def _tag_with_task(context: dict, row: dict) -> dict:
    context["rows"] = context.get("rows", 0) + 1
    return {"seq": row["seq"], "id": row["id"], "task_index": context["task_index"]}


def map_with_lifecycle_job(spark: SparkSession, folder: str, setup=open_task, teardown=close_task) -> DataFrame:
    """Each reading's sensor with the index of the task that mapped it."""
    return map_with_lifecycle(_readings(spark, folder), _tag_with_task, "seq bigint, id string, task_index int",
                              setup, teardown, columns=("seq", "id"))


def sensor_subtask_tagging(spark: SparkSession, folder: str, setup=open_task, teardown=close_task,
                           out: str | None = None) -> DataFrame:
    """Parsed sensor lines tagged with their task index; malformed ones are quarantined in ``out/valid=false``."""
    valid = write_parsed(read_table(spark, folder, "sensor_lines", spread=True), out or run_dir(spark, "subtask_tagging"))
    return map_with_lifecycle(valid, _tag_with_task, "seq bigint, id string, task_index int", setup, teardown,
                              columns=("seq", "id"))


def count_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Every second reading of a sensor: the mean temperature of its last ten readings."""
    return windows.count_window_mean(_readings(spark, folder))


COUNT_WINDOW_AVG_SQL = """
SELECT id, n, avg_temperature FROM (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
         avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temperature
  FROM sensor_readings) t
WHERE n % 2 = 0"""


def tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor and 15-second window of arrival time."""
    return windows.tumbling_count(_readings(spark, folder))


ARRIVAL_WS = "(epoch_us(arrival_ts) - ((epoch_us(arrival_ts) % 15000000) + 15000000) % 15000000)"
TUMBLING_COUNT_SQL = f"""
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end, count(*) AS n
FROM (SELECT id, {ARRIVAL_WS} AS ws FROM sensor_readings) t GROUP BY id, ws"""


def event_time_tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor and 15-second event-time window, however late."""
    return windows.event_time_tumbling_count(_readings(spark, folder))


EVENT_WS = window_start_sql("ts_ms")
EVENT_TIME_TUMBLING_COUNT_SQL = f"""
SELECT id, epoch_ms(ws) AS window_start, epoch_ms(ws + 15000) AS window_end, count(*) AS n
FROM (SELECT id, {EVENT_WS} AS ws FROM sensor_readings WHERE ts_ms IS NOT NULL) t GROUP BY id, ws"""


def tumbling_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's whole 15-second arrival window: its rows sorted by seq and their count."""
    return windows.window_rows(_readings(spark, folder))


def tumbling_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature sum per sensor and 15-second event-time window, with the first reading's time."""
    return windows.tumbling_sum(_readings(spark, folder))


TUMBLING_SUM_SQL = f"""
SELECT id, epoch_ms(ws) AS window_start, epoch_ms(ws + 15000) AS window_end,
       arg_min_null(ts_ms, seq) AS ts_ms, sum(temperature) AS temperature_sum
FROM (SELECT id, seq, ts_ms, temperature, {EVENT_WS} AS ws FROM sensor_readings WHERE ts_ms IS NOT NULL) t
GROUP BY id, ws"""
