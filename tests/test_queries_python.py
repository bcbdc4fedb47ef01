"""Jobs without expected-result SQL, checked against plain-Python versions over the same tables."""

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from rivulet.plans import sensors, streams

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)")


def split_fields(value):
    if value == "":
        return [""]
    stripped = value.rstrip(",")
    return stripped.split(",") if stripped else []


def parse(value):
    if value is None:
        return None
    f = split_fields(value)
    if len(f) < 3 or not INT.fullmatch(f[1]) or not -(2 ** 63) <= int(f[1]) < 2 ** 63:
        return None
    t = f[2].strip("".join(chr(c) for c in range(0x21)))
    if not DEC.fullmatch(t):
        return None
    return f[0], int(f[1]), float(t.replace("Infinity", "inf"))


def java_double(v):
    """The JVM's Double.toString, from Python's shortest round-trip digits."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    sign = "-" if v < 0 else ""
    mantissa, power = f"{abs(v)!r}e0".split("e")[:2] if "e" in repr(abs(v)) else (repr(abs(v)), "0")
    whole, _, frac = mantissa.partition(".")
    digits = (whole + frac).lstrip("0")
    exponent = int(power) + len(whole) - 1 if whole != "0" else int(power) - (len(frac) - len(frac.lstrip("0"))) - 1
    digits = digits.rstrip("0") or "0"
    if -3 <= exponent < 7:
        if exponent >= 0:
            head, tail = digits[:exponent + 1].ljust(exponent + 1, "0"), digits[exponent + 1:]
        else:
            head, tail = "0", "0" * (-exponent - 1) + digits
        return f"{sign}{head}.{tail or '0'}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"


def render(id_, ts, t):
    return f"SensorReading{{id='{id_}', timeStamp={ts}, temperature={java_double(t)}}}"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_topic_reformat_matches_python(spark, folder):
    rows = pq.read_table(os.path.join(folder, "sensor_topic.parquet")).to_pylist()
    want = {(r["partition"], r["offset"]): render(*p) for r in rows
            if r["value"] is not None and (p := parse(r["value"].decode("utf-8"))) is not None}
    got = {(r.partition, r.offset): r.value for r in streams.sensor_topic_reformat(spark, folder).collect()}
    assert got == want


def test_tumbling_apply_matches_python(spark, folder):
    rows = pq.read_table(os.path.join(folder, "sensor_readings.parquet")).to_pylist()
    groups = {}
    for r in rows:
        us = int(r["arrival_ts"].timestamp() * 1_000_000)
        groups.setdefault((r["id"], us - us % 15_000_000), []).append((r["seq"], r["ts_ms"], r["temperature"]))
    got = sensors.tumbling_apply(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        us = int(r.window_start.timestamp() * 1_000_000)
        want = sorted(groups[(r.id, us)])
        assert r.n == len(want) == len(r.rows)
        assert [x.seq for x in r.rows] == [w[0] for w in want]


def test_task_tagging_covers_every_row_once(spark, folder):
    rows = pq.read_table(os.path.join(folder, "sensor_readings.parquet")).to_pylist()
    got = sensors.map_with_lifecycle_job(spark, folder).collect()
    assert sorted(r.seq for r in got) == sorted(r["seq"] for r in rows)
    assert all(r.task_index >= 0 for r in got)
    valid = sensors.sensor_subtask_tagging(spark, folder).collect()
    lines_rows = pq.read_table(os.path.join(folder, "sensor_lines.parquet")).to_pylist()
    assert sorted(r.seq for r in valid) == sorted(r["seq"] for r in lines_rows if parse(r["value"]) is not None)


def test_engine_watermark_and_wall_clock_counts(spark, folder):
    rows = pq.read_table(os.path.join(folder, "sensor_readings.parquet")).to_pylist()
    timed = [r for r in rows if r["ts_ms"] is not None]
    native = streams.native_watermark_window_stream(spark, folder).collect()
    assert 0 < sum(r.n for r in native) <= len(timed)
    wall = streams.processing_time_wall_clock_count(spark, folder).collect()
    assert sum(r.n for r in wall) == len(rows)
