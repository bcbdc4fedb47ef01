"""Splitting, string length, parsing and rendering on small made-up rows with odd cases."""

import math

from pyspark.sql import functions as F

from rivulet.functions.readings import parse_reading, render_reading
from rivulet.functions.text import split_keep_inner, utf16_length


def test_split_keeps_leading_and_inner_empty_tokens(spark):
    rows = [("a  b ",), (" a",), ("",), ("  ",), ("a\tb c",), (None,), (",,",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(split_keep_inner("v", " ")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb", "c"], None, [",,"]]
    fields = [r[0] for r in df.select(split_keep_inner("v", ",")).collect()]
    assert fields[6] == [] and fields[0] == ["a  b "]


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("a😀",), ("",), ("é\t\r",), ("漢字",)], "v string")
    assert [r[0] for r in df.select(utf16_length("v")).collect()] == [3, 0, 3, 2]


def test_parse_reading_examples(spark):
    # Made-up lines, some deliberately malformed, for this test.
    lines = ["a,+12,1e3", "a,1,2.0,extra", "a,1", "a,1.5,2.0", "a, 12,2.0", "a,1,", "x,5, NaN\r",
             "id,timestamp,temperature", "", "s,99999999999999999999,1.0", "s,-3,-Infinity", "s,1,.5", None]
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = df.select(parse_reading("v").alias("r")).select("r.*").collect()
    assert tuple(got[0][:4]) == (True, "a", 12, 1000.0)
    assert tuple(got[1][:4]) == (True, "a", 1, 2.0)
    assert [g.valid for g in got[2:6]] == [False] * 4
    assert got[6].valid and math.isnan(got[6].temperature)
    assert not got[7].valid and not got[8].valid and not got[9].valid
    assert got[10].temperature == -math.inf and got[11].temperature == 0.5
    assert not got[12].valid
    assert all((g.error is None) == g.valid for g in got)
    assert all(g.id is None and g.ts_ms is None and g.temperature is None for g in got if not g.valid)


def test_render_reading_java_style(spark):
    rows = [("a", 12, 1000.0), ("b", None, 1.0e7), (None, 5, 1.0e-4), ("d", 1, float("nan")), ("e", 2, None)]
    df = spark.createDataFrame(rows, "id string, ts_ms bigint, temperature double")
    got = [r[0] for r in df.select(render_reading()).collect()]
    assert got == [
        "SensorReading{id='a', timeStamp=12, temperature=1000.0}",
        "SensorReading{id='b', timeStamp=null, temperature=1.0E7}",
        "SensorReading{id='null', timeStamp=5, temperature=1.0E-4}",
        "SensorReading{id='d', timeStamp=1, temperature=NaN}",
        "SensorReading{id='e', timeStamp=2, temperature=null}",
    ]
    assert df.select(F.lit(1)).count() == 5


def test_line_terminators_before_the_end_are_ordinary_characters(spark):
    # Made-up values: a separator right before a final carriage return or newline.
    df = spark.createDataFrame([(" \r",), ("a \r",), ("a,\n",), ("b,12\r,1.0",), ("b,12,1.0\r",)], "v string")
    assert [r[0] for r in df.select(split_keep_inner("v", " ")).collect()][:2] == [["", "\r"], ["a", "\r"]]
    assert df.select(split_keep_inner("v", ",")).collect()[2][0] == ["a", "\n"]
    parsed = df.select(parse_reading("v").alias("r")).select("r.valid").collect()
    assert [r.valid for r in parsed][3:] == [False, True]
