"""User functions: fold, mergeable aggregates, per-task lifecycle, flat map and map/filter."""

import os

from pyspark.sql import functions as F

from rivulet.operators.custom import Accumulator, aggregate, flat_map, keyed_reduce, map_filter, map_with_lifecycle
from rivulet.operators.running import running_max_latest
from rivulet.plans.sensors import COUNT, MEAN, keep_max_temperature

SCHEMA = "seq bigint, id string, ts_ms bigint, temperature double"
ROWS = [(1, "a", 10, 1.0), (2, "a", 5, None), (3, "b", 7, float("nan")), (4, "a", 3, 0.5), (5, None, 1, 2.0),
        (6, None, None, 3.0), (7, "b", 8, 9.0), (8, "a", 4, 4.0)]


def test_keyed_reduce_equals_running_max_latest(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    folded = sorted(tuple(r) for r in keyed_reduce(df, keep_max_temperature).collect())
    native = sorted(tuple(r) for r in running_max_latest(df).select("seq", "id", "ts_ms", "temperature").collect())
    assert len(folded) == len(native) == len(ROWS)
    for a, b in zip(folded, native):
        assert a[:3] == b[:3]
        assert a[3] == b[3] or (a[3] != a[3] and b[3] != b[3])


def test_aggregate_does_not_depend_on_partitioning(spark):
    results = []
    for parts, max_keys in ((1, 100_000), (4, 1), (7, 2)):
        df = spark.createDataFrame(ROWS, SCHEMA).repartition(parts)
        got = aggregate(df, "id", {"n": (COUNT, "seq", "bigint"), "avg": (MEAN, "temperature", "double")},
                        max_keys_in_memory=max_keys)
        results.append(sorted((r.id or "", r.n, None if r.avg is None else (r.avg if r.avg == r.avg else "nan"))
                              for r in got.collect()))
    assert results[0] == results[1] == results[2]
    assert results[0] == [("", 2, 2.5), ("a", 4, 5.5 / 3), ("b", 2, "nan")]


def test_custom_accumulator_merge(spark):
    longest = Accumulator(create=lambda: "", add=lambda acc, v: max(acc, v or ""), merge=max, result=lambda acc: acc)
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(5).withColumn("s", F.col("seq").cast("string"))
    got = {r.id: r.top for r in aggregate(df, "id", {"top": (longest, "s", "string")}).collect()}
    assert got == {"a": "8", "b": "7", None: "6"}


def test_lifecycle_runs_setup_and_teardown_once_per_task(spark, scratch):
    def setup(index):
        open(os.path.join(scratch, f"setup-{index}"), "w").close()
        return {}

    def teardown(context):
        open(os.path.join(scratch, f"teardown-{context['task_index']}"), "w").close()

    df = spark.createDataFrame(ROWS, SCHEMA).repartition(12)
    out = map_with_lifecycle(df, lambda c, r: {"seq": r["seq"], "id": r["id"], "task_index": c["task_index"]},
                             "seq bigint, id string, task_index int", setup, teardown, ("seq", "id")).collect()
    assert sorted(r.seq for r in out) == [r[0] for r in ROWS]
    assert all(0 <= r.task_index < 12 for r in out)
    names = sorted(os.listdir(scratch))
    assert len([n for n in names if n.startswith("setup")]) == 12
    assert len([n for n in names if n.startswith("teardown")]) == 12


def test_flat_map_and_map_filter(spark):
    lines = spark.createDataFrame([(1, "a  b "), (2, ""), (3, "   "), (4, "x😀")], "line_id bigint, value string")
    pairs = flat_map(lines, lambda v: [(w, 1) for w in ([""] if v == "" else v.rstrip(" ").split(" "))
                                       if v.rstrip(" ") or v == ""], "value", "word string, one int")
    assert sorted(tuple(r) for r in pairs.collect()) == [(1, 0, "a", 1), (1, 1, "", 1), (1, 2, "b", 1), (2, 0, "", 1),
                                                         (4, 0, "x😀", 1)]
    kept = map_filter(lines.withColumnRenamed("line_id", "seq"), lambda v: v.startswith("x"),
                      lambda v: len(v.encode("utf-16-le")) // 2, "value", "length", "int")
    assert [tuple(r) for r in kept.collect()] == [(4, "x😀", 3)]
