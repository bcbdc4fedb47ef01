"""Property tests against small Python models, plan checks and partition independence."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.functions.text import split_keep_inner
from rivulet.operators.ordered import BUCKET, add_order_buckets, running
from rivulet.operators.running import running_max_by
from rivulet.operators.windows import count_window_mean
from rivulet.operators.words import word_count


def java_split(value, sep):
    if value == "":
        return [""]
    stripped = value.rstrip(sep)
    return stripped.split(sep) if stripped else []


TEXT = st.text(alphabet=st.sampled_from([" ", ",", "a", "B", "\t", "\r", "é", "😀", " "]), max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=20), st.sampled_from([" ", ","]))
def test_split_matches_model(spark, values, sep):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(split_keep_inner("v", sep)).collect()]
    assert got == [java_split(v, sep) for v in values]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_is_split_across_tasks(spark):
    rows = [(i, "hot" if i % 10 else "cold", float(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "seq bigint, id string, t double")
    bucketed, n = add_order_buckets(df, "seq", 100)
    out = running(bucketed, ["id"], ["seq"], F.col("t"), "max", "m", n)
    tasks = out.filter(F.col("id") == "hot").select(BUCKET, F.spark_partition_id().alias("p")).distinct().collect()
    assert n >= 10 and len({r.p for r in tasks}) > 1
    assert "SinglePartition" not in _plan(out.filter(F.col("id") == "hot"))


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", None]), rng.randrange(100), rng.choice([None, 1.0, 2.0, float("nan")]))
            for i in range(200)]
    base = spark.createDataFrame(rows, "seq bigint, id string, ts_ms bigint, temperature double")

    def canon(df):
        return sorted(tuple("nan" if isinstance(v, float) and v != v else ("" if v is None else v) for v in r)
                      for r in df.collect())

    for op in (running_max_by, count_window_mean):
        results = {str(canon(op(base.repartition(p)))) for p in (1, 3, 11)}
        results.add(str(canon(op(base.orderBy(F.rand(3))))))
        assert len(results) == 1


def test_ranges_stay_balanced_for_bursty_order_values(spark):
    # Made-up order values for this test: 90% of rows in a burst spanning 0.1% of the range.
    rng = random.Random(9)
    values = [rng.randrange(0, 1_000_000) for _ in range(300)] + [500_000 + rng.randrange(0, 1000) for _ in range(2700)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "seq bigint, i bigint")
    bucketed, n = add_order_buckets(df, "seq", 200)
    sizes = [r["count"] for r in bucketed.groupBy(BUCKET).count().collect()]
    assert max(sizes) <= 3 * 200 and len(sizes) >= 10
    rows = bucketed.select("seq", BUCKET).collect()
    by_bucket = {}
    for r in rows:
        lo, hi = by_bucket.get(r[BUCKET], (r.seq, r.seq))
        by_bucket[r[BUCKET]] = (min(lo, r.seq), max(hi, r.seq))
    spans = sorted(by_bucket.items())
    assert all(a[1][1] <= b[1][0] for a, b in zip(spans, spans[1:]))


def test_validity_filter_is_not_pushed_into_the_parse(spark):
    from rivulet.operators.readings import parse_lines
    # Made-up lines for this test.
    lines = spark.createDataFrame([(1, "a,1,2.0"), (2, "bad"), (3, "b,2,x")], "seq bigint, value string")
    dropped = parse_lines(lines, on_error="drop").filter(F.col("ts_ms").isNotNull())
    assert [r.seq for r in dropped.collect()] == [1]
    plan = dropped._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("RLIKE" in line or "regexp_replace" in line for line in filters), plan


def _range_sizes(spark, values, rows_per_range):
    df = spark.createDataFrame([(v,) for v in values], "seq bigint")
    bucketed, n = add_order_buckets(df, "seq", rows_per_range)
    sizes = {r[BUCKET]: r["count"] for r in bucketed.groupBy(BUCKET).count().collect()}
    assert len(sizes) == n and sum(sizes.values()) == len(values)
    return sizes


def test_a_stray_order_value_leaves_ranges_balanced(spark):
    # Made-up arrival times for this test: one hour, and one value of -1.
    values = [1_700_000_000_000 + 18 * k for k in range(200_000)] + [-1]
    assert max(_range_sizes(spark, values, 1000).values()) <= 2000


def test_very_large_order_values_do_not_overflow(spark):
    values = [-9 * 10**18 + k for k in range(500)] + [9 * 10**18 - 4096 * k for k in range(5000)]
    assert max(_range_sizes(spark, values, 500).values()) <= 1000


def test_equal_order_values_share_a_range(spark):
    values = [7] * 3000 + list(range(8, 1008))
    sizes = _range_sizes(spark, values, 500)
    assert max(sizes.values()) >= 3000 and len(sizes) >= 2
    assert _range_sizes(spark, [5] * 900, 100) == {0: 900}
