"""Running maxima, running counts and count windows against plain-Python models, also
with tiny order buckets so that hot keys are split across tasks."""

import math
import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators.ordered import add_order_buckets, running_count
from rivulet.operators.running import hottest_per_key, latest_with_max, running_max_by, running_max_latest
from rivulet.operators.windows import count_window_mean

SCHEMA = "seq bigint, id string, ts_ms bigint, temperature double"


def _rows(n=400, seed=7):
    # Made-up readings for this test, with nulls, NaN, ties and a hot key.
    rng = random.Random(seed)
    ids = ["hot"] * 5 + ["a", "b", None, "c "]
    rows = []
    for i in range(n):
        t = rng.choice([None, float("nan"), 1.0, 2.0, 2.0, 3.5, -1.0, rng.uniform(0, 5)])
        ts = rng.choice([None, rng.randrange(0, 10_000)])
        rows.append((i * 3 + rng.randrange(3), rng.choice(ids), ts, t))
    rng.shuffle(rows)
    return rows


def _key(v):
    return ("\x00" if v is None else v)


def _rank(t):
    return (1, math.inf) if math.isnan(t) else (0, t)


def model_max_by(rows):
    best, out = {}, {}
    for seq, k, ts, t in sorted(rows):
        cur = best.get(_key(k))
        if t is not None and (cur is None or _rank(t) > _rank(cur[1])):
            best[_key(k)] = cur = (ts, t)
        out[seq] = (k, None, None) if cur is None else (k, cur[0], cur[1])
    return out


def model_max_latest(rows):
    best, out = {}, {}
    for seq, k, ts, t in sorted(rows):
        cur = best.get(_key(k))
        if t is not None and (cur is None or _rank(t) > _rank(cur)):
            best[_key(k)] = cur = t
        out[seq] = (k, ts, cur)
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or abs(a - b) < 1e-9
    return a == b


@pytest.mark.parametrize("rows_per_bucket", [10_000, 37])
def test_running_max_by_matches_model(spark, rows_per_bucket):
    rows = _rows()
    got = running_max_by(spark.createDataFrame(rows, SCHEMA), rows_per_bucket=rows_per_bucket).collect()
    want = model_max_by(rows)
    assert len(got) == len(rows)
    for r in got:
        assert all(same(x, y) for x, y in zip((r.id, r.ts_ms, r.temperature), want[r.seq])), r


@pytest.mark.parametrize("rows_per_bucket", [10_000, 23])
def test_running_max_latest_matches_model(spark, rows_per_bucket):
    rows = _rows(seed=11)
    got = running_max_latest(spark.createDataFrame(rows, SCHEMA), rows_per_bucket=rows_per_bucket).collect()
    want = model_max_latest(rows)
    assert len(got) == len(rows)
    for r in got:
        assert all(same(x, y) for x, y in zip((r.id, r.ts_ms, r.temperature), want[r.seq])), r


def test_ties_and_backward_time(spark):
    rows = [(1, "k", 100, 5.0), (2, "k", 300, 9.0), (3, "k", 400, 9.0), (4, "k", 200, 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    by = {r.seq: (r.ts_ms, r.temperature) for r in running_max_by(df).collect()}
    latest = {r.seq: (r.ts_ms, r.temperature) for r in running_max_latest(df).collect()}
    assert by == {1: (100, 5.0), 2: (300, 9.0), 3: (300, 9.0), 4: (300, 9.0)}
    assert latest == {1: (100, 5.0), 2: (300, 9.0), 3: (400, 9.0), 4: (200, 9.0)}


def test_final_forms_match_last_running_row(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, SCHEMA)
    final = {_key(r.id): (r.seq, r.ts_ms, r.temperature) for r in hottest_per_key(df).collect()}
    by_key = {}
    for seq, k, ts, t in sorted(rows):
        if t is not None:
            cur = by_key.get(_key(k))
            if cur is None or _rank(t) > _rank(cur[2]):
                by_key[_key(k)] = (seq, ts, t)
    assert final.keys() == by_key.keys()
    for k in final:
        assert all(same(a, b) for a, b in zip(final[k], by_key[k]))
    latest = {_key(r.id): r.seq for r in latest_with_max(df).collect()}
    assert latest == {_key(k): max(s for s, kk, _, _ in rows if kk == k) for _, k, _, _ in rows}


def test_running_count_split_into_buckets(spark):
    rows = [(i, "hot" if i % 3 else "cold") for i in range(500)]
    df = spark.createDataFrame(rows, "seq bigint, k string")
    bucketed, n = add_order_buckets(df, "seq", 40)
    assert n > 5
    got = {r.seq: r.n for r in running_count(bucketed, ["k"], ["seq"], "n", n).collect()}
    counts, want = {}, {}
    for seq, k in rows:
        counts[k] = counts.get(k, 0) + 1
        want[seq] = counts[k]
    assert got == want


def model_count_window(rows, size, slide):
    per_key, out = {}, {}
    for seq, k, _, t in sorted(rows):
        lst = per_key.setdefault(_key(k), [])
        lst.append(t)
        n = len(lst)
        if n % slide == 0:
            win = [v for v in lst[max(0, n - size):] if v is not None]
            out[(_key(k), n)] = None if not win else (math.nan if any(math.isnan(v) for v in win)
                                                      else sum(win) / len(win))
    return out


@pytest.mark.parametrize("rows_per_bucket,size,slide", [(10_000, 10, 2), (31, 10, 2), (7, 10, 2), (5, 4, 3),
                                                        (13, 1, 1), (9, 25, 5)])
def test_count_window_matches_model(spark, rows_per_bucket, size, slide):
    rows = _rows(seed=3)
    got = count_window_mean(spark.createDataFrame(rows, SCHEMA), size=size, slide=slide,
                            rows_per_bucket=rows_per_bucket).collect()
    want = model_count_window(rows, size, slide)
    assert len(got) == len(want)
    for r in got:
        w = want[(_key(r.id), r.n)]
        assert (w is None and r.avg_temperature is None) or same(r.avg_temperature, w)


def test_count_window_eviction_example(spark):
    rows = [(i, "k", 0, float(i)) for i in range(1, 14)]
    got = sorted((r.n, r.avg_temperature) for r in count_window_mean(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(2, 1.5), (4, 2.5), (6, 3.5), (8, 4.5), (10, 5.5), (12, 7.5)]


def test_key_by_accepts_position_and_expression(spark):
    df = spark.createDataFrame(_rows(50), SCHEMA)
    from pyspark.sql import functions as F

    from rivulet.operators.running import key_by
    by_pos = key_by(df, 1)
    by_expr = key_by(df, F.upper("id"))
    assert by_pos.count() == 50 and by_expr.count() == 50
    parts = by_expr.rdd.glom().map(lambda rows: sorted({r.key for r in rows}, key=str)).collect()
    seen = [k for p in parts for k in p]
    assert len(seen) == len(set(seen))
    for rows in by_pos.rdd.glom().collect():
        keys = [(r.key is not None, r.key or "", r.seq) for r in rows]
        assert keys == sorted(keys)


def test_window_function_per_window_matches_collected_rows(spark):
    import pyarrow as pa

    from rivulet.operators.windows import apply_per_window, window_rows
    rows = [(i, ["a", "b", None][i % 3], i * 1000, float(i), None) for i in range(60)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts_ms bigint, temperature double, arrival_ts timestamp")
    df = df.withColumn("arrival_ts", F.timestamp_millis(F.col("seq") * 4000))

    def count_rows(table: pa.Table) -> pa.Table:
        schema = pa.schema([("id", pa.string()), ("window_start", table.schema.field("window_start").type),
                            ("n", pa.int64())])
        return pa.table({"id": [table.column("id")[0].as_py()], "window_start": [table.column("window_start")[0]],
                         "n": [table.num_rows]}, schema=schema)

    applied = {(r.id, r.window_start, r.n) for r in
               apply_per_window(df, count_rows, "id string, window_start timestamp, n bigint").collect()}
    collected = {(r.id, r.window_start, r.n) for r in window_rows(df).collect()}
    assert applied == collected and len(applied) > 10


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 9])
def test_running_word_count_matches_model(spark, rows_per_bucket):
    from rivulet.operators.words import running_word_count, tokenize
    # Made-up lines for this test: repeats, empty and blank lines, a doubled space.
    lines = [(i * 7, v) for i, v in enumerate(["a b a", "", "   ", "b  c ", "a", "A a", "c c c", "b"] * 6)]
    got = running_word_count(tokenize(spark.createDataFrame(lines, "line_id bigint, value string")),
                             rows_per_bucket=rows_per_bucket).collect()
    counts, want = {}, {}
    for line_id, value in lines:
        tokens = [""] if value == "" else (value.rstrip(" ").split(" ") if value.rstrip(" ") else [])
        for pos, w in enumerate(tokens):
            counts[w] = counts.get(w, 0) + 1
            want[(line_id, pos)] = (w, counts[w])
    assert {(r.line_id, r.pos): (r.word, r.n) for r in got} == want


def test_order_ranges_are_cut_in_two_levels(spark, monkeypatch):
    from rivulet.operators import ordered
    monkeypatch.setattr(ordered, "COARSE_RANGES", 4)
    # Most values lie in a burst, with a few stray ones far away.
    rows = spark.range(20_000).selectExpr("case when id % 1000 = 0 then id * 1000000 else id end as seq")
    bucketed, n = ordered.add_order_buckets(rows, "seq", 700)
    sizes = [r["count"] for r in bucketed.groupBy(ordered.BUCKET).count().collect()]
    assert n >= 28 and len(sizes) == n and max(sizes) < 1000
    ends = sorted((r[0], r[1]) for r in bucketed.groupBy(ordered.BUCKET).agg(F.min("seq").alias("a"), F.max("seq").alias("b")).select("a", "b").collect())
    assert all(end < start for (_, end), (start, _) in zip(ends, ends[1:]))
