"""Streams cut into several micro-batches, stopped and restarted from their checkpoint,
must give the batch results exactly once."""

import os
import random

import pytest
from pyspark.sql import functions as F

from rivulet.functions.text import split_keep_inner
from rivulet.operators.running import running_max_by
from rivulet.operators.windows import count_window_mean
from rivulet.plans.streams import _upsert_handler, running_max_by_stream_job
from rivulet.sources.tables import stream_table
from rivulet.streaming import state
from rivulet.streaming.runner import run, start, start_each_batch
from rivulet.streaming.sinks import read_batches, read_table_state, table_handler

SCHEMA = "seq bigint, id string, ts_ms bigint, temperature double, arrival_ts timestamp"


def readings(n=240, seed=2):
    # Made-up readings for this test, with late, missing and NaN values.
    rng = random.Random(seed)
    rows, clock = [], 1_700_000_000_000
    for i in range(n):
        clock += rng.randrange(0, 3000)
        ts = rng.choice([clock, clock, clock - rng.randrange(0, 90_000), None])
        t = rng.choice([None, float("nan"), 20.0, 21.5, 21.5, rng.uniform(10, 30)])
        rows.append((i * 2 + 1, rng.choice(["hot", "hot", "a", None]), ts, t, None))
    return rows


def drop_chunks(spark, tables, rows, chunks):
    size = -(-len(rows) // chunks)
    for k in range(chunks):
        part = rows[k * size:(k + 1) * size]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tables}/sensor_readings")


def canon(rows):
    def cell(v):
        if v is None:
            return (0, "")
        if isinstance(v, float) and v != v:
            return (1, "nan")
        return (2, repr(v))
    return sorted(tuple(cell(v) for v in r) for r in rows)


def test_running_max_by_stream_restart(spark, scratch):
    rows = readings()
    tables, job = os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    drop_chunks(spark, tables, rows[:100], 3)
    running_max_by_stream_job(spark, stream_table(spark, tables, "sensor_readings", files_per_trigger=1), job)
    drop_chunks(spark, tables, rows[100:], 2)
    out = running_max_by_stream_job(spark, stream_table(spark, tables, "sensor_readings", files_per_trigger=1), job)
    want = running_max_by(spark.createDataFrame(rows, SCHEMA))
    assert canon(out.select("seq", "id", "ts_ms", "temperature").collect()) == canon(want.collect())


def test_stream_fails_when_order_goes_backwards(spark, scratch):
    rows = readings(40)
    tables, job = os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    drop_chunks(spark, tables, rows[20:], 1)
    running_max_by_stream_job(spark, stream_table(spark, tables, "sensor_readings", files_per_trigger=1), job)
    drop_chunks(spark, tables, rows[:20], 1)
    with pytest.raises(Exception):
        running_max_by_stream_job(spark, stream_table(spark, tables, "sensor_readings", files_per_trigger=1), job)


def test_count_window_stream_equals_batch(spark, scratch):
    rows = readings(seed=9)
    tables, job = os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    drop_chunks(spark, tables, rows, 4)
    run(start(count_window_mean(stream_table(spark, tables, "sensor_readings", files_per_trigger=1)), job))
    got = spark.read.parquet(f"{job}/out")
    want = count_window_mean(spark.createDataFrame(rows, SCHEMA))
    assert canon(got.collect()) == canon(want.collect())


def test_word_totals_upsert_and_running_counts(spark, scratch):
    lines = [(i, f"w{i % 3} w{i % 5}  x" if i % 7 else "") for i in range(60)]
    tables, job = os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    for k in range(3):
        spark.createDataFrame(lines[k * 20:(k + 1) * 20], "line_id bigint, value string").coalesce(1) \
            .write.mode("append").parquet(f"{tables}/text_lines")
    stream = spark.readStream.schema("line_id bigint, value string").option("maxFilesPerTrigger", 1) \
        .parquet(f"{tables}/text_lines")
    tokens = stream.select("line_id", F.posexplode(split_keep_inner("value")).alias("pos", "word"))
    totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run(start_each_batch(totals, job, table_handler(f"{job}/table", ["word"], snapshot_every=2), output_mode="update"),
        start(state.running_word_count(tokens), job, "running"))
    table = {r.word: r.n for r in read_table_state(spark, f"{job}/table", ["word"]).collect()}
    assert os.path.isdir(f"{job}/table/snapshot/batch=2")
    counts = {}
    expected_rows = []
    for line_id, value in lines:
        toks = [""] if value == "" else value.rstrip(" ").split(" ")
        for pos, w in enumerate(toks):
            counts[w] = counts.get(w, 0) + 1
            expected_rows.append((line_id, pos, w, counts[w]))
    assert table == counts
    got = spark.read.parquet(f"{job}/running").select("line_id", "pos", "word", "n").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected_rows)


def test_keyed_reduce_and_aggregate_streams_equal_batch(spark, scratch):
    from rivulet.operators.custom import aggregate, keyed_reduce
    from rivulet.plans.sensors import COUNT, MEAN, keep_max_temperature
    rows = readings(seed=8)
    tables, job = os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    drop_chunks(spark, tables, rows, 3)
    stream = stream_table(spark, tables, "sensor_readings", files_per_trigger=1)
    accs = {"n": (COUNT, "seq", "bigint"), "avg": (MEAN, "temperature", "double")}
    run(start(state.keyed_reduce(stream, keep_max_temperature), job, "fold"),
        start_each_batch(state.aggregate(stream, "id", accs), job, _upsert_handler(f"{job}/aggs", ["id"]),
                         name="aggs", output_mode="update"))
    batch = spark.createDataFrame(rows, SCHEMA)
    folded = spark.read.parquet(f"{job}/fold").select("seq", "id", "ts_ms", "temperature")
    assert canon(folded.collect()) == canon(keyed_reduce(batch, keep_max_temperature).collect())
    got = read_table_state(spark, f"{job}/aggs", ["id"]).select("id", "n", "avg").collect()
    want = aggregate(batch, "id", accs).select("id", "n", "avg").collect()
    assert canon([(r.id, r.n, None if r.avg is None else round(r.avg, 9)) for r in got]) == canon(
        [(r.id, r.n, None if r.avg is None else round(r.avg, 9)) for r in want])


def test_topic_jobs_resume_without_duplicates(spark, scratch):
    from rivulet.plans.streams import sensor_topic_ingest, word_totals_upsert
    topic_schema = ("key binary, value binary, topic string, partition int, offset bigint, "
                    "timestamp timestamp, timestampType int")
    # Made-up topic messages for this test, including a malformed one and a tombstone.
    sensor = [(None, v.encode() if v is not None else None, "sensor", p, o, None, 0)
              for p, o, v in [(0, 1, "s1,10,1.5"), (0, 2, "bad"), (1, 1, "s2,20,NaN"), (1, 2, None)]]
    words = [(None, v.encode(), "words", 0, o, None, 0) for o, v in enumerate(["a b", "b  c ", ""])]
    tables, job_s, job_w = (os.path.join(scratch, n) for n in ("tables", "ingest", "words"))
    for rows, name in ((sensor[:2], "sensor_topic"), (words[:2], "word_topic")):
        spark.createDataFrame(rows, topic_schema).coalesce(1).write.mode("append").parquet(f"{tables}/{name}")
    sensor_topic_ingest(spark, tables, folder=job_s)
    word_totals_upsert(spark, tables, folder=job_w)
    for rows, name in ((sensor[2:], "sensor_topic"), (words[2:], "word_topic")):
        spark.createDataFrame(rows, topic_schema).coalesce(1).write.mode("append").parquet(f"{tables}/{name}")
    ingested = sensor_topic_ingest(spark, tables, folder=job_s).collect()
    assert sorted((r.partition, r.offset, r.id) for r in ingested) == [(0, 1, "s1"), (1, 1, "s2")]
    totals = {r.word: r.n for r in word_totals_upsert(spark, tables, folder=job_w).collect()}
    assert totals == {"a": 1, "b": 2, "": 2, "c": 1}


def test_running_max_latest_stream_restart(spark, scratch):
    from rivulet.operators.running import running_max_latest
    rows = readings(seed=12)
    tables, job = os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    drop_chunks(spark, tables, rows[:130], 4)
    run(start(state.running_max_latest(stream_table(spark, tables, "sensor_readings", files_per_trigger=1)), job))
    drop_chunks(spark, tables, rows[130:], 3)
    run(start(state.running_max_latest(stream_table(spark, tables, "sensor_readings", files_per_trigger=1)), job))
    got = spark.read.parquet(f"{job}/out").select("seq", "id", "ts_ms", "temperature")
    want = running_max_latest(spark.createDataFrame(rows, SCHEMA))
    assert canon(got.collect()) == canon(want.collect())


@pytest.mark.parametrize("every", [1, 2, 0])
def test_summed_table_with_snapshots(spark, scratch, every):
    # Made-up per-batch deltas for this test; every batch is replayed once.
    handler = table_handler(os.path.join(scratch, "t"), ["k"], "sum", snapshot_every=every)
    deltas = [[("a", 1, 1.5), ("b", 2, None)], [("a", 3, 2.0)], [(None, 1, 4.0), ("b", 1, 1.0)], [("a", 1, None)]]
    for batch_id, rows in enumerate(deltas):
        frame = spark.createDataFrame(rows, "k string, n bigint, s double")
        handler(frame, batch_id)
        handler(frame, batch_id)
    got = {r.k: (r.n, r.s) for r in read_table_state(spark, os.path.join(scratch, "t"), ["k"], "sum").collect()}
    assert got == {"a": (5, 3.5), "b": (3, 1.0), None: (1, 4.0)}


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 5])
def test_running_word_count_stream_restart(spark, scratch, rows_per_bucket):
    from rivulet.streaming.words import running_word_count_stream
    # Made-up lines for this test: a frequent word, repeats, empty and blank lines.
    lines = [(i * 3, v) for i, v in enumerate(["a b a", "", "b  c ", "a", "   ", "c a"] * 5)]
    tables, job = os.path.join(scratch, "tables"), os.path.join(scratch, "job")

    def drop(rows):
        spark.createDataFrame(rows, "line_id bigint, value string").coalesce(1).write.mode("append").parquet(
            f"{tables}/text_lines")

    def tokens():
        stream = spark.readStream.schema("line_id bigint, value string").option("maxFilesPerTrigger", 1) \
            .parquet(f"{tables}/text_lines")
        return stream.select("line_id", F.posexplode(split_keep_inner("value")).alias("pos", "word"))

    drop(lines[:10])
    drop(lines[10:18])
    run(running_word_count_stream(tokens(), job, rows_per_bucket=rows_per_bucket))
    drop(lines[18:])
    run(running_word_count_stream(tokens(), job, rows_per_bucket=rows_per_bucket))
    got = read_batches(spark, f"{job}/out").select("line_id", "pos", "word", "n").collect()
    counts, want = {}, []
    for line_id, value in lines:
        toks = [""] if value == "" else (value.rstrip(" ").split(" ") if value.rstrip(" ") else [])
        for pos, w in enumerate(toks):
            counts[w] = counts.get(w, 0) + 1
            want.append((line_id, pos, w, counts[w]))
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_an_unreadable_change_log_fails_the_read(spark, scratch):
    import pytest
    from rivulet.streaming.sinks import read_table_state
    os.makedirs(f"{scratch}/t/log/batch=0")
    with open(f"{scratch}/t/log/batch=0/part-0.parquet", "w") as f:
        f.write("not a parquet file, made up for this test")
    with pytest.raises(Exception, match="part-0"):
        read_table_state(spark, f"{scratch}/t", ["word"])
