"""Running outputs on streams, continued from a table of state per key."""

import os

import pytest

from rivulet.operators.custom import aggregate
from rivulet.operators.running import running_max_by, running_max_latest
from rivulet.operators.windows import count_window_mean
from rivulet.plans.sensors import COUNT, MEAN
from rivulet.sources.tables import stream_table
from rivulet.streaming import running
from rivulet.streaming.runner import run, start_each_batch
from rivulet.streaming.sinks import read_batches, read_table_state
from tests.test_streaming import SCHEMA, canon, drop_chunks, readings

STEPS = {
    "hottest": (running.hottest_so_far, running_max_by, {}),
    "own time": (running.max_with_own_time, running_max_latest, {}),
    "mean of 10": (running.sliding_mean, count_window_mean, {}),
    "mean of 4, every 3": (running.sliding_mean, count_window_mean, {"size": 4, "slide": 3}),
    "mean of 1, every 5": (running.sliding_mean, count_window_mean, {"size": 1, "slide": 5}),
}


def replayed(handler):
    """Every micro-batch is handled twice, as after a failure."""
    def handle(batch, batch_id):
        handler(batch, batch_id)
        handler(batch, batch_id)
    return handle


@pytest.mark.parametrize("name, rows_per_bucket", [(name, 1_000_000) for name in STEPS] + [("hottest", 15), ("mean of 4, every 3", 15)])
def test_restarted_and_replayed_streams_equal_the_batch_result(spark, scratch, name, rows_per_bucket):
    make, batch_form, options = STEPS[name]
    rows, tables, job = readings(seed=5), os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    for part, chunks in ((rows[:90], 2), (rows[90:], 2)):
        drop_chunks(spark, tables, part, chunks)
        handler = running.continued(job, make(rows_per_bucket=rows_per_bucket, **options))
        run(start_each_batch(stream_table(spark, tables, "sensor_readings", files_per_trigger=1), job, replayed(handler)))
    want = batch_form(spark.createDataFrame(rows, SCHEMA), **options)
    assert canon(read_batches(spark, f"{job}/out").select(*want.columns).collect()) == canon(want.collect())


def test_user_aggregates_continue_from_their_accumulators(spark, scratch):
    rows, tables, job = readings(seed=6), os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    accumulators = {"n": (COUNT, "seq", "bigint"), "avg": (MEAN, "ts_ms", "double")}
    drop_chunks(spark, tables, rows, 3)
    handler = running.aggregates("id", accumulators, job)
    run(start_each_batch(stream_table(spark, tables, "sensor_readings", files_per_trigger=1), job, replayed(handler)))
    want = aggregate(spark.createDataFrame(rows, SCHEMA), "id", accumulators).select("id", "n", "avg")
    assert canon(read_table_state(spark, f"{job}/table", ["id"]).select("id", "n", "avg").collect()) == canon(want.collect())


def test_a_hot_key_is_handled_by_several_tasks(spark):
    # Adaptive execution would join partitions as small as these into one.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [(i, "hot", i, float(i % 7), None) for i in range(400)]
    step = running.hottest_so_far(rows_per_bucket=100)
    out, _ = step(spark.createDataFrame(rows, SCHEMA), None)
    with_rows = out.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).filter(lambda n: n > 0).collect()
    spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(with_rows) == 400 and len(with_rows) > 1


def test_user_fold_restarts_and_holds_few_rows_of_a_hot_key(spark, scratch):
    import sys

    def blocks_in_use(acc, row):
        return {**row, "id": "renamed", "ts_ms": acc["ts_ms"] + 1, "temperature": float(sys.getallocatedblocks())}

    tables, job = os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    size = 60_000
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    for start_at in (0, size):
        rows = spark.range(start_at, start_at + size, 1, 1).selectExpr(
            "id AS seq", "if(id % 1000 = 7, null, 'hot') AS id", "0L AS ts_ms", "0D AS temperature", "timestamp_seconds(0) AS arrival_ts")
        rows.write.mode("append").parquet(f"{tables}/sensor_readings")
        run(start_each_batch(stream_table(spark, tables, "sensor_readings"), job, running.user_fold(blocks_in_use, job)))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    out = read_batches(spark, f"{job}/out").orderBy("seq").collect()
    assert [r.seq for r in out] == list(range(2 * size))
    # Every step counts on from the one before, also over the restart.
    assert [r.ts_ms for r in out if r.seq % 1000 == 7] == list(range(2 * size // 1000))
    assert [r.ts_ms for r in out if r.seq % 1000 != 7] == list(range(2 * size - 2 * size // 1000))
    # The first batches of rows also load modules.
    used = [r.temperature for r in out[size // 4:size] if r.seq % 1000 != 7]
    assert max(used) - min(used) < size
