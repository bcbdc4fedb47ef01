"""What jobs write beside their result: quarantined lines, side outputs, published messages, task hooks."""

import os

import pytest

from rivulet.__main__ import jobs
from rivulet.plans import  sensors

# Lines made up for this test: two readings of one window, a malformed one, and a time that fits no timestamp.
LINES = ["s1,1000,1.5", "s1,2000,2.5", "s1,soon,2.5", "s2,100000000000000000,3.0"]


@pytest.fixture()
def folder(spark, scratch):
    rows = [(i, v) for i, v in enumerate(LINES)]
    spark.createDataFrame(rows, "seq bigint, value string").selectExpr(
        "*", "timestamp'2024-05-06 00:00:01' as arrival_ts").write.parquet(f"{scratch}/sensor_lines")
    return scratch


def rejected(spark, out):
    return {r.seq: (r.value, r.error) for r in spark.read.parquet(f"{out}/valid=false").collect()}


def test_task_hooks_run_once_per_task_and_bad_lines_are_kept(spark, folder):
    def setup(index):
        open(f"{folder}/setup-{index}", "x").close()
        return {}

    def teardown(context):
        open(f"{folder}/teardown-{context['task_index']}", "x").close()

    got = sensors.sensor_subtask_tagging(spark, folder, setup, teardown, f"{folder}/out").collect()
    assert sorted(r.seq for r in got) == [0, 1, 3]
    opened = {n[6:] for n in os.listdir(folder) if n.startswith("setup-")}
    assert opened == {n[9:] for n in os.listdir(folder) if n.startswith("teardown-")} >= {str(r.task_index) for r in got}
    assert set(rejected(spark, f"{folder}/out")) == {2}


def test_listed_jobs_need_a_folder_of_tables_only():
    assert {"text_file_word_count", "topic_stream"}.isdisjoint(jobs()) and "word_count" in jobs()
