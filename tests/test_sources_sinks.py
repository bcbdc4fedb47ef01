"""In-memory sources, topic message shape, the labelled sink on a stream, and the command line."""

import os

from pyspark.sql import functions as F

from rivulet.__main__ import jobs, main
from rivulet.operators.readings import decode_messages, to_messages
from rivulet.sinks.text import labelled_text_handler
from rivulet.sources.collection import from_records, integers
from rivulet.sources.text_files import read_lines
from rivulet.streaming.runner import run, start_each_batch


def test_collection_sources(spark):
    # Made-up readings for this test.
    readings = from_records(spark, [("sensor_1", 1547718199, 35.8), ("sensor_6", None, None)],
                            "id string, ts_ms bigint, temperature double")
    assert readings.dtypes == [("id", "string"), ("ts_ms", "bigint"), ("temperature", "double")]
    assert readings.count() == 2
    assert [r.value for r in integers(spark, 1, 10).orderBy("value").collect()] == list(range(1, 11))


def test_messages_round_trip(spark):
    rows = spark.createDataFrame([(1, "a,1,2.0"), (2, ""), (3, "é😀")], "seq bigint, value string")
    messages = to_messages(rows, "value", "sinktest")
    assert messages.dtypes == [("seq", "bigint"), ("key", "binary"), ("value", "binary"), ("topic", "string")]
    decoded = decode_messages(messages.withColumn("partition", F.lit(0)).withColumn("offset", F.col("seq"))
                              .withColumn("timestamp", F.current_timestamp()))
    assert sorted((r.offset, r.value) for r in decoded.collect()) == [(1, "a,1,2.0"), (2, ""), (3, "é😀")]
    assert all(r.key is None and r.topic == "sinktest" for r in messages.collect())


def test_labelled_sink_on_a_stream(spark, scratch):
    source = os.path.join(scratch, "in")
    for part, rows in enumerate([["x", ""], ["y\r"]]):
        spark.createDataFrame([(v,) for v in rows], "value string").coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(source)
    out = os.path.join(scratch, "out")
    run(start_each_batch(stream, scratch, labelled_text_handler(out, "sensor")))
    lines = sorted(r.value for r in read_lines(spark, out).collect())
    assert lines == ["sensor> ", "sensor> x", "sensor> y"]


def test_command_line_lists_and_runs_jobs(spark, data_dir, scratch, capsys):
    assert {"word_count", "running_max_by", "socket_running_word_count"} <= set(jobs())
    assert main(["--list"]) == 0
    assert "document_word_count" in capsys.readouterr().out
    out = os.path.join(scratch, "counts")
    assert main(["word_count", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["word", "n"]
