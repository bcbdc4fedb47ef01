"""Streaming jobs. Each one reads its table as a stream (new files in a table folder are
new micro-batches), runs to the end of the present input (an available-now run), writes
to idempotent sinks below a fresh folder in the shared checkpoint folder, and returns
what its sinks hold. Running the returned job function again on the same job folder
resumes from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.readings import render_reading
from rivulet.functions.text import split_keep_inner
from rivulet.operators import lines as line_ops
from rivulet.operators.readings import decode_messages, parse_lines, parse_messages, to_messages
from rivulet.operators.windows import tumbling_count
from rivulet.plans import lateness as lateness_plans
from rivulet.plans import lines as line_plans
from rivulet.plans import sensors as sensor_plans
from rivulet.plans import words as word_plans
from rivulet.plans.sql_parts import parsed_sql, tokens_sql
from rivulet.session import run_dir
from rivulet.sources.tables import stream_table
from rivulet.streaming import lateness as stream_lateness
from rivulet.streaming import running
from rivulet.streaming.runner import run, start, start_each_batch
from rivulet.streaming.sinks import read_batches, read_table_state, table_handler, write_batch
from rivulet.streaming.words import read_running_counts, running_word_count_stream


def topic_stream(spark: SparkSession, tables: str, table: str, servers: str | None = None,
                 topic: str | None = None, starting_offsets: str = "earliest", group_id: str | None = None) -> DataFrame:
    """Messages of a topic as a stream: from the brokers ``servers`` when given, otherwise
    from the topic-shaped table ``table`` in ``tables`` (same schema as Spark's topic source)."""
    if servers:
        from rivulet.sources.topic import read_topic
        return read_topic(spark, servers, topic or table, starting_offsets, group_id)
    return stream_table(spark, tables, table)


def _upsert_handler(folder: str, keys: list[str]):
    return table_handler(folder, keys, "upsert")


# -- per-row running outputs, continued from a table of state per key ------------------------

def running_max_by_stream_job(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    run(start_each_batch(source, folder, running.continued(folder, running.hottest_so_far())))
    return read_batches(spark, f"{folder}/out").select("seq", "id", "ts_ms", "temperature")


def running_max_by_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Per-row hottest-so-far on the readings stream, with per-sensor state."""
    return running_max_by_stream_job(spark, stream_table(spark, tables, "sensor_readings"),
                                     folder or run_dir(spark, "running_max_by_stream"))


def running_max_latest_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Per-row running reduce on the readings stream: own timestamp, maximum so far."""
    folder = folder or run_dir(spark, "running_max_latest_stream")
    run(start_each_batch(stream_table(spark, tables, "sensor_readings"), folder,
                         running.continued(folder, running.max_with_own_time())))
    return read_batches(spark, f"{folder}/out").select("seq", "id", "ts_ms", "temperature")


def keyed_reduce_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """A user's fold per sensor on the readings stream, continued from a table of accumulators."""
    from rivulet.plans.sensors import keep_max_temperature
    folder = folder or run_dir(spark, "keyed_reduce_stream")
    run(start_each_batch(stream_table(spark, tables, "sensor_readings"), folder, running.user_fold(keep_max_temperature, folder)))
    return read_batches(spark, f"{folder}/out").select("seq", "id", "ts_ms", "temperature")


def udaf_accumulator_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """User aggregates (count and mean) per sensor on the readings stream, kept with their
    accumulators in a table that each micro-batch updates."""
    from rivulet.plans.sensors import COUNT, MEAN
    folder = folder or run_dir(spark, "udaf_accumulator_stream")
    accs = {"n": (COUNT, "seq", "bigint"), "avg_temperature": (MEAN, "temperature", "double")}
    run(start_each_batch(stream_table(spark, tables, "sensor_readings"), folder, running.aggregates("id", accs, folder)))
    return read_table_state(spark, f"{folder}/table", ["id"]).select("id", "n", "avg_temperature")


def count_window_avg_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Sliding count-window means on the readings stream (counter and last values as state)."""
    folder = folder or run_dir(spark, "count_window_avg_stream")
    run(start_each_batch(stream_table(spark, tables, "sensor_readings"), folder,
                         running.continued(folder, running.sliding_mean())))
    return read_batches(spark, f"{folder}/out").select("id", "n", "avg_temperature")


def _parsed_line_stream(spark: SparkSession, tables: str, folder: str):
    lines = stream_table(spark, tables, "sensor_lines")
    flagged = parse_lines(lines, keep=("seq", "file_name", "line_no"), on_error="flag")
    quarantine = start(flagged.filter(~F.col("valid")).select("seq", "file_name", "line_no", "error"),
                       folder, "quarantine")
    valid = flagged.filter(F.col("valid")).select("seq", "id", "ts_ms", "temperature")
    return valid, quarantine


def _print_readings(folder: str, label: str):
    """The emitted readings of a micro-batch, print-style, as ``<label>> SensorReading{...}``
    lines in ``printed/batch=<id>`` (replays overwrite)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.concat(F.lit(f"{label}> "), render_reading()).alias("value")).write.mode("overwrite").text(
            f"{folder}/printed/batch={batch_id}")
    return handle


def sensor_hottest_so_far(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Parse sensor lines as a stream, quarantine bad lines, emit (store and print) the
    hottest reading so far after every reading."""
    folder = folder or run_dir(spark, "sensor_hottest_so_far")
    valid, quarantine = _parsed_line_stream(spark, tables, folder)
    run(quarantine, start_each_batch(valid, folder, running.continued(
        folder, running.hottest_so_far(), also=_print_readings(folder, "hottest"))))
    return read_batches(spark, f"{folder}/out").select("seq", "id", "ts_ms", "temperature")


def sensor_max_with_latest_time(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Parse sensor lines as a stream; emit (store and print) each reading's time with the
    maximum so far."""
    folder = folder or run_dir(spark, "sensor_max_with_latest_time")
    valid, quarantine = _parsed_line_stream(spark, tables, folder)
    run(quarantine, start_each_batch(valid, folder, running.continued(
        folder, running.max_with_own_time(), also=_print_readings(folder, "reduce"))))
    return read_batches(spark, f"{folder}/out").select("seq", "id", "ts_ms", "temperature")


def sensor_count_window_average(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Parse sensor lines as a stream; sliding count-window means over valid readings."""
    folder = folder or run_dir(spark, "sensor_count_window_average")
    valid, quarantine = _parsed_line_stream(spark, tables, folder)
    run(quarantine, start_each_batch(valid, folder, running.continued(folder, running.sliding_mean())))
    return read_batches(spark, f"{folder}/out").select("id", "n", "avg_temperature")


def socket_running_word_count(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Running word counts, one row per token, over lines arriving as a stream."""
    folder = folder or run_dir(spark, "socket_running_word_count")
    lines = stream_table(spark, tables, "text_lines")
    tokens = lines.select("line_id", F.posexplode(split_keep_inner(F.regexp_replace("value", "\r\\z", "")))
                          .alias("pos", "word"))
    run(running_word_count_stream(tokens, folder))
    return read_running_counts(spark, folder).select("line_id", "pos", "word", "n")


def topic_tokens(messages: DataFrame) -> DataFrame:
    decoded = messages.filter(F.col("value").isNotNull()).select(
        F.unix_micros("timestamp").alias("ts_us"), "partition", "offset", F.col("value").cast("string").alias("line"))
    return decoded.select("ts_us", "partition", "offset", F.posexplode(split_keep_inner("line")).alias("pos", "word"))


def topic_running_word_count(spark: SparkSession, tables: str, servers: str | None = None,
                             topic: str = "words",
        folder: str | None = None) -> DataFrame:
    """Running word counts over the words topic in (timestamp, partition, offset) order."""
    folder = folder or run_dir(spark, "topic_running_word_count")
    tokens = topic_tokens(topic_stream(spark, tables, "word_topic", servers, topic))
    order = ("ts_us", "partition", "offset", "pos")
    run(running_word_count_stream(tokens, folder, order, out=("partition", "offset", "pos")))
    return read_running_counts(spark, folder, order).select("partition", "offset", "pos", "word", "n")


# -- native streaming aggregates kept as upsert tables ----------------------------------

def _word_totals(spark: SparkSession, tokens: DataFrame, folder: str) -> DataFrame:
    totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run(start_each_batch(totals, folder, _upsert_handler(f"{folder}/table", ["word"]), output_mode="update"))
    return read_table_state(spark, f"{folder}/table", ["word"])


def running_word_count_latest(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Streaming word totals; each micro-batch emits the words it changed."""
    lines = stream_table(spark, tables, "text_lines")
    tokens = lines.select(F.explode(split_keep_inner("value")).alias("word"))
    return _word_totals(spark, tokens, folder or run_dir(spark, "running_word_count_latest"))


def word_totals_upsert(spark: SparkSession, tables: str, servers: str | None = None, topic: str = "words",
                       folder: str | None = None) -> DataFrame:
    """Word totals from the words topic, upserted into a table keyed by word."""
    tokens = topic_tokens(topic_stream(spark, tables, "word_topic", servers, topic)).select("word")
    return _word_totals(spark, tokens, folder or run_dir(spark, "word_totals_upsert"))


def sensor_max_state_upsert(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Each sensor's hottest reading, upserted into a table after every micro-batch."""
    folder = folder or run_dir(spark, "sensor_max_state_upsert")
    rows = stream_table(spark, tables, "sensor_readings").filter(
        F.col("id").isNotNull() & F.col("temperature").isNotNull())
    rank = F.struct(F.col("temperature").alias("v"), (-F.col("seq")).alias("o"), F.col("ts_ms").alias("ts"))
    best = rows.groupBy("id").agg(F.max(rank).alias("_best")).select(
        "id", (-F.col("_best.o")).alias("seq"), F.col("_best.ts").alias("ts_ms"), F.col("_best.v").alias("temperature"))
    run(start_each_batch(best, folder, _upsert_handler(f"{folder}/table", ["id"]), output_mode="update"))
    return read_table_state(spark, f"{folder}/table", ["id"])


def _window_counts(spark: SparkSession, rows: DataFrame, time: str | None, folder: str) -> DataFrame:
    """Counts per sensor and 15 s window of ``time`` (None: the clock when a micro-batch is handled). Each
    micro-batch adds its own counts to a table, so the stream keeps no state that would have to expire."""
    window = ["id", "window_start", "window_end"]
    add = table_handler(f"{folder}/table", window, "sum")

    def handle(batch: DataFrame, batch_id: int) -> None:
        timed = batch if time else batch.withColumn("processed_at", F.current_timestamp())
        add(tumbling_count(timed, time=time or "processed_at"), batch_id)

    run(start_each_batch(rows, folder, handle))
    return read_table_state(spark, f"{folder}/table", window, "sum")


def tumbling_count_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Per-sensor counts in 15 s arrival windows, updated as rows arrive (all windows emitted,
    also the last ones of a bounded run)."""
    return _window_counts(spark, stream_table(spark, tables, "sensor_readings"), "arrival_ts",
                          folder or run_dir(spark, "tumbling_count_stream"))


def native_watermark_window_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Event-time window counts with Spark's own watermark (2 ms + 30 s delay), which drops
    rows behind it once per micro-batch."""
    folder = folder or run_dir(spark, "native_watermark_window_stream")
    rows = (stream_table(spark, tables, "sensor_readings").filter(F.col("ts_ms").isNotNull())
            .withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", "30002 milliseconds"))
    counts = rows.groupBy("id", F.window("event_time", "15 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("n")).select("id", F.col("w.start").alias("window_start"),
                                             F.col("w.end").alias("window_end"), "n")
    run(start_each_batch(counts, folder, _upsert_handler(f"{folder}/table", ["id", "window_start"]),
                         output_mode="update"))
    return read_table_state(spark, f"{folder}/table", ["id", "window_start"])


def processing_time_wall_clock_count(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Per-sensor counts in 15 s windows of the wall clock at processing time."""
    return _window_counts(spark, stream_table(spark, tables, "sensor_readings"), None,
                          folder or run_dir(spark, "processing_time_wall_clock_count"))


# -- lateness on a stream ----------------------------------------------------------------

def _lateness_run(spark: SparkSession, tables: str, name: str, folder: str | None = None) -> str:
    folder = folder or run_dir(spark, name)
    rows = stream_table(spark, tables, "sensor_readings").select("seq", "id", "ts_ms", "temperature")
    run(start_each_batch(rows, folder, stream_lateness.lateness_handler(folder)))
    return folder


def sensor_late_data_split_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Lateness status of every timed reading on a stream; window sums and too-late rows
    are written to their own outputs."""
    folder = _lateness_run(spark, tables, "sensor_late_data_split_stream", folder)
    return read_batches(spark, f"{folder}/status").select("seq", "status")


def window_sum_upsert(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Event-time window sums kept as a table that allowed late readings update."""
    folder = _lateness_run(spark, tables, "window_sum_upsert", folder)
    summed = read_table_state(spark, f"{folder}/sums", ["id", "window_start", "window_end"], "sum")
    return summed.select("id", "window_start", "window_end", "n", "temperature_sum")


# -- topic ingestion and topic-to-topic ETL ------------------------------------------------

def source_kafka(spark: SparkSession, tables: str, servers: str | None = None, topic: str = "sensor",
                 starting_offsets: str = "earliest", group_id: str | None = None,
        folder: str | None = None) -> DataFrame:
    """Every message of the sensor topic decoded as text, with partition and offset; the
    query's checkpoint records the consumed offsets, so a restart continues after them."""
    folder = folder or run_dir(spark, "source_kafka")
    messages = topic_stream(spark, tables, "sensor_topic", servers, topic, starting_offsets, group_id)
    run(start(decode_messages(messages), folder))
    return spark.read.parquet(f"{folder}/out").select("partition", "offset", "timestamp", "value")


def _ingest_handler(folder: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch, keep=("partition", "offset", "timestamp")).persist()
        write_batch(parsed.filter("valid").select("partition", "offset", "timestamp", "id", "ts_ms", "temperature"),
                    f"{folder}/readings", batch_id)
        write_batch(parsed.filter(~F.col("valid")).select("partition", "offset", "error"),
                    f"{folder}/dead_letter", batch_id)
        parsed.unpersist()
    return handle


def sensor_topic_ingest(spark: SparkSession, tables: str, servers: str | None = None, topic: str = "sensor",
        folder: str | None = None) -> DataFrame:
    """Sensor topic into a readings table, each message once; bad messages to a dead letter."""
    folder = folder or run_dir(spark, "sensor_topic_ingest")
    messages = topic_stream(spark, tables, "sensor_topic", servers, topic)
    run(start_each_batch(messages, folder, _ingest_handler(folder)))
    return read_batches(spark, f"{folder}/readings").select(
        "partition", "offset", "timestamp", "id", "ts_ms", "temperature")


def _reformat_handler(folder: str, topic: str, servers: str | None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch.filter(F.col("value").isNotNull())).persist()
        rendered = parsed.filter("valid").select("partition", "offset", render_reading().alias("value"))
        messages = to_messages(rendered, "value", topic, keep=("partition", "offset"))
        write_batch(messages, f"{folder}/{topic}", batch_id)
        if servers:
            # A replayed batch is published again: delivery to the topic is at least once.
            from rivulet.sinks.topic import write_topic
            write_topic(messages, servers, topic, f"{folder}/checkpoint/{topic}")
        write_batch(parsed.filter(~F.col("valid")).select("partition", "offset", "error"),
                    f"{folder}/dead_letter", batch_id)
        parsed.unpersist()
    return handle


def sensor_topic_reformat(spark: SparkSession, tables: str, topic: str = "sinktest", servers: str | None = None,
                          source_topic: str = "sensor",
        folder: str | None = None) -> DataFrame:
    """Sensor messages parsed, rendered as text records and published without key to
    ``topic`` (on ``servers`` when given; the published messages are also kept per batch)."""
    folder = folder or run_dir(spark, "sensor_topic_reformat")
    messages = topic_stream(spark, tables, "sensor_topic", servers, source_topic)
    run(start_each_batch(messages, folder, _reformat_handler(folder, topic, servers)))
    return read_batches(spark, f"{folder}/{topic}").select(
        "partition", "offset", F.col("value").cast("string").alias("value"))


# -- fan-out ----------------------------------------------------------------------------

def _fan_out_handler(folder: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, branch in line_ops.line_branches(batch).items():
            write_batch(branch, f"{folder}/{name}", batch_id)
        batch.unpersist()
    return handle


def sink_fan_out(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Each micro-batch of sensor lines read once and written to three branch folders."""
    folder = folder or run_dir(spark, "sink_fan_out")
    lines = stream_table(spark, tables, "sensor_lines").select("seq", "value")
    run(start_each_batch(lines, folder, _fan_out_handler(folder)))
    parts = [read_batches(spark, f"{folder}/{name}").select("branch", "seq", "pos", "item")
             for name in ("map", "flatMap", "filter")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- expected results in SQL (DuckDB): a drained stream must equal these batch results -------

_VALID_LINES = (f"(SELECT seq, id, ts_ms, temperature FROM ({parsed_sql('sensor_lines', 'value', 'seq')}) p "
                "WHERE valid)")
_TOPIC_TOKENS = f"""
SELECT timestamp, partition, "offset", CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
FROM (SELECT timestamp, partition, "offset", {tokens_sql('decode(value)')} AS toks FROM word_topic
      WHERE value IS NOT NULL) t"""

RUNNING_MAX_BY_STREAM_SQL = sensor_plans.RUNNING_MAX_BY_SQL
RUNNING_MAX_LATEST_STREAM_SQL = sensor_plans.RUNNING_MAX_LATEST_SQL
KEYED_REDUCE_STREAM_SQL = sensor_plans.RUNNING_MAX_LATEST_SQL
UDAF_ACCUMULATOR_STREAM_SQL = sensor_plans.UDAF_ACCUMULATOR_SQL
COUNT_WINDOW_AVG_STREAM_SQL = sensor_plans.COUNT_WINDOW_AVG_SQL
SENSOR_HOTTEST_SO_FAR_SQL = sensor_plans.RUNNING_MAX_BY_SQL.replace("FROM sensor_readings", f"FROM {_VALID_LINES} v")
SENSOR_MAX_WITH_LATEST_TIME_SQL = sensor_plans.RUNNING_MAX_LATEST_SQL.replace("FROM sensor_readings",
                                                                             f"FROM {_VALID_LINES} v")
SENSOR_COUNT_WINDOW_AVERAGE_SQL = sensor_plans.COUNT_WINDOW_AVG_SQL.replace("FROM sensor_readings",
                                                                           f"FROM {_VALID_LINES} v")
SOCKET_RUNNING_WORD_COUNT_SQL = word_plans.RUNNING_WORD_COUNT_SQL.replace(
    "FROM text_lines", "FROM (SELECT line_id, regexp_replace(value, '\\r$', '') AS value FROM text_lines) r")
TOPIC_RUNNING_WORD_COUNT_SQL = f"""
SELECT partition, "offset", pos, word,
       count(*) OVER (PARTITION BY word ORDER BY timestamp, partition, "offset", pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM ({_TOPIC_TOKENS}) t"""
RUNNING_WORD_COUNT_LATEST_SQL = word_plans.WORD_COUNT_SQL
WORD_TOTALS_UPSERT_SQL = f"SELECT word, count(*) AS n FROM ({_TOPIC_TOKENS}) t GROUP BY word"
SENSOR_MAX_STATE_UPSERT_SQL = sensor_plans.RUNNING_MAX_BY_LATEST_SQL.replace(
    "WHERE temperature IS NOT NULL", "WHERE temperature IS NOT NULL AND id IS NOT NULL")
TUMBLING_COUNT_STREAM_SQL = sensor_plans.TUMBLING_COUNT_SQL
SENSOR_LATE_DATA_SPLIT_STREAM_SQL = lateness_plans.LATENESS_STATUS_SQL.replace(
    "SELECT seq, id, epoch_ms(ws) AS window_start, epoch_ms(ws + 15000) AS window_end, wm AS watermark_ms, status",
    "SELECT seq, status")
WINDOW_SUM_UPSERT_SQL = lateness_plans.ALLOWED_LATENESS_SQL.replace("arg_min_null(ts_ms, seq) AS ts_ms, ", "")
SOURCE_KAFKA_SQL = 'SELECT partition, "offset", timestamp, decode(value) AS value FROM sensor_topic'
SENSOR_TOPIC_INGEST_SQL = f"""
SELECT partition, "offset", timestamp, id, ts_ms, temperature
FROM ({parsed_sql('(SELECT partition, "offset", timestamp, decode(value) AS line FROM sensor_topic)', 'line',
                  'partition, "offset", timestamp')}) p WHERE valid"""
SINK_FAN_OUT_SQL = line_plans.SENSOR_LINE_BRANCHES_SQL
