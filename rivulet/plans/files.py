"""Jobs over folders of text files: read lines, count words into a table, ingest arriving
files exactly once, echo lines, and the labelled text sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.words import word_count
from rivulet.session import run_dir
from rivulet.sinks.text import labelled_text_handler, read_labelled_text, write_labelled_text
from rivulet.sources.tables import read_table
from rivulet.sources.text_files import number_lines, read_lines, stream_lines
from rivulet.streaming.runner import run, start_each_batch
from rivulet.streaming.sinks import read_batches, write_batch


def source_text_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files below ``folder``: file_name, line_no, value."""
    return read_lines(spark, folder)


def text_file_word_count(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Count the words of all text files below ``folder`` and write them as a table to ``out``."""
    word_count(read_lines(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def _ingest_handler(source: str, target: str, echo: str | None, label: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch, source)
        if echo is None:
            write_batch(numbered, target, batch_id)
            return
        numbered = numbered.persist()
        write_batch(numbered, target, batch_id)
        labelled_text_handler(echo, label)(numbered, batch_id)
        numbered.unpersist()
    return handle


def ingest_lines(spark: SparkSession, source: str, job: str, files_per_trigger: int | None = None,
                 available_now: bool = True, echo: bool = False, label: str = "") -> DataFrame:
    """Stream the files arriving in ``source`` into the lines table ``job/lines``.

    The file source remembers processed files in the checkpoint, so a restart reads only
    new files; a replayed micro-batch overwrites its own output. With ``echo`` every line
    is also printed, unchanged (or after ``label> ``), to the text folder ``job/echo``.
    Returns the table.
    """
    lines = stream_lines(spark, source, files_per_trigger)
    handler = _ingest_handler(source, f"{job}/lines", f"{job}/echo" if echo else None, label)
    query = start_each_batch(lines, job, handler, available_now=available_now)
    if available_now:
        run(query)
    return read_batches(spark, f"{job}/lines", "file_name string, line_no int, value string").select(
        "file_name", "line_no", "value")


def sink_labelled_text(spark: SparkSession, tables: str, label: str = "sensor") -> DataFrame:
    """Sensor lines written as ``sensor> <line>`` text files, then read back with their seq."""
    folder = run_dir(spark, "sink_labelled_text")
    written = write_labelled_text(read_table(spark, tables, "sensor_lines"), f"{folder}/out", label)
    return read_labelled_text(spark, f"{folder}/out", written)


SINK_LABELLED_TEXT_SQL = "SELECT seq, 'sensor> ' || regexp_replace(value, '\\r$', '') AS line FROM sensor_lines"
