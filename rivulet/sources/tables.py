"""Read the stored tables (one parquet file or folder per table) as batch or streaming frames."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SENSOR_READINGS_SCHEMA = "seq bigint, id string, ts_ms bigint, temperature double, arrival_ts timestamp"
SENSOR_LINES_SCHEMA = "seq bigint, file_name string, line_no int, value string, arrival_ts timestamp"
TEXT_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, value string, arrival_ts timestamp"
TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS_SCHEMA,
    "sensor_lines": SENSOR_LINES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "sensor_topic": TOPIC_SCHEMA,
    "word_topic": TOPIC_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``name.parquet`` (file or folder), else ``name``."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if "://" in folder or os.path.exists(path):
        return path
    return f"{folder.rstrip('/')}/{name}"


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Batch frame of table ``name``; columns are pruned and filters pushed into the scan.

    ``spread`` is for CPU-heavy per-row work (tokenizing, parsing): when the scan yields
    fewer tasks than the cluster has cores (few, large, unsplittable row groups), the rows
    are dealt round-robin over all cores first. Large tables already scan as many tasks
    and are left alone.
    """
    df = spark.read.parquet(table_path(folder, name))
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, in any store that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(path) and store.getFileStatus(path).isFile()


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = 1000) -> DataFrame:
    """Streaming frame over the parquet files of table ``name``.

    A table stored as one file is picked by a glob filter on the folder, because the
    streaming file source reads folders only. New files dropped into a table folder
    become new micro-batches, at most ``files_per_trigger`` files each (None: all new
    files), which bounds the work, and the largest key group, of one micro-batch.
    """
    schema = SCHEMAS.get(name)
    path = table_path(folder, name)
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.schema(spark.read.parquet(path).schema)
    if _is_file(spark, path):
        directory, file_name = os.path.split(path)
        return reader.option("pathGlobFilter", file_name).parquet(directory)
    return reader.parquet(path)
