"""Folders of text files as line tables: ``file_name`` (relative to the folder),
``line_no`` (1-based) and ``value`` (the line without its line end).

A line ends at a newline; a carriage return right before it belongs to the line end.
Spark's text reader also splits at a lone carriage return, so the separator is pinned to
``\\n`` and one trailing ``\\r`` is removed.

Line numbers are exact and computed in parallel: a big file is read as several splits,
each split's lines are counted, and a line's number is the count of the file's earlier
splits plus its position inside its split (positions come from the scan order, taken
right at the scan). The per-split table has one row per split; it is broadcast to the
line scan when its checked size allows, and shuffle-joined otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.joins import DEFAULT_BROADCAST_ROWS, checked_small_side


def _relative(path_col, folder: str):
    """The path below ``folder``; Spark gives paths URL-encoded, but a plus sign stands for itself."""
    path_col = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    root = folder.rstrip("/")
    if "://" in root:
        root = root.split("://", 1)[1]
        root = root[root.index("/"):] if "/" in root else "/"
    marker = root.rstrip("/") + "/"
    return F.substring(path_col, F.locate(marker, path_col) + F.lit(len(marker)), 1 << 30)


def _scan(reader, folder: str) -> DataFrame:
    return (reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
            .select(F.regexp_replace("value", "\r\\z", "").alias("value"),
                    F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_block")))


def number_lines(scanned: DataFrame, folder: str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``line_no`` to a scan of ``(value, _path, _block)``; must be applied directly to the
    scan (the row id records the scan order)."""
    rows = scanned.withColumn("_row", F.monotonically_increasing_id())
    splits = rows.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = rows.join(checked_small_side(offsets, broadcast_rows), ["_path", "_block"])
    return numbered.select(_relative(F.col("_path"), folder).alias("file_name"),
                           (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
                           "value")


def read_lines(spark: SparkSession, folder: str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every line of every file below ``folder`` with its file name and line number."""
    return number_lines(_scan(spark.read, folder), folder, broadcast_rows)


def stream_lines(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving in ``folder`` as a stream of ``(value, _path, _block)``; pass each
    micro-batch to :func:`number_lines` (a file is always read whole within one batch)."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _scan(reader, folder)
