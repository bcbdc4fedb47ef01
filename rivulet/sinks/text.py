"""Print-style text sink: each row becomes one line ``<label>> <value>`` (or just the value
when the label is empty), written as text files in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.ordered import BUCKET, DEFAULT_ROWS_PER_BUCKET, add_order_buckets
from rivulet.sources.text_files import read_lines


def labelled(value: Column | str, label: str = "") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(f"{label}> "), v) if label else v


def write_labelled_text(df: DataFrame, folder: str, label: str = "", value: str = "value", order: str = "seq",
                        rows_per_file: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Write ``df`` as labelled text lines in ``order``: contiguous ranges of ``order`` go to
    one file each (``bucket=<k>/part-*.txt``), sorted inside. Returns the source rows with
    their bucket and their line number inside its file, to match lines read back."""
    bucketed, _ = add_order_buckets(df.select(order, value), order, rows_per_file)
    (bucketed.repartition(BUCKET).sortWithinPartitions(BUCKET, order)
     .select(labelled(value, label).alias("value"), BUCKET)
     .write.partitionBy(BUCKET).text(folder))
    position = Window.partitionBy(BUCKET).orderBy(order)
    return bucketed.select(order, BUCKET, F.row_number().over(position).alias("line_no"))


def read_labelled_text(spark: SparkSession, folder: str, written: DataFrame, order: str = "seq") -> DataFrame:
    """Lines read back from :func:`write_labelled_text`, matched to their source rows."""
    back = read_lines(spark, folder).select(
        F.regexp_extract("file_name", f"{BUCKET}=(-?[0-9]+)/", 1).cast("long").alias(BUCKET), "line_no",
        F.col("value").alias("line"))
    return written.join(back, [BUCKET, "line_no"]).select(order, "line")


def labelled_text_handler(folder: str, label: str = "", value: str = "value"):
    """``foreachBatch`` handler: each micro-batch overwrites ``folder/batch=<id>`` as text."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(labelled(value, label).alias("value")).write.mode("overwrite").text(f"{folder}/batch={batch_id}")
    return handle
