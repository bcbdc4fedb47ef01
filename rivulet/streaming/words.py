"""Running word counts on a stream without one Python call per word.

A stream of tokens may hold hundreds of thousands of distinct words per micro-batch, so
keyed Python state would pay one call per word. Here each micro-batch is counted with the
batch operator instead: the words' totals before the batch come from a keyed totals
table, enter as a leading carry row per word, and the bucketed running count (which
splits a frequent word over many tasks) continues from them. The batch's rows go to
``out/batch=<id>`` and the new totals to the totals table, both overwritten on replay,
so every row counts once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.ordered import BUCKET, DEFAULT_ROWS_PER_BUCKET, add_order_buckets, running
from rivulet.streaming.lateness import previous_maximum
from rivulet.streaming.runner import start_each_batch
from rivulet.streaming.sinks import BATCH, has_batches, read_batches, table_before, table_handler, write_batch


def count_batch(tokens: DataFrame, previous: DataFrame | None, order: tuple[str, ...],
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running counts of one batch of tokens (``word`` plus ``order`` columns), continuing
    from ``previous`` totals (``word``, ``n``) when given."""
    bucketed, n_buckets = add_order_buckets(tokens, order[0], rows_per_bucket)
    rows = bucketed.withColumn("_v", F.lit(1).cast("long")).withColumn("_seed", F.lit(False))
    if previous is not None:
        seeds = previous.join(tokens.select("word").distinct(), "word", "left_semi").select(
            "word", F.lit(-1).cast("long").alias(BUCKET), F.col("n").cast("long").alias("_v"),
            F.lit(True).alias("_seed"))
        rows = rows.unionByName(seeds, allowMissingColumns=True)
        n_buckets = max(n_buckets, 2)
    counted = running(rows, ["word"], list(order), F.col("_v"), "sum", "n", n_buckets)
    return counted.filter(~F.col("_seed")).drop("_v", "_seed", BUCKET)


def running_word_count_stream(tokens: DataFrame, folder: str, order: tuple[str, ...] = ("line_id", "pos"),
                              out: tuple[str, ...] = ("line_id", "pos"),
                              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                              available_now: bool = True) -> StreamingQuery:
    """Start the running word count of a token stream. Read its rows with :func:`read_running_counts`;
    the word totals are in ``folder/totals`` (a keyed table with snapshots).

    Counts follow ``order``, not arrival. Partitions of a topic run ahead of each other, so a
    micro-batch may hold tokens that belong before others already counted. The later rows of
    their words are then counted again and replaced.
    """
    totals = f"{folder}/totals"
    keep_totals = table_handler(totals, ["word"], "upsert")
    columns = list(dict.fromkeys([*order, *out]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("word", *columns).persist()
        first, last = rows.agg(F.min(order[0]), F.max(order[0])).first()
        newest = previous_maximum(spark, f"{folder}/progress", batch_id)
        previous = table_before(spark, totals, ["word"], batch_id)
        overtaken = None
        if newest is not None and first is not None and first <= newest:
            later = read_running_counts(spark, folder, order, before=batch_id).filter(F.col(order[0]) >= first)
            overtaken = later.join(rows.select("word").distinct(), "word", "left_semi").select("word", *columns).persist()
            write_batch(overtaken.select(*order), f"{folder}/replaced", batch_id)
            again = overtaken.groupBy("word").agg(F.count(F.lit(1)).alias("_again"))
            previous = previous.join(again, "word", "left").select("word", (F.col("n") - F.coalesce("_again", F.lit(0))).alias("n"))
        counted = count_batch(rows if overtaken is None else rows.unionByName(overtaken), previous, order, rows_per_bucket).persist()
        write_batch(counted.select(*columns, "word", "n"), f"{folder}/out", batch_id)
        keep_totals(counted.groupBy("word").agg(F.max("n").alias("n")), batch_id)
        newest = max((v for v in (newest, last) if v is not None), default=None)
        write_batch(spark.createDataFrame([(newest,)], "max_ts bigint"), f"{folder}/progress", batch_id)
        for frame in (counted, overtaken, rows):
            if frame is not None:
                frame.unpersist()

    return start_each_batch(tokens, folder, handle, name="running_word_count", available_now=available_now)


def read_running_counts(spark: SparkSession, folder: str, order: tuple[str, ...] = ("line_id", "pos"),
                        before: int | None = None) -> DataFrame:
    """Every token with its running count, without rows that a later micro-batch replaced."""
    rows = read_batches(spark, f"{folder}/out")
    replaced = read_batches(spark, f"{folder}/replaced") if has_batches(spark, f"{folder}/replaced") else None
    if before is not None:
        rows = rows.filter(F.col(BATCH) < before)
        replaced = replaced.filter(F.col(BATCH) < before) if replaced is not None else None
    if replaced is not None:
        last = replaced.groupBy(*order).agg(F.max(BATCH).alias("_replaced"))
        rows = rows.join(last, list(order), "left").filter(F.col(BATCH) >= F.coalesce("_replaced", F.lit(0))).drop("_replaced")
    return rows.drop(BATCH)
