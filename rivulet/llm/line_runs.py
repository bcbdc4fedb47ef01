"""Drop lines that many documents share, by an index of line hashes kept as sorted runs.

Navigation, disclaimers and other boilerplate repeat line by line across documents that are
otherwise different. The documents are taken in batches, from the largest ids to the
smallest. The index holds every line hash once, with the document that keeps the line, in
runs: tables bucketed and sorted by hash. A new batch is shuffled once, merge-anti-joined
with every run (which stay where they are), and adds the hashes that none of them has as a
run of its own. Whenever a level holds ``fanout`` runs, they are rewritten as one run of the
next level, so a batch meets few runs however many came before it.

Only built-in expressions are used, so whole texts stay inside Spark's own row format.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text_columns import saved
from rivulet.session import run_dir

#: Characters that do not count at the ends of a line.
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Two hashes name a line: 96 bits, so that different lines are not taken for equal.
HASHES = ["hash_a", "hash_b"]
ROWS_PER_BUCKET = 5_000_000
#: A line in more than one in so many of all lines counts as hot; there are fewer hot lines than this.
HOT_LINES = 10_000


class LineRuns:
    """Line hashes with the document that keeps each line, as levelled runs in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int, fanout: int = 3) -> None:
        self.spark, self.folder, self.buckets, self.fanout = spark, folder, buckets, fanout
        self.levels: list[list[str]] = []

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def write(self, rows: DataFrame) -> str:
        """A table of ``rows``, bucketed and sorted by hash, in a folder of its own."""
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.write.bucketBy(self.buckets, *HASHES).sortBy(*HASHES)
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        return name

    def unseen(self, rows: DataFrame) -> DataFrame:
        """The rows whose hashes no run holds."""
        for run in self.runs():
            rows = rows.join(run.hint("merge"), HASHES, "left_anti")
        return rows

    def add(self, name: str) -> None:
        """Take a table of :meth:`write`, whose hashes no run holds, as the newest run, and merge full levels."""
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(name)
            if len(self.levels[level]) < self.fanout:
                return
            merged, *others = [self.spark.table(n) for n in self.levels[level]]
            for other in others:
                merged = merged.unionByName(other)
            name = self.write(merged.repartition(self.buckets, *HASHES))
            self.forget(self.levels[level])
            self.levels[level] = []
            level += 1

    def forget(self, names: list[str]) -> None:
        """Take tables out of the session's catalog; their files stay."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case; other letters stay as they are."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(F.translate(trimmed, UPPER, LOWER))


def long_lines(documents: DataFrame, min_chars: int, batches: int) -> DataFrame:
    """Hashes and places of all lines of ``min_chars`` or more, in ``batches`` of falling document ids."""
    shares = F.array(*[F.lit(k / batches) for k in range(1, batches)])
    cuts = (documents.agg(F.percentile_approx("_id", shares, F.lit(1000))).first()[0] or []) if batches > 1 else []
    batch = sum((F.when(F.col("_id") > cut, 0).otherwise(1) for cut in cuts), F.lit(0))
    lines = documents.select("_id", "_text_hash", batch.alias("batch"), F.posexplode(F.split("_text", "\n")).alias("place", "line"))
    kept = lines.filter((F.octet_length("line") >= min_chars) & (F.char_length(F.btrim("line", F.lit(BLANKS))) >= min_chars))
    key = line_key(F.col("line"))
    return kept.select("batch", F.xxhash64(key).alias("hash_a"), F.hash(key).alias("hash_b"), "_id", "_text_hash", "place")


def shared_lines(lines: DataFrame, batches: int, min_documents: int, total: int) -> DataFrame:
    """Hashes of the lines that ``min_documents`` or more hold, with their number and the largest document id."""
    spark = lines.sparkSession
    buckets = max(spark.sparkContext.defaultParallelism, math.ceil(total / ROWS_PER_BUCKET))
    index = LineRuns(spark, run_dir(spark, "line_runs"), buckets)
    again = []
    for batch in range(batches):
        held = (lines.filter(F.col("batch") == batch).groupBy(*HASHES)
                .agg((F.count_distinct("_id") + F.max(F.col("_id").isNull().cast("int"))).alias("documents"), F.max("_id").alias("keeper")))
        own = index.write(held)
        if index.levels:
            fresh = index.write(index.unseen(spark.table(own)))
            # Lines that a document with a larger id keeps only add to the number of its holders.
            seen = spark.table(own).join(spark.table(fresh).hint("merge"), HASHES, "left_anti")
            again.append(saved(seen.select(*HASHES, "documents"), "lines_seen_again"))
            index.forget([own])
            own = fresh
        index.add(own)
    found = []
    for run in index.runs():
        if again:
            more = again[0]
            for other in again[1:]:
                more = more.unionByName(other)
            more = more.groupBy(*HASHES).agg(F.sum("documents").alias("_more"))
            run = run.join(more, HASHES, "left").withColumn("documents", F.col("documents") + F.coalesce("_more", F.lit(0)))
        found.append(run.filter(F.col("documents") >= min_documents).select(*HASHES, "documents", "keeper"))
    shared = found[0]
    for other in found[1:]:
        shared = shared.unionByName(other)
    shared = saved(shared, "shared_lines")
    index.forget([name for level in index.levels for name in level])
    return shared


def drop_shared_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 40,
                      min_documents: int = 5, batches: int = 4) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``: the text without lines that many documents share.

    Lines end at a newline and are compared without blanks at their ends and without regard
    to the case of A-Z. A line of at least ``min_chars`` characters that at least
    ``min_documents`` documents hold stays only in the one with the largest ``key``, a number.

    A null or empty text is one empty line. Rows with the same key count as one document, and
    those without a key as one document with the smallest key. An empty table gives no rows.
    Other columns are kept; those named like a new one are left out.
    """
    new = ["n_lines", "n_dropped", "kept_text"]
    kept = [f"`{c}`" for c in documents.columns if c.lower() not in new]
    texts = documents.select(F.struct(*kept).alias("_row"), F.col(f"`{key}`").alias("_id"),
                             F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    texts = texts.withColumn("_text_hash", F.xxhash64("_text"))
    lines = saved(long_lines(texts.drop("_row"), min_chars, batches), "long_lines")
    total = lines.count()
    shared = shared_lines(lines, batches, min_documents, total)

    # Lines held by a large share of all documents are few, so they go to every task; the others are joined by hash.
    hot = F.broadcast(shared.filter(F.col("documents") > total / HOT_LINES))
    others = lines.join(hot, HASHES, "left_anti").join(shared.filter(F.col("documents") <= total / HOT_LINES), HASHES)
    dropped = lines.join(hot, HASHES).unionByName(others).filter(~F.col("_id").eqNullSafe(F.col("keeper")))
    places = dropped.groupBy(F.col("_id").alias("_other"), F.col("_text_hash").alias("_other_hash")).agg(
        F.collect_set("place").alias("_places"))

    joined = texts.join(places, F.col("_id").eqNullSafe(F.col("_other")) & (F.col("_text_hash") == F.col("_other_hash")), "left")
    n_lines = F.length("_text") - F.length(F.replace("_text", F.lit("\n"), F.lit(""))) + 1
    stay = F.array_except(F.sequence(F.lit(0), n_lines.cast("int") - 1), F.col("_places"))
    # The lines are bound to a name first: each is then found by its place without splitting the text again.
    rest = F.transform(F.array(F.split("_text", "\n")), lambda all_lines: F.array_join(
        F.transform(stay, lambda place: F.get(all_lines, place)), "\n"))[0]
    return joined.select("_row.*", n_lines.cast("long").alias("n_lines"),
                         F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_dropped"),
                         F.when(F.col("_places").isNull(), F.col("_text")).otherwise(rest).alias("kept_text"))
