"""Idempotent micro-batch sinks.

A micro-batch that is replayed after a failure carries the same batch id, so every
output is written to ``<folder>/batch=<id>`` with overwrite: a replay replaces the
batch's files instead of adding them again. Reading the folder gives every batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch"


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Overwrite ``folder/batch=<batch_id>`` with ``df``."""
    df.write.mode("overwrite").format(fmt).save(f"{folder}/{BATCH}={batch_id}")


def has_batches(spark: SparkSession, folder: str, batch: str = "*") -> bool:
    """Whether ``folder`` holds files of a finished batch (or of the one named)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{BATCH}={batch}/part-*")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def last_batch(spark: SparkSession, folder: str) -> int | None:
    """The largest batch id that ``folder`` has a finished batch of (None: none yet)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{BATCH}=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found or []), default=None)


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """All batches written by :func:`write_batch`, with the ``batch`` column."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH} bigint")
    return reader.parquet(folder)


# -- tables kept by micro-batches: a change log with periodic snapshots ------------------------
#
# ``<table>/log/batch=<id>`` holds what batch <id> changed. Every ``snapshot_every`` batches
# the merged table is written to ``<table>/snapshot/batch=<id>`` and, once complete, its id
# to ``<table>/snapshot_index/batch=<id>``. A read merges the latest indexed snapshot with
# the log batches after it, so read cost stays bounded on a long-running stream. Nothing
# is deleted; replays overwrite the same folders.

SNAPSHOT_EVERY = 50


def _latest_snapshot(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    if not has_batches(spark, f"{table}/snapshot_index"):
        return None
    index = spark.read.parquet(f"{table}/snapshot_index")
    if before is not None:
        index = index.filter(F.col(BATCH) < before)
    return index.agg(F.max(BATCH)).first()[0]


def _parts(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame | None:
    """The latest snapshot (as of ``upto``) with the log batches after it."""
    snap = _latest_snapshot(spark, table, upto)
    log = spark.read.parquet(f"{table}/log") if has_batches(spark, f"{table}/log") else None
    if log is not None:
        if snap is not None:
            log = log.filter(F.col(BATCH) > snap)
        if upto is not None:
            log = log.filter(F.col(BATCH) <= upto)
    if snap is None:
        return log
    base = spark.read.parquet(f"{table}/snapshot/{BATCH}={snap}").withColumn(BATCH, F.lit(snap).cast("bigint"))
    return base if log is None else base.unionByName(log)


def _latest_rows(parts: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in parts.columns if c not in keys and c != BATCH]
    latest = parts.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def _summed_rows(parts: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in parts.columns if c not in keys and c != BATCH]
    least = {f.name for f in parts.schema if isinstance(f.dataType, StructType)}
    return parts.groupBy(*keys).agg(*[(F.min if c in least else F.sum)(c).alias(c) for c in values])


def _merge(kind: str):
    return _latest_rows if kind == "upsert" else _summed_rows


def table_handler(table: str, keys: list[str], kind: str = "upsert", snapshot_every: int = SNAPSHOT_EVERY):
    """``foreachBatch`` handler keeping a keyed table: ``kind="upsert"`` replaces a key's row
    with the batch's row, ``kind="sum"`` adds the batch's row to it
    (of structs, the smaller one stays)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{table}/log", batch_id)
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            spark = batch.sparkSession
            merged = _merge(kind)(_parts(spark, table, batch_id), keys)
            merged.write.mode("overwrite").parquet(f"{table}/snapshot/{BATCH}={batch_id}")
            spark.createDataFrame([(batch_id,)], "id bigint").write.mode("overwrite").parquet(
                f"{table}/snapshot_index/{BATCH}={batch_id}")
    return handle


def read_table_state(spark: SparkSession, table: str, keys: list[str], kind: str = "upsert",
                     upto: int | None = None) -> DataFrame:
    """The current table kept by :func:`table_handler` (as of batch ``upto`` when given)."""
    parts = _parts(spark, table, upto)
    if parts is None:
        raise FileNotFoundError(f"nothing has been written to {table}")
    return _merge(kind)(parts, keys)


def table_before(spark: SparkSession, table: str, keys: list[str], batch_id: int,
                 kind: str = "upsert") -> DataFrame | None:
    """The table as it was before micro-batch ``batch_id`` (None when nothing was written);
    a replayed batch therefore sees the same table as its first attempt."""
    if batch_id == 0:
        return None
    parts = _parts(spark, table, batch_id - 1)
    return None if parts is None else _merge(kind)(parts, keys)
