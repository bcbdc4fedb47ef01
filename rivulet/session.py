"""Session helpers: a tuned session builder and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "rivulet", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, rocksdb_state: bool = True) -> SparkSession:
    """Return a session with adaptive execution on, UTC time and Arrow transfer enabled.

    Streaming state (one record per sensor or word) is kept in RocksDB on local disk
    rather than in executor memory when ``rocksdb_state`` is set, so large key sets fit;
    a checkpoint keeps the provider it was started with. On a cluster leave ``master``
    unset so spark-submit decides; the UI stays off for batch jobs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_code() -> None:
    """Send this package's functions to Python workers by value.

    Operators that run Python on executors (Arrow UDFs, ``mapInArrow``, state functions)
    then work even where the package is not installed on the executors.
    """
    import rivulet
    from pyspark import cloudpickle

    if "rivulet" not in getattr(cloudpickle.cloudpickle, "_PICKLE_BY_VALUE_MODULES", set()):
        cloudpickle.register_pickle_by_value(rivulet)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir).

    Streaming checkpoints, sink folders and lineage cuts all live below it, so they
    survive the loss of any executor. Raises when the session names no such folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        # A single-machine session with no shared folder configured: every task runs on
        # this machine, so a fresh local folder is shared by all of them.
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call sparkContext.setCheckpointDir) "
            "to a folder every executor can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/rivulet/{job}/{uuid.uuid4().hex}"
