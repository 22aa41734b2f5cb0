"""Session settings the engine relies on, and where durable scratch state lives."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the engine expects. All timestamps are UTC; JSON documents
# follow the usual "last key wins" rule; Arrow batches that carry whole payload
# bodies into Python workers are bounded by bytes, not only by row count. A worker holds
# a few batches at once, so small ones keep its memory the same whatever the input's size.
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 1024 * 1024),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the engine's runtime settings to an existing session."""
    for key, value in ENGINE_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings (for example the state store provider once a stream
            # has run) cannot change on a live session; they then keep their value.
            pass
    return spark


def local_session(app_name: str = "snapdock", cores: str = "*",
                  shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the engine's settings, for tests and single-machine runs.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``, the shared folder for landed
    tables, stream checkpoints and lineage cuts.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in ENGINE_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Landed tables, stream checkpoints and lineage cuts go below it, so they survive
    the loss of any executor. The setting is read from the session; callers that run
    without one (tests) must set it first.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder "
                               "every executor can reach")
        # A single-machine session without a shared folder: its own scratch folder
        # is shared by construction, as every task runs in this one process tree.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snapdock-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` writes below the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/lineage")
    return base


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    if is_local_path(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Cuts the lineage like ``checkpoint()``, but computes the input a single time
    (an eager RDD checkpoint runs it once to count and again to save). Used for the
    small per-read and per-table tables that several later branches of a job read.
    """
    spark = df.sparkSession
    path = fresh_subdir(spark, f"materialized/{purpose}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def remove_written(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller got from ``fresh_subdir`` and wrote in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
