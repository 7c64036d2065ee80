"""Session helpers: a builder with sensible defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "formgraph", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured for the jobs.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    runtime, and its skew-join handling splits the partitions of very hot
    submissions. The session time zone is pinned to UTC, although every job
    converts epoch seconds without depending on it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor sees, so the setting is
    required there. Only a local session may do without it and then gets a new
    temporary folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="formgraph-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/formgraph/{name}/{uuid.uuid4().hex}"


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``run_dir`` has named in this run."""
    found = _path(spark, path)
    found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(found, True)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark would write it to, for code in tasks that opens files by itself."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem
    default = files.getDefaultUri(spark.sparkContext._jsc.hadoopConfiguration())
    found = _path(spark, path)
    return path if found.toUri().getScheme() else found.makeQualified(default, _path(spark, "/")).toString()
