"""Session helpers: a tuned local session for tests and scripts, and the
checkpoint folder that jobs use to cut lineage and keep streaming progress."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in the library: UTC timestamps, adaptive
# execution (coalescing small shuffles, splitting skewed join partitions) and
# Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "benchlab", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is read as is.
    When it is unset, a local session gets a fresh folder, set as the context's
    checkpoint folder so that later calls agree. On a cluster each machine would
    write to its own disk, so an unset folder is an error there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current is None:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="benchlab-ckpt-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path and file system: a path without a scheme lies in the default one."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = _file_system(spark, path)
    return fs.exists(found)


def make_folder(spark: SparkSession, path: str) -> None:
    found, fs = _file_system(spark, path)
    fs.mkdirs(found)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    found, fs = _file_system(spark, pattern)
    return [str(x.getPath().toString()) for x in fs.globStatus(found) or []]


def ensure_absent(path: str) -> None:
    """Refuse to write into an existing output folder."""
    if path_exists(SparkSession.active(), path):
        raise FileExistsError(f"output path already exists: {path}")


TARGET_PARTITION_BYTES = 64 * 1024 * 1024
# Repetitive rows compress so well that few bytes can hold many millions of them.
TARGET_PARTITION_ROWS = 250_000


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (Hadoop file system)."""
    found, fs = _file_system(spark, path)
    return int(fs.getContentSummary(found).getLength())


def materialize(spark: SparkSession, df, name: str, target_bytes: int = TARGET_PARTITION_BYTES):
    """Write ``df`` once as Parquet under the checkpoint folder and read it back
    in partitions of about ``target_bytes``, or fewer where that is more than
    TARGET_PARTITION_ROWS rows.

    This cuts the lineage (a lost executor re-reads the written files instead
    of recomputing the plan) and, unlike an RDD checkpoint of an unpersisted
    plan, computes the input only once. Sizing partitions by bytes keeps
    iterative fits from paying per-task overhead on tiny partitions while
    large inputs still spread over the whole cluster.
    """
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    out = spark.read.parquet(path)
    wanted, found = max(1, -(-path_bytes(spark, path) // target_bytes)), out.rdd.getNumPartitions()
    if wanted < found:
        wanted = max(wanted, -(-out.count() // TARGET_PARTITION_ROWS))
    return out.coalesce(wanted) if wanted < found else out
