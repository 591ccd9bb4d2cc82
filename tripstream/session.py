"""Session-level helpers: shared scratch folders and sizing settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``.  Only a local session
    that names none gets a fresh local folder; a cluster session without a
    shared folder is an error, since a lost executor's output must stay
    readable by the others.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="tripstream-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    return f"{base}/{purpose}-{uuid.uuid4().hex}"


def table(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a table folder."""
    return os.path.join(folder, f"{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Iterative jobs call this every few rounds so a lost executor recomputes
    from the checkpoint, not from the start of the loop.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file on any Hadoop-supported file system."""
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one entry."""
    return bool(list_names(spark, path))
