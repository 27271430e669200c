"""Stage tables and review files on the cluster's shared storage.

Jobs that publish a table or a review file write under a work root: an
explicit folder, else the folder the cluster names in ``spark.checkpoint.dir``.
Every write goes to a fresh attempt folder and counts only once Spark's commit
protocol has marked it complete (``_SUCCESS``), so a job stopped midway leaves
nothing that a later run mistakes for a finished table, and nothing is ever
deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def work_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder stage tables go under: ``root`` if given, else the session's checkpoint folder."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("no work root: pass one or set spark.checkpoint.dir to a shared folder")
    return configured.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_attempts(spark: SparkSession, parent: str) -> list[str]:
    """Attempt folders under ``parent`` that hold a commit marker, oldest commit first."""
    fs, p, jvm = _fs(spark, parent)
    if not fs.exists(p):
        return []
    done = []
    for status in fs.listStatus(p):
        if not status.isDirectory():
            continue
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
        if fs.exists(marker):
            done.append((fs.getFileStatus(marker).getModificationTime(), status.getPath().toString()))
    return [path for _, path in sorted(done)]


def child_dirs(spark: SparkSession, parent: str) -> list[str]:
    """Sub-folders of ``parent`` (none when it does not exist)."""
    fs, p, _ = _fs(spark, parent)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def new_attempt(parent: str) -> str:
    """A fresh, never-used attempt folder under ``parent``."""
    return f"{parent.rstrip('/')}/attempt={uuid.uuid4().hex}"


def write_csv(df: DataFrame, parent: str, null_value: str = "", skip_empty: bool = False) -> str | None:
    """Write ``df`` as CSV with a header into a new attempt folder; returns it (None when skipped).

    Review files write NULL as ``null_value`` (empty by default). With
    ``skip_empty`` an empty result writes nothing, as for error logs.
    """
    if skip_empty and df.isEmpty():
        return None
    target = new_attempt(parent)
    df.write.option("header", True).option("nullValue", null_value).option("emptyValue", "").csv(target)
    return target


def write_parquet(df: DataFrame, parent: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet into a new attempt folder and return it.

    Every task sorts its rows by ``partition_by`` before it writes them. The rows
    are first balanced into tasks of Spark's advisory size, else a task would
    have to sort all that it read, however much that is.
    """
    target = new_attempt(parent)
    if partition_by:
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(target)
    else:
        df.write.parquet(target)
    return target


def materialise(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` once to the session's checkpoint folder and read it from there.

    Used where one costly intermediate feeds several outputs. The checkpoint
    folder is the one the cluster configures; it is derived from the work root
    only when the context has none yet.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
