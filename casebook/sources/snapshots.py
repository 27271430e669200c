"""Stage tables stored under a run key and reused when already complete.

A stage is written into a fresh attempt folder; Spark's commit protocol marks
the folder complete only when every task has committed. Reuse reads the
oldest complete attempt, so a run stopped midway is simply ignored and a
rerun yields the same rows once, never twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.text import year_int
from casebook.operators import sheets
from casebook.sources.storage import committed_attempts, work_root, write_parquet
from casebook.sources.tables import Tables


def source_digest(path: str) -> str:
    """A short, stable name for an input folder, so stages of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def snapshot_table(df: DataFrame, parent: str, partition_by: list[str] | None = None) -> DataFrame:
    """The complete stage table under ``parent``: reused if one exists, else written now and read back."""
    spark = df.sparkSession
    done = committed_attempts(spark, parent)
    path = done[0] if done else write_parquet(df, parent, partition_by)
    stored = spark.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns)


def register_run_key(register: DataFrame, workbook_col: str = "workbook") -> str:
    """Run key of the newest workbook the register lines came from ('register' when none is dated)."""
    latest = sheets.latest_snapshot(register.select(F.col(workbook_col).alias("path")).distinct()).collect()
    return latest[0]["run_key"] if latest else "register"


def snapshot_register(spark: SparkSession, folder: str, run_key: str | None = None,
                      root: str | None = None) -> DataFrame:
    """Store the raw register as a stage table under a run key, partitioned by integer year, and return it.

    Every line is kept unchanged, with ``reg_year_int`` the integer of the
    trimmed year text. An existing complete table for the run key is returned
    without rebuilding. The default root is a folder per input under the work
    root, so stages of different inputs never mix.
    """
    reg = Tables(spark, folder).case_register
    key = run_key or register_run_key(reg)
    base = root.rstrip("/") if root else f"{work_root(spark)}/stages/{source_digest(folder)}"
    cols = reg.columns
    staged = reg.select("src_row", year_int("reg_year").alias("reg_year_int"), *[c for c in cols if c != "src_row"])
    return snapshot_table(staged, f"{base}/{key}/raw_register", partition_by=["reg_year_int"])
