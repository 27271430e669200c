"""Streaming upsert of register lines: keep, per case identity, the most recently captured line.

Register lines arrive as files. A Structured Streaming aggregation keyed by
case identity keeps the best line and the line count in the state store; the
checkpoint makes restarts resume exactly where they stopped. Every
micro-batch appends the identities it changed to a change table (one
committed folder per batch), and the upserted table is the latest change of
each identity. Once enough batches have gathered, their latest changes are
written as one base table, so reading never goes through the whole history.
The stream notes the size and time of the files it reads. When one of them was
replaced or removed, everything is read again into a new version of the state,
for a stream by itself never returns to a file it has read. Late lines, captured years after their year, still replace
older ones: there is deliberately no watermark, because no line may be
dropped. State therefore holds one small row per identity; on a cluster use
the RocksDB state store provider for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.text import is_present, strip
from casebook.operators.cleaning import with_record_ids
from casebook.sources.snapshots import source_digest
from casebook.sources.storage import child_dirs, committed_attempts, is_directory, materialise, new_attempt, work_root, write_parquet
from casebook.sources.tables import table_path

IDENTITY = ("year", "tb_id")
#: Batches after which the changes are gathered into a new base table.
BATCHES_PER_BASE = 16
CHANGE = "year int, tb_id string, src_row bigint, captured_at timestamp, n_versions bigint, batch_id bigint"


def identity_lines(lines: DataFrame) -> DataFrame:
    """Lines with a four-digit year and a present number and name, keyed by (year, tb_id)."""
    year = strip("reg_year")
    keep = year.rlike(r"^[0-9]{4}$") & is_present("tb_no") & is_present("name")
    return with_record_ids(lines.filter(keep)).select(
        year.cast("int").alias("year"), "tb_id", "src_row", "captured_at")


def latest_per_identity(lines: DataFrame) -> DataFrame:
    """Per identity: the line with the greatest captured_at (ties to the greatest src_row) and the line count.

    Works on a stream (as a stateful aggregation) and on a table alike.
    """
    best = F.max(F.struct("captured_at", "src_row")).alias("best")
    return identity_lines(lines).groupBy(*IDENTITY).agg(best, F.count(F.lit(1)).alias("n_versions")).select(
        *IDENTITY, F.col("best.src_row").alias("src_row"), F.col("best.captured_at").alias("captured_at"),
        "n_versions")


def _append_changes(spark: SparkSession, changes: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parent = f"{changes}/batch={batch_id}"
        if committed_attempts(spark, parent):
            return  # this batch was committed before a restart; replaying it must not add rows again
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(new_attempt(parent))
    return write


def _numbered(spark: SparkSession, parent: str) -> dict[int, str]:
    """The folders ``name=number`` of ``parent`` by number."""
    return {int(path.rsplit("=", 1)[1]): path for path in child_dirs(spark, parent) if "=" in path.rsplit("/", 1)[1]}


def _committed(spark: SparkSession, parent: str, after: int = -1) -> dict[int, str]:
    """The first committed attempt in each numbered folder of ``parent`` beyond ``after``."""
    done = {number: committed_attempts(spark, path) for number, path in _numbered(spark, parent).items() if number > after}
    return {number: attempts[0] for number, attempts in done.items() if attempts}


def latest_changes(spark: SparkSession, state: str) -> tuple[DataFrame, int]:
    """The latest change of every identity, and how many batches lie beyond the newest base table."""
    upto, stored = max(_committed(spark, f"{state}/base").items(), default=(-1, None))
    batches = _committed(spark, f"{state}/changes", upto)
    paths = [path for path in (stored, *batches.values()) if path]
    if not paths:
        return spark.createDataFrame([], CHANGE), 0
    latest = spark.read.schema(CHANGE).parquet(*paths).groupBy(*IDENTITY).agg(
        F.max_by(F.struct("src_row", "captured_at", "n_versions", "batch_id"), "batch_id").alias("_c"))
    return latest.select(*IDENTITY, "_c.*"), len(batches)


def upserted_table(spark: SparkSession, state: str) -> DataFrame:
    """The upserted table: the latest committed change of every identity."""
    return latest_changes(spark, state)[0].drop("batch_id")


def gather_changes(spark: SparkSession, state: str, batches_per_base: int = BATCHES_PER_BASE) -> None:
    """Write the latest changes as a new base table if enough batches lie beyond the last one."""
    latest, batches = latest_changes(spark, state)
    if batches >= batches_per_base:
        upto = max(_committed(spark, f"{state}/changes"))
        write_parquet(latest, f"{state}/base/upto={upto}")


def current_state(spark: SparkSession, source: str, root: str) -> str:
    """The state folder for a source: the newest version, or a new one if a file it has read is no longer the same.

    The files the source holds now are noted in it.
    """
    files = materialise(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
                        .select("path", "length", "modificationTime"))
    version = max(_numbered(spark, root), default=0)
    noted = list(_committed(spark, f"{root}/version={version}/files").values())
    if noted:
        read = spark.read.schema(files.schema).parquet(*noted)
        if not read.join(files, files.columns, "left_anti").isEmpty():
            version, noted = version + 1, []
        else:
            files = files.join(read, files.columns, "left_anti")
    state = f"{root}/version={version}"
    if not files.isEmpty():
        write_parquet(files, f"{state}/files/list={len(child_dirs(spark, f'{state}/files'))}")
    return state


def line_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Register lines of a Parquet table as a file stream, in arrival (file modification) order.

    A table stored as a folder streams its files; a table stored as one file
    streams from its folder, filtered to that file's name.
    """
    schema = spark.read.parquet(table).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, table):
        return reader.parquet(table)
    folder, name = table.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def register_upsert_stream(spark: SparkSession, folder: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the register's lines into a table keyed by (year, tb_id) and return that table.

    Runs every available file through the stream (resuming from the checkpoint
    after a stop) and returns the upserted table. A replaced or removed file
    makes it start over from all files.
    """
    source = table_path(folder, "case_register")
    base = root.rstrip("/") if root else f"{work_root(spark)}/streams/register_upsert/{source_digest(source)}"
    state = current_state(spark, source, base)
    query = (
        latest_per_identity(line_stream(spark, source, max_files_per_trigger)).writeStream
        .outputMode("update")
        .option("checkpointLocation", f"{state}/checkpoint")
        .foreachBatch(_append_changes(spark, f"{state}/changes"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    gather_changes(spark, state)
    return upserted_table(spark, state)
