"""Worksheet jobs: recover the raw register from uploaded workbook cells.

All year sheets of all workbooks are handled at once: every step is keyed by
(path, sheet) or (path, sheet, row), so the work spreads over sheets and rows
and never gathers a sheet into a single task. The checks that guard the
ingest (row counts, empty columns, missing anchors, duplicate keys) run on the
recovered table and are reported beside it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casebook.functions.text import first_digits
from casebook.operators import changes, quality, sheets
from casebook.operators.cleaning import with_record_ids
from casebook.sources import workbooks
from casebook.sources.storage import materialise, work_root, write_csv, write_parquet
from casebook.sources.tables import Tables

log = logging.getLogger(__name__)


def year_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets named by a four-digit year, tagged with that year."""
    return sheets.year_sheets(Tables(spark, folder).sheet_cells)


def data_start_row(spark: SparkSession, folder: str) -> DataFrame:
    """First data row of each year sheet, found from the number, name and sex anchors."""
    cells = Tables(spark, folder).sheet_cells
    return sheets.data_start_row(cells, sheets.year_sheets(cells))


def data_end_row(spark: SparkSession, folder: str) -> DataFrame:
    """Last data row of each year sheet: before the first gap of three or more blank key cells."""
    cells = Tables(spark, folder).sheet_cells
    starts = sheets.data_start_row(cells, sheets.year_sheets(cells))
    return sheets.data_end_row(cells, starts)


def header_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One flattened header name per sheet column, from the text cells above the data."""
    cells = Tables(spark, folder).sheet_cells
    starts = sheets.data_start_row(cells, sheets.year_sheets(cells))
    return sheets.header_flatten(cells, starts)


def _ranges(cells: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    ys = sheets.year_sheets(cells)
    starts = sheets.data_start_row(cells, ys)
    ends = sheets.data_end_row(cells, starts)
    headers = sheets.header_flatten(cells, starts)
    return ys, ends, headers, sheets.sheet_summary(ends, ys, headers)


def sheet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per year sheet: detected range, row count and header width with its column letter."""
    return _ranges(Tables(spark, folder).sheet_cells)[3]


def schema_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue field list in force for each year sheet."""
    t = Tables(spark, folder)
    return sheets.schema_as_of(sheets.year_sheets(t.sheet_cells), t.column_catalogue)


def header_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Each sheet column's flattened header beside the catalogue field expected there."""
    t = Tables(spark, folder)
    ys, ends, headers, summary = _ranges(t.sheet_cells)
    schema = sheets.schema_as_of(ys, t.column_catalogue)
    return sheets.header_verification(summary, headers, schema)


def recover_register(cells: DataFrame, catalogue: DataFrame,
                     reuse: bool = False) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(raw register, sheet summary, header verification, expected content) from workbook cells and the catalogue.

    With ``reuse`` the per-sheet summary and field lists, which are bounded by
    sheets x fields, are checkpointed once so every output reads them instead
    of recomputing the range detection over all cells.
    """
    ys, ends, headers, summary = _ranges(cells)
    schema = sheets.schema_as_of(ys, catalogue)
    if reuse:
        summary, schema = materialise(summary), materialise(schema)
    versioned = summary.join(schema.select("path", "sheet").distinct(), ["path", "sheet"], "left_semi")
    ranges = versioned.select("path", "sheet", F.col("year").alias("reg_year"), "start_row", "end_row")
    fields = sheets.catalogue_field_order(catalogue)
    raw = sheets.extract_records(cells, ranges, schema, fields)
    return raw, summary, sheets.header_verification(summary, headers, schema), sheets.expected_content(cells, ranges, schema)


def row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Recovered rows against the sum of detected range sizes; fails the job on a mismatch."""
    t = Tables(spark, folder)
    raw, summary, *_ = recover_register(t.sheet_cells, t.column_catalogue)
    versioned = summary.join(sheets.schema_as_of(sheets.year_sheets(t.sheet_cells), t.column_catalogue)
                             .select("path", "sheet").distinct(), ["path", "sheet"], "left_semi")
    check = quality.row_count_check(raw, versioned.select(F.col("row_count").alias("expected")))
    quality.require_true(check, "ok", "recovered register rows differ from the detected ranges")
    return check


def ingest_register(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Recover the raw register from all workbook cells and publish it with its audits.

    Writes the sheet summary and header verification as review CSVs, and the raw
    register once as Parquet partitioned by year. Its rows and filled cells are
    counted on the way and must equal those of the detected ranges; only then is
    the table published, by an entry under ``ingest/published``. Entirely empty
    columns, missing anchors and duplicate keys are logged for reviewers.
    Returns the written table.
    """
    t = Tables(spark, folder)
    raw, summary, verification, expected = recover_register(t.sheet_cells, t.column_catalogue, reuse=True)
    root = work_root(spark, out)
    write_csv(summary, f"{root}/ingest/sheet_summary")
    write_csv(verification, f"{root}/ingest/header_verification")
    written = Observation()
    filled = F.size(F.array_compact(F.array(*[F.col(f"`{c}`") for c in raw.columns if c not in sheets.ROW_KEY])))
    counted = raw.observe(written, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(filled), F.lit(0)).alias("cells"))
    path = write_parquet(counted, f"{root}/ingest/raw_register", partition_by=["reg_year"])
    found, wanted = written.get, expected.first().asDict()
    if found != wanted:
        raise quality.CheckFailed(f"recovered register holds {found}, but the detected ranges hold {wanted}")
    write_parquet(spark.createDataFrame([(path, found["rows"])], "path string, n_rows bigint"), f"{root}/ingest/published")
    stored = spark.read.schema(raw.schema).parquet(path)
    empty = [r["column_name"] for r in quality.empty_columns(stored).collect()]
    if empty:
        log.warning("register columns with no value at all: %s", ", ".join(empty))
    with_year = stored.withColumn("reg_year", F.col("reg_year").cast("string"))
    write_csv(quality.missing_anchors(with_year), f"{root}/ingest/missing_anchors")
    write_csv(quality.duplicate_keys(with_year), f"{root}/ingest/duplicate_keys", skip_empty=True)
    return stored.select(*raw.columns)


def workbook_cells(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every filled cell of all uploaded workbooks; files that cannot be read are listed in a review CSV."""
    cells = materialise(workbooks.workbook_cells(Tables(spark, folder).workbook_files))
    write_csv(cells.where("sheet is null").select("file_id", "path"), f"{work_root(spark, out)}/ingest/unreadable_files", skip_empty=True)
    return cells.where("sheet is not null")


def register_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What changed between the two latest snapshots of each site's register, field by field."""
    t = Tables(spark, folder)
    cells = materialise(workbooks.workbook_cells(t.workbook_files))
    readable = t.workbook_files.select("file_id", "path").join(cells.where("sheet is null"), "file_id", "left_anti")
    snapshots = materialise(changes.last_snapshots(readable))
    # Several files may share a path, so each is read under its number.
    chosen = cells.join(snapshots.select("file_id"), "file_id", "left_semi").withColumn("path", F.col("file_id").cast("string"))
    register, *_ = recover_register(chosen.where("sheet is not null"), t.column_catalogue, reuse=True)
    lines = with_record_ids(register.where(first_digits("tb_no").isNotNull()).withColumn("_year", F.col("reg_year").cast("string")), year="_year")
    lines = lines.join(snapshots, F.col("path") == F.col("file_id").cast("string"))
    return changes.line_changes(lines, [c for c in register.columns if c not in sheets.ROW_KEY])


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest register workbook among the uploaded files, with its run key."""
    cells = Tables(spark, folder).sheet_cells
    return sheets.latest_snapshot(cells.select("path").distinct())
