"""Recover register tables from workbook cells.

Workbook cells arrive as a sparse long table ``(path, sheet, row_idx, col_idx,
cell_value, is_text)``. Each step below is a grouping or join keyed by sheet
and row, so all sheets of all workbooks are processed at once and no sheet is
ever gathered into a single task: range detection uses partial aggregates and
an anti-join instead of a window over a whole sheet, and the final layout is a
pivot shuffled by (path, sheet, row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.text import column_letter, reads_as_number, strip, whole_positive_number

SHEET = ("path", "sheet")
# Columns of the recovered register that say where a line stood.
ROW_KEY = (*SHEET, "reg_year", "row_idx")
# A file's name in its path, and the snapshot date in the name.
FILE_NAME = r"([^/]*)$"
SIX_DIGITS = r"([0-9]{6})"
# Start-row search: rows scanned, anchor columns (number, name, sex) and accepted sex marks.
START_SCAN_ROWS = 20
NUMBER_COL, NAME_COL, SEX_COL = 3, 4, 5
SEX_MARKS = ("m", "f", "male", "female")
# Blank key cells that end the data, and the widest header scanned.
END_GAP = 3
HEADER_MAX_COL = 100


def year_sheets(cells: DataFrame) -> DataFrame:
    """Distinct (path, sheet) whose trimmed name is exactly four ASCII digits, with that ``reg_year``."""
    name = strip("sheet")
    return cells.select(*SHEET).distinct().filter(name.rlike(r"^[0-9]{4}$")).withColumn(
        "reg_year", strip("sheet").cast("int"))


def data_start_row(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """First row among the top rows where the number, name and sex anchors all qualify."""
    top = cells.filter((F.col("row_idx") <= START_SCAN_ROWS) & F.col("col_idx").isin(NUMBER_COL, NAME_COL, SEX_COL))
    top = top.join(sheets.select(*SHEET), list(SHEET), "left_semi")
    v = F.col("cell_value")
    col = F.col("col_idx")
    name_ok = (F.char_length(strip(v)) >= 2) & ~reads_as_number(v)
    sex_ok = F.coalesce(F.lower(strip(v)).isin(*SEX_MARKS), F.lit(False))
    rows = top.groupBy(*SHEET, "row_idx").agg(
        F.bool_or((col == NUMBER_COL) & whole_positive_number(v)).alias("_num"),
        F.bool_or((col == NAME_COL) & F.coalesce(name_ok, F.lit(False))).alias("_name"),
        F.bool_or((col == SEX_COL) & sex_ok).alias("_sex"))
    ok = rows.filter(F.col("_num") & F.col("_name") & F.col("_sex"))
    return ok.groupBy(*SHEET).agg(F.min("row_idx").cast("int").alias("start_row"))


def data_end_row(cells: DataFrame, starts: DataFrame, gap: int = END_GAP) -> DataFrame:
    """Last data row: the key row before the first run of ``gap`` or more blank key cells.

    A key row r ends the data when none of r+1..r+gap holds a key cell and a
    later key row exists; without such a row the data ends at the sheet's last
    row. Computed with an anti-join against rows "covered" by a following key
    row, so no sheet is ordered inside a single task.
    """
    st = starts.select(*SHEET, "start_row")
    keys = cells.filter((F.col("col_idx") == NUMBER_COL) & (strip("cell_value") != "")) \
        .select(*SHEET, F.col("row_idx").alias("r")).join(st, list(SHEET)).filter(F.col("r") >= F.col("start_row")) \
        .select(*SHEET, "r").distinct()
    covered = keys.select(*SHEET, F.explode(F.sequence(F.col("r") - gap, F.col("r") - 1)).alias("r"))
    last_key = keys.groupBy(*SHEET).agg(F.max("r").alias("_last_key"))
    gaps = keys.join(covered, list(SHEET) + ["r"], "left_anti").join(last_key, list(SHEET)) \
        .filter(F.col("r") < F.col("_last_key")).groupBy(*SHEET).agg(F.min("r").alias("_gap_end"))
    last_row = cells.join(st, list(SHEET), "left_semi").groupBy(*SHEET).agg(F.max("row_idx").alias("_last_row"))
    out = starts.select(*SHEET, "start_row").join(gaps, list(SHEET), "left").join(last_row, list(SHEET), "left")
    return out.select(*SHEET, "start_row", F.coalesce("_gap_end", "_last_row").cast("int").alias("end_row"))


def header_flatten(cells: DataFrame, starts: DataFrame, max_col: int = HEADER_MAX_COL) -> DataFrame:
    """Text header cells above the data, joined top to bottom with '_' per column; spaces become '_'."""
    st = starts.select(*SHEET, "start_row")
    h = cells.filter(F.col("is_text") & F.col("col_idx").between(1, max_col) & (strip("cell_value") != "")) \
        .join(st, list(SHEET)).filter(F.col("row_idx") < F.col("start_row"))
    g = h.groupBy(*SHEET, "col_idx").agg(
        F.array_sort(F.collect_list(F.struct("row_idx", strip("cell_value").alias("v")))).alias("_parts"))
    header = F.regexp_replace(F.array_join(F.transform("_parts", lambda p: p["v"]), "_"), " ", "_")
    return g.select(*SHEET, F.col("col_idx").cast("int"), header.alias("header"))


def sheet_summary(ends: DataFrame, sheets: DataFrame, headers: DataFrame) -> DataFrame:
    """Per sheet with a start row: year, range, row count, header width and its column letter."""
    width = headers.groupBy(*SHEET).agg(F.max("col_idx").alias("col_count"))
    j = ends.join(sheets, list(SHEET)).join(width, list(SHEET), "left")
    return j.select(*SHEET, F.col("reg_year").alias("year"), "start_row", "end_row",
                    (F.col("end_row") - F.col("start_row") + 1).cast("int").alias("row_count"),
                    F.col("col_count").cast("int"), column_letter(F.col("col_count")).alias("last_col_head_ref"))


def schema_as_of(sheets: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Backward as-of join: each sheet takes the field list of the latest catalogue year not after its own.

    Blank fields are dropped and positions close up. Catalogue versions are a
    handful of rows, so the range join runs against a broadcast side.
    """
    fields = catalogue.filter(strip("field") != "").select(
        F.col("schema_year").cast("int").alias("schema_year"), "field_pos", F.col("field"))
    w = Window.partitionBy("schema_year").orderBy("field_pos", "field")
    fields = fields.withColumn("field_pos", F.row_number().over(w).cast("int"))
    versions = F.broadcast(catalogue.select(F.col("schema_year").cast("int").alias("_v")).distinct())
    pick = sheets.join(versions, F.col("_v") <= F.col("reg_year")).groupBy(*SHEET, "reg_year").agg(
        F.max("_v").alias("schema_year"))
    return pick.join(fields, "schema_year").select(*SHEET, "reg_year", "schema_year", "field_pos", "field")


def header_verification(summary: DataFrame, headers: DataFrame, schema: DataFrame) -> DataFrame:
    """Each sheet column's flattened header beside the catalogue field expected at that position."""
    n_fields = schema.groupBy(*SHEET).agg(F.max("field_pos").alias("_nf"))
    base = summary.join(n_fields, list(SHEET))
    width = F.greatest(F.coalesce("col_count", F.lit(0)), F.col("_nf"))
    spine = base.select(*SHEET, "year", F.explode(F.sequence(F.lit(1), width)).alias("col_idx"))
    h = headers.select(*SHEET, "col_idx", F.col("header").alias("raw_excel_header"))
    s = schema.select(*SHEET, F.col("field_pos").alias("col_idx"), F.col("field").alias("metadata_fieldname"))
    j = spine.join(h, list(SHEET) + ["col_idx"], "left").join(s, list(SHEET) + ["col_idx"], "left")
    return j.select(*SHEET, "year", F.col("col_idx").cast("int"), column_letter(F.col("col_idx")).alias("excel_ref"),
                    "raw_excel_header", "metadata_fieldname")


def catalogue_field_order(catalogue: DataFrame) -> list[str]:
    """Distinct field names in order of first appearance (earliest schema year, then position).

    This is plan metadata read from the catalogue (a few dozen names), used to
    fix the pivot's output columns.
    """
    first = catalogue.filter(strip("field") != "").groupBy("field").agg(
        F.min(F.struct(F.col("schema_year").cast("int"), F.col("field_pos"))).alias("_o"))
    return [r["field"] for r in first.orderBy("_o").select("field").collect()]


def extract_records(cells: DataFrame, ranges: DataFrame, schema: DataFrame, fields: list[str]) -> DataFrame:
    """One row per sheet row in range (blank rows included), cells named by catalogue position.

    Cells outside the range, beyond the version's field count, or of fields the
    version lacks never appear. Years are unioned by field name through one pivot.
    """
    rng = ranges.select(*SHEET, "reg_year", "start_row", "end_row")
    inside = cells.join(rng, list(SHEET)).filter(F.col("row_idx").between(F.col("start_row"), F.col("end_row")))
    named = inside.join(schema.select(*SHEET, F.col("field_pos").alias("col_idx"), "field"), list(SHEET) + ["col_idx"])
    wide = named.groupBy(*SHEET, "row_idx").pivot("field", fields).agg(F.first("cell_value"))
    spine = ranges.select(*SHEET, "reg_year", F.explode(F.sequence("start_row", "end_row")).alias("row_idx"))
    out = spine.join(wide, list(SHEET) + ["row_idx"], "left")
    return out.select(*SHEET, F.col("reg_year").cast("int"), F.col("row_idx").cast("int"),
                      *[F.col(f"`{f}`").cast("string").alias(f) for f in fields])


def expected_content(cells: DataFrame, ranges: DataFrame, schema: DataFrame) -> DataFrame:
    """One row: the rows the ranges span, and the cells in them that belong to a catalogue field.

    The cells are counted straight from the workbook, not through the recovered table.
    """
    named = schema.select(*SHEET, F.col("field_pos").alias("col_idx")).join(ranges, list(SHEET))
    inside = cells.join(named, [*SHEET, "col_idx"]).where(F.col("row_idx").between(F.col("start_row"), F.col("end_row")))
    rows = ranges.agg(F.coalesce(F.sum(F.col("end_row") - F.col("start_row") + 1), F.lit(0)).cast("long").alias("rows"))
    return rows.crossJoin(inside.agg(F.count("cell_value").alias("cells")))


def snapshot_date(path_col: str) -> Column:
    """The date that the first six digits in a file's name give as ``yymmdd``, or NULL."""
    name = F.regexp_extract(F.col(path_col), FILE_NAME, 1)
    digits = F.regexp_extract(name, SIX_DIGITS, 1)
    year, month, day = (F.substring(digits, start, 2).try_cast("int") for start in (1, 3, 5))
    return F.try_make_timestamp_ntz(2000 + year, month, day, *[F.lit(0)] * 3).cast("date")


def latest_snapshot(files: DataFrame, path_col: str = "path") -> DataFrame:
    """The file whose name carries the latest ``yymmdd`` date, with its run key.

    Only names holding six consecutive digits compete; the first such run is
    the date. Ties go to the smallest path. The run key is the lower-cased
    name without its extension, each run of other characters than a-z and 0-9
    replaced by '_'. No competing file gives no row.
    """
    name = F.regexp_extract(F.col(path_col), FILE_NAME, 1)
    snap_date, competes = snapshot_date(path_col), F.regexp_extract(name, SIX_DIGITS, 1) != ""
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    run_key = F.regexp_replace(F.lower(stem), r"[^a-z0-9]+", "_")
    cands = files.select(F.col(path_col).alias("path"), snap_date.alias("snap_date"), run_key.alias("run_key"),
                         competes.alias("_competes")).filter("_competes")
    return cands.orderBy(F.desc_nulls_last("snap_date"), F.asc("path")).limit(1).select(
        "path", "snap_date", "run_key")


def lookup_sheet(cells: DataFrame, path: str, sheet: str, names: Sequence[str] | None = None) -> DataFrame:
    """A sheet with one header row as a table, every value trimmed and lower-cased.

    The header row is the sheet's first row with a cell; columns take their
    header text (trimmed, lower-cased), or ``names`` by position when given.
    Every later row becomes one row; absent cells are NULL.
    """
    sc = cells.filter((F.col("path") == path) & (F.col("sheet") == sheet))
    tagged = sc.withColumn("_h", sc.select(F.min("row_idx")).scalar())
    if names is None:
        header = tagged.filter(F.col("row_idx") == F.col("_h")).select(
            "col_idx", F.lower(strip("cell_value")).alias("_name"))
        cols = header.orderBy("col_idx").collect()
        names, positions = [r["_name"] for r in cols], [r["col_idx"] for r in cols]
    else:
        positions = list(range(1, len(names) + 1))
    body = tagged.filter(F.col("row_idx") > F.col("_h")).select(
        "row_idx", "col_idx", F.lower(strip("cell_value")).alias("v"))
    wide = body.groupBy("row_idx").pivot("col_idx", positions).agg(F.first("v"))
    return wide.select(*[F.col(f"`{p}`").alias(n) for p, n in zip(positions, names)])
