"""Per-record cleaning of the raw register.

Every function adds typed, cleaned columns to a register DataFrame with one
projection of native expressions: no shuffle, no Python on executors. The one
table-wide input (the oldest age, for the ten-year age bands) is a scalar
subquery that Spark aggregates map-side and broadcasts as a single value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook import presets
from casebook.functions.dates import parse_age, with_parsed_dates
from casebook.functions.lab import classify_lab_text, classify_resistance_text, resistance_hit
from casebook.functions.text import first_digits, is_present, norm, pad_at_least, strip, year_int


def present_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Columns of ``cols`` that exist in ``df``, in the order given."""
    have = set(df.columns)
    return [c for c in cols if c in have]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and not f.name.startswith("_")]


def norm_col(c: str) -> str:
    """Name of the helper column holding ``norm(c)``."""
    return f"_n_{c}"


def with_norms(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``_n_<col>`` = norm(col) for each column not normalised yet.

    Operators refer to these helpers by name, so a cell is normalised once per
    row however many rules read it.
    """
    todo = {norm_col(c): norm(c) for c in cols if c in df.columns and norm_col(c) not in df.columns}
    return df.withColumns(todo) if todo else df


def in_steps(df: DataFrame, steps: Sequence[tuple[Sequence[str], Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """``df`` with the columns that each of ``steps`` (columns of ``df`` it reads, function) adds.

    A wide row is copied by every join and every projection on its way. So the
    row travels as one packed value, as do the results of each step, and a step
    has only the columns it reads beside them. Helper columns (names starting
    with '_') end with their step. Of a column added twice the later one counts.
    """
    source = {c: f"_row.`{c}`" for c in df.columns}
    out = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"))
    for i, (reads, step) in enumerate(steps):
        packed = out.columns
        reads = [c for c in df.columns if c in set(reads)]
        done = step(out.select(*packed, *[F.col(f"_row.`{c}`").alias(c) for c in reads]))
        added = [c for c in done.columns if c not in reads and not c.startswith("_")]
        out = done.select(*packed, F.struct(*added).alias(f"_step{i}"))
        source |= {c: f"_step{i}.`{c}`" for c in added}
    return out.select(*[F.col(path).alias(c) for c, path in source.items()])


def with_record_ids(df: DataFrame, year: str = "reg_year", number: str = "tb_no", width: int = 4) -> DataFrame:
    """Add ``tb_id``: trimmed year, '_', then the first digit run of the number padded to ``width``.

    A number with no digits, or NULL, gives 'NA'. Longer numbers are never cut,
    so different lines may share an identifier ('12a' and '12b').
    """
    digits = first_digits(number)
    part = F.coalesce(pad_at_least(digits, width), F.lit("NA"))
    return df.withColumn("tb_id", F.concat(strip(year), F.lit("_"), part))


def with_clean_dates(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Add clean date columns for each raw date column (serials and text dates alike)."""
    mapping = mapping or {"date_registered": "date_reg_clean", "date_started": "date_start_clean"}
    return with_parsed_dates(df, {out: src for src, out in mapping.items() if src in df.columns})


def recode_sex(c: Column | str) -> Column:
    """'male', 'female', 'unclassified', or NULL for empty text; ignores case and padding."""
    t = F.lower(strip(c))
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("string"))
        .when(t.isin(*presets.SEX_MALE), F.lit("male"))
        .when(t.isin(*presets.SEX_FEMALE), F.lit("female"))
        .otherwise(F.lit(presets.UNCLASSIFIED))
    )


def with_sex(df: DataFrame, col: str = "sex") -> DataFrame:
    return df.withColumn("sex_clean", recode_sex(col))


def with_ages(df: DataFrame, col: str = "age") -> DataFrame:
    return df.withColumn("age_clean", parse_age(col))


def band_label(age: Column, bounds: Sequence[int]) -> Column:
    """Label of the band holding ``age`` among fixed lower bounds ('0-4', ..., '65+')."""
    expr = None
    top = bounds[-1]
    expr = F.when(age >= top, F.lit(f"{top}+"))
    for lo, hi in reversed(list(zip(bounds[:-1], bounds[1:]))):
        expr = expr.when((age >= lo) & (age < hi), F.lit(f"{lo}-{hi - 1}"))
    return F.when(age.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(presets.UNCLASSIFIED))
    )


def ten_year_band(age: Column, oldest: Column) -> Column:
    """Ten-year band whose open top band starts at floor(oldest / 10) * 10."""
    top = (F.floor(oldest / 10) * 10).cast("long")
    lo = (F.floor(age / 10) * 10).cast("long")
    return (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when(age < 0, F.lit(presets.UNCLASSIFIED))
        .when(age >= top, F.concat(top.cast("string"), F.lit("+")))
        .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string")))
    )


def with_age_bands(df: DataFrame, age: str = "age_clean") -> DataFrame:
    """Add the ten-year, WHO and project age bands.

    The ten-year scheme's top band depends on the oldest age in the whole table,
    read through a scalar subquery (partial max per task, one value broadcast).
    """
    oldest = df.select(F.max(age)).scalar()
    a = F.col(age)
    return df.withColumns({
        "age_group_10yr": ten_year_band(a, oldest),
        "age_group_who": band_label(a, presets.AGE_BANDS_WHO),
        "age_group_new": band_label(a, presets.AGE_BANDS_NEW),
    })


def lab_columns(df: DataFrame) -> dict[str, list[str]]:
    """Lab result columns by visit group, in table column order."""
    lab = [c for c in df.columns if c.startswith(presets.LAB_PREFIXES)]
    return {
        "dx": [c for c in lab if any(m in c for m in presets.DX_MARKS)],
        "eot": [c for c in lab if any(m in c for m in presets.EOT_MARKS)],
        "all": lab,
    }


def _blob(cols: Sequence[str]) -> Column:
    if not cols:
        return F.lit(None).cast("string")
    return F.nullif(F.concat_ws(" | ", *[F.col(norm_col(c)) for c in cols]), F.lit(""))


def with_evidence_blobs(df: DataFrame) -> DataFrame:
    """Add ``bac_{dx,eot,all}_blob``: non-NULL normalised lab cells joined with ' | '."""
    groups = lab_columns(df)
    df = with_norms(df, groups["all"])
    return df.withColumns({f"bac_{g}_blob": _blob(cols) for g, cols in groups.items()})


def with_lab_classes(df: DataFrame) -> DataFrame:
    """Add ``bac_{dx,eot,all}_cat`` from the evidence blobs."""
    if "bac_all_blob" not in df.columns:
        df = with_evidence_blobs(df)
    return df.withColumns({f"bac_{g}_cat": classify_lab_text(F.col(f"bac_{g}_blob")) for g in ("dx", "eot", "all")})


def with_register_confirmation(df: DataFrame, bc_col: str = "disease_site_bc_2017",
                               cd_col: str = "disease_site_cd_2017") -> DataFrame:
    """Add ``bc_cd_reg`` and ``bc_reg_bin`` from the hand-entered BC and CD marks."""
    df = with_norms(df, [bc_col, cd_col])
    b = F.col(norm_col(bc_col)) if bc_col in df.columns else F.lit(None).cast("string")
    c = F.col(norm_col(cd_col)) if cd_col in df.columns else F.lit(None).cast("string")
    b_is_bc = F.coalesce(b.isin("bc", "bd"), F.lit(False))
    status = (
        F.when(b.isNull() & c.isNull(), F.lit(None).cast("string"))
        .when(b_is_bc & (c.isNull() | (c == "bc")), F.lit("bc"))
        .when((c == "cd") & (b.isNull() | (b == "cd")), F.lit("cd"))
        .otherwise(F.lit(presets.UNCLASSIFIED))
    )
    return df.withColumns({"bc_cd_reg": status, "bc_reg_bin": b_is_bc})


def composite_status(reg_status: Column, reg_flag: Column, lab: Column) -> Column:
    """'bc' on positive lab or register flag; else 'cd'; else 'unclassified'; else NULL."""
    return (
        F.when((lab == "pos") | F.coalesce(reg_flag, F.lit(False)), F.lit("bc"))
        .when((reg_status == "cd") | (lab == "neg"), F.lit("cd"))
        .when((reg_status == presets.UNCLASSIFIED) | (lab == presets.UNCLASSIFIED), F.lit(presets.UNCLASSIFIED))
    )


def with_composite_confirmation(df: DataFrame) -> DataFrame:
    """Add ``bc_cd_dx_comp`` and ``bc_cd_all_comp`` plus their 'bc' flags."""
    if "bc_cd_reg" not in df.columns:
        df = with_register_confirmation(df)
    if "bac_all_cat" not in df.columns:
        df = with_lab_classes(df)
    dx = composite_status(F.col("bc_cd_reg"), F.col("bc_reg_bin"), F.col("bac_dx_cat"))
    al = composite_status(F.col("bc_cd_reg"), F.col("bc_reg_bin"), F.col("bac_all_cat"))
    return df.withColumns({"bc_cd_dx_comp": dx, "bc_cd_all_comp": al}).withColumns({
        "bc_dx_comp_bin": F.col("bc_cd_dx_comp") == "bc",
        "bc_all_comp_bin": F.col("bc_cd_all_comp") == "bc",
    })


def with_resistance(df: DataFrame, col: str = "drtb_status_2018") -> DataFrame:
    """Add ``drtb_clean`` from the resistance status column."""
    src = F.col(col) if col in df.columns else F.lit(None).cast("string")
    return df.withColumn("drtb_clean", classify_resistance_text(src))


def with_resistance_search(df: DataFrame, search_cols: Sequence[str] | None = None) -> DataFrame:
    """Add ``search_hit`` (resistance wording anywhere on the line) and ``drtb_comp_bin``.

    The line's text columns are joined with ' | ', lower-cased and white space
    collapsed once, which finds exactly the words a per-cell normalisation
    would. ``drtb_comp_bin`` is three-valued: true on a resistant status or a
    hit, NULL when there is neither a status nor a hit, else false.
    """
    if "drtb_clean" not in df.columns:
        df = with_resistance(df)
    cols = list(search_cols) if search_cols is not None else string_columns(df)
    text = F.regexp_replace(F.lower(F.concat_ws(" | ", *[F.col(c) for c in cols])), r"(?U)\s+", " ")
    df = df.withColumn("search_hit", resistance_hit(text))
    status = F.col("drtb_clean")
    comp = F.when((status == "drtb") | F.col("search_hit"), F.lit(True)) \
        .when(status.isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    return df.withColumn("drtb_comp_bin", comp)


def valid_line(required: Sequence[str] = ("name", "tb_no")) -> Column:
    """True for register lines whose required fields are all present (not divider lines)."""
    keep = F.lit(True)
    for c in required:
        keep = keep & is_present(c)
    return keep


def valid_records(df: DataFrame, required: Sequence[str] = ("name", "tb_no"), year: str = "reg_year") -> DataFrame:
    """Drop divider lines (a required field NULL or blank) and add integer ``reg_year_int``."""
    return df.filter(valid_line(required)).withColumn("reg_year_int", year_int(year))


def family_presence(cols: Sequence[str]) -> tuple[Column, Column]:
    """(any present: TRUE or NULL, count present with 0 as NULL) over normalised family columns."""
    if not cols:
        return F.lit(None).cast("boolean"), F.lit(None).cast("int")
    n = sum((F.col(norm_col(c)).isNotNull().cast("int") for c in cols), F.lit(0))
    return F.when(n > 0, F.lit(True)), F.nullif(n, F.lit(0)).cast("int")


def with_family_presence(df: DataFrame) -> DataFrame:
    """Add ``has_any_cat_data``, ``cat_n``, ``has_any_outcome_data`` and ``outcome_n``.

    A cell is present when it holds more than white space, which is exactly
    when its normalised value is non-NULL.
    """
    cats = present_columns(df, presets.CATEGORY_COLUMNS)
    outs = present_columns(df, presets.OUTCOME_COLUMNS)
    df = with_norms(df, cats + outs)
    cat_any, cat_n = family_presence(cats)
    out_any, out_n = family_presence(outs)
    return df.withColumns({"cat_n": cat_n, "outcome_n": out_n}).withColumns({
        "has_any_cat_data": F.when(F.col("cat_n") > 0, F.lit(True)),
        "has_any_outcome_data": F.when(F.col("outcome_n") > 0, F.lit(True)),
    })


def publish_columns(df: DataFrame, topics: dict[str, Sequence[str]] = presets.PUBLISH_TOPICS,
                    clean_only: bool = False) -> DataFrame:
    """Order columns by topic with the remaining columns last, or keep only the topic columns.

    Helper columns (names starting with '_') are never published.
    """
    ordered = [c for cols in topics.values() for c in cols if c in df.columns]
    rest = [c for c in df.columns if c not in ordered and not c.startswith("_")]
    return df.select(*ordered) if clean_only else df.select(*ordered, *rest)
