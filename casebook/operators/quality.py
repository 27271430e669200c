"""Data-quality checks. Each returns a DataFrame of findings; callers decide to warn or fail.

All checks are single scans with partial aggregation, so one very common value
(a hot key) is combined inside each task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook import presets
from casebook.functions.text import is_present, strip


class CheckFailed(RuntimeError):
    """Raised when a fatal data-quality check finds a problem."""


def empty_columns(df: DataFrame) -> DataFrame:
    """Columns in which every value is NULL (empty strings count as values)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n"))
                        for i, c in enumerate(df.columns)])
    return counts.select(F.inline(entries)).filter(F.col("n") == 0).select("column_name")


def duplicate_keys(df: DataFrame, year: str = "reg_year", number: str = "tb_no") -> DataFrame:
    """(trimmed year, number as stored) pairs seen more than once; NULL numbers form their own group."""
    g = df.groupBy(strip(year).alias("year"), F.col(number).alias("tb_no")).agg(F.count(F.lit(1)).alias("n"))
    return g.filter(F.col("n") > 1)


def missing_anchors(df: DataFrame, year: str = "reg_year", anchors: Sequence[str] = ("name", "tb_no")) -> DataFrame:
    """Per trimmed year: all rows and rows lacking any anchor field."""
    lacking = F.lit(False)
    for a in anchors:
        lacking = lacking | ~is_present(a)
    return df.groupBy(strip(year).alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(lacking).alias("n_missing"))


def profile_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per string column: missing count, completeness, lengths, empty, white-space-only and distinct counts.

    Counts and lengths come from one aggregation pass. Distinct counts are
    exact: the table is unpivoted to (column, value) pairs, de-duplicated by a
    grouped shuffle with partial aggregation, then counted per column, instead
    of one distinct aggregate per column (which would copy every row once per
    column).
    """
    cols = list(cols) if cols is not None else [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        aggs += [
            F.count_if(col.isNull()).alias(f"m{i}"),
            F.min(F.char_length(col)).alias(f"lo{i}"), F.max(F.char_length(col)).alias(f"hi{i}"),
            F.count_if(col == "").alias(f"e{i}"),
            F.count_if((col != "") & (strip(col) == "")).alias(f"w{i}"),
        ]
    row = df.agg(*aggs)
    entries = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"m{i}").cast("long").alias("n_missing"),
        (1 - F.col(f"m{i}") / F.col("_rows")).alias("complete_rate"),
        F.col(f"lo{i}").cast("int").alias("min_length"), F.col(f"hi{i}").cast("int").alias("max_length"),
        F.col(f"e{i}").cast("long").alias("n_empty"), F.col(f"w{i}").cast("long").alias("n_whitespace"))
        for i, c in enumerate(cols)])
    stats = row.select(F.inline(entries))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in cols])
    pairs = df.select(F.inline(cells)).filter(F.col("value").isNotNull()).distinct()
    unique = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_unique"))
    out = stats.join(unique, "column_name", "left")
    return out.select(*stats.columns, F.coalesce(F.col("n_unique"), F.lit(0)).cast("long").alias("n_unique"))


def profile_by_kind(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column with the statistics that suit its kind: number, date, boolean or text.

    Every column is first reduced to its distinct values and how often each
    occurs, by one aggregate that combines inside each task; the exact
    quantiles, spreads and ranges are then taken over those weighted values.
    Quantiles interpolate between neighbouring values, and of two middle dates
    the midpoint counts, rounded down. Statistics of other kinds, or of a column
    without values, are NULL.
    """
    kinds = {name: "date" if kind == "date" else "boolean" if kind == "boolean" else "text" if kind == "string" else "number"
             for name, kind in df.select(*cols).dtypes}

    def cell(name: str) -> Column:
        c, kind = F.col(name), kinds[name]
        number = {"date": F.unix_date(c) if kind == "date" else None, "text": F.char_length(c) if kind == "text" else None}.get(kind, c)
        return F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("kind"), c.cast("string").alias("value"),
                        number.cast("double").alias("x"))

    values = df.select(F.inline(F.array(*map(cell, cols)))).groupBy("column_name", "kind", "value", "x").agg(F.count("*").alias("n"))
    x, n = F.col("x"), F.when(F.col("value").isNotNull(), F.col("n"))
    found = values.groupBy("column_name", "kind").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(n), F.lit(0)).alias("present"), F.count("value").alias("n_unique"),
        F.sum(n * x).alias("sum"), F.sum(n * x * x).alias("squares"), F.min("x").alias("low"), F.max("x").alias("high"),
        F.percentile(x, [0.0, 0.25, 0.5, 0.75, 1.0], F.coalesce(n, F.lit(0))).alias("q"))
    present = F.col("present")
    variance = (F.col("squares") - F.col("sum") * F.col("sum") / present) / (present - 1)

    def only(kind: str, value: Column) -> Column:
        return F.when((F.col("kind") == kind) & (present > 0), value)

    mean = F.col("sum") / present
    day = lambda c: F.date_from_unix_date(F.floor(c).cast("int"))
    return found.select(
        "column_name", "kind", (F.col("rows") - present).alias("n_missing"), (present / F.col("rows")).alias("complete_rate"), "n_unique",
        F.coalesce(only("number", mean), only("boolean", mean)).alias("mean"),
        F.when(present > 1, only("number", F.sqrt(F.greatest(variance, F.lit(0.0))))).alias("sd"),
        *[only("number", F.col("q")[i]).alias(f"p{p}") for i, p in enumerate((0, 25, 50, 75, 100))],
        only("boolean", F.col("sum").cast("long")).alias("n_true"),
        only("date", day(F.col("low"))).alias("min_date"), only("date", day(F.col("q")[2])).alias("median_date"),
        only("date", day(F.col("high"))).alias("max_date"),
        only("text", F.col("low").cast("int")).alias("min_length"), only("text", F.col("high").cast("int")).alias("max_length"))


def _text(c: Column) -> Column:
    return c.cast("string")


def error_log(df: DataFrame, rules: Sequence[tuple[int, str, str, str]], id_cols: Sequence[str] = ("src_row",),
              carry: Sequence[str] = ("tb_id", "name")) -> DataFrame:
    """One row per case and rule where the raw value is present but the clean value is missing or uncodable.

    ``rules`` are (rule_id, raw column, clean column, message). All rules are
    checked in one scan: each row is exploded into one entry per rule, and only
    failed ones are kept. 'Unclassified: ' prefixes the message only for 'unclassified'.
    A rule that names an unknown column raises ``ValueError``.
    """
    checks = []
    for rule_id, raw, clean, msg in rules:
        unknown = [c for c in (raw, clean) if c not in df.columns]
        if unknown:
            raise ValueError(f"validation rule {rule_id} names unknown columns: {', '.join(map(str, unknown))}")
        checks.append(F.struct(
            F.lit(rule_id).cast("int").alias("rule_id"), F.lit(raw).alias("field"), _text(F.col(raw)).alias("raw_value"),
            _text(F.col(clean)).alias("clean_state"), F.lit(msg).alias("_message")))
    entries = F.array(*checks) if checks else F.array().cast(
        "array<struct<rule_id:int,field:string,raw_value:string,clean_state:string,_message:string>>")
    state = F.col("clean_state")
    failed = is_present("raw_value") & (state.isNull() | state.isin(presets.UNCLASSIFIED, "unknown"))
    error = F.when(state == presets.UNCLASSIFIED, F.concat(F.lit("Unclassified: "), "_message")).otherwise(F.col("_message"))
    return df.select(*id_cols, *carry, F.inline(entries)).where(failed).select(
        *id_cols, "rule_id", *carry, "field", "raw_value", "clean_state", error.alias("error"))


def row_count_check(loaded: DataFrame, expected: DataFrame) -> DataFrame:
    """One row comparing loaded rows with the expected total (expected: one row, column ``expected``)."""
    n = loaded.select(F.count(F.lit(1)).alias("loaded"))
    e = expected.select(F.coalesce(F.sum("expected"), F.lit(0)).cast("long").alias("expected"))
    return n.select(F.col("loaded").cast("long"), e.scalar().alias("expected")).withColumn(
        "ok", F.col("loaded") == F.col("expected"))


def reconciliation_drift(pop: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Node-years whose reconciled total differs from the rounded direct estimate by more than ``tolerance``."""
    t = pop.filter((F.col("sex") == "total") & F.col("draft").isNotNull())
    drift = F.col("population") - F.bround(F.col("draft"), 0)
    return t.select("year", "geo", "name", F.col("draft").alias("draft_pop_total"),
                    F.col("population").alias("population_total"), drift.cast("long").alias("drift_total")) \
        .filter(F.abs(F.col("drift_total")) > tolerance)


def require_empty(findings: DataFrame, what: str) -> DataFrame:
    """Raise ``CheckFailed`` when ``findings`` has any row; return it otherwise."""
    if findings.limit(1).count() > 0:
        raise CheckFailed(f"{what}: findings present")
    return findings


def require_true(check: DataFrame, flag: str, what: str) -> DataFrame:
    """Raise ``CheckFailed`` unless every row of ``check`` has ``flag`` true; return it otherwise."""
    if check.filter(~F.coalesce(F.col(flag), F.lit(False))).limit(1).count() > 0:
        raise CheckFailed(what)
    return check
