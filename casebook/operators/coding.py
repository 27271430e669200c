"""Coding of free-text register fields through reviewable lookups.

Lookups are small dimensions keyed by (source column, normalised value) or by
value alone. Each is first reduced to one row per key (conflicting keys count
as missing, NULL keys never match), then joined once per source column. The
per-case resolution across a family of columns happens inside the row, so
coding a register costs one scan plus broadcast hash joins and no shuffle of
the case table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook import presets
from casebook.functions.dates import with_parsed_dates
from casebook.functions.text import norm
from casebook.operators.cleaning import norm_col, present_columns, with_norms


# ---------------------------------------------------------------- lookups

def load_lookup(term_codes: DataFrame) -> DataFrame:
    """Normalise lookup keys and codes; NULL codes outside each vocabulary's allowed set.

    The key is ``norm(raw_value)`` for vocabularies coded by raw text and the
    stored ``clean_value`` for the others. Lab vocabularies keep any code.
    """
    vocab = F.col("vocabulary")
    key = F.when(vocab.isin(*presets.KEY_FROM_RAW), norm("raw_value")).otherwise(F.col("clean_value"))
    code = norm("code")
    valid = F.lit(None).cast("string")
    checked = None
    for name, codes in presets.VOCABULARY_CODES.items():
        branch = F.when(code.isin(*codes), code)
        checked = (checked.when(vocab == name, branch) if checked is not None
                   else F.when(vocab == name, branch))
    valid = checked.otherwise(code)
    return term_codes.select(
        "code_id", "vocabulary", "original_column", key.alias("key"), valid.alias("code_valid"), code.alias("code_entered"),
        *[c for c in ("note", "code_date") if c in term_codes.columns],
    )


def unique_keys(lookup: DataFrame, keys: Sequence[str], values: Sequence[str],
                compared: Sequence[str] | None = None) -> DataFrame:
    """One row per key; a key whose rows disagree on any ``compared`` column (``values`` by default) gets NULL values.

    NULL keys are dropped so they never match. Agreement is NULL-safe.
    """
    lookup = lookup.dropna(subset=list(keys))
    agg = [F.count_distinct(F.to_json(F.struct(*[F.col(v) for v in compared or values]))).alias("_variants")]
    agg += [F.first(v, ignorenulls=False).alias(v) for v in values]
    out = lookup.groupBy(*keys).agg(*agg)
    return out.select(*keys, *[F.when(F.col("_variants") == 1, F.col(v)).alias(v) for v in values])


def term_lookup(term_codes: DataFrame, vocabulary: str, by_column: bool) -> DataFrame:
    """The reduced lookup of one vocabulary, keyed by (original_column, key) or by key."""
    lk = load_lookup(term_codes).filter(F.col("vocabulary") == vocabulary)
    keys = ["original_column", "key"] if by_column else ["key"]
    values = ["code_valid"] + [c for c in ("note", "code_date") if c in lk.columns and not by_column]
    # Codes are compared as entered: two different invalid codes disagree, although both count as no code.
    return unique_keys(lk, keys, values, ["code_entered", *[v for v in values if v == "note"]])


def join_per_column(df: DataFrame, lookup: DataFrame, col: str, key: Column,
                    values: dict[str, str], by_column: bool = True) -> DataFrame:
    """Left-join ``lookup`` onto ``df`` for one source column, renaming lookup values.

    ``values`` maps lookup column to output column. The lookup must be unique
    on its key, so rows never multiply.
    """
    lk = lookup.filter(F.col("original_column") == col) if by_column else lookup
    lk = lk.select(F.col("key").alias("_lk_key"), *[F.col(s).alias(t) for s, t in values.items()])
    out = df.withColumn("_lk_probe", key)
    return out.join(lk, out["_lk_probe"] == lk["_lk_key"], "left").drop("_lk_probe", "_lk_key")


# ---------------------------------------------------------------- long evidence

def melt_family(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Long evidence ``(id, original_column, raw_value, clean_value, col_priority)``.

    Absent columns are ignored and NULL cells give no row.
    """
    cols = present_columns(df, cols)
    if not cols:
        return df.select(F.col(id_col), *[F.lit(None).cast(t).alias(n) for n, t in (
            ("original_column", "string"), ("raw_value", "string"), ("clean_value", "string"),
            ("col_priority", "int"))]).limit(0)
    entries = F.array(*[
        F.struct(F.lit(c).alias("original_column"), F.col(c).cast("string").alias("raw_value"),
                 F.lit(i).alias("col_priority"))
        for i, c in enumerate(cols, start=1)
    ])
    long = df.select(F.col(id_col), F.inline(entries)).filter(F.col("raw_value").isNotNull())
    return long.select(id_col, "original_column", "raw_value", norm("raw_value").alias("clean_value"), "col_priority")


# ---------------------------------------------------------------- category

def with_category_codes(df: DataFrame, term_codes: DataFrame,
                        cols: Sequence[str] = presets.CATEGORY_COLUMNS) -> DataFrame:
    """Add ``_code_<col>`` per category column: the code of each present mark (NULL if uncoded)."""
    lk = term_lookup(term_codes, "category", by_column=True)
    cols = present_columns(df, cols)
    df = with_norms(df, cols)
    for c in cols:
        df = join_per_column(df, lk, c, F.col(norm_col(c)), {"code_valid": f"_code_{c}"})
    return df


def category_marks(df: DataFrame, term_codes: DataFrame, id_col: str = "src_row",
                   cols: Sequence[str] = presets.CATEGORY_COLUMNS) -> DataFrame:
    """One row per present category cell with its code (lookup_recode)."""
    cols = present_columns(df, cols)
    coded = with_category_codes(df.select(id_col, *cols), term_codes, cols)
    entries = F.array(*[
        F.struct(F.lit(c).alias("original_column"), F.col(c).alias("raw_value"),
                 F.col(f"_code_{c}").alias("cat_code"), F.col(norm_col(c)).isNotNull().alias("_present"))
        for c in cols
    ])
    long = coded.select(id_col, F.inline(entries)).filter("_present")
    return long.drop("_present")


def with_category_consensus(df: DataFrame, term_codes: DataFrame,
                            cols: Sequence[str] = presets.CATEGORY_COLUMNS) -> DataFrame:
    """Add ``cat_clean`` (the code when all coded marks agree) and ``cat_conflict``."""
    cols = present_columns(df, cols)
    df = with_category_codes(df, term_codes, cols)
    codes = F.array_distinct(F.array_compact(F.array(*[F.col(f"_code_{c}") for c in cols]))) if cols \
        else F.array().cast("array<string>")
    df = df.withColumns({
        "cat_clean": F.when(F.size(codes) == 1, codes[0]),
        "cat_conflict": F.size(codes) >= 2,
    })
    return df.drop(*[f"_code_{c}" for c in cols])


# ---------------------------------------------------------------- disease site

#: Disease types in order of precedence. In a site lookup's ``evidence`` their bits come first, then those of the flags.
DISEASE_TYPES = ("ptb", "eptb", presets.UNCLASSIFIED)


def site_lookup(site_codes: DataFrame) -> DataFrame:
    """Site lookup reduced to one row per (original_column, key), with all types and flags as bits of ``evidence``."""
    kind = F.lower("ptb_eptb")
    marks = [kind == t for t in DISEASE_TYPES] + [F.col(f) == 1 if f in site_codes.columns else F.lit(False) for f in presets.DISEASE_FLAGS]
    evidence = sum((F.when(mark, 1 << i).otherwise(0) for i, mark in enumerate(marks)), F.lit(0))
    return (site_codes.select("original_column", norm("raw_value").alias("key"), evidence.alias("evidence"))
            .dropna(subset=["key"]).groupBy("original_column", "key").agg(F.bit_or("evidence").alias("evidence")))


def with_disease_site(df: DataFrame, site_codes: DataFrame,
                      cols: Sequence[str] = presets.SITE_COLUMNS) -> DataFrame:
    """Add ``has_any_disease_data``, ``ptb_eptb`` and the 22 type and site flags.

    ``ptb`` wins over ``eptb`` over ``unclassified``; each flag is true if any
    matched evidence has it, false with evidence but no true match, NULL with no
    evidence. A line's evidence is one integer, the bits of its matches.
    """
    cols = present_columns(df, cols)
    df = with_norms(df, cols)
    lk = site_lookup(site_codes)
    for c in cols:
        df = join_per_column(df, lk, c, F.col(norm_col(c)), {"evidence": f"_evidence_{c}"})
    given = " OR ".join(f"{c} IS NOT NULL" for c in cols) or "false"
    bits = " | ".join(f"coalesce(_evidence_{c}, 0)" for c in cols) or "0"
    df = df.withColumn("_evidence", F.expr(f"CASE WHEN {given} THEN {bits} END")).drop(*[f"_evidence_{c}" for c in cols])
    kinds = " ".join(f"WHEN _evidence & {1 << i} <> 0 THEN '{t}'" for i, t in enumerate(DISEASE_TYPES))
    return df.withColumns({
        "has_any_disease_data": F.expr("CASE WHEN _evidence IS NOT NULL THEN true END"),
        "ptb_eptb": F.expr(f"CASE {kinds} END"),
        **{f: F.expr(f"_evidence & {1 << i} <> 0") for i, f in enumerate(presets.DISEASE_FLAGS, len(DISEASE_TYPES))},
    }).drop("_evidence")


# ---------------------------------------------------------------- place

def place_lookup(address_codes: DataFrame, geo_codes: DataFrame) -> DataFrame:
    """Address lookup reduced to one row per (original_column, key) with valid manual codes.

    The key is the normalised raw value. An island is kept when it is an
    official island name or 'unclassified'; villages only when they are
    official village names. Among several rows for a key the smallest
    ``code_id`` with a valid value wins, field by field.
    """
    islands = geo_codes.select(F.col("island_name").alias("_name")).union(
        geo_codes.sparkSession.range(1).select(F.lit(presets.UNCLASSIFIED).alias("_name"))).distinct()
    villages = geo_codes.select(F.col("village_name").alias("_name")).distinct()
    lk = address_codes.select(
        "code_id", "original_column", norm("raw_value").alias("key"),
        F.col("island_manual").alias("_island"), F.col("st_village_manual").alias("_st"),
        F.col("nt_village_manual").alias("_nt"),
    ).dropna(subset=["key"])
    for src, names, out in (("_island", islands, "island"), ("_st", villages, "st_village"),
                            ("_nt", villages, "nt_village")):
        official = F.broadcast(names.select(F.col("_name").alias(out)))
        lk = lk.join(official, lk[src] == official[out], "left").drop(src)

    def first_valid(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("code_id"))).alias(c)

    return lk.groupBy("original_column", "key").agg(*[first_valid(c) for c in ("island", "st_village", "nt_village")])


def with_place(df: DataFrame, address_codes: DataFrame, geo_codes: DataFrame,
               cols: Sequence[str] = presets.PLACE_COLUMNS) -> DataFrame:
    """Add ``island``, ``st_village`` and ``nt_village``: each from the best-priority evidence that codes it."""
    cols = present_columns(df, cols)
    df = with_norms(df, cols)
    lk = place_lookup(address_codes, geo_codes)
    fields = ("island", "st_village", "nt_village")
    for c in cols:
        df = join_per_column(df, lk, c, F.col(norm_col(c)), {f: f"_{f}_{c}" for f in fields})
    out = {}
    for f in fields:
        out[f] = F.coalesce(*[F.col(f"_{f}_{c}") for c in cols]) if cols else F.lit(None).cast("string")
    return df.withColumns(out).drop(*[f"_{f}_{c}" for c in cols for f in fields])


# ---------------------------------------------------------------- regimen

def with_regimen(df: DataFrame, term_codes: DataFrame, col: str = "regimen") -> DataFrame:
    """Add ``regimen_clean`` and ``regimen_note`` through the value-keyed regimen lookup."""
    lk = term_lookup(term_codes, "regimen", by_column=False)
    df = with_norms(df, [col])
    src = F.col(norm_col(col)) if col in df.columns else F.lit(None).cast("string")
    return join_per_column(df, lk, "regimen", src,
                           {"code_valid": "regimen_clean", "note": "regimen_note"}, by_column=False)


# ---------------------------------------------------------------- outcome

def outcome_key(cols: Sequence[str]) -> Column:
    """Canonical outcome key from normalised outcome columns.

    The distinct 'column: value' parts, sorted by code point, joined by ' | ';
    NULL when no cell is filled.
    """
    # Each part begins with its column's name, so the order of the names is that of the parts.
    parts = [F.concat(F.lit(f"{c}: "), F.col(norm_col(c))) for c in sorted(set(cols), key="{}: ".format)]
    return F.nullif(F.concat_ws(" | ", *parts), F.lit("")) if parts else F.lit(None).cast("string")


def with_outcome_key(df: DataFrame) -> DataFrame:
    cols = present_columns(df, presets.OUTCOME_COLUMNS)
    return with_norms(df, cols).withColumn("outcome_key", outcome_key(cols))


def with_outcome_auto(df: DataFrame) -> DataFrame:
    """Add ``outcome_n``, ``outcome_auto`` and ``outcome_date_auto``.

    The automatic outcome needs exactly one non-blank outcome cell whose value
    is a date; its column names the outcome. Dates are read with the register
    date rules, on which normalising the cell has no effect.
    """
    cols = present_columns(df, presets.OUTCOME_COLUMNS)
    if not cols:
        return df.withColumns({"outcome_n": F.lit(None).cast("int"), "outcome_auto": F.lit(None).cast("string"),
                               "outcome_date_auto": F.lit(None).cast("date")})
    df = with_norms(df, cols)
    cells = F.filter(F.array(*[
        F.struct(F.lit(presets.OUTCOME_COLUMN_CODES[c]).alias("code"), F.col(norm_col(c)).alias("value"))
        for c in cols
    ]), lambda x: x["value"].isNotNull())
    df = df.withColumn("_outcome_cells", cells)
    n = F.size("_outcome_cells")
    df = df.withColumns({
        "outcome_n": F.nullif(n, F.lit(0)).cast("int"),
        "_outcome_only": F.when(n == 1, F.col("_outcome_cells")[0]),
    })
    df = with_parsed_dates(df, {"outcome_date_auto": F.col("_outcome_only.value")})
    return df.withColumn("outcome_auto", F.when(F.col("outcome_date_auto").isNotNull(),
                                                 F.col("_outcome_only.code"))).drop("_outcome_cells", "_outcome_only")


def outcome_manual_lookup(term_codes: DataFrame) -> DataFrame:
    """Manual outcome coding keyed by its outcome key with the parts re-sorted by code point.

    A key whose rows disagree on code or date text counts as missing. The date
    text is parsed here, once per lookup row, rather than once per case.
    """
    lk = load_lookup(term_codes).filter(F.col("vocabulary") == "outcome")
    resorted = F.array_join(F.array_sort(F.split(F.col("key"), r" \| ")), " | ")
    lk = lk.withColumn("key", F.when(F.col("key").isNotNull(), resorted))
    lk = unique_keys(lk, ["key"], ["code_valid", "code_date"], ["code_entered", "code_date"])
    return with_parsed_dates(lk, {"code_date_parsed": "code_date"})


def with_outcome(df: DataFrame, term_codes: DataFrame) -> DataFrame:
    """Add ``outcome_key``, the automatic outcome, and the final ``outcome_clean`` and ``outcome_date``.

    A manual code wins, then the automatic one, then 'unclassified' when a key
    exists. A manual date wins even when it does not parse.
    """
    if "outcome_key" not in df.columns:
        df = with_outcome_key(df)
    if "outcome_auto" not in df.columns:
        df = with_outcome_auto(df)
    lk = outcome_manual_lookup(term_codes).withColumn("_matched", F.lit(True))
    df = join_per_column(df, lk, "outcome", F.col("outcome_key"),
                         {"code_valid": "_manual_code", "code_date": "_manual_date",
                          "code_date_parsed": "_manual_date_parsed", "_matched": "_manual_hit"},
                         by_column=False)
    clean = F.coalesce(F.col("_manual_code"), F.col("outcome_auto"),
                       F.when(F.col("outcome_key").isNotNull(), F.lit(presets.UNCLASSIFIED)))
    date = F.when(F.col("_manual_hit") & F.col("_manual_date").isNotNull(),
                  F.col("_manual_date_parsed")).otherwise(F.col("outcome_date_auto"))
    return df.withColumns({"outcome_clean": clean, "outcome_date": date}).drop(
        "_manual_code", "_manual_date", "_manual_date_parsed", "_manual_hit")


def outcome_review_queue(df: DataFrame) -> DataFrame:
    """Outcome keys needing manual coding, with how many register rows carry each.

    A case needs review with two or more outcome cells, or one that is not a
    date. The test is counted inside the aggregate rather than filtered
    before it, so the optimizer never copies the derived outcome columns into
    a pushed-down predicate.
    """
    if "outcome_key" not in df.columns:
        df = with_outcome_key(df)
    if "outcome_auto" not in df.columns:
        df = with_outcome_auto(df)
    needs = (F.col("outcome_n") >= 2) | ((F.col("outcome_n") == 1) & F.col("outcome_auto").isNull())
    counts = df.groupBy("outcome_key").agg(F.count_if(F.coalesce(needs, F.lit(False))).alias("n"))
    return counts.filter(F.col("n") > 0)


# ---------------------------------------------------------------- audits

def value_audit_by_column(df: DataFrame, cols: Sequence[str], id_col: str = "src_row") -> DataFrame:
    """Distinct normalised values per column with cell counts and the first raw spelling.

    The count is a partial aggregate per task, so one very common value costs no
    more than any other.
    """
    long = melt_family(df, id_col, cols).filter(F.col("clean_value").isNotNull())
    return long.groupBy("original_column", "clean_value").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("raw_value", F.col(id_col)).alias("raw_value"),
    )


def value_audit_global(df: DataFrame, cols: Sequence[str], id_col: str = "src_row") -> DataFrame:
    """Distinct normalised values across columns, with cell counts and the sorted columns they occur in."""
    long = melt_family(df, id_col, cols).filter(F.col("clean_value").isNotNull())
    per_col = long.groupBy("clean_value", "original_column").agg(F.count(F.lit(1)).alias("_n"))
    return per_col.groupBy("clean_value").agg(
        F.sum("_n").cast("long").alias("n"),
        F.array_join(F.array_sort(F.collect_list("original_column")), " | ").alias("columns"),
    )


def lab_audit(df: DataFrame, tests: dict[str, Sequence[str]], term_codes: DataFrame, id_col: str = "src_row") -> DataFrame:
    """Distinct results of every laboratory test, with counts, their columns and earlier manual coding.

    ``tests`` names each test's columns. Coding comes from the lookup row of the
    test's own vocabulary with the smallest ``code_id``; without one, ``result``
    and ``detail`` are empty for reviewers to fill in.
    """
    test_of = F.create_map(*[F.lit(x) for test, cols in tests.items() for c in cols for x in (c, test)])
    seen = melt_family(df, id_col, [c for cols in tests.values() for c in cols]).where("clean_value is not null")
    counts = seen.groupBy(test_of[F.col("original_column")].alias("test"), "clean_value", "original_column").agg(F.count("*").alias("n"))
    values = counts.groupBy("test", "clean_value").agg(
        F.sum("n").alias("n"), F.array_join(F.array_sort(F.collect_list("original_column")), " | ").alias("columns_present"))
    coded = term_codes.groupBy(F.col("vocabulary").alias("test"), "clean_value").agg(F.min_by(F.struct("code", "note"), "code_id").alias("_coded"))
    return values.join(coded, ["test", "clean_value"], "left").select(
        "test", "clean_value", "n", "columns_present", F.coalesce("_coded.code", F.lit("")).alias("result"),
        F.coalesce("_coded.note", F.lit("")).alias("detail"))


def audit_prefill(audit: DataFrame, address_codes: DataFrame) -> DataFrame:
    """Carry earlier manual coding onto a fresh audit; no match gives '' in each manual field.

    The manual row is the one with the same column and key having the smallest
    ``code_id``. Lookup values no longer seen drop out because the audit drives the join.
    """
    fields = ("island_manual", "st_village_manual", "nt_village_manual")
    lk = address_codes.withColumn("key", F.col("clean_value")).dropna(subset=["key"])
    lk = lk.groupBy("original_column", "key").agg(
        F.min_by(F.struct(*[F.col(f) for f in fields]), F.col("code_id")).alias("_m"))
    lk = lk.select(F.col("original_column").alias("_oc"), F.col("key").alias("_key"), "_m")
    a = audit.withColumn("_probe", norm("raw_value"))
    out = a.join(lk, (a["original_column"] == lk["_oc"]) & (a["_probe"] == lk["_key"]), "left")
    return out.select(
        "original_column", "clean_value", "n",
        *[F.when(F.col("_key").isNull(), F.lit("")).otherwise(F.col(f"_m.{f}")).alias(f) for f in fields],
    )
