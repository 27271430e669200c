"""Report tables: case counts, notification rates, proportions, cohorts and trends.

Each report is one pruned scan of the clean register followed by a partial
(map-side) and a final aggregate; everything after that works on aggregates
whose size is bounded by tiers x years x levels, not by the register.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook import presets
from casebook.functions.stats import chi2_pvalue, p_stars, p_text, yates_chi2

# Tier name and the case column holding that tier's node.
CASE_TIERS = (
    ("national", None), ("division", "division"), ("oi_st", "oi_st"),
    ("island", "island"), ("council", "council"), ("village", "st_village"),
)


def not_in(c: Column, values: Sequence[str]) -> Column:
    """True unless ``c`` is one of ``values``; a NULL value stays in."""
    return ~F.coalesce(c.isin(*values), F.lit(False)) if values else F.lit(True)


def case_counts(cases: DataFrame, years: tuple[int, int] = presets.RATE_YEARS,
                exclude_islands: Sequence[str] = (presets.UNCLASSIFIED,), year_col: str = "reg_year_int") -> DataFrame:
    """Cases per tier, node, year and sex, with a 'total' that counts every sex.

    Each case expands to one key per tier and sex inside its task and is
    counted by a partial aggregate before the shuffle, so the exchange carries
    at most tiers x nodes x years x sexes rows per task whatever the skew.
    """
    c = cases.filter(F.col(year_col).between(*years) & not_in(F.col("island"), exclude_islands))
    tiers = F.array(*[
        F.struct(F.lit(t).alias("geo"), (F.lit("national") if col is None else F.col(col)).alias("name"))
        for t, col in CASE_TIERS
    ])
    long = c.select(F.col(year_col).alias("year"), F.inline(tiers), F.col("sex_clean"))
    long = long.withColumn("sex", F.explode(F.array_compact(F.array(
        F.lit("total"), F.when(F.col("sex_clean").isin("male", "female"), F.col("sex_clean"))))))
    return long.groupBy("geo", "name", "year", "sex").agg(F.count(F.lit(1)).alias("cases")).select(
        "geo", "name", F.col("year").cast("int"), "sex", "cases")


def notification_rates(counts: DataFrame, pop: DataFrame, years: tuple[int, int] = presets.RATE_YEARS,
                       exclude_names: Sequence[str] = (presets.UNCLASSIFIED,)) -> DataFrame:
    """Cases per 100,000 for every population row; 0 cases where none, NULL rate without positive population."""
    p = pop.filter(F.col("year").between(*years) & not_in(F.col("name"), exclude_names))
    j = p.join(counts, ["geo", "name", "year", "sex"], "left")
    cases = F.coalesce(F.col("cases"), F.lit(0)).cast("long")
    cnr = F.when(F.col("population") > 0, cases / F.col("population") * 100000)
    return j.select("geo", "name", F.col("year").cast("int"), "sex", F.col("population").cast("long"),
                    cases.alias("cases"), cnr.alias("cnr"))


def rates_from_leaves(cases: DataFrame, island_pop: DataFrame, islands: DataFrame,
                      years: tuple[int, int] = presets.RATE_YEARS, year_col: str = "reg_year_int") -> DataFrame:
    """Older rate table: island populations summed to division and oi_st, full match with case counts.

    Nodes with cases but no population keep their cases (NULL population); nodes
    with population but no cases get 0. A NULL node is left out.
    """
    c = cases.filter(F.col(year_col).between(*years))
    tiers = F.array(*[F.struct(F.lit(t).alias("geo"), F.col(col).alias("name"))
                      for t, col in (("island", "island"), ("division", "division"), ("oi_st", "oi_st"))])
    cc = c.select(F.col(year_col).alias("year"), F.inline(tiers)).filter(F.col("name").isNotNull()) \
        .groupBy("geo", "name", "year").agg(F.count(F.lit(1)).alias("cases"))
    ip = island_pop.filter(F.col("year").between(*years))
    attrs = islands.select(F.col("island_name").alias("name"), "division_name", "oi_st").dropDuplicates(["name"])
    ip = ip.join(F.broadcast(attrs), "name", "left")
    ptiers = F.array(*[F.struct(F.lit(t).alias("geo"), F.col(col).alias("name"))
                       for t, col in (("island", "name"), ("division", "division_name"), ("oi_st", "oi_st"))])
    pp = ip.select("year", "population", F.inline(ptiers)).filter(F.col("name").isNotNull()) \
        .groupBy("geo", "name", "year").agg(F.sum("population").cast("double").alias("population"))
    j = pp.join(cc, ["geo", "name", "year"], "full")
    cases_c = F.coalesce(F.col("cases"), F.lit(0)).cast("long")
    return j.select("geo", "name", F.col("year").cast("int"), "population", cases_c.alias("cases"),
                    F.when(F.col("population") > 0, cases_c / F.col("population") * 100000).alias("cnr"))


def complete_years(years: DataFrame, bounds: tuple[int, int] = presets.RATE_YEARS, col: str = "year") -> DataFrame:
    """Years from max(lower bound, smallest observed) to min(upper bound, largest observed); empty if none."""
    # greatest and least skip NULL, so a table without years is ruled out by its NULL minimum.
    rng = years.agg(F.min(col).alias("_min"), F.greatest(F.min(col), F.lit(bounds[0])).alias("_lo"),
                    F.least(F.max(col), F.lit(bounds[1])).alias("_hi"))
    rng = rng.filter(F.col("_min").isNotNull() & (F.col("_lo") <= F.col("_hi")))
    years = rng.select(F.explode(F.sequence("_lo", "_hi")).alias("year"))
    return years.select(F.col("year").cast("int"))


def proportion_trend(cases: DataFrame, measures: dict[str, Column], years: tuple[int, int] = presets.RATE_YEARS,
                     year_col: str = "reg_year_int") -> DataFrame:
    """Yearly n, total and share of cases meeting each predicate, for the nation, the hub and the outer islands.

    A NULL predicate counts as not met but stays in the denominator.
    """
    c = cases.filter(F.col(year_col).between(*years))
    areas = F.array_compact(F.array(F.lit("national"), F.when(F.col("oi_st").isin("st", "oi"), F.col("oi_st"))))
    meas = F.array(*[F.struct(F.lit(k).alias("measure"), F.coalesce(v, F.lit(False)).alias("_hit"))
                     for k, v in measures.items()])
    long = c.select(F.col(year_col).alias("year"), F.explode(areas).alias("area"), F.inline(meas))
    agg = long.groupBy("measure", "area", "year").agg(
        F.count_if("_hit").alias("n"), F.count(F.lit(1)).alias("total"))
    return agg.select("measure", "area", F.col("year").cast("int"), "n", "total",
                      (F.col("n") / F.col("total")).alias("prop"))


def binary_share_table(cases: DataFrame, flag: Column, years: tuple[int, int] = presets.RATE_YEARS,
                       year_col: str = "reg_year_int") -> DataFrame:
    """One row per year with flagged counts, totals and shares for the hub, outer islands and both.

    Only cases placed in 'st' or 'oi' count; years run from the smallest to
    the largest observed among them, clipped, with missing combinations as 0.
    """
    c = cases.filter(F.col("oi_st").isin("st", "oi") & F.col(year_col).isNotNull()).select(
        F.col(year_col).alias("year"), "oi_st", F.coalesce(flag, F.lit(False)).alias("_f"))
    agg = c.groupBy("year").agg(*[
        e for loc in ("st", "oi") for e in (
            F.count_if((F.col("oi_st") == loc) & F.col("_f")).alias(f"cases_{loc}"),
            F.count_if(F.col("oi_st") == loc).alias(f"total_{loc}"))
    ])
    yrs = complete_years(c.select("year"), years)
    j = yrs.join(agg, "year", "left").fillna(0, subset=["cases_st", "total_st", "cases_oi", "total_oi"])
    j = j.withColumns({"cases_all": F.col("cases_st") + F.col("cases_oi"),
                       "total_all": F.col("total_st") + F.col("total_oi")})

    def share(loc: str) -> Column:
        return F.when(F.col(f"total_{loc}") != 0, F.col(f"cases_{loc}") / F.col(f"total_{loc}")).alias(f"share_{loc}")

    cols = ["year"]
    out = []
    for loc in ("st", "oi", "all"):
        out += [F.col(f"cases_{loc}").cast("long"), F.col(f"total_{loc}").cast("long"), share(loc)]
    return j.select(F.col("year").cast("int"), *out)


def month_spine(spark_df: DataFrame, start: str, end: str) -> DataFrame:
    """One row per first-of-month from ``start`` to ``end`` inclusive."""
    one = spark_df.sparkSession.range(1)
    return one.select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                                           F.expr("interval 1 month"))).alias("month_date"))


def monthly_counts(cases: DataFrame, date_col: str = "date_reg_clean",
                   span: tuple[str, str] = presets.MONTH_SPAN) -> DataFrame:
    """Cases per calendar month of ``date_col`` over the span, bounds inclusive, empty months 0.

    Cases are counted per month first; the span is applied to the months
    (a few hundred rows), so the date parsing is never copied into a filter.
    """
    agg = cases.groupBy(F.trunc(F.col(date_col), "month").alias("_month")).agg(F.count(F.lit(1)).alias("n"))
    spine = month_spine(cases, *span)
    # A null-safe key keeps the optimizer from inferring a not-NULL filter on the month and pushing
    # the whole date parser below the aggregate into the scan.
    j = spine.join(agg, spine["month_date"].eqNullSafe(agg["_month"]), "left")
    return j.select("month_date", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def seasonal_subseries(monthly: DataFrame) -> DataFrame:
    """Each month's count beside the mean count of that calendar month over all years."""
    m = monthly.withColumns({"year": F.year("month_date"), "month": F.month("month_date")})
    w = Window.partitionBy("month")
    return m.select("month_date", "year", "month", "n", F.avg("n").over(w).alias("month_mean"))


def loess_trend(series: DataFrame, x_col: str = "x", y_col: str = "n", span: float = 0.2,
                keys: Sequence[str] = ()) -> DataFrame:
    """Local quadratic regression with tricube weights over the nearest floor(span * n) points.

    With points ranked by x, the q nearest neighbours of a point always lie
    within q ranks of it, so each point is paired only with the 2q + 1 ranks
    around it through an equi-join on rank (a band join, never all pairs).
    The bandwidth is the distance to the q-th nearest point; the weighted
    normal equations, centred on the point, are solved in closed form. NULL
    when fewer than three points have positive weight.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(x_col) if keys else Window.orderBy(x_col)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(1))
    s = series.select(*keys, F.col(x_col).cast("double").alias("x"), F.col(y_col).cast("double").alias("y"))
    s = s.withColumns({"_i": F.row_number().over(order), "_n": F.count(F.lit(1)).over(whole)})
    s = s.withColumn("_q", F.greatest(F.floor(F.col("_n") * span), F.lit(1)).cast("int"))
    a = s.select(*keys, F.col("x").alias("x0"), "_q", "_i", F.explode(F.sequence(-F.col("_q"), F.col("_q"))).alias("_off"))
    a = a.select(*keys, "x0", "_q", (F.col("_i") + F.col("_off")).alias("_j"))
    b = s.select(*keys, F.col("_i").alias("_j"), F.col("x").alias("xi"), F.col("y").alias("yi"))
    pairs = a.join(b, keys + ["_j"]).withColumn("_d", F.abs(F.col("xi") - F.col("x0")))
    near = Window.partitionBy(*keys, "x0").orderBy("_d", "_j")
    pairs = pairs.withColumn("_rk", F.row_number().over(near))
    h = pairs.groupBy(*keys, "x0").agg(F.max(F.when(F.col("_rk") == F.col("_q"), F.col("_d"))).alias("_h"))
    j = pairs.join(h, keys + ["x0"])
    u = F.col("_d") / F.col("_h")
    wt = F.when((F.col("_h") > 0) & (u < 1), F.pow(1 - F.pow(u, 3), 3)).otherwise(F.lit(0.0))
    j = j.withColumns({"_w": wt, "_t": F.col("xi") - F.col("x0")})
    t, y, wc = F.col("_t"), F.col("yi"), F.col("_w")
    m = j.groupBy(*keys, "x0").agg(
        F.sum(wc).alias("s0"), F.sum(wc * t).alias("s1"), F.sum(wc * t * t).alias("s2"),
        F.sum(wc * t * t * t).alias("s3"), F.sum(wc * t * t * t * t).alias("s4"),
        F.sum(wc * y).alias("r0"), F.sum(wc * t * y).alias("r1"), F.sum(wc * t * t * y).alias("r2"),
        F.count_if(wc > 0).alias("_npos"))
    s0, s1, s2, s3, s4 = (F.col(c) for c in ("s0", "s1", "s2", "s3", "s4"))
    r0, r1, r2 = F.col("r0"), F.col("r1"), F.col("r2")
    # Centred at x0, the fit at x0 is the intercept: solve the 3x3 system by Cramer's rule.
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    det0 = r0 * (s2 * s4 - s3 * s3) - s1 * (r1 * s4 - s3 * r2) + s2 * (r1 * s3 - s2 * r2)
    fitted = F.when((F.col("_npos") >= 3) & (F.abs(det) > 1e-12), det0 / det)
    return m.select(*keys, F.col("x0").alias(x_col), fitted.alias("fitted"))


def cohort_crosstab(cases: DataFrame, variables: Sequence[str] = presets.COHORT_VARIABLES,
                    location: str = "oi_st") -> DataFrame:
    """Counts and shares of each level of each variable for all cases, the hub and the outer islands.

    NULL or blank levels read 'not recorded', as does resistance 'nr'.
    Denominators are whole cohorts, computed once and broadcast as one row.
    """
    def level(v: str) -> Column:
        raw = F.col(v).cast("string")
        lv = F.when(raw.isNull() | (F.trim(raw) == ""), F.lit(presets.NOT_RECORDED)).otherwise(raw)
        if v == "drtb_clean":
            lv = F.when(raw == "nr", F.lit(presets.NOT_RECORDED)).otherwise(lv)
        return lv

    loc = F.col(location)
    entries = F.array(*[F.struct(F.lit(v).alias("variable"), level(v).alias("level")) for v in variables])
    long = cases.select(loc.alias("_loc"), F.inline(entries))
    counts = long.groupBy("variable", "level").agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if(F.col("_loc") == "st").alias("n_st"),
        F.count_if(F.col("_loc") == "oi").alias("n_oi"))
    # Every case has exactly one level per variable, so a variable's level counts sum to the cohort sizes.
    w = Window.partitionBy("variable")
    j = counts.withColumns({f"size_{k}": F.sum(f"n_{k}").over(w) for k in ("all", "st", "oi")})
    return j.select("variable", "level", *[F.col(f"n_{k}").cast("long") for k in ("all", "st", "oi")],
                    *[F.col(f"size_{k}").cast("long") for k in ("all", "st", "oi")],
                    *[F.when(F.col(f"size_{k}") > 0, F.col(f"n_{k}") / F.col(f"size_{k}") * 100).alias(f"pct_{k}")
                      for k in ("all", "st", "oi")])


def cohort_sizes(cases: DataFrame, location: str = "oi_st") -> DataFrame:
    """One row: cohort sizes of all cases, the hub ('st') and the outer islands ('oi')."""
    return cases.agg(F.count(F.lit(1)).alias("size_all"), F.count_if(F.col(location) == "st").alias("size_st"),
                     F.count_if(F.col(location) == "oi").alias("size_oi"))


def two_proportion_test(crosstab: DataFrame) -> DataFrame:
    """Continuity-corrected chi-squared test of hub against outer islands for every crosstab level."""
    chi2 = yates_chi2(F.col("n_st"), F.col("size_st"), F.col("n_oi"), F.col("size_oi"))
    p = chi2_pvalue(chi2)
    return crosstab.select("variable", "level", chi2.alias("chi2"), p.alias("p"), p_text(p).alias("p_text"),
                           p_stars(p).alias("stars"))


def composite_level(cases: DataFrame, variable: str = "outcome_clean",
                    members: Sequence[str] = presets.SUCCESS_CODES, location: str = "oi_st") -> DataFrame:
    """A subtotal level (e.g. treatment successful) with per-cohort shares and its own test."""
    hit = F.coalesce(F.col(variable).isin(*members), F.lit(False))
    loc = F.col(location)
    agg = cases.agg(
        F.count_if(hit).alias("n_all"), F.count_if(hit & (loc == "st")).alias("n_st"),
        F.count_if(hit & (loc == "oi")).alias("n_oi"),
        F.count(F.lit(1)).alias("size_all"), F.count_if(loc == "st").alias("size_st"),
        F.count_if(loc == "oi").alias("size_oi"))
    chi2 = yates_chi2(F.col("n_st"), F.col("size_st"), F.col("n_oi"), F.col("size_oi"))
    return agg.select(
        *[F.col(f"n_{k}").cast("long") for k in ("all", "st", "oi")],
        *[F.when(F.col(f"size_{k}") > 0, F.col(f"n_{k}") / F.col(f"size_{k}") * 100).alias(f"pct_{k}")
          for k in ("all", "st", "oi")],
        chi2.alias("chi2"), chi2_pvalue(chi2).alias("p"))


def format_cell(n: Column, pct: Column) -> Column:
    """'1,234 (12.3%)', or just the count when the cohort is empty."""
    count = F.format_number(n.cast("long"), 0)
    return F.when(pct.isNull(), count).otherwise(F.concat(count, F.lit(" ("), F.format_number(pct, 1), F.lit("%)")))


def category_distribution(cases: DataFrame, category: str = "age_group_10yr", location: str = "oi_st",
                          year_col: str = "reg_year_int") -> DataFrame:
    """Band counts and shares per year for all cases and for each location; no zero fill.

    Cases with no band or no year are dropped after counting, from the
    aggregate, so the band expression is evaluated once per case.
    """
    locs = F.array_compact(F.array(F.lit("all"), F.col(location)))
    long = cases.select(F.col(year_col).alias("year"), F.explode(locs).alias("location"),
                        F.col(category).alias("age_group"))
    agg = long.groupBy("year", "location", "age_group").agg(F.count(F.lit(1)).alias("n"))
    agg = agg.filter(F.col("age_group").isNotNull() & F.col("year").isNotNull())
    w = Window.partitionBy("year", "location")
    return agg.select(F.col("year").cast("int"), "location", "age_group", "n",
                      (F.col("n") / F.sum("n").over(w)).alias("share"))


def rate_series(rates: DataFrame, sexes: Sequence[str] = ("male", "female"),
                exclude: Sequence[str] = (presets.UNCLASSIFIED,)) -> DataFrame:
    """Sex-split rate series of every non-national node beside that year's national total rate."""
    nat = rates.filter((F.col("geo") == "national") & (F.col("sex") == "total")).groupBy("year").agg(
        F.first("cnr").alias("national_cnr"))
    r = rates.filter(F.col("sex").isin(*sexes) & (F.col("geo") != "national") & not_in(F.col("name"), exclude))
    return r.join(F.broadcast(nat), "year", "left").select("geo", "name", "year", "sex", "cnr", "national_cnr")


def demographics_table(crosstab: DataFrame, composite: DataFrame, sizes: DataFrame,
                       variables: Sequence[str] = presets.COHORT_VARIABLES) -> DataFrame:
    """The cohort table: a total row, every crosstab level and the composite level, with formatted cells.

    Cells read 'n (p%)', or just n for an empty cohort. The total row shows the
    cohort sizes. Rows are ordered by block, then ordinary levels,
    'unclassified' and 'not recorded'.
    """
    tests = two_proportion_test(crosstab).select("variable", "level", "p_text", "stars")
    ct = crosstab.join(tests, ["variable", "level"], "left")
    block = F.array_position(F.array(*[F.lit(v) for v in variables]), F.col("variable"))
    tail = F.when(F.col("level") == presets.UNCLASSIFIED, 1).when(F.col("level") == presets.NOT_RECORDED, 2) \
        .otherwise(0)
    levels = ct.select(
        F.col("variable").alias("attribute"), "level",
        *[format_cell(F.col(f"n_{k}"), F.col(f"pct_{k}")).alias(c) for k, c in
          (("all", "all_cases"), ("st", "st"), ("oi", "oi"))],
        F.col("p_text").alias("p"), F.col("stars").alias("sig"),
        block.alias("_block"), tail.alias("_tail"))
    success = composite.select(
        F.lit("outcome_clean").alias("attribute"), F.lit(presets.SUCCESS_LEVEL).alias("level"),
        *[format_cell(F.col(f"n_{k}"), F.col(f"pct_{k}")).alias(c) for k, c in
          (("all", "all_cases"), ("st", "st"), ("oi", "oi"))],
        p_text(F.col("p")).alias("p"), p_stars(F.col("p")).alias("sig"),
        F.lit(len(variables)).alias("_block"), F.lit(3).alias("_tail"))
    total = sizes.select(
        F.lit("total").alias("attribute"), F.lit("cases").alias("level"),
        *[F.format_number(F.col(f"size_{k}").cast("long"), 0).alias(c) for k, c in
          (("all", "all_cases"), ("st", "st"), ("oi", "oi"))],
        F.lit(None).cast("string").alias("p"), F.lit(None).cast("string").alias("sig"),
        F.lit(0).alias("_block"), F.lit(0).alias("_tail"))
    table = total.unionByName(levels).unionByName(success)
    return table.orderBy("_block", "_tail", "level").drop("_block", "_tail")


def with_labels(df: DataFrame, cols: Sequence[str], labels: dict[str, str] | None = None) -> DataFrame:
    """Add ``<col>_label`` display labels from the caller's dictionary, else the title-cased value.

    Title case keeps a lower-case 'and' inside names ("Central and Lagoon").
    The dictionary is a literal map evaluated inside each task.
    """
    table = F.create_map(*[F.lit(x) for kv in (labels or {"": ""}).items() for x in kv])
    out = {}
    for c in cols:
        titled = F.regexp_replace(F.initcap(F.col(c)), r" And ", " and ")
        out[f"{c}_label"] = F.coalesce(F.try_element_at(table, F.col(c)), titled)
    return df.withColumns(out)
