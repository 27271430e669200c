"""Annual population estimates from sparse censuses.

Census series are tiny next to the register (nodes x sexes x census years), so
every step here is a small grouped job. Per-series model inputs (a series'
censuses or growth intervals) are gathered into short sorted arrays, bounded by
the number of censuses, and evaluated for every year with higher-order array
functions; no Python runs on executors and no series is handled on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook import presets
from casebook.functions.text import norm, strip
from casebook.sources.storage import materialise

SERIES = ("geo", "name", "sex")


def load_census(census_counts: DataFrame, geo_codes: DataFrame, hub: str = presets.HUB_ISLAND) -> DataFrame:
    """Normalised long census with numeric populations and node codes.

    Rows whose population is not a plain decimal number ('1,234', 'n/a', empty,
    NULL) are dropped; repeated lines are kept.
    """
    pop = strip("population")
    c = census_counts.filter(pop.rlike(r"^[0-9]+(\.[0-9]+)?$")).select(
        "census_row", norm("geo").alias("geo"), norm("name").alias("name"), norm("sex").alias("sex"),
        F.col("census_year").cast("int").alias("census_year"), pop.cast("double").alias("population"),
    )
    isl = geo_codes.groupBy(norm("island_name").alias("_n")).agg(F.min("island_code").alias("_code")) \
        .withColumn("_g", F.lit("island"))
    vil = geo_codes.filter(F.col("island_name") == hub).groupBy(norm("village_name").alias("_n")) \
        .agg(F.min("village_code").alias("_code")).withColumn("_g", F.lit("village"))
    codes = F.broadcast(isl.unionByName(vil))
    out = c.join(codes, (c["geo"] == codes["_g"]) & (c["name"] == codes["_n"]), "left")
    return out.select("census_row", "geo", "name", "sex", "census_year", "population", F.col("_code").alias("code"))


def census_to_long(wide: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Turn four-digit year columns into ``(census_year, population)`` rows, dropping NULL populations.

    Every column must be an ID column or a four-digit year; a missing ID column
    or any other column is an error, since it would silently vanish otherwise.
    Populations are read from text or numbers as doubles (unreadable text gives NULL).
    """
    missing = [c for c in id_cols if c not in wide.columns]
    years = [c for c in wide.columns if c not in id_cols]
    other = [c for c in years if not (len(c) == 4 and c.isdigit())]
    if missing or other:
        raise ValueError(f"census layout: missing id columns {missing}, unexpected columns {other}")
    typed = wide.select(*id_cols, *[F.col(f"`{y}`").cast("string").alias(y) for y in years])
    long = typed.unpivot(list(id_cols), years, "census_year", "_value")
    return long.filter(F.col("_value").isNotNull()).select(
        *id_cols, F.col("census_year").cast("int").alias("census_year"),
        F.col("_value").try_cast("double").alias("population"))


def census_series(census: DataFrame) -> DataFrame:
    """One value per (geo, name, sex, census_year): the smallest census_row's when repeated."""
    return census.groupBy(*SERIES, "census_year").agg(F.min_by("population", "census_row").alias("population"))


def with_both_sexes(series: DataFrame) -> DataFrame:
    """Census series plus the sex that a census lacks, where the total and the other sex are known."""
    by_sex = {s: F.max(F.when(F.col("sex") == s, F.col("population"))).alias(s) for s in presets.SEXES}
    counted = series.groupBy("geo", "name", "census_year").agg(*by_sex.values())
    lacking = F.when(F.col("female").isNull(), F.struct(F.lit("female").alias("sex"), (F.col("total") - F.col("male")).alias("population"))) \
        .when(F.col("male").isNull(), F.struct(F.lit("male").alias("sex"), (F.col("total") - F.col("female")).alias("population")))
    derived = counted.select("geo", "name", "census_year", lacking.alias("_l")).select(
        "geo", "name", "_l.sex", "census_year", "_l.population").filter(F.col("population") >= 0)
    return series.select(*SERIES, "census_year", "population").unionByName(derived)


def complete_rollup(series: DataFrame, membership: DataFrame) -> DataFrame:
    """Census series plus parent sums where every expected child was counted.

    Divisions, oi_st and councils are the parents; a parent-year-sex sum is kept
    only when the number of distinct children counted equals the number the
    membership table expects. Both rows carry data_type 'census'.
    """
    m = membership.filter(F.col("parent_geo").isin("division", "oi_st", "council"))
    expected = m.groupBy("parent_geo", "parent_name").agg(F.count_distinct("child_geo", "child_name").alias("_expected"))
    j = series.join(F.broadcast(m), (series["geo"] == m["child_geo"]) & (series["name"] == m["child_name"]))
    sums = j.groupBy("parent_geo", "parent_name", "sex", "census_year").agg(
        F.sum("population").alias("population"), F.count_distinct("geo", "name").alias("_n"))
    sums = sums.join(F.broadcast(expected), ["parent_geo", "parent_name"]).filter(F.col("_n") == F.col("_expected"))
    sums = sums.select(F.col("parent_geo").alias("geo"), F.col("parent_name").alias("name"), "sex", "census_year",
                       "population")
    base = series.select(*SERIES, "census_year", "population")
    return base.unionByName(sums).withColumn("data_type", F.lit("census"))


def loglinear_trend(series: DataFrame, years: tuple[int, int] = presets.POP_YEARS,
                    keys: Sequence[str] = ("geo", "name", "sex")) -> DataFrame:
    """Least squares of ln(population) on year per series, evaluated for every year in range."""
    pts = series.filter(F.col("population") > 0).withColumn("_ly", F.ln("population"))
    fit = pts.groupBy(*keys).agg(
        F.regr_slope("_ly", F.col("census_year").cast("double")).alias("rate"),
        F.regr_intercept("_ly", F.col("census_year").cast("double")).alias("intercept"),
        F.regr_r2("_ly", F.col("census_year").cast("double")).alias("r2"),
    )
    fit = fit.withColumn("year", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))))
    return fit.withColumn("fitted", F.exp(F.col("intercept") + F.col("rate") * F.col("year")))


def growth_intervals(series: DataFrame) -> DataFrame:
    """Exponential growth rate between consecutive censuses of every series.

    Pairs where either population is not positive give no row.
    """
    w = Window.partitionBy(*SERIES).orderBy("census_year")
    s = series.select(*SERIES, "census_year", "population").withColumns({
        "year_to": F.lead("census_year").over(w), "p1": F.lead("population").over(w)})
    s = s.filter(F.col("year_to").isNotNull() & (F.col("population") > 0) & (F.col("p1") > 0))
    return s.select(*SERIES, F.col("census_year").alias("year_from"), "year_to", F.col("population").alias("p0"),
                    "p1", (F.ln(F.col("p1") / F.col("population")) / (F.col("year_to") - F.col("census_year"))).alias("r"))


def year_grid(nodes: DataFrame, years: tuple[int, int], col: str = "year") -> DataFrame:
    """Each row of ``nodes`` once per year in the inclusive range (no cross join)."""
    return nodes.withColumn(col, F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))))


def exponential_interpolate(series: DataFrame, intervals: DataFrame,
                            years: tuple[int, int] = presets.POP_YEARS, before: str = "backcast",
                            after: str = "grow") -> DataFrame:
    """Population per series and year by exponential growth between censuses.

    Census years keep their value ('census'). Between censuses a year uses the
    latest interval starting at or before it ('estimate'). Before a series'
    first census, ``before`` chooses: 'backcast' along the earliest interval,
    'flat' at the first census value, or 'drop' (no row). After its last
    census, ``after`` chooses: 'grow' along the last interval from the last
    census, or 'restart', which applies that growth to the previous census's
    population from the last census year on (so a growing series falls back
    the year after its last census, as older estimates did). A series with no
    interval stays flat at its latest census. Rounded half to even.
    """
    if before not in ("backcast", "flat", "drop") or after not in ("grow", "restart"):
        raise ValueError(f"unknown extension: before={before!r}, after={after!r}")
    per = series.groupBy(*SERIES).agg(
        F.max_by("population", "census_year").alias("_latest"),
        F.min_by("population", "census_year").alias("_first"),
        F.min("census_year").alias("_t_first"), F.max("census_year").alias("_t_last"),
        F.map_from_entries(F.collect_list(F.struct("census_year", "population"))).alias("_census"))
    iv = intervals.groupBy(*SERIES).agg(
        F.array_sort(F.collect_list(F.struct("year_from", "p0", "r", "year_to"))).alias("_iv"))
    g = year_grid(per.join(iv, list(SERIES), "left"), years)
    if before == "drop":
        g = g.filter(F.col("year") >= F.col("_t_first"))
    year = F.col("year")
    census_value = F.try_element_at(F.col("_census"), year)
    usable = F.filter(F.coalesce(F.col("_iv"), F.array()), lambda x: x["year_from"] <= year)
    chosen = F.coalesce(F.try_element_at(usable, F.lit(-1)), F.try_element_at(F.col("_iv"), F.lit(1)))
    grown = chosen["p0"] * F.exp(chosen["r"] * (year - chosen["year_from"]))
    if after == "restart":
        grown = F.when(year > F.col("_t_last"), chosen["p0"] * F.exp(chosen["r"] * (year - chosen["year_to"]))) \
            .otherwise(grown)
    estimate = F.when(chosen.isNotNull(), grown).otherwise(F.col("_latest"))
    if before == "flat":
        estimate = F.when(year < F.col("_t_first"), F.col("_first")).otherwise(estimate)
    pop = F.coalesce(census_value, estimate)
    return g.select(*SERIES, year.cast("int").alias("year"), F.bround(pop, 0).cast("long").alias("population"),
                    F.when(census_value.isNotNull(), F.lit("census")).otherwise(F.lit("estimate")).alias("data_type"))


def parent_share(series: DataFrame, hub: str = presets.HUB_ISLAND) -> DataFrame:
    """Each island's total over the national total, each hub village's over the hub island's, per census year."""
    tot = series.filter(F.col("sex") == "total")
    parents = tot.filter(((F.col("geo") == "national") & (F.col("name") == "national"))
                         | ((F.col("geo") == "island") & (F.col("name") == hub)))
    parents = parents.select(F.when(F.col("geo") == "national", F.lit("island")).otherwise(F.lit("village")).alias("_cg"),
                             F.col("census_year").alias("_cy"), F.col("population").alias("parent_population"))
    kids = tot.filter(F.col("geo").isin("island", "village"))
    j = kids.join(F.broadcast(parents), (kids["geo"] == parents["_cg"]) & (kids["census_year"] == parents["_cy"]), "left")
    share = F.when(F.col("parent_population") != 0, F.col("population") / F.col("parent_population"))
    return j.select("geo", "name", "census_year", "population", "parent_population", share.alias("share"))


def extend_series(obs: DataFrame, keys: Sequence[str], years: tuple[int, int], dampen: float,
                  floor: float, value: str = "value") -> DataFrame:
    """Extend observed points to every year: linear between, damped trend outside, floored.

    For first (t0, v0) and last (t1, v1), d = (v1 - v0) / (t1 - t0) (0 with one
    point); before t0 use v0 + (t - t0) * d * dampen, after t1 use
    v1 + (t - t1) * d * dampen. Every value, observed ones included, is raised
    to at least v0 * floor. Returns keys, year, ``extended`` and ``floored``.
    """
    per = obs.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col("t"), F.col(value).alias("v")))).alias("_pts"))
    g = year_grid(per, years)
    t = F.col("year")
    pts = F.col("_pts")
    first, last = F.element_at(pts, 1), F.element_at(pts, -1)
    span = last["t"] - first["t"]
    d = F.when(span > 0, (last["v"] - first["v"]) / span).otherwise(F.lit(0.0))
    prev = F.element_at(F.filter(pts, lambda p: p["t"] <= t), -1)
    nxt = F.element_at(F.filter(pts, lambda p: p["t"] >= t), 1)
    between = F.when(prev["t"] == nxt["t"], prev["v"]).otherwise(
        prev["v"] + (t - prev["t"]) * (nxt["v"] - prev["v"]) / (nxt["t"] - prev["t"]))
    ext = (
        F.when(t < first["t"], first["v"] + (t - first["t"]) * d * dampen)
        .when(t > last["t"], last["v"] + (t - last["t"]) * d * dampen)
        .otherwise(between)
    )
    floored = F.when(ext < first["v"] * floor, first["v"] * floor).otherwise(ext)
    return g.select(*keys, t.cast("int").alias("year"), ext.alias("extended"), floored.alias("floored"))


def shift_share(shares: DataFrame, years: tuple[int, int] = presets.POP_YEARS,
                dampen: float = presets.SHARE_DAMPEN, floor: float = presets.SHARE_FLOOR,
                hub: str = presets.HUB_ISLAND) -> DataFrame:
    """Census shares extended to every year, floored, then rescaled to sum to 1 per parent and year."""
    obs = shares.filter(F.col("share").isNotNull() & F.col("census_year").between(*years)).select(
        "geo", "name", F.col("census_year").alias("t"), F.col("share").alias("value"))
    ext = extend_series(obs, ["geo", "name"], years, dampen, floor)
    parent = F.when(F.col("geo") == "island", F.lit("national")).otherwise(F.lit(hub))
    w = Window.partitionBy(parent, "year")
    total = F.sum("floored").over(w)
    return ext.select("geo", "name", "year", F.col("floored").alias("share_floored"),
                      F.when(total != 0, F.col("floored") / total).alias("share"))


def allocate_balanced(totals: DataFrame, shares: DataFrame, absorber: str,
                      total_col: str = "nat_total", keys: Sequence[str] = ("year",),
                      child: str = "island") -> DataFrame:
    """Each child gets round-half-even(total * share); ``absorber`` takes the unrounded residual.

    Children therefore sum to the parent total exactly. Not a largest-remainder method.
    """
    j = shares.join(totals.select(*keys, total_col), list(keys))
    rounded = F.bround(F.col(total_col) * F.col("share"), 0)
    j = j.withColumn("_r", F.when(F.col(child) != absorber, rounded))
    w = Window.partitionBy(*keys)
    others = F.coalesce(F.sum("_r").over(w), F.lit(0.0))
    pop = F.when(F.col(child) == absorber, F.col(total_col) - others).otherwise(F.col("_r"))
    return j.select(F.col(child), *keys, pop.alias("population"))


def sex_ratio_series(rollup: DataFrame, years: tuple[int, int] = presets.POP_YEARS,
                     dampen: float = presets.SHARE_DAMPEN, floor: float = presets.RATIO_FLOOR) -> DataFrame:
    """Male share per node from census years with total and male counts, extended to every year."""
    obs = rollup.filter(F.col("census_year").between(*years)).groupBy("geo", "name", "census_year").agg(
        F.max(F.when(F.col("sex") == "total", F.col("population"))).alias("_t"),
        F.max(F.when(F.col("sex") == "male", F.col("population"))).alias("_m"))
    obs = obs.filter((F.col("_t") > 0) & F.col("_m").isNotNull()).select(
        "geo", "name", F.col("census_year").alias("t"), (F.col("_m") / F.col("_t")).alias("value"))
    ext = extend_series(obs, ["geo", "name"], years, dampen, floor)
    return ext.select("geo", "name", "year", F.col("floored").alias("ratio"))


def split_total(alloc: DataFrame, ratios: DataFrame, key: str = "island") -> DataFrame:
    """Whole male and female counts that add up exactly to the rounded total."""
    r = ratios.select(F.col("name").alias(key), "year", "ratio")
    j = alloc.join(r, [key, "year"], "left")
    total = F.bround(F.col("population"), 0).cast("long")
    male = F.bround(F.col("population") * F.col("ratio"), 0).cast("long")
    return j.select(key, "year", total.alias("total"), male.alias("male"), (total - male).alias("female"))


def hierarchy_rollup(leaves: DataFrame, membership: DataFrame, value: str = "population") -> DataFrame:
    """Bottom-up sums of island and hub-village values to division, oi_st, national and councils."""
    m = membership.filter(F.col("parent_geo").isin("division", "oi_st", "national", "council"))
    j = leaves.join(F.broadcast(m), (leaves["geo"] == m["child_geo"]) & (leaves["name"] == m["child_name"]))
    return j.groupBy(F.col("parent_geo").alias("geo"), F.col("parent_name").alias("name"), "sex", "year").agg(
        F.coalesce(F.sum(value), F.lit(0)).alias(value))


def scale_to_parent(children: DataFrame, parent: DataFrame, keys: Sequence[str] = ("sex", "year"),
                    value: str = "population") -> DataFrame:
    """Rescale children so they sum to the parent's value per key; a zero child sum gives NULL."""
    sums = children.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    p = parent.select(*keys, F.col(value).alias("_parent"))
    j = children.join(sums, list(keys)).join(p, list(keys))
    scaled = F.when(F.col("_sum") != 0, F.col(value) / F.col("_sum") * F.col("_parent"))
    return j.select("name", *keys, scaled.alias("scaled"))


def wide_by_year(pop: DataFrame, years: tuple[int, int] = presets.POP_YEARS, value: str = "population",
                 keys: Sequence[str] = ("geo", "name")) -> DataFrame:
    """One row per node with a column per year; the first row wins on duplicate node-years."""
    yrs = list(range(years[0], years[1] + 1))
    wide = pop.filter(F.col("year").between(*years)).groupBy(*keys).pivot("year", yrs).agg(F.first(value))
    return wide.select(*keys, *[F.col(str(y)).cast("long").alias(str(y)) for y in yrs])


def measures_by_stratum(pop: DataFrame, strata: Sequence[str] = presets.SEXES,
                        keys: Sequence[str] = ("geo", "name", "year")) -> DataFrame:
    """One row per node and year with ``population_<sex>`` columns and the total's data type."""
    wide = pop.groupBy(*keys).pivot("sex", list(strata)).agg(F.first("population").alias("p"),
                                                            F.first("data_type").alias("t"))
    cols = [F.col(f"{s}_p").cast("long").alias(f"population_{s}") for s in strata]
    return wide.select(*keys, *cols, F.col("total_t").alias("data_type_total"))


def dense_grid(nodes: DataFrame, values: DataFrame, years: tuple[int, int] = presets.POP_YEARS,
               sexes: Sequence[str] = presets.SEXES) -> DataFrame:
    """Every node, sex and year with its census value where one exists (NULL elsewhere)."""
    g = year_grid(nodes.select("geo", "name").withColumn("sex", F.explode(F.array(*[F.lit(s) for s in sexes]))), years)
    v = values.select("geo", "name", "sex", F.col("census_year").alias("year"), "population")
    return g.join(v, ["geo", "name", "sex", "year"], "left")


def population_shares(pop: DataFrame, exclude: Sequence[str] = (presets.UNCLASSIFIED,)) -> DataFrame:
    """Each node's share of its tier's total per year and sex; excluded names are dropped after dividing."""
    w = Window.partitionBy("geo", "sex", "year")
    total = F.sum("population").over(w)
    out = pop.withColumn("share", F.when(total != 0, F.col("population") / total))
    return out.filter(~F.coalesce(F.col("name").isin(*exclude), F.lit(False))) if exclude else out


def report_order(pop: DataFrame, levels: DataFrame, tiers: Sequence[str] = presets.TIERS,
                 sexes: Sequence[str] = presets.SEXES) -> DataFrame:
    """Rank population rows by tier, numeric code, name, year and sex.

    Rows are ranked within their node (a window partitioned by node), and each
    node's offset is the running count of rows in the nodes ordered before it.
    Only the node table, bounded by the geography, is ordered as a whole.
    """
    lv = levels.select(F.col("geo").alias("_lg"), F.col("name").alias("_ln"), "code_num")
    j = pop.join(F.broadcast(lv), (pop["geo"] == lv["_lg"]) & (pop["name"] == lv["_ln"]), "left")
    tier = F.array_position(F.array(*[F.lit(t) for t in tiers]), F.col("geo"))
    sex = F.array_position(F.array(*[F.lit(s) for s in sexes]), F.col("sex"))
    j = j.withColumns({"_tier": tier, "_sex": sex})
    node = ["_tier", "code_num", "geo", "name"]
    sizes = j.groupBy(*node).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_tier", F.asc_nulls_last("code_num"), "name", "geo").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = Window.partitionBy("geo", "name").orderBy("year", "_sex")
    ranked = j.withColumn("_i", F.row_number().over(within))
    out = ranked.join(offsets.select("geo", "name", "_offset"), ["geo", "name"])
    return out.select("geo", "name", "year", "sex", (F.col("_offset") + F.col("_i")).cast("long").alias("rank"))


def growth_population(rollup: DataFrame, intervals: DataFrame, membership: DataFrame,
                      years: tuple[int, int] = presets.POP_YEARS, hub: str = presets.HUB_ISLAND) -> DataFrame:
    """Bottom-up model: grow each series alone, then reconcile tiers and sexes per year.

    Hub villages are scaled to the hub by sex; councils, oi_st, national and
    divisions are summed by sex from the leaves; a node's total is its census
    total when there is one, else male plus female, and is split by the
    reconciled male ratio (0.5 when the sexes sum to 0). Returns one row per
    node, year and sex with the reconciled population, the direct estimate
    (``draft``) and a data type.
    """
    direct = materialise(exponential_interpolate(rollup, intervals, years))
    leaves = direct.filter(F.col("geo").isin("island", "village"))
    villages = leaves.filter(F.col("geo") == "village")
    hub_rows = leaves.filter((F.col("geo") == "island") & (F.col("name") == hub))
    scaled = scale_to_parent(villages, hub_rows).select(
        F.lit("village").alias("geo"), "name", "sex", "year", F.col("scaled").alias("population"))
    islands = leaves.filter(F.col("geo") == "island").select("geo", "name", "sex", "year",
                                                              F.col("population").cast("double"))
    leaf_vals = materialise(islands.unionByName(scaled))
    parents = hierarchy_rollup(leaf_vals, membership)
    sex_vals = leaf_vals.unionByName(parents)
    by_node = sex_vals.groupBy("geo", "name", "year").agg(
        F.max(F.when(F.col("sex") == "total", F.col("population"))).alias("_sum_total"),
        F.max(F.when(F.col("sex") == "male", F.col("population"))).alias("_m"),
        F.max(F.when(F.col("sex") == "female", F.col("population"))).alias("_f"))
    census_tot = rollup.filter(F.col("sex") == "total").select(
        "geo", "name", F.col("census_year").alias("year"), F.col("population").alias("_census_total"))
    census_sex = rollup.filter(F.col("sex") != "total").groupBy("geo", "name", F.col("census_year").alias("year")) \
        .agg(F.count_distinct("sex").alias("_n_sex"))
    j = by_node.join(census_tot, ["geo", "name", "year"], "left").join(census_sex, ["geo", "name", "year"], "left")
    mf = F.coalesce(F.col("_m"), F.lit(0.0)) + F.coalesce(F.col("_f"), F.lit(0.0))
    total = F.coalesce(F.col("_census_total"), F.when(F.col("_m").isNotNull() | F.col("_f").isNotNull(), mf),
                       F.col("_sum_total"))
    ratio = F.when(mf > 0, F.coalesce(F.col("_m"), F.lit(0.0)) / mf).otherwise(F.lit(0.5))
    male = F.bround(total * ratio, 0)
    t_round = F.bround(total, 0)
    tagged = F.when(F.col("_census_total").isNotNull() | (F.coalesce(F.col("_n_sex"), F.lit(0)) >= 2),
                    F.lit("census")).otherwise(F.lit("estimate"))
    rec = j.select("geo", "name", "year", t_round.alias("_t"), male.alias("_male"), tagged.alias("data_type"),
                   F.col("_sum_total"))
    rows = rec.select("geo", "name", "year", "data_type", "_sum_total", F.inline(F.array(
        F.struct(F.lit("total").alias("sex"), F.col("_t").alias("population")),
        F.struct(F.lit("male").alias("sex"), F.col("_male").alias("population")),
        F.struct(F.lit("female").alias("sex"), (F.col("_t") - F.col("_male")).alias("population")),
    )))
    drafts = direct.select("geo", "name", "sex", "year", F.col("population").alias("draft"))
    out = rows.join(drafts, ["geo", "name", "sex", "year"], "left")
    return out.select("geo", "name", "year", "sex", F.col("population").cast("long").alias("population"),
                      F.coalesce(F.col("draft").cast("double"), F.when(F.col("sex") == "total", F.col("_sum_total")))
                      .alias("draft"), "data_type")


def shift_share_population(rollup: DataFrame, series: DataFrame, membership: DataFrame,
                           years: tuple[int, int] = presets.POP_YEARS, hub: str = presets.HUB_ISLAND,
                           absorber_village: str = presets.HUB_ABSORBER_VILLAGE) -> DataFrame:
    """Top-down model: national trend, island shares, village shares, then sexes.

    Islands get round(national * share) with the hub absorbing the residual
    against the unrounded national total; hub villages divide the still
    fractional hub total with the absorber village taking the residual. Totals
    roll up every tier; each node's total is split by its own extended male
    ratio, or by that of the places below it where it has none. A node-year is
    tagged 'census' when a census total exists.
    """
    nat = loglinear_trend(series.filter((F.col("geo") == "national") & (F.col("sex") == "total")), years) \
        .select("year", F.col("fitted").alias("nat_total"))
    shares = materialise(shift_share(parent_share(series, hub), years, hub=hub))
    isl_alloc = allocate_balanced(nat, shares.filter(F.col("geo") == "island").select(
        F.col("name").alias("island"), "year", "share"), hub)
    hub_total = isl_alloc.filter(F.col("island") == hub).select("year", F.col("population").alias("hub_total"))
    vil_alloc = allocate_balanced(hub_total, shares.filter(F.col("geo") == "village").select(
        F.col("name").alias("village"), "year", "share"), absorber_village, total_col="hub_total", child="village")
    leaves = isl_alloc.select(F.lit("island").alias("geo"), F.col("island").alias("name"), "year", "population") \
        .unionByName(vil_alloc.select(F.lit("village").alias("geo"), F.col("village").alias("name"), "year",
                                      "population")).withColumn("sex", F.lit("total"))
    leaves = materialise(leaves)
    parents = hierarchy_rollup(leaves, membership)
    totals = leaves.unionByName(parents.select("geo", "name", "year", "population", "sex"))
    ratios = materialise(sex_ratio_series(rollup, years))
    # A node without counts by sex takes the male share of the places below it.
    known = leaves.join(ratios, ["geo", "name", "year"])
    male_sums = hierarchy_rollup(known.withColumn("population", F.col("population") * F.col("ratio")), membership)
    below = male_sums.withColumnRenamed("population", "_males").join(hierarchy_rollup(known, membership), ["geo", "name", "sex", "year"]).select(
        "geo", "name", "year", F.when(F.col("population") > 0, F.col("_males") / F.col("population")).alias("_below"))
    j = totals.join(ratios, ["geo", "name", "year"], "left").join(below, ["geo", "name", "year"], "left")
    total = F.bround(F.col("population"), 0)
    male = F.bround(F.col("population") * F.coalesce("ratio", "_below"), 0)
    census_tot = rollup.filter(F.col("sex") == "total").select(
        "geo", "name", F.col("census_year").alias("year"), F.lit(True).alias("_has_census"))
    j = j.join(census_tot, ["geo", "name", "year"], "left")
    tag = F.when(F.col("_has_census"), F.lit("census")).otherwise(F.lit("estimate"))
    rows = j.select("geo", "name", "year", tag.alias("data_type_total"), F.inline(F.array(
        F.struct(F.lit("total").alias("sex"), total.alias("population")),
        F.struct(F.lit("male").alias("sex"), male.alias("population")),
        F.struct(F.lit("female").alias("sex"), (total - male).alias("population")),
    )))
    return rows.select("geo", "name", "year", "sex", F.col("population").cast("long").alias("population"),
                       "data_type_total")


def compare_models(nodes: DataFrame, shift_share_estimates: DataFrame, growth_estimates: DataFrame,
                   years: tuple[int, int] = presets.POP_YEARS) -> DataFrame:
    """One row per node, year and sex with the whole-person estimates of both models and their difference."""
    key = ["geo", "name", "year", "sex"]
    grid = nodes.select("geo", "name", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year")).select(
        "*", F.explode(F.array(*[F.lit(s) for s in presets.SEXES])).alias("sex"))
    both = grid.join(shift_share_estimates.select(*key, F.col("population").alias("shift_share")), key, "left").join(
        growth_estimates.select(*key, F.col("population").alias("growth")), key, "left")
    return both.withColumn("difference", F.col("shift_share") - F.col("growth"))


def male_shares(comparison: DataFrame, models: Sequence[str] = ("shift_share", "growth")) -> DataFrame:
    """Per model, node and year the male estimate divided by the total; NULL without either or with a total of 0."""
    rows = F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("population")) for m in models]))
    sexes = comparison.select("geo", "name", "year", "sex", rows).groupBy("model", "geo", "name", "year").agg(
        *[F.max(F.when(F.col("sex") == s, F.col("population"))).alias(f"_{s}") for s in ("male", "total")])
    return sexes.select("model", "geo", "name", "year", F.when(F.col("_total") > 0, F.col("_male") / F.col("_total")).alias("male_share"))
