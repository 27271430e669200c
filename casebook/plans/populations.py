"""Population jobs: annual estimates for every node of the geography from sparse censuses.

Census tables are bounded by the geography (nodes x sexes x census years), not
by the register, so these jobs are small grouped computations. They still run
entirely on Spark: series are grouped by key, models are column expressions
and higher-order array functions, and no series passes through the driver.
Both population models first check that every census place is official.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook import presets
from casebook.operators import geography, population, quality
from casebook.sources.storage import materialise
from casebook.sources.tables import Tables


class Census:
    """The census of one folder and the series every model step derives from it."""

    def __init__(self, spark: SparkSession, folder: str):
        t = Tables(spark, folder)
        self.geo_codes = t.geo_codes
        self.census_counts = t.census_counts
        self.loaded = population.load_census(t.census_counts, t.geo_codes)
        self.series = population.census_series(self.loaded)
        self.membership = geography.hierarchy_membership(t.geo_codes)
        self.rollup = population.complete_rollup(self.series, self.membership)

    def intervals(self) -> DataFrame:
        return population.growth_intervals(self.rollup)

    def interpolated(self) -> DataFrame:
        return population.exponential_interpolate(self.rollup, self.intervals())

    def national_trend(self) -> DataFrame:
        nat = self.series.filter((F.col("geo") == "national") & (F.col("sex") == "total"))
        return population.loglinear_trend(nat).select(
            F.col("year").cast("int"), F.col("fitted").alias("nat_total"), "rate", "intercept", "r2")

    def shares(self) -> DataFrame:
        return population.shift_share(population.parent_share(self.series))

    def island_allocation(self) -> DataFrame:
        isl = self.shares().filter(F.col("geo") == "island").select(F.col("name").alias("island"), "year", "share")
        return population.allocate_balanced(self.national_trend(), isl, presets.HUB_ISLAND)

    def ratios(self) -> DataFrame:
        return population.sex_ratio_series(self.rollup)

    def checked(self) -> "Census":
        """Fail when a census place is missing from the official geography."""
        quality.require_empty(geography.domain_violations(self.census_counts, self.geo_codes),
                              "census places missing from the official geography")
        return self

    def stored(self) -> "Census":
        """Work out the census series, their parent sums and the memberships once, for a model that reads them many times."""
        self.membership = materialise(self.membership)
        self.series = materialise(self.series)
        self.rollup = materialise(population.complete_rollup(self.series, self.membership))
        return self


def load_census(spark: SparkSession, folder: str) -> DataFrame:
    """The long census with normalised labels, numeric populations and node codes."""
    return Census(spark, folder).loaded


def hierarchy_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every node of all six tiers with its ancestor attributes."""
    return geography.hierarchy_nodes(Tables(spark, folder).geo_codes)


def hierarchy_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Every (child, ancestor) pair of the geography."""
    return geography.hierarchy_membership(Tables(spark, folder).geo_codes)


def hierarchy_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Division, island and hub-village names ranked by numeric census code."""
    return geography.hierarchy_levels(Tables(spark, folder).geo_codes)


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Census place names missing from the official geography."""
    t = Tables(spark, folder)
    return geography.domain_violations(t.census_counts, t.geo_codes)


def complete_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Census series plus parent sums where every expected child was counted."""
    return Census(spark, folder).rollup


def loglinear_trend(spark: SparkSession, folder: str) -> DataFrame:
    """National exponential trend fitted to all national census totals, for every year."""
    return Census(spark, folder).national_trend()


def growth_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential growth rate between consecutive censuses of every series."""
    return Census(spark, folder).intervals()


def exponential_interpolate(spark: SparkSession, folder: str) -> DataFrame:
    """Every series' population for each year by exponential growth between censuses."""
    return Census(spark, folder).interpolated()


def parent_share(spark: SparkSession, folder: str) -> DataFrame:
    """Island and hub-village census totals as shares of their parent's total."""
    return population.parent_share(Census(spark, folder).series)


def shift_share(spark: SparkSession, folder: str) -> DataFrame:
    """Census shares extended to every year, floored and rescaled per parent."""
    return Census(spark, folder).shares()


def allocate_balanced(spark: SparkSession, folder: str) -> DataFrame:
    """The national trend allocated to islands by share, the hub absorbing the residual."""
    return Census(spark, folder).island_allocation()


def sex_ratio_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each node's male share from the census, extended to every year."""
    return Census(spark, folder).ratios()


def split_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each island's allocated total split into whole male and female counts."""
    c = Census(spark, folder)
    return population.split_total(c.island_allocation(), c.ratios().filter(F.col("geo") == "island"))


def hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Island and hub-village estimates summed up every tier for each year and sex."""
    c = Census(spark, folder)
    leaves = c.interpolated().filter(F.col("geo").isin("island", "village"))
    out = population.hierarchy_rollup(leaves, c.membership)
    return out.select("geo", "name", "sex", F.col("year").cast("int"), F.col("population").cast("long"))


def scale_to_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Hub-village estimates rescaled to sum to the hub island's estimate."""
    interp = Census(spark, folder).interpolated()
    villages = interp.filter(F.col("geo") == "village")
    hub = interp.filter((F.col("geo") == "island") & (F.col("name") == presets.HUB_ISLAND))
    return population.scale_to_parent(villages, hub)


def wide_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each node's total population with one column per year."""
    interp = Census(spark, folder).interpolated().filter(F.col("sex") == "total")
    return population.wide_by_year(interp)


def measures_by_stratum(spark: SparkSession, folder: str) -> DataFrame:
    """Annual estimates with one population column per sex."""
    return population.measures_by_stratum(Census(spark, folder).interpolated())


def dense_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Census values spread over every node, sex and year, gaps explicit."""
    c = Census(spark, folder)
    return population.dense_grid(geography.hierarchy_nodes(c.geo_codes), c.rollup)


def report_order(spark: SparkSession, folder: str) -> DataFrame:
    """Population rows ranked in the declared report order."""
    c = Census(spark, folder)
    interp = c.interpolated()
    leaves = interp.filter(F.col("geo").isin("island", "village"))
    rows = population.hierarchy_rollup(leaves, c.membership).select("geo", "name", "year", "sex") \
        .unionByName(leaves.select("geo", "name", "year", "sex"))
    return population.report_order(rows, geography.hierarchy_levels(c.geo_codes))


def population_shift_share(spark: SparkSession, folder: str) -> DataFrame:
    """Top-down estimates for every node, year and sex: national trend, island and village shares, sexes."""
    return _shift_share_model(Census(spark, folder).checked().stored())


def _shift_share_model(c: Census) -> DataFrame:
    return population.shift_share_population(c.rollup, c.series, c.membership)


def population_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Bottom-up estimates: each series grown alone, then tiers and sexes reconciled per year."""
    return _growth_model(Census(spark, folder).checked().stored())


def _growth_model(c: Census) -> DataFrame:
    rollup = materialise(population.with_both_sexes(c.rollup))
    return population.growth_population(rollup, population.growth_intervals(rollup), c.membership)


def population_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Both models' estimates for every node, year and sex, with their difference; NULL where a model has none."""
    c = Census(spark, folder).checked().stored()
    return population.compare_models(geography.hierarchy_nodes(c.geo_codes), _shift_share_model(c), _growth_model(c))


def estimated_sex_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """The male share of every node's estimated population per year under both models."""
    return population.male_shares(population_model_comparison(spark, folder))


def reconciliation_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Node-years where the reconciled total differs from the rounded direct estimate by more than one."""
    return quality.reconciliation_drift(population_growth(spark, folder))


def population_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each node's share of its tier's total population per year and sex, from the default model."""
    pop = population_shift_share(spark, folder)
    return population.population_shares(pop).select("geo", "name", "year", "sex", "population", "share")


def case_population(spark: SparkSession, folder: str) -> DataFrame:
    """Denominators for rates: tier sums of the interpolated leaves plus the leaves themselves."""
    c = Census(spark, folder)
    leaves = materialise(c.interpolated().filter(F.col("geo").isin("island", "village")))
    parents = population.hierarchy_rollup(leaves, c.membership)
    return parents.select("geo", "name", "year", "sex", F.col("population").cast("long")).unionByName(
        leaves.select("geo", "name", "year", "sex", "population"))


def island_population(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolated island totals per year."""
    interp = Census(spark, folder).interpolated()
    return interp.filter((F.col("geo") == "island") & (F.col("sex") == "total")).select(
        "name", "year", "population")
