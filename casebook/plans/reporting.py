"""Report jobs: counts, rates, proportions, cohort comparisons and time trends.

Each report reads the case table once, expands every case into its report
keys inside the task and aggregates with a partial (map-side) then final
aggregate, so a hot node or year is combined before any shuffle. What follows
the aggregate is bounded by tiers x years x levels, not by the register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook import presets
from casebook.operators import geography, reports, surveillance
from casebook.plans import populations, worksheets
from casebook.plans.register import notified_cases
from casebook.sources.storage import committed_attempts, materialise, work_root, write_csv, write_parquet
from casebook.sources.tables import Tables

# Clinical predicates of the proportion report.
PROPORTION_MEASURES = {
    "ptb": lambda: F.col("ptb_eptb") == "ptb",
    "bc_dx": lambda: F.col("bc_cd_dx_comp") == "bc",
    "age_0_9": lambda: F.col("age_group_10yr") == "0-9",
}


def _cases(spark: SparkSession, folder: str, *parts: str) -> DataFrame:
    return notified_cases(Tables(spark, folder), parts)


# Case columns any report reads; the shared case table of a report run keeps only these.
REPORT_COLUMNS = (
    "reg_year_int", "sex_clean", "island", "division", "oi_st", "council", "st_village", "date_reg_clean",
    "age_group_10yr", *presets.COHORT_VARIABLES,
)


def _cohort_cases(spark: SparkSession, folder: str) -> DataFrame:
    c = _cases(spark, folder, "ages", "lab", "resistance", "disease", "category", "outcome")
    return cohort(c)


def cohort(cases: DataFrame) -> DataFrame:
    """Cases of the cohort-table years."""
    return cases.filter(F.col("reg_year_int").between(*presets.COHORT_YEARS))


def report_cases(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The case columns every report reads, computed and stored once for a whole report run.

    They are stored by column, so that a report reads only those it counts.
    """
    cases = _cases(spark, folder, "ages", "dates", "lab", "resistance", "disease", "category", "outcome")
    cases = cases.select(*dict.fromkeys(REPORT_COLUMNS))
    return spark.read.schema(cases.schema).parquet(write_parquet(cases, f"{work_root(spark, out)}/report_cases"))


def case_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per tier, node, year and sex, with an all-sex total."""
    return reports.case_counts(_cases(spark, folder))


def notification_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per 100,000 for every population row of the six tiers, by year and sex."""
    counts = reports.case_counts(_cases(spark, folder))
    return reports.notification_rates(counts, populations.case_population(spark, folder))


def _reviewed_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Notification rates with places from the reviewed address lookup, which also codes the outer islands."""
    t = Tables(spark, folder)
    counts = reports.case_counts(notified_cases(t, (), address_codes=t.address_codes_reviewed))
    return reports.notification_rates(counts, populations.case_population(spark, folder))


def notification_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Islands and hub villages with more cases in a year than their population would lead one to expect."""
    return surveillance.hotspots(_reviewed_rates(spark, folder).where("geo in ('island', 'village') and sex = 'total'"))


def notification_trends(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each place's notification rate rises or falls per year, with confidence limits."""
    return surveillance.rate_trends(_reviewed_rates(spark, folder))


def rates_from_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Older rate table: island populations summed to divisions and hub-versus-outer, full match with cases."""
    t = Tables(spark, folder)
    islands = geography.island_dimension(t.geo_codes).join(
        t.geo_codes.groupBy("island_name").agg(F.min("oi_st").alias("oi_st")), "island_name")
    return reports.rates_from_leaves(_cases(spark, folder), populations.island_population(spark, folder), islands)


def rate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Sex-split rate series per node beside that year's national total rate."""
    return reports.rate_series(notification_rates(spark, folder))


def proportion_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly share of cases that are pulmonary, confirmed at diagnosis, or aged 0-9."""
    cases = _cases(spark, folder, "ages", "lab", "disease")
    return reports.proportion_trend(cases, {k: v() for k, v in PROPORTION_MEASURES.items()})


def binary_share_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: pulmonary counts, totals and shares for the hub, the outer islands and both."""
    cases = _cases(spark, folder, "disease")
    return reports.binary_share_table(cases, F.col("ptb_eptb") == "ptb")


def monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per calendar month of registration over the report span, empty months as zero."""
    return reports.monthly_counts(notified_cases(Tables(spark, folder), ["dates"], places=False))


def seasonal_subseries(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's count beside that calendar month's mean over all years."""
    return reports.seasonal_subseries(monthly_counts(spark, folder))


def loess_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Local quadratic smoothing of the national monthly case series."""
    monthly = monthly_counts(spark, folder)
    start = F.to_date(F.lit(presets.MONTH_SPAN[0]))
    series = monthly.withColumn("x", F.months_between("month_date", start).cast("int"))
    fitted = reports.loess_trend(series, x_col="x", y_col="n")
    return series.join(fitted, "x").select("month_date", "n", "fitted")


def cohort_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and shares of each cohort attribute level for all cases, the hub and the outer islands."""
    ct = reports.cohort_crosstab(_cohort_cases(spark, folder))
    return ct.select("variable", "level", "n_all", "n_st", "n_oi", "pct_all", "pct_st", "pct_oi")


def two_proportion_test(spark: SparkSession, folder: str) -> DataFrame:
    """Hub against outer islands test for every cohort-table level."""
    return reports.two_proportion_test(reports.cohort_crosstab(_cohort_cases(spark, folder)))


def composite_level(spark: SparkSession, folder: str) -> DataFrame:
    """The 'treatment successful' subtotal (cured or completed) with its own test."""
    return reports.composite_level(cohort(_cases(spark, folder, "outcome")))


def demographics_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The cohort table with formatted cells and tests; cohort sizes and the table go to the report bundle."""
    return publish_demographics(spark, materialise(_cohort_cases(spark, folder).select(
        "oi_st", *presets.COHORT_VARIABLES)), out)


def publish_demographics(spark: SparkSession, cases: DataFrame, out: str | None = None) -> DataFrame:
    """Build the cohort table from cohort cases and write it, with the cohort sizes, to the report bundle."""
    sizes = reports.cohort_sizes(cases)
    table = materialise(reports.demographics_table(reports.cohort_crosstab(cases), reports.composite_level(cases),
                                                   sizes))
    root = work_root(spark, out)
    write_csv(sizes, f"{root}/reports/cohort_sizes")
    write_csv(table, f"{root}/reports/demographics_table")
    return table


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-year age-band counts and shares per year for all cases and each location."""
    return reports.category_distribution(_cases(spark, folder, "ages"))


def complete_years(spark: SparkSession, folder: str) -> DataFrame:
    """Registration years the reports cover: the observed range clipped to fixed bounds."""
    years = notified_cases(Tables(spark, folder), (), places=False).select(F.col("reg_year_int").alias("year"))
    return reports.complete_years(years.dropna())


def report_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every report table behind the figures under a dated run key; return the catalogue of them.

    The run key comes from the newest uploaded workbook (today's date is never
    read), so reruns over the same data land under the same key. The case
    table is cleaned and stored once; every report reads it. The
    catalogue is written last: a stopped run leaves none, so its reports are
    never taken for a whole bundle (see ``published_reports``).
    """
    snap = worksheets.latest_snapshot(spark, folder).collect()
    run_key = snap[0]["run_key"] if snap else "register"
    root = f"{work_root(spark, out)}/reports/{run_key}"
    t = Tables(spark, folder)
    cases = report_cases(spark, folder, out)
    rates = materialise(reports.notification_rates(reports.case_counts(cases),
                                                   populations.case_population(spark, folder)))
    islands = geography.island_dimension(t.geo_codes).join(
        t.geo_codes.groupBy("island_name").agg(F.min("oi_st").alias("oi_st")), "island_name")
    monthly = materialise(reports.monthly_counts(cases))
    start = F.to_date(F.lit(presets.MONTH_SPAN[0]))
    series = monthly.withColumn("x", F.months_between("month_date", start).cast("int"))
    tables = {
        "notification_rates": reports.with_labels(rates, ["name", "sex"]),
        "rate_series": reports.with_labels(reports.rate_series(rates), ["name", "sex"]),
        "rates_from_leaves": reports.rates_from_leaves(cases, populations.island_population(spark, folder), islands),
        "proportion_trend": reports.proportion_trend(cases, {k: v() for k, v in PROPORTION_MEASURES.items()}),
        "binary_share_table": reports.binary_share_table(cases, F.col("ptb_eptb") == "ptb"),
        "monthly_counts": monthly,
        "seasonal_subseries": reports.seasonal_subseries(monthly),
        "loess_trend": series.join(reports.loess_trend(series, x_col="x", y_col="n"), "x").select(
            "month_date", "n", "fitted"),
        "category_distribution": reports.category_distribution(cases),
        "demographics_table": publish_demographics(spark, cohort(cases), out),
        "population_shares": populations.population_shares(spark, folder),
        "sex_ratio_series": populations.sex_ratio_series(spark, folder),
    }
    entries = [(run_key, name, write_parquet(df, f"{root}/{name}")) for name, df in tables.items()]
    counts = None
    for _, name, path in entries:
        c = spark.read.parquet(path).select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("n_rows"))
        counts = c if counts is None else counts.unionByName(c)
    catalog = spark.createDataFrame(entries, "run_key string, report string, path string")
    catalog = catalog.join(counts, "report").select("run_key", "report", "path", "n_rows")
    return spark.read.schema(catalog.schema).parquet(write_parquet(catalog.coalesce(1), f"{root}/catalogue"))


def published_reports(spark: SparkSession, run_root: str) -> DataFrame | None:
    """The catalogue of the newest whole bundle under a run's folder, or None."""
    done = committed_attempts(spark, f"{run_root}/catalogue")
    return spark.read.parquet(done[-1]) if done else None
