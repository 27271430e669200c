"""Treatment outcomes: shares by cohort, success by group, and time to outcome.

Every report first counts cases by a few coded columns, inside each task before
any shuffle. What follows works on those counts, whose number depends on years,
levels and days, not on the register's length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUCCESSFUL = ("cured", "completed")
SUCCESS_LEVEL = "treatment successful"
NOT_RECORDED = "not recorded"
AREAS = ("st", "oi")

#: Outcomes told apart in the timing of outcomes; all others together are the last one.
EVENTS = ("successful", "died", "ltfu", "other")
DAYS_PER_MONTH, MONTHS = 30, 24
NORMAL_95 = 1.96

GAPS = ("variable string, level string, n bigint, n_success bigint, success_pct double, "
        "odds_ratio double, ci_low double, ci_high double")


def is_success(outcome: str = "outcome_clean") -> Column:
    """True for cured or completed treatment; never NULL."""
    return F.coalesce(F.col(outcome).isin(*SUCCESSFUL), F.lit(False))


def outcome_shares(cases: DataFrame) -> DataFrame:
    """One row per year, area and outcome that occurs, and one for all successful treatments, with n, total and share.

    Cases outside the hub and the outer islands are left out. A year and area
    without a success has a success row of 0.
    """
    counts = cases.where(F.col("oi_st").isin(*AREAS)).groupBy(
        F.col("reg_year_int").alias("year"), F.col("oi_st").alias("area"),
        F.coalesce("outcome_clean", F.lit(NOT_RECORDED)).alias("outcome")).agg(F.count("*").alias("n"))
    rows = F.array(F.struct("outcome", "n"), F.struct(
        F.lit(SUCCESS_LEVEL).alias("outcome"), F.when(F.col("outcome").isin(*SUCCESSFUL), F.col("n")).otherwise(0).alias("n")))
    shares = counts.select("year", "area", F.inline(rows)).groupBy("year", "area", "outcome").agg(F.sum("n").alias("n"))
    of_cohort = F.sum(F.when(F.col("outcome") != SUCCESS_LEVEL, F.col("n"))).over(Window.partitionBy("year", "area"))
    return shares.withColumn("total", of_cohort).withColumn("share", F.col("n") / F.col("total"))


def fit_logistic(design: np.ndarray, successes: np.ndarray, trials: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood coefficients and standard errors of a logistic regression on grouped counts.

    Newton's method from zero. A coefficient is NaN where the data leave it
    open: where its column depends on others, or where the likelihood keeps
    rising towards infinity.
    """
    beta = np.zeros(design.shape[1])
    for _ in range(steps):
        share = 1 / (1 + np.exp(-design @ beta))
        information = design.T @ (design * (trials * share * (1 - share))[:, None])
        inverse = np.linalg.pinv(information, hermitian=True)
        step = inverse @ design.T @ (successes - trials * share)
        beta = beta + step
        if np.abs(step).max(initial=0) < 1e-10:
            break
    determined = np.isclose(np.diag(np.linalg.pinv(design) @ design), 1) & (np.abs(step) < 1e-6)
    return np.where(determined, beta, np.nan), np.where(determined, np.sqrt(np.diag(inverse)), np.nan)


def _estimates(cells: list[tuple[tuple[str, ...], int, int]], variables: Sequence[str]) -> dict[tuple[str, str], tuple]:
    """Odds ratio with limits of every level that stays in the model. ``cells`` are (levels, cases, successes)."""
    while True:
        n, good = Counter(), Counter()
        for levels, cases, successes in cells:
            for key in zip(variables, levels, strict=True):
                n[key] += cases
                good[key] += successes
        settled = {key for key in n if good[key] in (0, n[key])}
        if not settled:
            break
        cells = [cell for cell in cells if settled.isdisjoint(zip(variables, cell[0], strict=True))]
    reference = {v: min((key for key in n if key[0] == v), key=lambda key: (-n[key], key[1])) for v in variables if cells}
    compared = sorted(set(n) - set(reference.values()))
    design = np.array([[1.0, *(level in zip(variables, levels, strict=True) for level in compared)] for levels, _, _ in cells])
    found = {key: (1.0, None, None) for key in reference.values()}
    if compared:
        beta, error = fit_logistic(design, *(np.array([cell[i] for cell in cells], dtype=float) for i in (2, 1)))
        for key, b, e in zip(compared, beta[1:], error[1:], strict=True):
            if np.isfinite(b):
                found[key] = tuple(float(np.exp(b + k * e)) for k in (0, -NORMAL_95, NORMAL_95))
    return found


def success_gaps(cases: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Success per level of each variable, with odds ratios from one logistic regression on all of them.

    Each variable's most frequent level is its reference. Levels at which all or
    no cases succeed leave the model with their cases, repeatedly; their
    estimates are NULL, as are those the data leave open. A NULL value is the
    level 'not recorded'. Only counts per combination of levels reach the driver.
    """
    levels = [F.coalesce(F.col(v), F.lit(NOT_RECORDED)).alias(v) for v in variables]
    counted = cases.groupBy(*levels).agg(F.count("*").alias("n"), F.count_if(is_success()).alias("n_success")).collect()
    cells = [(tuple(row[v] for v in variables), row["n"], row["n_success"]) for row in counted]
    estimates = _estimates(cells, variables)
    rows = []
    for i, variable in enumerate(variables):
        for level in sorted({levels[i] for levels, _, _ in cells}):
            n, good = (sum(cell[k] for cell in cells if cell[0][i] == level) for k in (1, 2))
            rows.append((variable, level, n, good, 100 * good / n, *estimates.get((variable, level), (None, None, None))))
    return cases.sparkSession.createDataFrame(rows, GAPS)


def cumulative_incidence(cases: DataFrame, months: int = MONTHS) -> DataFrame:
    """Per area, event and month: cases still followed, and the share with that event by then.

    Time runs in days from the start of treatment, else from registration. A
    case without an outcome is followed until its line was captured. The share
    is the Aalen-Johansen estimate with competing events. Cases without a start,
    with an undated outcome or ending before their start are left out.
    """
    event = (F.when(is_success(), "successful").when(F.col("outcome_clean").isin("died", "ltfu"), F.col("outcome_clean"))
             .when(F.col("outcome_clean").isNotNull(), "other"))
    end = F.when(F.col("outcome_clean").isNull(), F.to_date("captured_at")).otherwise(F.col("outcome_date"))
    timed = cases.where(F.col("oi_st").isin(*AREAS)).select(
        F.col("oi_st").alias("area"), event.alias("event"), F.datediff(end, F.coalesce("date_start_clean", "date_reg_clean")).alias("day"))
    # From here on one row per area and day.
    days = timed.groupBy("area", "day").agg(
        F.count("*").alias("n"), F.count("event").alias("ended"), *[F.count_if(F.col("event") == e).alias(e) for e in EVENTS]).where("day >= 0")
    later = Window.partitionBy("area").orderBy(F.desc("day"))
    earlier = Window.partitionBy("area").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("followed", F.sum("n").over(later))
    days = days.withColumn("free", F.coalesce(F.product(1 - F.col("ended") / F.col("followed")).over(earlier), F.lit(1.0)))
    month = F.explode(F.sequence(F.lit(1), F.lit(months))).alias("month")
    by_month = days.select("*", month).groupBy("area", "month").agg(
        F.sum(F.when(F.col("day") > DAYS_PER_MONTH * F.col("month"), F.col("n")).otherwise(0)).alias("at_risk"),
        *[F.sum(F.when(F.col("day") <= DAYS_PER_MONTH * F.col("month"), F.col("free") * F.col(e) / F.col("followed")).otherwise(0.0)).alias(e)
          for e in EVENTS])
    shares = F.array(*[F.struct(F.lit(e).alias("event"), F.col(e).alias("share")) for e in EVENTS])
    return by_month.select("area", "month", "at_risk", F.inline(shares)).select("area", "event", "month", "at_risk", "share")
