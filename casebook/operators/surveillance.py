"""Where notification rates stand out, and how they change over the years."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.outcomes import NORMAL_95

TREND = ("geo string, name string, sex string, n_years int, cases bigint, "
         "yearly_ratio double, ci_low double, ci_high double")


def _byar_limit(count: Column, side: int) -> Column:
    """Byar's approximation to an exact 95% limit of a Poisson count above 0."""
    return count * F.pow(1 - 1 / (9 * count) + side * NORMAL_95 / (3 * F.sqrt(count)), F.lit(3))


def hotspots(rates: DataFrame) -> DataFrame:
    """Each place and year of ``rates`` against what the common rate of its tier and year would lead one to expect.

    A hotspot has significantly more cases than expected. Places without
    population are left out.
    """
    tier = Window.partitionBy("geo", "year")
    placed = rates.where("population > 0")
    expected = F.col("population") * (F.sum("cases").over(tier) / F.sum("population").over(tier))
    found = placed.withColumn("expected", expected)
    known, cases = F.col("expected") > 0, F.col("cases").cast("double")
    low = F.when(cases > 0, _byar_limit(cases, -1)).otherwise(0.0) / F.col("expected")
    return found.select(
        "geo", "name", "year", "population", "cases", "expected", F.when(known, cases / F.col("expected")).alias("ratio"),
        F.when(known, low).alias("ci_low"), F.when(known, _byar_limit(cases + 1, 1) / F.col("expected")).alias("ci_high"),
    ).withColumn("hotspot", F.coalesce(F.col("ci_low") > 1, F.lit(False)))


def poisson_trend(years: np.ndarray, population: np.ndarray, cases: np.ndarray) -> tuple[float, float]:
    """Yearly change of the log rate and its standard error, from a Poisson regression.

    The level of the rate follows from the change, so one unknown is left. It is
    found by Newton's method with bounded steps. The error grows with the
    spread of the counts around the line where that exceeds Poisson's.
    """
    t, change = years - years.mean(), 0.0
    for _ in range(200):
        weight = population * np.exp(change * t - np.max(change * t))
        weight = weight / weight.sum()
        centre = weight @ t
        spread = weight @ (t - centre) ** 2
        step = np.clip((cases @ t / cases.sum() - centre) / spread, -0.2, 0.2)
        change += step
        if abs(step) < 1e-13:
            break
    mean = cases.sum() * weight
    excess = ((cases - mean) ** 2 / mean).sum() / (len(t) - 2)
    return change, np.sqrt(max(1.0, excess) / (cases.sum() * spread))


def rate_trends(rates: DataFrame) -> DataFrame:
    """Per place and sex the yearly ratio of notification rates with 95% limits.

    NULL with fewer than three years, or with cases in fewer than two of them.
    Each group holds one row per year.
    """
    def trend(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cases = rows["cases"].to_numpy(dtype=float)
        found = (None, None, None)
        if len(rows) >= 3 and np.count_nonzero(cases) >= 2:
            change, error = poisson_trend(rows["year"].to_numpy(dtype=float), rows["population"].to_numpy(dtype=float), cases)
            found = tuple(np.exp(change + k * error) for k in (0, -NORMAL_95, NORMAL_95))
        return pd.DataFrame([(*key, len(rows), int(cases.sum()), *found)])

    return rates.where("population > 0").groupBy("geo", "name", "sex").applyInPandas(trend, TREND)
