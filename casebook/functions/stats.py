"""Closed-form statistics as column expressions.

Spark has no ``erf``; the complementary error function is summed from its power
series for small arguments and from its continued fraction for others, both to
double precision.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms of the series and of the continued fraction, and the argument from which the fraction is used.
TERMS = 60
SERIES_BELOW = 2.0


def erfc_nonneg(x: Column) -> Column:
    """erfc(x) for x >= 0."""
    terms = F.sequence(F.lit(TERMS), F.lit(1), F.lit(-1))
    bell = F.exp(-(x * x)) / math.sqrt(math.pi)
    series = F.aggregate(terms, F.lit(1.0), lambda rest, k: 1 + rest * 2 * x * x / (2 * k + 1))
    fraction = F.aggregate(terms, F.lit(0.0), lambda rest, k: k / 2 / (x + rest))
    return F.when(x < SERIES_BELOW, 1 - 2 * x * bell * series).otherwise(bell / (x + fraction))


def yates_chi2(x1: Column, n1: Column, x2: Column, n2: Column) -> Column:
    """Continuity-corrected chi-squared of a 2x2 table of two proportions.

    NULL when a cohort is empty or the pooled count is 0 or the whole table.
    """
    x1, n1, x2, n2 = (c.cast("double") for c in (x1, n1, x2, n2))
    big_n = n1 + n2
    m = x1 + x2
    diff = F.greatest(F.lit(0.0), F.abs(x1 * n2 - x2 * n1) - big_n / 2)
    chi2 = big_n * diff * diff / (n1 * n2 * m * (big_n - m))
    return F.when((n1 > 0) & (n2 > 0) & (m > 0) & (m < big_n), chi2)


def chi2_pvalue(chi2: Column) -> Column:
    """Upper tail of chi-squared with one degree of freedom: erfc(sqrt(chi2 / 2))."""
    return F.when(chi2.isNotNull(), erfc_nonneg(F.sqrt(chi2 / 2)))


def p_text(p: Column) -> Column:
    """'<0.001' below 0.001, else the p-value with three decimals."""
    return F.when(p < 0.001, F.lit("<0.001")).when(p.isNotNull(), F.format_number(p, 3))


def p_stars(p: Column) -> Column:
    """Significance stars: '***' below 0.001, '**' below 0.01, '*' below 0.05, else ''."""
    return (
        F.when(p.isNull(), F.lit(""))
        .when(p < 0.001, F.lit("***"))
        .when(p < 0.01, F.lit("**"))
        .when(p < 0.05, F.lit("*"))
        .otherwise(F.lit(""))
    )
