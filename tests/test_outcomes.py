"""Patients and treatment outcomes against brute-force versions and examples worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from casebook.operators import outcomes


def similar(a: str, b: str) -> bool:
    """Whether at most one character was inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_odds_ratio_of_one_variable(spark):
    # 30 of 40 and 10 of 30 succeed; at the third level all do, so it has no estimate.
    cases = [("a", "cured")] * 30 + [("a", None)] * 10 + [("b", "completed")] * 10 + [("b", "died")] * 20 + [(None, "cured")] * 5
    got = {r.level: r for r in outcomes.success_gaps(spark.createDataFrame(cases, "sex string, outcome_clean string"), ["sex"]).collect()}
    error = math.sqrt(1 / 30 + 1 / 10 + 1 / 10 + 1 / 20)
    ratio = (10 / 20) / (30 / 10)
    assert tuple(got["a"])[2:] == (40, 30, 75.0, 1.0, None, None)
    assert tuple(got["not recorded"])[2:] == (5, 5, 100.0, None, None, None)
    assert tuple(got["b"])[5:] == pytest.approx((ratio, ratio * math.exp(-1.96 * error), ratio * math.exp(1.96 * error)))


def test_logistic_fit_meets_its_conditions():
    # At the maximum, fitted successes equal observed ones at every level.
    design = np.array([[1, a, b, c] for a in (0, 1) for b, c in ((0, 0), (1, 0), (0, 1))], dtype=float)
    trials, successes = np.array([50, 20, 35, 60, 15, 25.0]), np.array([20, 12, 9, 41, 3, 17.0])
    beta, error = outcomes.fit_logistic(design, successes, trials)
    assert design.T @ (trials / (1 + np.exp(-design @ beta))) == pytest.approx(design.T @ successes)
    assert (error > 0).all()
    same_column = np.column_stack([design, design[:, 1]])
    beta, _ = outcomes.fit_logistic(same_column, successes, trials)
    assert np.isnan(beta).tolist() == [False, True, False, False, True]


def test_no_level_left_in_the_model(spark):
    cases = spark.createDataFrame([("a", "cured"), ("b", "died")], "sex string, outcome_clean string")
    assert [tuple(r)[2:] for r in outcomes.success_gaps(cases, ["sex"]).orderBy("level").collect()] == [
        (1, 1, 100.0, None, None, None), (1, 0, 0.0, None, None, None)]
    assert outcomes.success_gaps(cases.limit(0), ["sex"]).count() == 0


def test_outcome_shares(spark):
    cases = [(2001, "st", o) for o in ("cured", "cured", "completed", "died", None)] + [(2001, "oi", "died"), (2001, None, "cured")]
    got = outcomes.outcome_shares(spark.createDataFrame(cases, "reg_year_int int, oi_st string, outcome_clean string")).collect()
    assert set(map(tuple, got)) == {
        (2001, "st", "cured", 2, 5, 0.4), (2001, "st", "completed", 1, 5, 0.2), (2001, "st", "died", 1, 5, 0.2),
        (2001, "st", "not recorded", 1, 5, 0.2), (2001, "st", "treatment successful", 3, 5, 0.6),
        (2001, "oi", "died", 1, 1, 1.0), (2001, "oi", "treatment successful", 0, 1, 0.0)}


def test_cumulative_incidence(spark):
    start = dt.date(2001, 1, 1)

    def case(outcome, days, area="st", begun=start, captured=dt.datetime(2001, 2, 20)):
        return area, outcome, begun, None, days if days is None else start + dt.timedelta(days), captured

    # Four timed cases: death on day 10, success on day 30, one followed until day 50, loss on day 70.
    cases = [case("died", 10), case("cured", 30), case(None, None), case("ltfu", 70),
             case("died", None), case("died", -1), case("died", 5, begun=None), case("died", 5, area="unclassified")]
    df = spark.createDataFrame(cases, "oi_st string, outcome_clean string, date_start_clean date, date_reg_clean date, outcome_date date, captured_at timestamp")
    got = {(r.event, r.month): (r.at_risk, r.share) for r in outcomes.cumulative_incidence(df, months=3).collect()}
    assert {key: value[0] for key, value in got.items() if key[0] == "died"} == {("died", 1): 2, ("died", 2): 1, ("died", 3): 0}
    shares = {event: [got[event, m][1] for m in (1, 2, 3)] for event in outcomes.EVENTS}
    assert shares == {"successful": pytest.approx([0.25] * 3), "died": pytest.approx([0.25] * 3),
                      "ltfu": pytest.approx([0, 0, 0.5]), "other": pytest.approx([0] * 3)}
