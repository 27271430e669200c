"""Hotspots, rate trends and synonym suggestions against worked examples and a brute-force version."""

from __future__ import annotations

import re

import numpy as np
import pytest

from casebook.operators import geography, surveillance
from tests.test_outcomes import similar

RATES = "geo string, name string, year int, sex string, population long, cases long"


def test_hotspots(spark):
    # The common rate is 1 per 100: 10 cases are expected where 20 are seen.
    rates = [("island", "a", 2001, "total", 1_000, 20), ("island", "b", 2001, "total", 2_000, 10), ("island", "c", 2001, "total", 0, 5),
             ("island", "a", 2002, "total", 1_000, 0)]
    got = {(r.name, r.year): r for r in surveillance.hotspots(spark.createDataFrame(rates, RATES)).collect()}
    assert got.keys() == {("a", 2001), ("b", 2001), ("a", 2002)}
    hot = got["a", 2001]
    assert (hot.expected, hot.ratio, hot.hotspot) == (pytest.approx(10), pytest.approx(2), True)
    assert (hot.ci_low, hot.ci_high) == (pytest.approx(1.2211, abs=1e-4), pytest.approx(3.0890, abs=1e-4))
    assert tuple(got["a", 2002])[5:] == (0.0, None, None, None, False)


def test_rate_trends(spark):
    steady = [("island", "a", 2001 + i, "total", 1_000_000, n) for i, n in enumerate((1_000, 1_100, 1_210))]
    short = [("island", "b", 2001, "total", 100, 3), ("island", "b", 2002, "total", 100, 4)]
    once = [("island", "c", 2001 + i, "total", 100, 3 * (i == 1)) for i in range(5)]
    got = {r.name: tuple(r)[3:] for r in surveillance.rate_trends(spark.createDataFrame(steady + short + once, RATES)).collect()}
    assert got["a"][:3] == (3, 3_310, pytest.approx(1.1))
    assert got["b"] == (2, 7, None, None, None) and got["c"] == (5, 3, None, None, None)


def test_poisson_trend_meets_its_conditions():
    years, population = np.arange(2000.0, 2010), np.linspace(900, 1_500, 10)
    for cases in (np.array([1, 0, 3, 2, 5, 4, 9, 8, 12, 30.0]), np.array([0, 0, 0, 0, 0, 0, 0, 0, 1, 500.0])):
        change, error = surveillance.poisson_trend(years, population, cases)
        mean = population * np.exp(change * (years - 2005))
        mean *= cases.sum() / mean.sum()
        assert mean @ years == pytest.approx(cases @ years) and error > 0


def test_synonym_suggestions(spark):
    # Misspelt addresses made up for the test.
    lines = ["Near  TARIMO, lot 4", "near tarimo lot 4", "tarimo", "tarima", "xtarima road", "tarma", "south,tera", "southtera", "south  tero", "sout htera",
             "tarimo tarimo", "ârimo", None, " ", "12 / 4", "soutera"]
    places = [("Tarima", "tarima", "island"), ("tarimu", "tarimu", "island"), ("south tera", "south tera", "island"), ("tari x", "tari", "st village")]
    got = geography.synonym_suggestions(spark.createDataFrame([(x,) for x in lines], "address string"),
                                        spark.createDataFrame(places, "search_term string, official_name string, category string"))
    expected = {}
    for line in lines:
        address = " ".join((line or "").lower().split())
        if any(term.lower() in address for term, *_ in places):
            continue
        words = re.findall(r"[^\W\d_]+", address)
        found = {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)}
        for phrase in found:
            for term, name, category in places:
                if len(term) >= 5 and phrase != term.lower() and similar(phrase, term.lower()):
                    expected[phrase, name, category] = expected.get((phrase, name, category), 0) + 1
    assert {tuple(r)[:3]: r.n for r in got.collect()} == expected
    assert len(expected) >= 4
