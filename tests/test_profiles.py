"""Statistics by kind of column, laboratory templates, and the comparison of population models."""

from __future__ import annotations

import datetime as dt

from casebook.operators import coding, population, quality

FIELDS = ("n_missing", "complete_rate", "n_unique")


def profile(spark, kind, values):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    row = quality.profile_by_kind(df, ["v"]).collect()[0].asDict()
    assert row.pop("column_name") == "v"
    shared = tuple(row.pop(f) for f in FIELDS)
    return row.pop("kind"), shared, {name: value for name, value in row.items() if value is not None}


def test_numbers(spark):
    assert profile(spark, "double", [1.0, 2.0, 2.0, 7.0, None]) == ("number", (1, 0.8, 3), {
        "mean": 3.0, "sd": (22 / 3) ** 0.5, "p0": 1.0, "p25": 1.75, "p50": 2.0, "p75": 3.25, "p100": 7.0})
    assert profile(spark, "int", [4]) == ("number", (0, 1.0, 1), {"mean": 4.0, "p0": 4.0, "p25": 4.0, "p50": 4.0, "p75": 4.0, "p100": 4.0})


def test_flags(spark):
    assert profile(spark, "boolean", [True, True, False, True, None]) == ("boolean", (1, 0.8, 2), {"mean": 0.75, "n_true": 3})


def test_dates(spark):
    days = [dt.date(2001, 1, 1), dt.date(2001, 1, 4), dt.date(1960, 1, 1), dt.date(2001, 3, 1)]
    assert profile(spark, "date", days) == ("date", (0, 1.0, 4), {
        "min_date": days[2], "median_date": dt.date(2001, 1, 2), "max_date": days[3]})


def test_text_and_empty_columns(spark):
    assert profile(spark, "string", ["é", "abc", "", None]) == ("text", (1, 0.75, 3), {"min_length": 0, "max_length": 3})
    for kind, name in (("string", "text"), ("double", "number"), ("date", "date"), ("boolean", "boolean")):
        assert profile(spark, kind, [None, None]) == (name, (2, 0.0, 0), {})


def test_lab_audit_keeps_tests_apart(spark):
    lines = spark.createDataFrame([(1, "Neg ", "neg", None), (2, "neg", None, " "), (3, "1+", "x", None)], "src_row int, sm_0 string, sm_2 string, gx_0 string")
    codes = spark.createDataFrame([(2, "smear", "neg", "late", "n"), (1, "smear", "neg", "negative", None), (3, "xpert", "1+", "positive", "n")],
                                  "code_id int, vocabulary string, clean_value string, code string, note string")
    audit = coding.lab_audit(lines, {"smear": ["sm_0", "sm_2"], "xpert": ["gx_0"]}, codes)
    assert set(map(tuple, audit.collect())) == {
        ("smear", "neg", 3, "sm_0 | sm_2", "negative", ""), ("smear", "1+", 1, "sm_0", "", ""), ("smear", "x", 1, "sm_2", "", "")}


def test_models_side_by_side(spark):
    nodes = spark.createDataFrame([("island", "a")], "geo string, name string")
    estimate = "geo string, name string, year int, sex string, population long"
    first = spark.createDataFrame([("island", "a", 2001, s, n) for s, n in (("total", 1_000), ("male", 490), ("female", 510))], estimate)
    second = spark.createDataFrame([("island", "a", 2001, "total", 0), ("island", "a", 2001, "male", 0)], estimate)
    both = population.compare_models(nodes, first, second, (2001, 2002))
    assert {tuple(r)[2:] for r in both.collect()} == {
        (2001, "total", 1_000, 0, 1_000), (2001, "male", 490, 0, 490), (2001, "female", 510, None, None),
        *((2002, s, None, None, None) for s in ("total", "male", "female"))}
    assert {(r.model, r.year, r.male_share) for r in population.male_shares(both).collect()} == {
        ("shift_share", 2001, 0.49), ("growth", 2001, None), ("shift_share", 2002, None), ("growth", 2002, None)}
