"""Worked examples of the cleaning rules, population models and report statistics.

Inputs are small tables built here, with awkward rows (padding, mixed case,
NULLs, impossible dates) next to ordinary ones.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from casebook.functions.dates import parse_age, parse_mixed_date, with_parsed_dates
from casebook.functions.stats import chi2_pvalue, p_stars, p_text, yates_chi2
from casebook.functions.text import norm
from casebook.operators import cleaning, population, reports


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {name} string")


def by_index(df, col):
    return [r[col] for r in df.orderBy("i").collect()]


def test_dates(spark):
    values = ["43661", "15/7/19", "2019-07-15", "7/25/2019", "30001", "15072019", "31/2/2019", "left", None,
              "  15.7.2019 ", "10/5/31", "43661.75"]
    want = [dt.date(2019, 7, 15)] * 3 + [dt.date(2019, 7, 25)] + [None] * 5 + [dt.date(2019, 7, 15), None,
                                                                             dt.date(2019, 7, 15)]
    df = one_col(spark, values)
    assert by_index(df.withColumn("d", parse_mixed_date("v")), "d") == want
    assert by_index(with_parsed_dates(df, {"d": "v"}), "d") == want


def test_ages(spark):
    values = ["34", "3/52", "18/12", "0/12", "9m", "70+", "9M", "2.5", " 12 / 12 ", "11 months", None, "x"]
    want = [34.0, 1.0, 2.0, 0.0, 1.0, 70.0, None, None, 1.0, 1.0, None, None]
    assert by_index(one_col(spark, values).withColumn("a", parse_age("v")), "a") == want


def test_record_ids(spark):
    df = spark.createDataFrame([(1, " 2019 ", "5"), (2, "2019", "No. 5"), (3, "2019", "12a"), (4, "2019", "12345"),
                                (5, "2019", "x"), (6, "2019", None)], "i int, reg_year string, tb_no string")
    got = by_index(cleaning.with_record_ids(df), "tb_id")
    assert got == ["2019_0005", "2019_0005", "2019_0012", "2019_12345", "2019_NA", "2019_NA"]


def test_norm_unicode_space(spark):
    df = one_col(spark, ["  Bekoa  \tVillage ", "ÉCOLE", "   ", None])
    assert by_index(df.withColumn("n", norm("v")), "n") == ["bekoa village", "école", None, None]


def test_age_bands(spark):
    df = spark.createDataFrame([(1, 4.0), (2, 15.0), (3, 73.0), (4, None)], "i int, age_clean double")
    out = by_index(cleaning.with_age_bands(df, "age_clean"), "age_group_10yr")
    assert out == ["0-9", "10-19", "70+", None]
    who = by_index(cleaning.with_age_bands(df, "age_clean"), "age_group_who")
    assert who == ["0-4", "15-24", "65+", None]


def test_composite_confirmation(spark):
    df = spark.createDataFrame(
        [(1, "bc", "cd", None), (2, "?", None, "neg | neg"), (3, None, None, None), (4, "BD ", None, "n/a")],
        "i int, disease_site_bc_2017 string, disease_site_cd_2017 string, sm_0_result string")
    out = cleaning.with_composite_confirmation(df).orderBy("i").collect()
    assert [r["bc_cd_dx_comp"] for r in out] == ["bc", "cd", None, "bc"]
    assert [r["bc_cd_reg"] for r in out] == ["unclassified", "unclassified", None, "bc"]
    assert [r["bc_reg_bin"] for r in out] == [True, False, False, True]


def series(spark, rows):
    return spark.createDataFrame(rows, "geo string, name string, sex string, census_year int, population double")


def test_loglinear_example(spark):
    s = series(spark, [("national", "national", "total", y, p) for y, p in ((2000, 1000.0), (2010, 1100.0),
                                                                           (2020, 1210.0))])
    fit = population.loglinear_trend(s).filter("year = 2000").first()
    assert fit["rate"] == pytest.approx(0.009531, abs=1e-6)
    assert fit["r2"] == pytest.approx(1.0)
    assert fit["fitted"] == pytest.approx(1000.0)


def test_growth_and_interpolation_example(spark):
    s = series(spark, [("island", "a", "total", 2000, 1000.0), ("island", "a", "total", 2010, 1210.0),
                       ("island", "b", "total", 2005, 500.0), ("island", "c", "total", 2000, 0.0),
                       ("island", "c", "total", 2010, 100.0)])
    iv = population.growth_intervals(s)
    a = iv.filter("name = 'a'").first()
    assert a["r"] == pytest.approx(0.019062, abs=1e-6)
    assert iv.filter("name = 'c'").count() == 0
    est = {(r["name"], r["year"]): (r["population"], r["data_type"])
           for r in population.exponential_interpolate(s, iv).collect()}
    assert est[("a", 1995)] == (909, "estimate")
    assert est[("a", 2005)] == (1100, "estimate")
    assert est[("a", 2015)] == (1331, "estimate")
    assert est[("a", 2010)] == (1210, "census")
    assert est[("b", 1990)] == (500, "estimate") and est[("b", 2025)] == (500, "estimate")
    assert len([k for k in est if k[0] == "a"]) == 36


def test_interpolation_variants(spark):
    s = series(spark, [("island", "a", "total", 2000, 1000.0), ("island", "a", "total", 2010, 1210.0),
                       ("island", "b", "total", 2005, 500.0)])
    iv = population.growth_intervals(s)

    def run(**kw):
        return {(r["name"], r["year"]): r["population"]
                for r in population.exponential_interpolate(s, iv, **kw).collect()}

    flat = run(before="flat")
    assert flat[("a", 1995)] == 1000 and flat[("a", 2005)] == 1100
    dropped = run(before="drop")
    assert ("a", 1995) not in dropped and ("a", 2000) in dropped and ("b", 2004) not in dropped
    restart = run(after="restart")
    assert restart[("a", 2015)] == 1100 and restart[("a", 2010)] == 1210 and restart[("a", 2005)] == 1100
    assert run()[("a", 2015)] == 1331
    with pytest.raises(ValueError):
        run(before="sideways")


def test_shift_share_example(spark):
    shares = spark.createDataFrame([("island", "a", 2000, 0.2), ("island", "a", 2010, 0.3)],
                                   "geo string, name string, census_year int, share double")
    out = {r["year"]: r["share_floored"] for r in population.shift_share(shares).collect()}
    assert out[1990] == pytest.approx(0.15)
    assert out[2005] == pytest.approx(0.25)
    assert out[2020] == pytest.approx(0.35)
    # Far enough back the damped trend falls below half the first value and the floor holds.
    assert min(out.values()) >= 0.1 - 1e-12


def test_allocate_and_split_example(spark):
    totals = spark.createDataFrame([(2000, 10.0)], "year int, nat_total double")
    shares = spark.createDataFrame([("x", 2000, 0.25), ("y", 2000, 0.25), ("hub", 2000, 0.5)],
                                   "island string, year int, share double")
    alloc = {r["island"]: r["population"] for r in population.allocate_balanced(totals, shares, "hub").collect()}
    assert alloc == {"x": 2.0, "y": 2.0, "hub": 6.0}
    a = spark.createDataFrame([("x", 2000, 101.0)], "island string, year int, population double")
    ratio = spark.createDataFrame([("x", 2000, 0.5)], "name string, year int, ratio double")
    r = population.split_total(a, ratio).first()
    assert (r["total"], r["male"], r["female"]) == (101, 50, 51)


def test_two_proportion_example(spark):
    df = spark.createDataFrame([(30, 100, 15, 100), (10, 100, 5, 50), (0, 0, 3, 10)],
                               "x1 long, n1 long, x2 long, n2 long")
    chi2 = yates_chi2(F.col("x1"), F.col("n1"), F.col("x2"), F.col("n2"))
    p = chi2_pvalue(chi2)
    out = df.select(chi2.alias("chi2"), p.alias("p"), p_text(p).alias("t"), p_stars(p).alias("s")).collect()
    assert out[0]["chi2"] == pytest.approx(5.620072, abs=1e-6)
    assert out[0]["p"] == pytest.approx(0.017756, abs=1e-6)
    assert (out[0]["t"], out[0]["s"]) == ("0.018", "*")
    assert out[1]["p"] == pytest.approx(1.0, abs=1e-6) and out[1]["t"] == "1.000"
    assert out[2]["p"] is None and out[2]["s"] == ""


def test_erfc_against_math(spark):
    xs = [0.0, 0.1, 0.5, 1.0, 2.0, 3.5]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    from casebook.functions.stats import erfc_nonneg
    got = [r[0] for r in df.select(erfc_nonneg(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert g == pytest.approx(math.erfc(x), rel=1e-12)


def test_loess_exact_quadratic(spark):
    pts = [(x, 3.0 + 0.5 * x - 0.02 * x * x) for x in range(60)]
    df = spark.createDataFrame(pts, "x int, n double")
    out = reports.loess_trend(df, x_col="x", y_col="n").orderBy("x").collect()
    for (x, y), r in zip(pts, out):
        assert r["fitted"] == pytest.approx(y, abs=1e-6)


def test_notification_rate_example(spark):
    cases = spark.createDataFrame(
        [(2010, "male", "a", None, None, None, None, None)] * 3
        + [(2010, "female", None, None, None, None, None, None), (2010, None, "unclassified", None, None, None,
                                                                  None, None)],
        "reg_year_int int, sex_clean string, island string, division string, oi_st string, council string, "
        "st_village string, x string")
    counts = reports.case_counts(cases)
    pop = spark.createDataFrame([("national", "national", 2010, "total", 50000)],
                                "geo string, name string, year int, sex string, population long")
    r = reports.notification_rates(counts, pop).first()
    assert (r["cases"], r["cnr"]) == (4, pytest.approx(8.0))


def test_monthly_counts_example(spark):
    cases = spark.createDataFrame([(dt.date(1998, 1, 5),), (dt.date(1998, 1, 20),), (dt.date(1998, 3, 2),),
                                   (None,), (dt.date(2030, 1, 1),)], "date_reg_clean date")
    out = reports.monthly_counts(cases).orderBy("month_date").collect()
    assert len(out) == 336
    assert [r["n"] for r in out[:3]] == [2, 0, 1]
    assert sum(r["n"] for r in out) == 3


def test_labels(spark):
    df = one_col(spark, ["st", "central and lagoon", "north tera", None, "bkc"])
    got = by_index(reports.with_labels(df, ["v"], {"st": "South Tera", "bkc": "BKC"}), "v_label")
    assert got == ["South Tera", "Central and Lagoon", "North Tera", None, "BKC"]


def test_census_to_long_round_trip(spark, small_dir):
    from casebook.sources.tables import Tables

    t = Tables(spark, small_dir)
    series = population.census_series(population.load_census(t.census_counts, t.geo_codes))
    wide = series.groupBy("geo", "name", "sex").pivot("census_year").agg(F.first("population"))
    back = population.census_to_long(wide, ["geo", "name", "sex"])
    key = ["geo", "name", "sex", "census_year", "population"]
    assert sorted(tuple(r) for r in back.select(*key).collect()) == sorted(
        tuple(r) for r in series.select(*key).collect())
    with pytest.raises(ValueError):
        population.census_to_long(wide.withColumn("notes", F.lit("x")), ["geo", "name", "sex"])
    with pytest.raises(ValueError):
        population.census_to_long(wide, ["geo", "name", "sex", "code"])


def test_lookup_sheet_round_trip(spark):
    from casebook.operators.sheets import lookup_sheet

    table = [("Island Name", "Code", "Council"), (" Aroka ", "11", None), ("SOUTH TERA", "21", "bkc"),
             ("north tera", None, "ntc")]
    cells = [("book.xlsx", "lookup", r + 3, c + 2, v, True)
             for r, row in enumerate(table) for c, v in enumerate(row) if v is not None]
    cells.append(("book.xlsx", "other", 1, 1, "ignored", True))
    df = spark.createDataFrame(cells, "path string, sheet string, row_idx int, col_idx int, cell_value string, "
                                      "is_text boolean")
    got = lookup_sheet(df, "book.xlsx", "lookup")
    assert got.columns == ["island name", "code", "council"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        [("aroka", "11", None), ("south tera", "21", "bkc"), ("north tera", None, "ntc")])
    named = lookup_sheet(df, "book.xlsx", "lookup", names=["island_name", "island_code", "council"])
    assert named.columns == ["island_name", "island_code", "council"]


def test_missing_sex_is_the_rest_of_the_total(spark):
    rows = [("village", "a", "total", 2000, 100.0), ("village", "a", "male", 2000, 60.0),
            ("village", "b", "total", 2000, 50.0), ("island", "c", "female", 2000, 7.0)]
    series = spark.createDataFrame(rows, "geo string, name string, sex string, census_year int, population double")
    added = population.with_both_sexes(series).exceptAll(series).collect()
    assert [tuple(r) for r in added] == [("village", "a", "female", 2000, 40.0)]


def test_error_log_rejects_rules_on_unknown_columns(spark):
    from casebook.operators import quality

    cases = spark.createDataFrame([(1, "a", "b", "x", None)], "src_row int, tb_id string, name string, sex string, sex_clean string")
    assert quality.error_log(cases, [(1, "sex", "sex_clean", "not coded")]).count() == 1
    with pytest.raises(ValueError, match="rule 2 .*sexx"):
        quality.error_log(cases, [(1, "sex", "sex_clean", "not coded"), (2, "sexx", "sex_clean", "not coded")])
