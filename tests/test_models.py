"""Properties of the two population models and the report bundle, whose outputs are not fixed row by row."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from casebook.operators import quality, sheets
from casebook.plans import populations, reporting, worksheets
from casebook.sources.storage import committed_attempts, write_parquet


@pytest.fixture(scope="module")
def shift_share(spark, small_dir):
    return populations.population_shift_share(spark, small_dir).cache()


@pytest.fixture(scope="module")
def growth(spark, small_dir):
    return populations.population_growth(spark, small_dir).cache()


def wide(df):
    return df.groupBy("geo", "name", "year").pivot("sex", ["total", "male", "female"]).agg(F.first("population"))


def test_shift_share_every_node_year_and_sex(shift_share):
    years = shift_share.select("year").distinct().collect()
    assert sorted(r[0] for r in years) == list(range(1990, 2026))
    per_node = shift_share.groupBy("geo", "name").count().select("count").distinct().collect()
    assert [r[0] for r in per_node] == [36 * 3]


def test_shift_share_sexes_add_up(shift_share):
    w = wide(shift_share)
    assert w.filter(F.col("male").isNotNull() & (F.col("male") + F.col("female") != F.col("total"))).count() == 0


def test_shift_share_islands_add_up_to_nation(shift_share, spark, small_dir):
    tot = shift_share.filter(F.col("sex") == "total")
    isl = tot.filter(F.col("geo") == "island").groupBy("year").agg(F.sum("population").alias("s"))
    nat = tot.filter(F.col("geo") == "national").select("year", F.col("population").alias("n"))
    # Islands are rounded one by one against the unrounded national trend, so sums may differ by rounding only.
    gaps = isl.join(nat, "year").select(F.abs(F.col("s") - F.col("n")).alias("gap"))
    assert gaps.agg(F.max("gap")).first()[0] <= 1


def test_shift_share_villages_add_up_to_hub(shift_share):
    tot = shift_share.filter(F.col("sex") == "total")
    vil = tot.filter(F.col("geo") == "village").groupBy("year").agg(F.sum("population").alias("s"))
    hub = tot.filter((F.col("geo") == "island") & (F.col("name") == "south tera")).select(
        "year", F.col("population").alias("h"))
    gaps = vil.join(hub, "year").select(F.abs(F.col("s") - F.col("h")).alias("gap"))
    assert gaps.agg(F.max("gap")).first()[0] <= 1


def test_growth_sexes_add_up_and_positive(growth):
    w = wide(growth)
    assert w.filter(F.col("male") + F.col("female") != F.col("total")).count() == 0
    assert growth.filter(F.col("population") < 0).count() == 0


def test_growth_totals_do_not_fall_back_between_censuses(growth):
    w = wide(growth).filter((F.col("geo") == "village") & F.col("year").isin(2009, 2010, 2011))
    spans = w.groupBy("name").agg((F.min("total") / F.max("total")).alias("least"), F.min("female").alias("female")).collect()
    assert spans and all(r["least"] > 0.8 and r["female"] > 0 for r in spans)


def test_shift_share_has_both_sexes_above_islands(shift_share):
    above = wide(shift_share).filter(F.col("geo").isin("national", "division", "oi_st"))
    assert above.filter(F.col("male").isNull() | (F.col("male") <= 0) | (F.col("female") <= 0)).count() == 0


def test_drift_rows_exceed_tolerance(spark, small_dir):
    drift = populations.reconciliation_drift(spark, small_dir)
    assert drift.filter(F.abs(F.col("drift_total")) <= 1).count() == 0


def test_population_shares_sum_to_one(spark, small_dir):
    shares = populations.population_shares(spark, small_dir)
    sums = shares.filter(F.col("geo").isin("island", "division")).groupBy("geo", "year", "sex").agg(
        F.sum("share").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_report_catalog_writes_every_table(spark, tiny_dir, scratch):
    cat = reporting.report_catalog(spark, tiny_dir, out=scratch).collect()
    assert len(cat) == 12
    assert all(r["n_rows"] > 0 for r in cat)
    assert len({r["run_key"] for r in cat}) == 1
    assert set(reporting.published_reports(spark, f"{scratch}/reports/{cat[0].run_key}").collect()) == set(cat)


def test_stopped_catalog_is_not_published(spark, tiny_dir, scratch, monkeypatch):
    written = []

    def stop_after_two(df, parent, **options):
        if len(written) == 2:
            raise KeyboardInterrupt
        written.append(parent)
        return write_parquet(df, parent, **options)

    monkeypatch.setattr(reporting, "write_parquet", stop_after_two)
    with pytest.raises(KeyboardInterrupt):
        reporting.report_catalog(spark, tiny_dir, out=scratch)
    assert reporting.published_reports(spark, written[0].rsplit("/", 1)[0]) is None


def test_register_with_lost_cells_is_not_published(spark, tiny_dir, scratch, monkeypatch):
    worksheets.ingest_register(spark, tiny_dir, out=f"{scratch}/whole")
    assert len(committed_attempts(spark, f"{scratch}/whole/ingest/published")) == 1
    recover = sheets.extract_records
    monkeypatch.setattr(sheets, "extract_records", lambda *args: recover(*args).withColumn("name", F.nullif("name", F.max("name").over(Window.partitionBy("path")))))
    with pytest.raises(quality.CheckFailed):
        worksheets.ingest_register(spark, tiny_dir, out=f"{scratch}/lost")
    assert not committed_attempts(spark, f"{scratch}/lost/ingest/published")
