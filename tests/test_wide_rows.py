"""The register's wide rows: packed on their way through the cleaning steps, balanced before they are written."""

from pathlib import Path

from pyspark.sql import functions as F

from casebook.functions.text import WHITESPACE, strip
from casebook.operators import quality
from casebook.plans.register import clean_register
from casebook.sources.storage import write_parquet
from casebook.sources.tables import Tables


def join_widths(plan) -> list[int]:
    """Number of columns that each join of an optimized plan hands on."""
    below = [width for i in range(plan.children().size()) for width in join_widths(plan.children().apply(i))]
    return below + ([plan.output().size()] if plan.nodeName() == "Join" else [])


def test_joins_hand_on_few_columns(spark, tiny_dir):
    df = clean_register(Tables(spark, tiny_dir), packed=True)
    widths = join_widths(df._jdf.queryExecution().optimizedPlan())
    assert len(df.columns) > 100 and len(widths) > 10
    assert max(widths) < 40


def test_trimming_removes_every_kind_of_white_space(spark):
    chars = spark.createDataFrame([(chr(i),) for i in range(1, 0x3100)], "c string")
    differs = (strip("c") == "") != F.col("c").rlike(f"^{WHITESPACE}$")
    assert chars.where(differs).count() == 0
    assert chars.where(strip("c") == "").count() == 25
    assert spark.createDataFrame([("\u3000\t a\u00a0b \n\n",)], "c string").select(strip("c")).first()[0] == "a\u00a0b"


def test_rules_are_checked_in_compiled_code(spark):
    df = spark.createDataFrame([(1, "1_0001", "x", " 12 ", None), (2, "1_0002", "y", " ", None), (3, "1_0003", "z", "3", 3)],
                               "src_row long, tb_id string, name string, age string, age_clean int")
    log = quality.error_log(df, [(7, "age", "age_clean", "Age could not be read")])
    assert "lambda" not in log._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in log.collect()] == [(1, 7, "1_0001", "x", "age", " 12 ", None, "Age could not be read")]


def test_partitioned_tables_are_balanced_before_they_are_written(spark, scratch):
    df = spark.range(0, 1000, 1, 16).select("id", (F.col("id") % 2).alias("year"))
    path = write_parquet(df, f"{scratch}/table", partition_by=["year"])
    assert len(list(Path(path).glob("year=*/*.parquet"))) == 2
    assert spark.read.parquet(path).count() == 1000
