"""Results do not depend on how the register is split into files and partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casebook.plans import cleaning, populations, reporting, worksheets
from casebook.sources.tables import REGISTER_TABLES
from tests.compare import rows

JOBS = [
    cleaning.resolve_priority, cleaning.resolve_consensus, cleaning.manual_override, cleaning.value_audit_by_column,
    cleaning.profile_columns, reporting.case_counts, reporting.cohort_crosstab, reporting.monthly_counts,
    reporting.loess_trend, worksheets.sheet_summary, populations.exponential_interpolate,
]


@pytest.fixture(scope="module")
def reshuffled(spark, tiny_dir, tmp_path_factory):
    """The tables of the smallest sample, with the register and cells split into 7 files in another row order."""
    folder = str(tmp_path_factory.mktemp("reshuffled"))
    for name in REGISTER_TABLES:
        df = spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        if name in ("case_register", "sheet_cells"):
            df = df.orderBy(F.xxhash64(*df.columns)).repartition(7)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_whatever_the_split(spark, tiny_dir, reshuffled, job):
    assert rows(job(spark, tiny_dir).collect()) == rows(job(spark, reshuffled).collect())
