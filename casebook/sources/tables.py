"""Named access to the register's Parquet tables.

Each table lives at ``<folder>/<name>.parquet``. Readers return lazy
DataFrames, so Catalyst pushes column pruning and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTER_TABLES = (
    "case_register", "sheet_cells", "column_catalogue", "geo_codes", "census_counts",
    "gazetteer", "address_codes", "address_codes_reviewed", "new_addresses", "site_codes", "term_codes", "validation_rules",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


# Tables whose rows get per-row cleaning work (regular expressions, date parsing).
ROW_WORK_TABLES = ("case_register", "sheet_cells")
# A table read in fewer splits than this is small, whatever the cluster: at Spark's usual split size about 1 GB.
SMALL_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Spread a small table over the cluster's cores.

    Stored in a few row groups, it would otherwise run its per-row work on a few
    cores. Any other table is returned unchanged, also on a cluster with more
    cores than the table has splits. Filters and column pruning still reach the scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_SPLITS):
        return df.repartition(cores)
    return df


class Tables:
    """Lazy, cached-by-name access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            df = read_table(self.spark, self.folder, name)
            self._frames[name] = spread(df) if name in ROW_WORK_TABLES else df
        return self._frames[name]
