"""Bounded, repeatable samples of labelled rows for fitting the classifiers of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents are dealt into this many folds by the checksum of their identifier; one fold is held out.
FOLDS = 3
HELD_OUT_FOLD = 1


def held_out(doc_id: Column) -> Column:
    """True for documents no classifier may learn from: those whose identifier's CRC-32 falls into the held-out fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def per_label_sample(labelled: DataFrame, label: str, key: str, rows_per_label: int) -> DataFrame:
    """At most ``rows_per_label`` rows of each label, those whose key hashes lowest.

    A count per label turns the bound into a hash threshold, so only about
    twice the wanted rows of each label are ever shuffled, however common the
    label is. The same rows come back on every run over the same input.
    """
    spread = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    counts = labelled.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_n"))
    wanted = labelled.withColumn("_at", spread).join(
        counts, (F.col(label) == F.col("_label")) & (F.col("_at") * F.col("_n") < 2 * rows_per_label + 20))
    order = Window.partitionBy("_label").orderBy("_at", key)
    return (wanted.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= rows_per_label)
            .drop("_label", "_n", "_at", "_rank"))
