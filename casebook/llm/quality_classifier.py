"""Learned quality scores: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from casebook.llm.boosting import Forest, fit
from casebook.llm.samples import held_out, per_label_sample
from casebook.sources.tables import read_table

#: Bound of the training sample: labelled documents per label.
ROWS_PER_LABEL = 10_000

UPPER, LOWER, DIGITS = (slice(ord(a), ord(b) + 1) for a, b in ("AZ", "az", "09"))
MARKS = np.frombuffer(b"#*$%&|<>{}[]\\^~_=@+", dtype=np.uint8)
STOPS = np.frombuffer(b".,;:!?", dtype=np.uint8)


def statistics(text: str | None) -> list[float]:
    """Statistics of one whole text; NULL counts as empty, and every share of an empty text is 0."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    count = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    size, n = max(len(data), 1), max(len(words), 1)
    letters = max(count[UPPER].sum() + count[LOWER].sum(), 1)
    return [
        np.log1p(len(data)), np.log1p(len(words)), (size - count[32] - count[10]) / n, len(words) / max(len(lines), 1),
        count[UPPER].sum() / letters, count[DIGITS].sum() / size, count[MARKS].sum() / size, count[STOPS].sum() / n,
        count[ord("!")] / n, count[128:].sum() / size, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / max(len(lines), 1),
    ]


def _matrix(texts: pa.Array) -> np.ndarray:
    return np.array([statistics(t.as_py()) for t in texts], dtype=np.float64)


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    return pa.array(list(_matrix(texts)), pa.list_(pa.float64())) if len(texts) else pa.array([], pa.list_(pa.float64()))


def learn(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> Forest:
    """Fit the trees on a bounded sample of labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1; other
    values and NULL are ignored). At most ``rows_per_label`` documents of each
    label are read; only their statistics reach the driver.
    """
    sample = per_label_sample(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"),
                              "quality", "doc_id", rows_per_label)
    # The sample is bounded by the parameter above, so it is small enough to be sent to every task.
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("quality", text_statistics("text").alias("statistics")).collect())
    rows = sorted((r.quality, r.statistics) for r in rows)
    return fit(np.array([s for _, s in rows]), np.array([q for q, _ in rows], dtype=np.float64))


def quality_score(forest: Forest) -> Column:
    """The probability (0 to 1) that the text column is of good quality, for every row, empty and NULL text included."""

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(forest.scores(_matrix(texts)) if len(texts) else [], pa.float64())

    return score_texts("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned without the held-out third of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(learn(docs, labels)).alias("score")
                       ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
