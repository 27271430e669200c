"""Mined negatives equal those found by comparing every anchor with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.llm import hard_negatives
from casebook.llm.hard_negatives import exact_scores, mine_hard_negatives, primes_for, remainders

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def by_comparison(rows):
    vectors = {}
    for key, label, vector, _ in rows:
        if None not in (key, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * x) for x in vector]
            vectors[key] = min(vectors.get(key, (label, whole)), (label, whole))
    found = set()
    for anchor in (key for key in vectors if key % 10 == 0):
        label, vector = vectors[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), key, of) for key, (of, other) in vectors.items() if key != anchor)
        for positive, positive_id, _ in [s for s in scores if s[2] == label][:5]:
            inside = [(s, key) for s, key, of in scores if of != label and -30 * positive <= -100 * s <= -90 * positive]
            found |= {(anchor, positive_id, rank, key, -positive, -s) for rank, (s, key) in enumerate(inside[:10], 1)}
    return found


@pytest.mark.parametrize("block_rows", [hard_negatives.BLOCK_ROWS, 17])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(4, 6))
    rows = [(i, int(chance.integers(4)), (centres[i % 4] + chance.normal(size=6) / 2).round(1).tolist(), "x") for i in range(240)]
    # Odd rows made up for the test: ties, a repeated key, missing and endless values, vectors of other lengths.
    rows += [(300 + i, i % 4, rows[i % 3][2], None) for i in range(12)] + [(7, 0, rows[9][2], "y"), (10, 3, rows[3][2], "y"), (10, 3, rows[3][2], "y")]
    rows += [(None, 1, rows[0][2], "x"), (400, None, rows[0][2], "x"), (410, 1, None, "x"), (420, 1, [1.0, None], "x"),
             (430, 1, [float("nan")] * 6, "x"), (440, 1, [float("inf")] * 6, "x"), (450, 1, [], "x"), (460, 2, [1.0, -1.0], "x")]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect()
    expected = by_comparison([(key, label, vector and [None if x is None else float(np.float32(x)) for x in vector], s) for key, label, vector, s in rows])
    assert len(got) == len(expected) > 500
    assert set(map(tuple, got)) == expected


def test_scores_are_exact_for_large_components():
    chance = np.random.default_rng(4)
    for dimensions, largest in ((3, 100_000), (768, 60_000), (4_096, 90)):
        a, b = chance.integers(-largest, largest, size=(2, 5, dimensions))
        primes = primes_for(dimensions, dimensions * largest ** 2)
        assert (exact_scores(remainders(a, primes), remainders(b, primes), primes) == a @ b.T).all()


def test_empty_and_unusable_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0
    with pytest.raises(ValueError):
        mine_hard_negatives(spark.createDataFrame([(1, 1, [1e12], "x")], SCHEMA), F.lit(True))
