"""Hard negatives for contrastive training: near neighbours of another class, with exact integer scores.

Vectors are scaled to integers. Their inner products come from float32 matrix
products modulo a few small primes, each exact because its sums stay below
2**24, and the Chinese remainder theorem puts the signed scores together.

Anchors are compared with all vectors in blocks of bounded size, one pair of
blocks at a time. A first pass finds each anchor's nearest vectors of its own
class. Their scores set the windows in which a second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.sources.storage import materialise

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these percentages of the positive.
WINDOW_PERCENT = (30, 90)
#: Vectors in a block, at most and, where the table is small for the cluster, at least; anchors compared with a block at a time.
BLOCK_ROWS, LEAST_BLOCK_ROWS = 32_768, 2_048
TILE_ANCHORS = 256
#: Largest score whose order key, with a row's place in its block, fits into 64 bits.
MAX_SCORE = 1 << 45
EXACT_FLOAT = 1 << 24
ABSENT = np.iinfo(np.int64).max

FOUND = "anchor_id bigint, slot int, other_id bigint, score bigint"


def primes_for(dimensions: int, bound: int) -> list[int]:
    """The largest primes whose products of centred remainders float32 adds exactly, enough to tell scores up to ``bound`` apart."""
    candidate, product, primes = 2 * int((EXACT_FLOAT / max(dimensions, 1)) ** 0.5) + 1, 1, []
    candidate = min(candidate, 4_095)
    while product <= 2 * bound:
        if candidate < 3:
            raise ValueError(f"vectors of {dimensions} dimensions are too long for exact scores")
        if all(candidate % d for d in range(3, int(candidate ** 0.5) + 1, 2)):
            primes.append(candidate)
            product *= candidate
        candidate -= 2
    return primes


def remainders(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Float32 matrices of the components modulo each prime, centred on zero."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Signed inner products of all rows of two matrices, given by their remainders."""
    value, product = np.zeros((len(left[0]), len(right[0])), dtype=np.int64), 1
    for a, b, prime in zip(left, right, primes, strict=True):
        value += ((a @ b.T).astype(np.int64) - value) * pow(product, -1, prime) % prime * product
        product *= prime
    return np.where(value > product // 2, value - product, value)


def first_rows(keys: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` smallest present keys of each row."""
    columns = np.broadcast_to(np.arange(keys.shape[1]), keys.shape)
    if keys.shape[1] > count:
        columns = np.argpartition(keys, count - 1, axis=1)[:, :count]
    rows, places = np.nonzero(np.take_along_axis(keys, columns, axis=1) != ABSENT)
    return rows, columns[rows, places]


class Block:
    """Vectors of one table in order of their identifiers; of rows with one identifier the smallest counts."""

    def __init__(self, table: pa.Table, dimensions: int, primes: list[int]):
        ids = table["vec_id"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64).reshape(len(ids), dimensions)
        labels = table["label"].to_numpy()
        order = np.argsort(ids, kind="stable")
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort([*vectors.T[::-1], labels, ids])
            order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        self.ids, self.labels, self.order = ids[order], labels[order], order
        self.parts = remainders(vectors[order], primes)

    def part(self, rows: np.ndarray | slice) -> list[np.ndarray]:
        return [p[rows] for p in self.parts]


def _found(rows: Iterator[tuple]) -> pa.Table:
    """A table of anchor, slot, other vector and score from tuples of arrays."""
    types = {"anchor_id": pa.int64(), "slot": pa.int32(), "other_id": pa.int64(), "score": pa.int64()}
    columns = [np.concatenate(c) for c in zip(*rows, strict=True)] or [np.empty(0, np.int64)] * len(types)
    return pa.table({name: pa.array(c).cast(t) for (name, t), c in zip(types.items(), columns, strict=True)})


def _compare(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], function) -> DataFrame:
    """``function`` of every block of rows and block of anchors."""
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("*", dealt(blocks[0]).alias("row_block"), every(blocks[1]).alias("anchor_block"))
    # New columns under the old names keep the two sides apart.
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], every(blocks[0]).alias("row_block"), dealt(blocks[1]).alias("anchor_block"))
    cell = ["row_block", "anchor_block"]
    return anchors.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInArrow(function, FOUND)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window_percent: tuple[int, int] = WINDOW_PERCENT) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, an integer label and embedding; ``anchor`` says
    which rows are anchors. An anchor's positives are the best ``positives``
    other rows of its label. For each, the best ``negatives`` rows of other
    labels count whose score lies between two percentages of the positive's.
    Ties go to the smaller vec_id. Rows with a NULL in any of the columns, or a
    NULL or non-finite component, take no part. Shorter vectors end in zeros,
    and of rows that repeat a vec_id only the smallest counts. Other columns are
    ignored. Scores of 2**45 or more raise ``ValueError``.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < F.lit(float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").alias("vector"),
                          F.coalesce(anchor, F.lit(False)).alias("is_anchor"), F.coalesce(finite, F.lit(False)).alias("finite"))
    rows = rows.where("finite and vec_id is not null and label is not null").drop("finite")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * SCALE), F.lit(2)))
    n, n_anchors, dimensions, bound = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector")), F.max(square)).first()
    dimensions, bound = dimensions or 0, bound or 0.0
    if bound >= MAX_SCORE:
        raise ValueError("the vectors' components are too large for exact scores")
    primes = primes_for(dimensions, int(bound) + 1)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast(
        vectors.schema["embedding"].dataType.elementType), F.lit(dimensions) - F.size("vector"))))
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = (max(-(-n // BLOCK_ROWS), min(2 * tasks, n // LEAST_BLOCK_ROWS), 1), -(-n_anchors // BLOCK_ROWS) or 1)
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    def best_positives(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        found = []
        if len(anchor_table) and len(row_table):
            a, r = Block(anchor_table, dimensions, primes), Block(row_table, dimensions, primes)
            for label in np.unique(a.labels):
                same, others = np.flatnonzero(a.labels == label), np.flatnonzero(r.labels == label)
                right = r.part(others)
                for tile in np.split(same, range(TILE_ANCHORS, len(same), TILE_ANCHORS)) if len(others) else []:
                    scores = exact_scores(a.part(tile), right, primes)
                    keys = (MAX_SCORE - scores) * len(others) + np.arange(len(others))
                    keys[a.ids[tile, None] == r.ids[others]] = ABSENT
                    i, j = first_rows(keys, positives)
                    found.append((a.ids[tile[i]], np.zeros(len(i), np.int64), r.ids[others[j]], scores[i, j]))
        return _found(found)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    pairs = materialise(_compare(rows, anchors, blocks, best_positives)
                        .withColumn("slot", F.row_number().over(best) - 1).where(F.col("slot") < positives))
    scores = pairs.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "score"))).alias("positives"))
    with_scores = anchors.join(scores, anchors["vec_id"] == scores["anchor_id"]).select(
        "vec_id", "label", "vector", F.col("positives.score").alias("positives"))
    low, high = window_percent

    def best_negatives(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        found = []
        if len(anchor_table) and len(row_table):
            a, r = Block(anchor_table, dimensions, primes), Block(row_table, dimensions, primes)
            of_anchor = anchor_table["positives"].to_pylist()
            for start in range(0, len(a.ids), TILE_ANCHORS):
                tile = slice(start, start + TILE_ANCHORS)
                scores = exact_scores(a.part(tile), r.parts, primes)
                keys = (MAX_SCORE - scores) * len(r.ids) + np.arange(len(r.ids))
                keys[a.labels[tile, None] == r.labels] = ABSENT
                lists = [of_anchor[k] for k in a.order[tile]]
                for slot in range(max(map(len, lists))):
                    has = np.array([k for k, of in enumerate(lists) if slot < len(of)])
                    positive = np.array([lists[k][slot] for k in has])[:, None]
                    inside = (low * positive <= 100 * scores[has]) & (100 * scores[has] <= high * positive)
                    i, j = first_rows(np.where(inside, keys[has], ABSENT), negatives)
                    found.append((a.ids[tile][has[i]], np.full(len(i), slot), r.ids[j], scores[has[i], j]))
        return _found(found)

    ranked = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    mined = _compare(rows, with_scores, blocks, best_negatives).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives)
    pairs = pairs.select("anchor_id", "slot", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return mined.join(pairs, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
