"""Near-duplicate documents: MinHash signatures, a multi-index Hamming join, and exact confirmation.

Every distinct set of five-word shingles gets a b-bit signature of minimum
hashes. Its first hashes, 16 bits each, are split into chunks. If two sets
differ in fewer of them than two per chunk, some chunk differs in at most one
(pigeonhole), so leaving out each place of a chunk in turn gives both sets a
common key. One bit of every hash makes a short sketch, whose Hamming distance
rules out most candidates. What remains is confirmed on the full sets.

Large groups of similar texts are not expanded into all pairs. A first pass
links every set to its nearest neighbour under each key. Sets that share a key
but are not connected yet are then linked to the most central set that holds one
of their rarest shingles. What is still apart is compared pair by pair, but only
where two sets share one of their rarest shingles and enough shingles remain
after it, which holds for all similar sets, so no connection is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructType

from casebook.operators.graphs import connected_components
from casebook.sources.storage import materialise
from casebook.sources.tables import read_table

SHINGLE_WORDS = 5
#: Sets are linked when 100 * common >= PERCENT * united shingles, unless another percentage is given.
PERCENT = 85
#: Indexed hashes in a chunk.
PLACES = 5
#: Bits of the sketch, one per hash.
SKETCH_BITS = 256
#: Preceding sets under the same key among which the first pass looks for the nearest.
NEIGHBOURS = 16
REMEMBERED_WORDS = 400_000

SUMMARY = (StructType().add("size", LongType()).add("set_1", LongType()).add("set_2", LongType())
           .add("sketch", ArrayType(LongType())).add("keys", ArrayType(LongType())))

_random = np.random.default_rng(20_231)
_MIX = _random.integers(1, 2 ** 63, size=SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_FACTORS = _random.integers(1, 2 ** 32, size=(SKETCH_BITS, 1), dtype=np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 2 ** 32, size=(SKETCH_BITS, 1), dtype=np.uint32)
_KEY_FACTORS = _random.integers(1, 2 ** 63, size=SKETCH_BITS, dtype=np.uint64) | np.uint64(1)


def chunks_for(percent: int) -> int:
    """So many chunks that a pair just similar enough misses every key less than once in 40,000 times."""
    same = percent / 100
    missed = 1 - same ** PLACES - PLACES * same ** (PLACES - 1) * (1 - same)
    chunks = math.ceil(math.log(40_000) / -math.log(missed)) if missed > 0 else 1
    if chunks * PLACES > SKETCH_BITS:
        raise ValueError(f"similarity of {percent}% is too low for {SKETCH_BITS} hashes")
    return chunks


def distance_for(percent: int) -> int:
    """Sketch distance up to which candidates are confirmed: 4.5 standard deviations above the mean of a pair just similar enough."""
    differ = (1 - percent / 100) / 2
    return round(SKETCH_BITS * differ + 4.5 * math.sqrt(SKETCH_BITS * differ * (1 - differ)))


class WordHashes(dict):
    """64-bit hashes of words, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a whole text, A-Z in lower case, words parted by ASCII white space.

    A text of fewer words is one shingle; NULL and texts without words give no shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(words))
    shingles = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        shingles = (shingles ^ (shingles >> np.uint64(29))) * _MIX[i] + values[i:len(words) - width + 1 + i]
    return np.unique(shingles ^ (shingles >> np.uint64(32)))


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over a set of shingles, which must not be empty."""
    low = (shingles >> np.uint64(16)).astype(np.uint32)
    parts = np.array_split(low, len(low) // 1024 + 1)
    return np.min([(part * _FACTORS ^ _OFFSETS).min(axis=1) for part in parts], axis=0)


def index_keys(minima: np.ndarray, chunks: int) -> np.ndarray:
    """Rows of keys: for each chunk and each place left out, the chunk's other hashes at 16 bits."""
    values = (minima[:, :chunks * PLACES].astype(np.uint64) * np.uint64(0x9E3779B1) >> np.uint64(8)) & np.uint64(0xFFFF)
    values, keys = values.reshape(-1, chunks, PLACES), []
    for chunk in range(chunks):
        for out in range(PLACES):
            packed = np.zeros(len(values), dtype=np.uint64)
            for place in range(PLACES):
                if place != out:
                    packed = packed << np.uint64(16) | values[:, chunk, place]
            mixed = (packed ^ packed >> np.uint64(31)) * _KEY_FACTORS[chunk * PLACES + out]
            keys.append(mixed ^ mixed >> np.uint64(29))
    return np.stack(keys, axis=1).view(np.int64)


def sketches(minima: np.ndarray) -> np.ndarray:
    """Rows of 64-bit words that hold one bit of every minimum hash."""
    bits = (minima * np.uint32(0x85EBCA6B) >> np.uint32(31)).astype(np.uint8)
    return np.packbits(bits, axis=1).view(np.int64)


def summariser(chunks: int) -> Callable[..., Column]:
    @F.arrow_udf(SUMMARY)
    def summarise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Size, a 128-bit fingerprint, the sketch and the index keys of each text's shingle set."""
        hashes, longs = WordHashes(), pa.list_(pa.int64())
        for texts in batches:
            sets = [shingle_set(text.as_py(), hashes) for text in texts]
            minima = np.array([minimum_hashes(s) if len(s) else np.zeros(SKETCH_BITS, np.uint32) for s in sets], np.uint32).reshape(-1, SKETCH_BITS)
            first = [s.sum(dtype=np.uint64).view(np.int64) for s in sets]
            second = [((s ^ s >> np.uint64(33)) * _MIX[0]).sum(dtype=np.uint64).view(np.int64) for s in sets]
            yield pa.StructArray.from_arrays(
                [pa.array([len(s) for s in sets], pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.array(list(sketches(minima)), longs), pa.array(list(index_keys(minima, chunks)), longs)],
                names=["size", "set_1", "set_2", "sketch", "keys"])

    return summarise


@F.arrow_udf(ArrayType(LongType()))
def shingles_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = WordHashes()
    for texts in batches:
        yield pa.array([shingle_set(text.as_py(), hashes).view(np.int64) for text in texts], pa.list_(pa.int64()))


def similarity_test(percent: int) -> Callable[..., Column]:
    @F.arrow_udf(BooleanType())
    def similar(first: pa.Array, second: pa.Array) -> pa.Array:
        """Whether two full shingle sets reach the similarity."""
        found = []
        for a, b in zip(first, second, strict=True):
            both = np.concatenate([a.values.to_numpy(), b.values.to_numpy()])
            both.sort()
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            found.append(100 * common >= percent * (len(both) - common))
        return pa.array(found, pa.bool_())

    return similar


def neighbour_search(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def nearest_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For rows (key, sketch words, node) sorted by key: each node with the nearest of the rows before it under its key."""
        held = None
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            new = 0 if held is None else len(held)
            rows = rows if held is None else np.concatenate([held, rows])
            best, other = np.full(len(rows), most + 1), np.zeros(len(rows), dtype=np.int64)
            for back in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
                near, far = rows[back:], rows[:-back]
                distance = np.bitwise_count(near[:, 1:-1] ^ far[:, 1:-1]).sum(axis=1, dtype=np.int64)
                better = (near[:, 0] == far[:, 0]) & (distance < best[back:])
                best[back:][better], other[back:][better] = distance[better], far[better, -1]
            found = np.flatnonzero(best <= most)
            found = found[found >= new]
            yield pa.RecordBatch.from_arrays([pa.array(rows[found, -1]), pa.array(other[found])], names=["a", "b"])
            held = rows[-NEIGHBOURS:]

    return nearest_neighbours


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full shingle sets are similar."""
    first, second = (sets.select(F.col("node").alias(end), F.col("shingles").alias(name)) for end, name in (("a", "first"), ("b", "second")))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs.join(first, "a").join(second, "b").where(similarity_test(percent)("first", "second")).select("a", "b")


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """node, shingle and ``remaining`` for the rarest shingles of each of ``sets``, as many as it takes for similar sets to share one.

    All sets are read in one order, from the rarest shingle to the most common
    one, and remaining counts a shingle and those after it in its set. Two sets
    have no more in common than remain, in either, from the first shingle they
    share. Shingles of a single set can't be shared and are only left uncounted.
    """
    held = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    held = held.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1")
    order = Window.partitionBy("node").orderBy(F.desc("n"), "shingle")
    return held.withColumn("remaining", F.row_number().over(order)).where(100 * F.col("remaining") >= percent * F.col("size")).select(
        "node", "shingle", "remaining")


def _distance(words: int) -> Column:
    return sum((F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(words)), F.lit(0))


def group_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document of ``docs`` (doc_id, text).

    Documents whose shingle sets are ``percent`` alike or more are linked, and
    component_id is the smallest doc_id that links can reach. kept marks that
    document. NULL texts and texts without words have no shingles and stand
    alone. Rows that repeat a doc_id share its component; documents with a NULL
    doc_id are returned but never linked. Other columns are ignored.
    """
    docs, most = docs.select("doc_id", "text"), distance_for(percent)
    summary = materialise(docs.select("doc_id", summariser(chunks_for(percent))("text").alias("of")).select("doc_id", "of.*"))
    fingerprint = ["size", "set_1", "set_2"]
    # Equal sets form one node of the graph, named after their smallest document.
    nodes = (summary.where("size > 0 and doc_id is not null").groupBy(*fingerprint)
             .agg(F.min("doc_id").cast("long").alias("node"), F.first("sketch").alias("sketch"), F.first("keys").alias("keys")))
    words = [F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_BITS // 64)]
    indexed = nodes.select(F.explode("keys").alias("key"), *words, "node", "size")
    shared = indexed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    indexed = materialise(indexed.join(shared, "key", "left_semi"))
    sets = docs.join(indexed.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = sets.select(F.col("doc_id").cast("long").alias("node"), shingles_of("text").alias("shingles"))
    sets = materialise(sets.dropDuplicates(["node"]))

    order = ["key", *(f"s{i}" for i in range(len(words))), "node"]
    nearest = (indexed.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(neighbour_search(most), "a bigint, b bigint"))
    groups = connected_components(_confirmed(nearest, sets, percent))

    # What shares a key but is not connected yet: under most keys there is nothing left to compare.
    placed = indexed.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    placed = placed.join(mixed, "key", "left_semi").select("node", "size", *order[1:-1]).distinct()
    rare = materialise(placed.join(_rare_shingles(sets.join(placed, "node", "left_semi"), percent), "node"))
    # The set with the fewest rare shingles is the likeliest to be similar to all others that hold a shingle.
    centres = rare.groupBy("shingle").agg(F.max_by("node", F.struct(F.col("remaining") / F.col("size"), "node")).alias("b"))
    central = rare.select("shingle", F.col("node").alias("a")).join(centres, "shingle").where("a <> b").select("a", "b")
    groups = connected_components(_confirmed(central, sets, percent).union(groups))

    rare = rare.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("shingle")
    rare = rare.join(mixed, "shingle", "left_semi")
    apart = rare.alias("x").join(
        rare.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component"))
        & ((100 + percent) * F.least("x.remaining", "y.remaining") >= percent * (F.col("x.size") + F.col("y.size")))
        & (_distance(len(words)) <= most))
    more = _confirmed(apart.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), sets, percent)
    groups = connected_components(more.union(groups))

    named = nodes.select(*fingerprint, "node").join(groups, "node", "left").select(
        *fingerprint, F.coalesce("component", "node").alias("component"))
    return (summary.select("doc_id", *fingerprint).join(named, fingerprint, "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
