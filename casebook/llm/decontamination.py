"""Find benchmark passages inside documents.

A window as long as the benchmark item is cut wherever a document and an item
share a five-word shingle; any other window has nothing in common with an item.
Windows and items get 128-bit SimHash fingerprints. A multi-index over the
fingerprints' blocks finds every pair within the Hamming radius: in two
fingerprints that differ in at most ``RADIUS`` bits some block differs in at
most one, so items are indexed with every one-bit error of every block. The
exact weighted similarity of the shingles then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.sources.storage import materialise
from casebook.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BLOCKS, BLOCK_BITS = 16, 8
RADIUS = 2 * BLOCKS - 1
#: Benchmark shingles up to which their table is sent to every task; larger ones are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


# Outer generators are used throughout: for the others, Spark adds a filter that works out the generated array a second time
# and repeats the splitting of the text for every element. The NULL row of an empty array falls away in the next join.


def word_list(text: Column) -> Column:
    """Words of letters and digits in lower case, so that white space, case and punctuation do not hide a copy."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words in order; NULL where there are fewer words."""
    return F.when(F.size(words) >= width, F.transform(
        F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])))


def fingerprint(hashes: Column) -> list[Column]:
    """SimHash of shingle hashes, as two 64-bit halves: a bit is set where it is set in most shingles."""

    def half(values: Column) -> Column:
        ones = lambda b: F.aggregate(values, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, b: F.when(
            2 * ones(b) > F.size(values), bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))).otherwise(bits))

    return [half(hashes), half(F.transform(hashes, lambda h: F.xxhash64(h)))]


def blocks(halves: list[Column]) -> Column:
    """Block number and content of every block of a fingerprint."""
    mask = (1 << BLOCK_BITS) - 1
    return F.array(*[F.struct(F.lit(b).alias("block"), F.shiftrightunsigned(halves[b * BLOCK_BITS // 64], b * BLOCK_BITS % 64)
                              .bitwiseAND(F.lit(mask)).cast("int").alias("content")) for b in range(BLOCKS)])


def _similarity(item: Column, window: Column) -> Column:
    """Shared weight over united weight: a shingle weighs as often as it occurs, and is shared as often as it occurs in both."""
    times = lambda shingles, h: F.size(F.filter(shingles, lambda other: other == h))
    both = F.array_intersect(item, window)
    without_repeats = lambda shingles: F.size(F.array_distinct(shingles)) == F.size(shingles)
    common = F.when(without_repeats(item) | without_repeats(window), F.size(both)).otherwise(
        F.aggregate(both, F.lit(0), lambda n, h: n + F.least(times(item, h), times(window, h))))
    return common / (F.size(item) + F.size(window) - common)


def find_passages(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """doc_id, item_id, start_word, n_words and similarity of benchmark items (item_id, text) found in ``docs`` (doc_id, text).

    One row per document and item, with the most similar window. Words count
    from 0. Whole texts are searched. An item of fewer than five words is one
    shingle and must occur as it stands. NULL texts and texts without words are
    in nothing and hold nothing. Repeated rows count once; other columns are
    ignored.
    """
    items = benchmark.select("item_id", word_list(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    widths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()]
    found = None
    for width in sorted(widths):
        own = items.where(F.least(F.size("words"), F.lit(SHINGLE_WORDS)) == width).select("item_id", shingles(F.col("words"), width).alias("item"))
        part = _find(docs, own, width, min_similarity)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = _find(docs, items.select("item_id", shingles(F.col("words"), 1).alias("item")), 1, min_similarity)
    return found


def _shingled(docs: DataFrame, width: int) -> DataFrame:
    return docs.select("doc_id", word_list(F.col("text")).alias("words")).select("doc_id", shingles(F.col("words"), width).alias("text"))


def _find(docs: DataFrame, items: DataFrame, width: int, min_similarity: float) -> DataFrame:
    anchors = items.select(F.size("item").alias("length"), "item", F.posexplode_outer("item").alias("ahead", "shingle")).select(
        "length", "ahead", "shingle", F.get("item", F.col("ahead") - 1).alias("before")).distinct()
    if anchors.limit(BROADCAST_SHINGLES + 1).count() <= BROADCAST_SHINGLES:
        anchors = F.broadcast(anchors)
    # Only numbers are exploded: a row per word with the whole text's shingles beside it would grow with the square of the text.
    pairs = F.transform("text", lambda h, i: F.struct(i.alias("at"), h.alias("shingle"), F.get("text", i - 1).alias("previous")))
    shared = _shingled(docs, width).select("doc_id", F.inline_outer(pairs)).join(anchors, "shingle")
    # Shingles that continue a shared run give the same window as the run's first.
    first = ~F.coalesce(F.col("previous") == F.col("before"), F.lit(False))
    places = materialise(shared.where(first).select("doc_id", "length", (F.col("at") - F.col("ahead")).alias("from")).distinct())
    start = F.greatest("from", F.lit(0))
    end = F.least(F.col("from") + F.col("length"), F.size("text"))
    windows = (_shingled(docs.join(places.select("doc_id").distinct(), "doc_id", "left_semi"), width).join(places, "doc_id")
               .select("doc_id", "length", start.alias("start"), F.slice("text", start + 1, end - start).alias("window")))

    low, high = fingerprint(F.col("window"))
    # Stored, so that fingerprints are worked out once and not again for every block they are indexed by.
    windows = materialise(windows.distinct().select("*", low.alias("low"), high.alias("high")))
    windows = windows.select("*", F.inline_outer(blocks([F.col("low"), F.col("high")])))
    low, high = fingerprint(F.col("item"))
    items = materialise(items.select("item_id", "item", F.size("item").alias("length"), low.alias("item_low"), high.alias("item_high")))
    errors = F.array(F.lit(0), *[F.lit(1 << b) for b in range(BLOCK_BITS)])
    items = items.select("*", F.inline_outer(blocks([F.col("item_low"), F.col("item_high")]))).select(
        "*", F.explode_outer(errors).alias("error")).withColumn("content", F.col("content").bitwiseXOR(F.col("error"))).drop("error")
    distance = F.bit_count(F.col("low").bitwiseXOR(F.col("item_low"))) + F.bit_count(F.col("high").bitwiseXOR(F.col("item_high")))
    near = windows.join(items, ["length", "block", "content"]).where(distance <= RADIUS)
    near = near.select("doc_id", "item_id", "start", "window", _similarity(F.col("item"), F.col("window")).alias("similarity"))
    best = F.max_by(F.struct("start", F.size("window").alias("n")), F.struct("similarity", -F.col("start"))).alias("at")
    return near.where(F.col("similarity") >= min_similarity).groupBy("doc_id", "item_id").agg(best, F.max("similarity").alias("similarity")).select(
        "doc_id", "item_id", F.col("at.start").alias("start_word"), (F.col("at.n") + width - 1).alias("n_words"), "similarity")


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
