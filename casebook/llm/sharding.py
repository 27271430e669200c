"""Deal documents into shards on a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal arcs. Every shard owns many points of it, and an arc
belongs to the first point clockwise. A full shard takes nothing more: further
documents go on clockwise to the next shard with room. With capacities that add
up to the number of documents, shard sizes differ by at most one.

Who overflows is settled from the number of documents per arc, a table as small
as the ring. Documents are then placed by their rank within their arc.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.sources.tables import read_table

SHARDS = 8
POINTS_PER_SHARD = 256
ARC_BITS = 12


def arc_owners(shards: int, points_per_shard: int = POINTS_PER_SHARD) -> list[int]:
    """The shard of every arc. A shard's points do not depend on how many other shards there are."""
    at = {}
    for shard in range(shards):
        for k in range(points_per_shard):
            at.setdefault(zlib.crc32(f"shard {shard} point {k}".encode()) >> 32 - ARC_BITS, shard)
    owners, owner = [0] * (1 << ARC_BITS), at[min(at)]
    for arc in reversed(range(1 << ARC_BITS)):
        owner = owners[arc] = at.get(arc, owner)
    return owners


def settle_overflow(counts: dict[int, int], owners: list[int], capacities: list[int]) -> list[dict[str, int]]:
    """Which ranks of each arc go to which shard, and the slot of the first of them.

    Each arc first fills its own shard as far as there is room. What is left
    travels clockwise until shards with room take it. Two turns place all, as
    long as the capacities hold everything.
    """
    filled, placed, travelling = [0] * len(capacities), [], []
    for turn in range(2):
        for arc, shard in enumerate(owners):
            if turn == 0 and counts.get(arc):
                travelling.append((arc, 0, counts[arc]))
            left = []
            while travelling and filled[shard] < capacities[shard]:
                source, first, end = travelling.pop()
                taken = min(capacities[shard] - filled[shard], end - first)
                placed.append({"arc": source, "first": first, "end": first + taken, "shard": shard, "slot": filled[shard]})
                filled[shard] += taken
                if first + taken < end:
                    left.append((source, first + taken, end))
            travelling += left
    return placed


def assign_shards(docs: DataFrame, keys: list[str], shards: int = SHARDS) -> DataFrame:
    """``docs`` with shard (from 0) and slot (0 up without gaps within its shard); columns of those names are replaced.

    Shard sizes differ by at most one. The place on the ring comes from the hash
    of the columns ``keys``; NULL is a value like any other. Rows that agree in
    all keys lie on one arc, in any order among themselves. An empty table gives
    an empty result.
    """
    arc = F.shiftrightunsigned(F.xxhash64(*keys), 64 - ARC_BITS).cast("int")
    counts = {r.arc: r.n for r in docs.groupBy(arc.alias("arc")).agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    capacities = [total // shards + (s < total % shards) for s in range(shards)]
    runs = json.dumps(settle_overflow(counts, arc_owners(shards), capacities))
    # At most two runs per arc and shard boundary: bounded by the ring, whatever the number of documents.
    places = F.broadcast(docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(runs), "array<struct<arc: int, first: bigint, end: bigint, shard: int, slot: bigint>>"))))
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    order = Window.partitionBy("at").orderBy(*[F.col("row")[k] for k in keys])
    ranked = docs.select(F.struct(*docs.columns).alias("row"), arc.alias("at")).withColumn("rank", F.row_number().over(order) - 1)
    return ranked.join(places, (F.col("at") == F.col("arc")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))).select(
        *[F.col("row")[c].alias(c) for c in kept], "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with shard sizes at most one document apart."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
