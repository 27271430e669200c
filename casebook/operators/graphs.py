"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.sources.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Node and component of every linked node: ``component`` is the smallest node it can reach.

    ``links`` has the columns a and b (any order, repeats allowed). Two steps
    alternate until nothing changes: every node hands its larger neighbours to
    its smallest one, then its smaller neighbours. Each step is a grouped
    minimum and a join, the number of links never grows, and paths shorten by
    a constant factor, so long chains need few rounds. Every round is
    checkpointed to shared storage.
    """
    # ``of`` is always the larger end of a link and ``to`` the smaller one.
    links = materialise(links.select(F.greatest("a", "b").alias("of"), F.least("a", "b").alias("to")).where("of <> to").distinct())
    signature = None
    while True:
        # Larger neighbours go to the smallest neighbour (or the node itself).
        both = links.unionByName(links.select(F.col("to").alias("of"), F.col("of").alias("to")))
        least = both.groupBy("of").agg(F.least("of", F.min("to")).alias("least"))
        large = (both.where("to > of").join(least, "of").select(F.col("to").alias("of"), F.col("least").alias("to"))).distinct()
        # Smaller neighbours and the node itself go to the smallest neighbour.
        least = large.groupBy("of").agg(F.min("to").alias("least"))
        small = (large.join(least, "of").where("to <> least").select(F.col("to").alias("of"), F.col("least").alias("to"))
                 .unionByName(least.select("of", F.col("least").alias("to"))).distinct())
        links = materialise(small)
        found = links.agg(F.count("*"), F.sum(F.xxhash64("of", "to").cast("decimal(38,0)"))).first()
        if found == signature:
            break
        signature = found
    return links.select(F.col("of").alias("node"), F.col("to").alias("component")).unionByName(
        links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
