"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.stages import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph (``a``, ``b``) with the smallest
    node they are connected to.

    Two steps alternate until nothing changes: every node hangs its larger
    neighbours below its smallest one, then its smaller neighbours. The graph
    turns into one star per component after a number of rounds that grows with
    the logarithm of its size, and never has more links than at the start.
    Neighbours are only ever reduced to their minimum, so a node with very many
    links is no burden to one task. Returns ``node`` and ``component``; nodes
    without a link to another are left out, links from or to null are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = stored(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(lowest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(below.unionByName(lowest.withColumnRenamed("least", "b")).distinct(), "links")
