"""Connected components of a graph of 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailyard.workspace import ensure_checkpoint_dir


def _stars(pairs: DataFrame) -> DataFrame:
    """Link every node of ``pairs`` (node, other) and its partners to the node's least neighbour."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return pairs.join(least, "node")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every linked node, ``root`` the smallest node it can reach.

    Alternates two star steps until nothing changes: every larger neighbour is
    linked to a node's least neighbour, then every smaller one. The number of
    links never grows, minima are aggregated before the shuffle, and each round
    is checkpointed, so a lost executor costs at most one round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _stars(both).where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), "root")
        down = large.where("node != root").select("node", F.col("root").alias("other")).distinct()
        small = _stars(down)
        edges = (
            small.select(F.col("other").alias("node"), F.col("root").alias("other"))
            .unionByName(small.select("node", F.col("root").alias("other")))
            .where("node != other")
            .distinct()
            .checkpoint()
        )
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            roots = edges.select("node", F.col("other").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
        before = state
