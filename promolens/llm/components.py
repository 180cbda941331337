"""Connected components of a large link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import stored


def _mins(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link; component is the smallest node reachable.

    Alternates two steps until nothing changes, which takes about log(n) rounds
    however long the chains are: every larger neighbour is linked to a node's
    smallest neighbour, then every smaller one. Links only ever move, so a node
    with very many neighbours stays as many rows, never one list, and each round
    is written to the shared folder. An empty link table gives an empty result.
    """
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    pairs = stored(pairs, "components")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_mins(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        mins = _mins(large)
        small = large.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            mins.select("u", F.col("m").alias("v")))
        pairs = stored(small.where("u != v").distinct(), "components")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
