"""Stable shards by a weighted hash tree.

Storage is described as a tree of regions, racks and shards with weights. A document
descends it level by level: at each node every child draws a number from the hash of
the document's id and the child's own name, scaled by the child's weight, and the
smallest draw wins. A child's draws never depend on its siblings, so after a change of
weights rows move only into or out of subtrees whose weight changed.

A shard added by :func:`grow` gets a region of its own. No other weight changes then,
so rows move into the new shard and nowhere else.

Defined results: ids are hashed as text, so 7 and "7" share a shard; all null ids share
one; repeated ids go together. Texts are not read for the choice. Extra columns are
carried along, and an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.common import let, same, stored


class Shard(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards, numbered from 0, dealt to racks and regions in order."""
    return [Shard(f"region{i // (per_rack * racks)}", f"rack{i // per_rack}", i) for i in range(shards)]


def grow(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own."""
    number = max((s.shard for s in tree), default=-1) + 1
    return [*tree, Shard(f"added{number}", f"added{number}", number, weight)]


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``: the smallest of several falls on each in proportion to its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.ln(uniform) / F.lit(float(weight))


def _descend(key: Column, shards: list[Shard], level: int = 0, path: str = "") -> Column:
    """Number of the shard that ``key`` reaches below one node of the tree."""
    if level == 3:
        return F.lit(shards[0].shard)
    children: dict[str, list[Shard]] = {}
    for s in shards:
        children.setdefault(f"{path}/{s[level]}", []).append(s)
    if len(children) == 1:
        [(name, below)] = children.items()
        return _descend(key, below, level + 1, name)
    draws = [F.struct(_draw(key, name, sum(s.weight for s in below)), F.lit(i)) for i, (name, below) in enumerate(children.items())]

    def below_winner(winner: Column) -> Column:
        chosen = F.lit(None).cast("int")
        for i, (name, below) in enumerate(children.items()):
            chosen = F.when(winner == i, _descend(key, below, level + 1, name)).otherwise(chosen)
        return chosen

    return let(F.least(*draws)["col2"], below_winner)


def shard_of(doc_id: Column, tree: list[Shard]) -> Column:
    """The shard a document id belongs to; shards without weight get nothing."""
    used = [s for s in tree if s.weight > 0]
    if not used:
        raise ValueError("no shard has a positive weight")
    if len({s.shard for s in tree}) < len(tree):
        raise ValueError("a shard number stands twice in the tree")
    return let(F.coalesce(doc_id.cast("string"), F.lit("\0null")), lambda key: _descend(key, used))


def number_rows(df: DataFrame, group: str, name: str = "slot") -> DataFrame:
    """``df`` with each row's place in its group, gapless from 0.

    Rows are numbered where they are stored and shifted by the counts of the parts
    before theirs, so a group of any size is spread over all tasks. The numbers follow
    the order in which the rows were written.
    """
    rows = stored(df.select("*", F.monotonically_increasing_id().alias("_row"))
                  .withColumn("_part", F.shiftright("_row", 33)), "number_rows")
    counts = rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_group", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_part", group).orderBy("_row"))
    return (rows.withColumn("_place", place)
            .join(offsets, same(F.col(group), F.col("_group")) & (F.col("_part") == F.col("_of")))
            .select(*df.columns, (F.col("_offset") + F.col("_place") - 1).cast("long").alias(name)))


def assign_shards(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """``docs`` with the column ``shard``."""
    return docs.withColumn("shard", shard_of(docs["doc_id"], tree))
