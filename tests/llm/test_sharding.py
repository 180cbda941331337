"""Weighted hash tree: the same shard as a plain walk down the tree, and who moves when weights change."""

import collections
import math

import xxhash

from pyspark.sql import functions as F

from promolens.llm.sharding import Shard, assign_shards, even_tree, grow, number_rows

TREE = [Shard("north", "a", 0), Shard("north", "a", 1, 2.0), Shard("north", "b", 2, 0.5), Shard("south", "c", 3, 3.0),
        Shard("south", "c", 4), Shard("south", "d", 5, 0.0), Shard("south", "e", 6, 1.5)]


def walk(key, tree):
    path, below = "", [s for s in tree if s.weight > 0]
    for level in range(3):
        children = collections.defaultdict(list)
        for s in below:
            children[f"{path}/{s[level]}"].append(s)

        def draw(name):
            h = xxhash.xxh64_intdigest(name.encode(), xxhash.xxh64_intdigest(key.encode(), 42))
            return -math.log(((h >> 11) + 0.5) / 2**53) / sum(s.weight for s in children[name])
        path = min(children, key=draw)
        below = children[path]
    return below[0].shard


def placed(spark, tree, n=6000):
    return {r.doc_id: r.shard for r in assign_shards(spark.range(n).withColumnRenamed("id", "doc_id"), tree).collect()}


def test_shards_follow_the_tree_and_its_weights(spark):
    found = placed(spark, TREE)
    assert found == {i: walk(str(i), TREE) for i in range(6000)}
    sizes, total = collections.Counter(found.values()), sum(s.weight for s in TREE)
    for s in TREE:
        assert abs(sizes[s.shard] - 6000 * s.weight / total) <= 5 * math.sqrt(6000 * s.weight / total)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    for tree in (even_tree(1), even_tree(24), TREE, grow(TREE)):
        new = max(s.shard for s in tree) + 1
        before, after = placed(spark, tree), placed(spark, grow(tree))
        moved = {after[i] for i in before if before[i] != after[i]}
        assert moved == {new}


def test_movement_stays_within_subtrees_whose_weight_changed(spark):
    heavier = [s._replace(weight=2.0) if s.shard == 0 else s for s in TREE]
    before, after = placed(spark, TREE), placed(spark, heavier)
    north = {0, 1, 2}
    moves = {(before[i], after[i]) for i in before if before[i] != after[i]}
    assert moves and all(to in north for _, to in moves)              # nothing moves into or within the south
    assert all(to == 0 for start, to in moves if start in (0, 1))     # within its rack, only the heavier shard gains
    assert not any(start == 0 for start, _ in moves)


def test_odd_ids_and_slots(spark):
    rows = [(str(i % 50), "x", i) for i in range(400)] + [("hot", None, 1)] * 600 + [(None, "y", 0)] * 3
    docs = spark.createDataFrame(rows, "doc_id string, _text string, size int").repartition(7)
    found = number_rows(assign_shards(docs, even_tree(5)), "shard")
    assert found.columns == ["doc_id", "_text", "size", "shard", "slot"]
    assert found.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    slots = collections.defaultdict(list)
    for r in found.collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    numbers = spark.createDataFrame([(i,) for i in range(50)], "doc_id int")
    as_text = {r.doc_id: r.shard for r in found.collect()}
    assert all(as_text[str(r.doc_id)] == r.shard for r in assign_shards(numbers, even_tree(5)).collect())
    assert number_rows(assign_shards(docs.limit(0), even_tree(5)), "shard").count() == 0
