"""Benchmark decontamination by winnowing, in DataFrame operations only.

A word window of a benchmark item is an occurrence of contamination when a
document holds the same words in a row. Of each run of overlapping 4-word grams,
both sides keep only the smallest hash ("winnowing"); two texts that share a whole
window always keep one such hash in common, so joining the kept hashes finds every
candidate with a quarter of the rows. Each hit is then extended: the windows around
it are compared word by word, which removes chance hits.

Defined results: null and empty texts have no words, are never hit, and items
without words match nothing. Items shorter than a window form one window as a
whole. Repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import let, same, stored

WINDOW_WORDS = 10
GRAM_WORDS = 4
POSITION_BITS = 30
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def exact_words(text: Column) -> Column:
    """Words after lower-casing A-Z: runs of digits, a-z and characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def coarse_words(text: Column) -> Column:
    """The same number of words, also lower-cased beyond ASCII: faster, equal wherever exact words are."""
    lower = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("ς"), F.lit("σ"))  # which sigma depends on what follows
    return F.array_remove(F.split(lower, SEPARATORS), "")


def winnow(words: Column, window: int) -> Column:
    """Kept fingerprints of a word array: hash in the high bits, position of the gram in the low ones."""
    gram = min(GRAM_WORDS, window)
    span = window - gram + 1
    mask = (1 << POSITION_BITS) - 1

    def grams(h: Column) -> Column:
        def one(x, i):
            for k in range(1, gram):
                x = x.bitwiseXOR(F.shiftleft(F.get(h, i + k), k))
            return F.xxhash64(x).bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("long"))
        return F.slice(F.transform(h, one), 1, F.size(h) - gram + 1)

    def smallest(g: Column) -> Column:
        if span == 1:
            return g
        least = F.transform(g, lambda x, i: F.least(x, *[F.get(g, i + k) for k in range(1, span)]))
        return F.array_distinct(F.slice(least, 1, F.size(g) - span + 1))

    kept = let(let(F.transform(words, lambda w: F.xxhash64(w)), grams), smallest)
    return F.when(F.size(words) >= window, kept).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(size, window, items): each different word window of the items, with the items that hold it."""
    items = benchmark.select("item_id", exact_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(WINDOW_WORDS))
    each = items.select("item_id", size.alias("size"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - size + 1), lambda i: F.array_join(F.slice("w", i, size), " "))).alias("window"))
    return each.groupBy("size", "window").agg(F.collect_set("item_id").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, n_hit and the sorted ids of the items found."""
    windows = stored(benchmark_windows(benchmark), "decontaminate")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())  # ten values at most
    mask = (1 << POSITION_BITS) - 1
    hash_of = F.shiftright("f", POSITION_BITS)
    marks = None
    for size in sizes:
        own = windows.where(F.col("size") == size).select(
            "size", F.explode(winnow(coarse_words(F.col("window")), size)).alias("f"))
        marks = own if marks is None else marks.union(own)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), coarse_words(F.col("text")).alias("w"))
    # Every document has one row of size 0 that carries its word count past the join; the hash
    # above the count spreads these rows over all tasks.
    spread = F.shiftleft(F.xxhash64("doc_id", "text_hash"), POSITION_BITS)
    kept = F.array(F.struct(F.lit(0).alias("size"), spread.bitwiseOR(F.size("w").cast("long")).alias("f")))
    for size in sizes:
        kept = F.concat(kept, F.transform(winnow(F.col("w"), size), lambda f: F.struct(F.lit(size).alias("size"), f.alias("f"))))
    rows = keyed.select("doc_id", "text_hash", F.inline(kept))
    if marks is None:
        found = rows.select("*", F.lit(None).cast("boolean").alias("hit"))
    else:
        marks = stored(marks.select(F.col("size").alias("s"), hash_of.alias("h"), F.lit(True).alias("hit")).distinct(), "decontaminate")
        found = rows.join(marks, (F.col("size") == F.col("s")) & (hash_of == F.col("h")), "left").drop("s", "h")
    found = stored(found.where("size = 0 or hit"), "decontaminate")

    key = ["doc_id", "text_hash"]
    counts = found.where("size = 0").select(*key, F.col("f").bitwiseAND(F.lit(mask)).alias("n_words"))
    spots = found.where("size > 0").distinct().groupBy(*key, "size").agg(
        F.collect_list(F.col("f").bitwiseAND(F.lit(mask)).cast("int")).alias("at"))
    spots = stored(spots, "decontaminate")
    spots = spots.withColumnsRenamed({"doc_id": "d", "text_hash": "t"})
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(
        spots, same(F.col("doc_id"), F.col("d")) & (F.col("text_hash") == F.col("t"))).select(
        *key, "size", "at", exact_words(F.col("text")).alias("w"))
    gram = F.least(F.col("size"), F.lit(GRAM_WORDS))
    starts = F.array_distinct(F.flatten(F.transform("at", lambda p: F.sequence(
        F.greatest(p + gram - F.col("size"), F.lit(0)), F.least(p, F.size("w") - F.col("size"))))))
    tried = texts.select(*key, "size", F.explode(F.transform(starts, lambda s: F.struct(
        s.alias("start"), F.array_join(F.slice("w", s + 1, F.col("size")), " ").alias("window")))).alias("x")).select(
        *key, "size", "x.start", "x.window")
    hits = tried.join(windows, ["size", "window"]).groupBy(*key).agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda s, x: F.struct(
        F.greatest(s["end"], x["end"]).alias("end"),
        (s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["end"]), F.lit(0))).alias("n")), lambda s: s["n"])
    hits = hits.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("t"), covered.cast("long").alias("hit"), "items")
    return counts.join(hits, same(F.col("doc_id"), F.col("d")) & (F.col("text_hash") == F.col("t")), "left").select(
        *key, "n_words", F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast(windows.schema["items"].dataType)).alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    hit = find_contamination(docs, benchmark).where("n_hit > 0").select(
        F.col("doc_id").alias("hit_doc"), F.col("text_hash").alias("hit_text"))
    hit = stored(hit, "decontaminate")
    return docs.join(hit, same(docs["doc_id"], F.col("hit_doc")) & (F.xxhash64(docs["text"]) == F.col("hit_text")), "left_anti")
