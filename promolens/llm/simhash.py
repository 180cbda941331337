"""SimHash near-duplicates: fingerprints linked through anchor points of a covering code.

A fingerprint has 64 bits. It is cut into three parts of 21, 21 and 22 bits; two
fingerprints that differ in at most 4 bits differ in at most one bit of some part.
The anchors of a part are the 4,096 words of the binary Golay code, which covers
every 23-bit word within 3 bits. A fingerprint is copied to each anchor within
3 + 1 bits of a part, about five of them, so any pair to be linked meets at the
anchor nearest to either of the two, and only rows of one anchor are compared.

Defined results: equal texts share one fingerprint and are compared once; null and
empty texts have fingerprint zero, linked like any other; documents without an id are
compared like others, and a component in which none has an id is named null.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import same, stored
from promolens.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
PARTS = ((0, 21), (21, 21), (42, 22))
CODE_BITS, CODE_RADIUS, DATA_BITS = 23, 3, 12
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, of the binary Golay code
ROWS_PER_GROUP = 100_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BYTE_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes.

    Eight bits are counted at a time in the eight bytes of a word; blocks of 255
    keep each byte from overflowing.
    """
    n = len(hashes)
    if not n:
        return 0
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = ((padded >> np.uint64(bit)) & _BYTE_LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << (8 * byte + bit) for bit in range(8) for byte in range(8) if 2 * counts[bit, byte] > n)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the shingles of ``words`` words, repeats included; unsigned."""
    flat = b" ".join((text or "").encode("utf-8", "replace").translate(_LOWER).split())
    if not flat:
        return 0
    spaces = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32).tolist()
    if len(spaces) < words:
        return xxhash.xxh64_intdigest(flat, SEED)
    starts, ends = [0, *(s + 1 for s in spaces)], [*spaces, len(flat)]
    digest = xxhash.xxh64_intdigest
    return _majority(np.array([digest(flat[i:j], SEED) for i, j in zip(starts, ends[words - 1:])], np.uint64))


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fp) with the fingerprint as a signed 64-bit number."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def of(batches):
        for batch in batches:
            fps = np.array([fingerprint(t, words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "text_hash": batch["text_hash"].to_numpy(), "fp": fps})

    # A null id would turn the column into floats, which lose digits of large ids: it travels as text.
    cast = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return cast.mapInPandas(of, "doc_id string, text_hash long, fp long").select(
        F.col("doc_id").cast(kind).alias("doc_id"), "text_hash", "fp")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the code's generator."""
    rest = words.copy()
    for bit in range(CODE_BITS - 1, CODE_BITS - DATA_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - (CODE_BITS - DATA_BITS)), 0)
    return rest


@lru_cache(maxsize=1)
def _offsets() -> tuple[np.ndarray, np.ndarray]:
    """Bit patterns of weight 0 to 4 sorted by syndrome, and where each syndrome's begin.

    Flipping a word by the patterns of its own syndrome gives every anchor within 4 bits.
    """
    patterns = np.zeros(1, np.int64)
    for _ in range(CODE_RADIUS + 1):
        patterns = np.unique((patterns[:, None] ^ np.r_[0, 1 << np.arange(CODE_BITS)]).ravel())
    syndromes = _syndrome(patterns)
    order = np.argsort(syndromes, kind="stable")
    starts = np.searchsorted(syndromes[order], np.arange((1 << (CODE_BITS - DATA_BITS)) + 1))
    return patterns[order], starts


def anchors(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For signed fingerprints: row numbers and the anchors (part * 4096 + code word) they go to."""
    patterns, starts = _offsets()
    rows, keys = [], []
    for number, (shift, width) in enumerate(PARTS):
        part = (fps.view(np.uint64) >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1)
        first, last = starts[_syndrome(part)], starts[_syndrome(part) + 1]
        row = np.repeat(np.arange(len(fps)), last - first)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
        word = part[row] ^ patterns[first[row] + nth]
        rows.append(row)
        keys.append(number * (1 << DATA_BITS) + (word >> (CODE_BITS - DATA_BITS)))
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(fps: np.ndarray, nodes: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join everything connected within ``distance`` bits, one per row at most.

    Grows a component at a time: rows that have joined one are not compared again,
    so a tight cluster costs one pass and never its square.
    """
    links, free = [], np.arange(len(fps))
    while len(free) > 1:
        todo, free = [free[0]], free[1:]
        while todo and len(free):
            at = todo.pop()
            near = np.bitwise_count(fps[free] ^ fps[at]) <= distance
            if near.any():
                found = free[near].tolist()
                links += [(nodes[at], nodes[i]) for i in found]
                todo += found
                free = free[~near]
    return links


def link_fingerprints(fps: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Spanning links (a, b) between the nodes of ``fps`` (fp, node), whose fingerprints are distinct."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"anchors guarantee distances up to {MAX_DISTANCE}, not {distance}")

    def replicate(batches):
        for batch in batches:
            fp, node = batch["fp"].to_numpy(np.int64), batch["node"].to_numpy(np.int64)
            rows, keys = anchors(fp)
            yield pd.DataFrame({"anchor": keys, "fp": fp[rows], "node": node[rows]})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["anchor", "node"])
        fp, node = group["fp"].to_numpy(np.int64).view(np.uint64), group["node"].to_numpy(np.int64)
        cuts = np.flatnonzero(np.diff(group["anchor"].to_numpy())) + 1
        links = [x for i, j in zip([0, *cuts], [*cuts, len(fp)]) for x in spanning_links(fp[i:j], node[i:j], distance)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    # Small inputs compare many anchors in one group; large ones get a group for each anchor.
    groups = min(len(PARTS) << DATA_BITS, 12 + fps.count() * 16 // ROWS_PER_GROUP)
    return (fps.mapInPandas(replicate, "anchor int, fp long, node long")
            .groupBy(F.pmod(F.hash("anchor"), F.lit(groups)).alias("g"))
            .applyInPandas(compare, "a long, b long").distinct())


def _components(each: DataFrame, distance: int) -> DataFrame:
    """(fp, component, first): every distinct fingerprint, its component and the first document of that fingerprint.

    Fingerprints are the nodes, so documents need no id to be linked. Documents rank by id,
    those without one last, then by text.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    classes = stored(each.groupBy("fp").agg(F.min(rank).alias("first")), "simhash")
    found = connected_components(link_fingerprints(classes.select("fp", F.col("fp").alias("node")), distance))
    return classes.join(found.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", F.coalesce("component", "fp").alias("component"), "first")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id reachable over links of at most ``distance`` bits.
    """
    each = stored(fingerprints(docs, words), "simhash")
    parts = stored(_components(each, distance), "simhash")
    names = parts.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    named = parts.join(names, "component").select("fp", "component_id")
    return each.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_representatives(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each near-duplicate component, with all its columns.

    It is the one with the smallest id, then the smallest text hash; a document without an
    id stands only for a component in which none has one. Different texts that share an id
    are different documents, repeated rows are one.
    """
    parts = _components(stored(fingerprints(docs, words), "simhash"), distance)
    chosen = stored(parts.groupBy("component").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_text")), "simhash")
    own = docs.withColumn("_hash", F.xxhash64("text"))
    kept = own.join(chosen, same(own["doc_id"], F.col("_id")) & (own["_hash"] == F.col("_text")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_hash"]).drop("_hash")
