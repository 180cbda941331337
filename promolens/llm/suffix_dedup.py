"""Exact substring de-duplication with sharded suffix arrays.

Every byte covered by a string of ``length`` bytes that also starts anywhere else is
removed. Texts are far too many for one suffix array, so strings that can be equal
are first brought together. Of all grams of half that length in a string, the one with
the smallest hash is its anchor; equal strings have equal anchors. Each anchor stands for
the stretch of text that holds all its strings:

* an anchor that occurs once has no repeats and is dropped;
* stretches at different places that are equal byte for byte are copies, and one of them
  stands for all;
* the others go to shards by anchor. A shard sorts all suffixes of its stretches by
  Larsson-Sadakane refinement and measures common prefixes by Kasai's method; suffixes
  that share ``length`` bytes with a neighbour are repeats.

Stretches of an anchor with more occurrences than a shard should hold are spread over
all tasks, each of which sends sorted digests of its strings; digests are merged by
range, and a string repeats if binary search finds its digest at more than one place.

Defined results: a null text counts as empty; texts shorter than ``length`` are kept
whole; repeated rows are copies of each other; ids are carried as they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import stored

LENGTH = 200
SHARD_STRETCHES = 5000
POSITION_BITS = 21
RANGE_DIGESTS = 1 << 21
_U = np.uint64


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all grams of ``size`` bytes, put together from grams of powers of two."""
    def join(left, right, by):
        out = left * _U(by) + right
        return out ^ (out >> _U(31))

    power = data.astype(_U) * _U(0x9E3779B97F4A7C15)
    power ^= power >> _U(29)
    out, done, step = None, 0, 1
    while True:
        if size & step:
            if out is None:
                out, done = power, step
            else:
                n = len(data) - done - step + 1
                out, done = join(power[:n], out[step:step + n], 0x94D049BB133111EB), done + step
        if done == size:
            return out
        power = join(power[:-step], power[step:], 0xBF58476D1CE4E5B9)
        step *= 2


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Least or greatest value of every window of ``width`` values."""
    step = 1
    while step * 2 <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[:len(values) - (width - step)], values[width - step:]) if step < width else values


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are the least of some string of ``length`` bytes.

    In a run of equal hashes, as periodic text has them, the first and last of each half
    string are enough: every string still holds one.
    """
    gram = length // 2
    width = length - gram + 1
    hashes = _gram_hashes(data, gram)
    least = np.pad(_slide(hashes, width, np.minimum), width - 1)
    at = np.flatnonzero(_slide(least, width, np.maximum) == hashes)
    value = hashes[at]
    run = np.cumsum(np.r_[True, value[1:] != value[:-1]])
    first = at[np.searchsorted(run, run)]
    part = (at - first) // (width // 2)
    new = np.r_[True, (run[1:] != run[:-1]) | (part[1:] != part[:-1])]
    keep = new | np.r_[new[1:], True]
    return at[keep], value[keep]


def _places(at: np.ndarray, value: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors of a text of ``size`` bytes to keep, and whether each stands for several.

    Equal anchors of a short text can all have the whole text as their stretch. That is one
    place and no copy, so one of them is kept; strings may still repeat within it.
    """
    whole = np.flatnonzero((at <= length - length // 2) & (at + length >= size))
    several = np.zeros(len(at), bool)
    if len(whole) < 2:
        return np.arange(len(at)), several
    _, first, times = np.unique(value[whole], return_index=True, return_counts=True)
    several[whole[first]] = times > 1
    keep = np.setdiff1d(np.arange(len(at)), np.delete(whole, first))
    return keep, several[keep]


def suffix_array(codes: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
    """All positions sorted by the text from there to the end of its stretch.

    ``codes`` are bytes plus one, with 0 after each stretch; ``ends`` gives for each position
    where its stretch ends. Each round sorts only suffixes that are not told apart yet,
    by the ranks that the last round gave the text behind what is already compared. A rank
    pair and its position fit in one number, so numpy sorts plain integers.
    """
    n, bits = len(codes), _U(POSITION_BITS)
    mask = _U((1 << POSITION_BITS) - 1)
    dense = np.unique(codes, return_inverse=True)[1].astype(_U)
    width = int(dense.max()).bit_length()
    depth = 42 // width
    key, alive, shifted = np.zeros(n, _U), np.ones(n, bool), np.pad(dense, (0, depth))
    for i in range(depth):
        symbol = np.where(alive, shifted[i:i + n], _U(0))
        alive &= symbol > 0
        key = (key << _U(width)) | symbol
    packed = np.sort((key << bits) | np.arange(n, dtype=_U))
    order = (packed & mask).astype(np.int64)
    packed >>= bits
    fresh = np.r_[True, packed[1:] != packed[:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    while depth <= longest:
        tied = ~(fresh & np.r_[fresh[1:], True])
        places = np.flatnonzero(tied)
        open_ = order[places]
        places = places[ends[open_] - open_ >= depth]
        if not len(places):
            break
        at = order[places]
        pairs = np.sort((rank[at].astype(_U) << (bits * _U(2))) | (rank[at + depth].astype(_U) << bits) | at.astype(_U))
        order[places] = (pairs & mask).astype(np.int64)
        pairs >>= bits
        new = np.r_[True, pairs[1:] != pairs[:-1]]
        fresh[places] = new
        rank[order[places]] = np.maximum.accumulate(np.where(new, places, 0))
        depth *= 2
    return order


def common_prefixes(codes: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Length that each sorted suffix shares with the one before it.

    Kasai's method: one position further on, at most one byte of the last prefix is lost,
    so comparing goes on from there. All stretches advance together.
    """
    before = np.full(len(codes), -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.pad(codes, (0, 8))
    eight = np.zeros(len(codes), _U)  # eight bytes at once; 0 where the stretch ends within them
    whole = np.ones(len(codes), bool)
    for i in range(8):
        symbol = padded[i:i + len(codes)]
        whole &= symbol > 0
        eight = (eight << _U(8)) | (symbol.astype(_U) - _U(1) & _U(255))
    out = np.zeros(len(codes), np.int64)
    shared = np.zeros(len(starts), np.int64)
    for offset in range(int(sizes.max())):
        lanes = np.flatnonzero((sizes > offset) & (before[np.minimum(starts + offset, len(codes) - 1)] >= 0))
        here = starts[lanes] + offset
        there, n = before[here], np.maximum(shared[lanes] - 1, 0)
        for same, step in ((lambda a, b: (eight[a] == eight[b]) & whole[a] & whole[b], 8),
                           (lambda a, b: (codes[a] == codes[b]) & (codes[a] > 0), 1)):
            going = np.arange(len(lanes))
            while len(going):
                going = going[same(here[going] + n[going], there[going] + n[going])]
                n[going] += step
        shared[:] = 0
        shared[lanes] = n
        out[here] = n
    return out[order]


def repeated_starts(texts: list[bytes], places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which string starts in the joined stretches repeat, and where the stretches begin there.

    ``places`` identifies the place in the corpus where each stretch begins; the same place seen
    in two overlapping stretches is no repeat.
    """
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - (sizes + 1)
    codes = np.zeros(int((sizes + 1).sum()), np.uint16)
    inside = np.ones(len(codes), bool)
    inside[starts + sizes] = False
    codes[inside] = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint16) + 1
    ends = np.repeat(starts + sizes, sizes + 1)
    order = suffix_array(codes, ends, int(sizes.max()))
    group = np.cumsum(common_prefixes(codes, order, starts, sizes) < length)
    place = (np.repeat(places - starts, sizes + 1) + np.arange(len(codes)))[order]
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    several = np.minimum.reduceat(place, first) != np.maximum.reduceat(place, first)
    out = np.zeros(len(codes), bool)
    out[order] = np.repeat(several, np.diff(np.r_[first, len(order)]))
    return out & (ends - np.arange(len(codes)) >= length), starts


def _runs(keys: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, start, end) of the maximal runs that strings of ``length`` bytes at these places cover."""
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + length)
    return keys[new], starts[new], starts[np.r_[new[1:], np.ones(min(len(new), 1), bool)]] + length


def _merge_digests(digests: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the digests, which of them stand at several places, and the first of each in that order."""
    order = np.argsort(digests, kind="stable")
    digests = digests[order]
    place = (keys + starts * np.int64(0x9E3779B97F4A7C1))[order]
    first = np.searchsorted(digests, np.unique(digests))
    several = np.minimum.reduceat(place, first) != np.maximum.reduceat(place, first)
    return order, np.repeat(several, np.diff(np.r_[first, len(digests)])), first


def _find_anchors(docs: DataFrame, length: int) -> DataFrame:
    reach = length - length // 2
    columns = ("key", "at", "anchor", "stretch", "several")

    def of(batches):
        for batch in batches:
            parts = []
            for key, text in zip(batch["key"], batch["text"]):
                raw = (text or "").encode("utf-8", "replace")
                if len(raw) >= length:
                    at, value = anchors(np.frombuffer(raw, np.uint8), length)
                    keep, several = _places(at, value, len(raw), length)
                    at, value = at[keep], value[keep]
                    stretch = [xxhash.xxh3_64_intdigest(raw[i:j]) for i, j in
                               zip(np.maximum(at - reach, 0).tolist(), (at + length).tolist())]
                    parts.append((np.full(len(at), key), at, value.view(np.int64), np.array(stretch, _U).view(np.int64), several))
                if len(parts) == 1000:
                    yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))))
                    parts = []
            if parts:
                yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))))

    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").mapInPandas(
        of, "key long, at int, anchor long, stretch long, several boolean")


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """Documents with compressed texts, which halves what a join has to move."""
    kinds = ", ".join(f"{c} string" for c in columns)

    def of(batches):
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            out = batch.drop(columns="text")
            yield out.assign(body=[squeeze((t or "").encode("utf-8", "replace")) for t in batch["text"]])

    return docs.select(F.xxhash64("doc_id", "text").alias("key"), *[F.col(c).cast("string") for c in columns], "text").mapInPandas(
        of, f"key long, {kinds + ', ' if kinds else ''}body binary")


def repeated_spans(docs: DataFrame, length: int = LENGTH, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """(key, start, end): stretches to remove, overlapping ones included; key is a hash of id and text."""
    reach = length - length // 2
    found = stored(_find_anchors(docs, length), "suffix-dedup")
    # A lone stretch that holds its anchor several times is no copy, but is sorted like those that differ.
    again = found.groupBy("anchor").agg(
        F.count("*").alias("size"), ((F.min("stretch") != F.max("stretch")) | (F.count("*") == 1)).alias("differ"),
        F.max("several").alias("several")).where("size > 1 or several").drop("several")
    found = stored(found.drop("several").join(again, "anchor"), "suffix-dedup")
    # One place stands for all equal stretches. Its own copies are repeats as a whole.
    kinds = stored(found.where("differ").groupBy("anchor", "stretch", "size").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "at")).alias("place")), "suffix-dedup")
    whole = found.where("not differ").select("key", "at").union(
        found.where("differ").join(kinds.where("copies > 1").select("anchor", "stretch"), ["anchor", "stretch"], "left_semi").select("key", "at"))
    whole = whole.select("key", F.greatest(F.col("at") - reach, F.lit(0)).alias("start"), (F.col("at") + length).alias("end"))

    wanted = kinds.select("place.key", F.struct("place.at", "anchor", "size").alias("x")).groupBy("key").agg(F.collect_list("x").alias("x"))
    shards = 1 + kinds.count() // shard_stretches

    def cut(batches):
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for key, body, at, anchor, size in batch.itertuples(index=False):
                raw = expand(body)
                first = np.maximum(at - reach, 0)
                yield pd.DataFrame({"key": key, "start": first, "anchor": anchor, "size": size,
                                    "body": [raw[i:j] for i, j in zip(first.tolist(), (at + length).tolist())]})

    stretches = _packed(docs).dropDuplicates(["key"]).join(wanted, "key").select(
        "key", "body", "x.at", "x.anchor", "x.size").mapInPandas(
        cut, "key long, start int, anchor long, size long, body binary")
    stretches = stored(stretches, "suffix-dedup")

    def sort_shard(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["anchor", "key", "start"], ignore_index=True)
        out = []
        anchor = group["anchor"].to_numpy()
        size = group["body"].str.len().to_numpy() + 1
        at, limit = 0, (1 << POSITION_BITS) - 1
        cuts = np.r_[np.flatnonzero(np.diff(anchor)) + 1, len(group)]  # an anchor's stretches stay together
        total = np.r_[0, np.cumsum(size)]
        while at < len(group):
            fits = cuts[(cuts > at) & (total[cuts] - total[at] <= limit)]
            upto = int(fits[-1]) if len(fits) else int(cuts[cuts > at][0])
            part = group.iloc[at:upto]
            key, start = part["key"].to_numpy(np.int64), part["start"].to_numpy(np.int64)
            place = (key.view(_U) * _U(0x9E3779B97F4A7C15)).view(np.int64) + start
            repeat, begin = repeated_starts(part["body"].tolist(), place, length)
            hits = np.flatnonzero(repeat)
            row = np.searchsorted(begin, hits, side="right") - 1
            inner = hits - begin[row] + start[row]
            new = np.r_[True, (row[1:] != row[:-1]) | (inner[1:] > inner[:-1] + length)] if len(hits) else np.zeros(0, bool)
            last = np.r_[new[1:], True] if len(hits) else new
            out.append(pd.DataFrame({"key": key[row[new]], "start": inner[new], "end": inner[last] + length}))
            at = upto
        return pd.concat(out)

    spans = "key long, start int, end int"
    sorted_ = stretches.where(F.col("size") <= shard_stretches).groupBy(
        F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInPandas(sort_shard, spans)

    # Anchors too frequent for a shard: digests of their strings, merged by range. A task reports the
    # repeats it sees itself and passes on one place for each digest, so however often a
    # string occurs, its range gets it once from each batch.
    busy = stretches.where(F.col("size") > shard_stretches)
    bits = max(6, (busy.count() * length // RANGE_DIGESTS).bit_length())

    def digest(batches):
        for batch in batches:
            digests, keys, starts = [], [], []
            for key, start, body in zip(batch["key"], batch["start"], batch["body"]):
                if len(body) >= length:
                    h = _gram_hashes(np.frombuffer(body, np.uint8), length)
                    digests.append(h)
                    keys.append(np.full(len(h), key))
                    starts.append(start + np.arange(len(h)))
            if digests:
                h, k, s = np.concatenate(digests), np.concatenate(keys), np.concatenate(starts)
                order, again, first = _merge_digests(h, k, s)
                found = _runs(k[order][again], s[order][again], length)
                one = order[first]
                h, k, s = h[one], k[one], s[one]
                part = (h >> _U(64 - bits)).astype(np.int64)
                edges = np.flatnonzero(np.diff(part)) + 1
                split = [[x.tobytes() for x in np.split(column, edges)] for column in (h, k, s)]
                yield pd.DataFrame({"range": part[np.r_[0, edges]], "digests": split[0], "keys": split[1], "starts": split[2],
                                    "found": [[dict(zip(("key", "start", "end"), x)) for x in zip(*(c.tolist() for c in found))],
                                              *[[] for _ in edges]]})

    digested = stored(busy.mapInPandas(
        digest, f"range long, digests binary, keys binary, starts binary, found array<struct<{spans}>>"),
        "suffix-dedup")

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        h, k, s = (np.frombuffer(b"".join(group[c]), t) for c, t in (("digests", _U), ("keys", np.int64), ("starts", np.int64)))
        order, again, _ = _merge_digests(h, k, s)
        return pd.DataFrame(dict(zip(("key", "start", "end"), _runs(k[order][again], s[order][again], length))))

    merged = digested.select("range", "digests", "keys", "starts").groupBy("range").applyInPandas(merge, spans)
    return whole.union(sorted_).union(digested.selectExpr("inline(found)")).union(merged)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, the bytes that stay, and the maximal removed spans (byte offsets)."""
    spans = repeated_spans(docs, length).groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("x"))
    joined = _packed(docs, "doc_id").join(stored(spans, "suffix-dedup"), "key", "left").select("doc_id", "body", "x.start", "x.end")

    def cut(batches):
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for doc_id, body, start, end in batch.itertuples(index=False):
                raw, starts, ends = expand(body), [], []
                if start is not None and len(start):
                    order = np.argsort(start, kind="stable")
                    start, reach = start[order], np.maximum.accumulate(np.minimum(end[order], len(raw)))
                    new = np.r_[True, start[1:] > reach[:-1]]
                    starts, ends = start[new].tolist(), reach[np.r_[new[1:], True]].tolist()
                kept = b"".join(raw[i:j] for i, j in zip([0, *ends], [*starts, len(raw)]))
                rows.append((doc_id, len(raw), kept, [{"start": i, "end": j} for i, j in zip(starts, ends)]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "kept", "removed"])

    return joined.mapInPandas(cut, "doc_id string, n_bytes long, kept binary, removed array<struct<start int, end int>>").withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
