"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text into tokens that tile its bytes. Where tokens of both end at
the same byte, the text falls into groups, the smallest pieces that both can express.
Groups are found by pointer jumping: every token points to the overlapping token that
reaches farthest right, and all pointers are doubled at once (``next = next[next]``)
until they rest on the last token of their group.

Neither tokenizer joins characters across the start of a word, so words are aligned once
and remembered. How often two ids overlap is counted over the whole corpus; the most
frequent pairs of ids, a fixed number, go to every task, and the others are joined by id.

Defined results: texts that are null, empty, or that one of the tokenizers does not
reproduce byte for byte have no tokens and zero counts. Repeated rows each count. Extra
columns are ignored; an empty table gives an empty result. Texts are read whole.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import stored

CACHED_WORDS, CACHED_LENGTH = 200_000, 48
GROUP_BYTES, GROUP_LINKS = 1 << 19, 1 << 18
FREQUENT_PAIRS = 1 << 21

# A word starts at a space that follows something else; a lone last space stays with the word before it.
_WORDS = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
_NO_TOKENS = (0, 0, 0, b"", b"")


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level and the piece vocabulary, a few MB in all, from ``folder`` or the one TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as g:
        return f.read(), g.read()


def byte_of_character() -> dict[str, int]:
    """Bytes as byte-level vocabularies spell them: printable ones as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def group_ends(left_ends: np.ndarray, right_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each left and each right token, the number of the right token that ends its group.

    Both arrays hold the tokens' end offsets, ascending, over the same bytes.
    """
    n = len(left_ends)
    left_starts, right_starts = np.r_[0, left_ends[:-1]], np.r_[0, right_ends[:-1]]
    over_left = np.searchsorted(right_starts, left_ends) - 1   # the last right token that starts before a left one ends
    over_right = np.searchsorted(left_starts, right_ends) - 1
    own = n + np.arange(len(right_ends))
    following = np.r_[n + over_left, np.where(left_ends[over_right] > right_ends, over_right, own)]
    while True:
        farther = following[following]
        if np.array_equal(farther, following):
            return following[:n] - n, following[n:] - n
        following = farther


def overlaps(left_ends: np.ndarray, right_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a left and a right token that share a byte, in order."""
    left_starts, right_starts = np.r_[0, left_ends[:-1]], np.r_[0, right_ends[:-1]]
    first = np.searchsorted(right_ends, left_starts, side="right")
    counts = np.searchsorted(right_starts, left_ends) - first
    left = np.repeat(np.arange(len(left_ends)), counts)
    return left, np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)


def spell_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, last: np.ndarray) -> list[bytes]:
    """``a1,a2|b1;a3|b2,b3`` for each word; ``last`` holds the groups that end a word."""
    group, side = np.r_[a_group, b_group], np.repeat([0, 1], [len(a_ids), len(b_ids)])
    order = np.argsort(2 * group + side, kind="stable")
    group, side = group[order], side[order]
    next_group = np.r_[group[1:] != group[:-1], True]
    kind = np.where(next_group, 2, np.r_[side[1:] != side[:-1], False])
    kind[next_group & np.isin(group, last)] = 3
    ids = map(str, np.r_[a_ids, b_ids][order].tolist())
    return "".join(chain.from_iterable(zip(ids, map(",|;\n".__getitem__, kind.tolist())))).encode().split(b"\n")[:-1]


def spelled_back(ids: np.ndarray, counts: np.ndarray, spelled: list[bytes], lengths: np.ndarray, raw: list[bytes]) -> np.ndarray:
    """Whether the tokens of each word, ``counts`` of them, join to its bytes; all words are compared at once."""
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    same = np.diff(np.r_[0, np.cumsum(lengths[ids])][np.r_[0, np.cumsum(counts)]]) == sizes
    joined = b"".join(map(spelled.__getitem__, ids[np.repeat(same, counts)].tolist()))
    wanted = b"".join(compress(raw, same.tolist()))
    if joined != wanted:
        differing = np.flatnonzero(np.frombuffer(joined, np.uint8) != np.frombuffer(wanted, np.uint8))
        same[np.flatnonzero(same)[np.searchsorted(np.cumsum(sizes[same]), differing, side="right")]] = False
    return same


class Aligner:
    """Aligns texts word by word and remembers short words."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.left, self.right = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.left.encode_special_tokens = True
        spelled = byte_of_character()
        names = [self.left.id_to_token(i) or "" for i in range(self.left.get_vocab_size())]
        self.left_bytes = [bytes(spelled[c] for c in t) if all(c in spelled for c in t) else t.encode() for t in names]
        self.right_bytes = [bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace("▁", " ").encode()
                            for i, p in enumerate(map(self.right.id_to_piece, range(self.right.get_piece_size())))]
        self.left_lengths, self.right_lengths = (np.array([len(b) for b in t]) for t in (self.left_bytes, self.right_bytes))
        self.known: dict[str, tuple] = {}

    def _align_words(self, words: list[str]) -> dict[str, tuple | None]:
        """(left tokens, right tokens, groups, the groups spelled out, id pairs) of words that begin with a space."""
        left = [e.ids for e in self.left.encode_batch_fast(words, add_special_tokens=False)]
        right = self.right.encode([w[1:] for w in words], num_threads=1)
        raw = [w.encode() for w in words]
        a_counts, b_counts = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (left, right))
        a_ids = np.fromiter(chain.from_iterable(left), np.int64, a_counts.sum())
        b_ids = np.fromiter(chain.from_iterable(right), np.int64, b_counts.sum())
        del left, right
        fits = (spelled_back(a_ids, a_counts, self.left_bytes, self.left_lengths, raw)
                & spelled_back(b_ids, b_counts, self.right_bytes, self.right_lengths, raw))
        out: dict[str, tuple | None] = {words[i]: None for i in np.flatnonzero(~fits)}
        whole = np.flatnonzero(fits).tolist()
        if not whole:
            return out
        a_ids, b_ids = a_ids[np.repeat(fits, a_counts)], b_ids[np.repeat(fits, b_counts)]
        a_counts, b_counts = a_counts[fits], b_counts[fits]
        a_ends, b_ends = np.cumsum(self.left_lengths[a_ids]), np.cumsum(self.right_lengths[b_ids])
        a_group, b_group = group_ends(a_ends, b_ends)
        b_until = np.cumsum(b_counts)
        spelled = spell_groups(a_ids, b_ids, a_group, b_group, b_until - 1)
        closing = np.r_[0, np.cumsum(np.bincount(b_group, minlength=len(b_ids)) > 0)]  # groups closed by each right token
        n_groups = np.diff(closing[np.r_[0, b_until]])
        link_a, link_b = overlaps(a_ends, b_ends)
        pairs = pair_codes(a_ids[link_a], b_ids[link_b], len(self.right_bytes)).astype(pair_type(self.left_bytes, self.right_bytes))
        until = np.searchsorted(link_a, np.cumsum(a_counts)) * pairs.itemsize
        linked, begin = pairs.tobytes(), 0
        for i, n_a, n_b, n, groups, end in zip(whole, a_counts.tolist(), b_counts.tolist(), n_groups.tolist(), spelled, until.tolist()):
            out[words[i]] = (n_a, n_b, n, groups, linked[begin:end])
            begin = end
        return out

    def align(self, texts: list[str | None]) -> list[tuple]:
        """For each text: token counts, groups, the groups spelled out, and the id pairs as bytes."""
        split = [_WORDS.split(" " + t) if t else [] for t in texts]
        missing = set().union(*split).difference(self.known)
        self.known.update(self._align_words(list(missing)))
        out = []
        for words in split:
            parts = list(map(self.known.__getitem__, words))
            if not parts or None in parts:
                out.append(_NO_TOKENS)
                continue
            a, b, groups, spelled, pairs = zip(*parts)
            out.append((sum(a), sum(b), sum(groups), b";".join(spelled), b"".join(pairs)))
        room = CACHED_WORDS - (len(self.known) - len(missing))  # frequent words come early and stay
        for word in missing:
            if room > 0 and len(word) <= CACHED_LENGTH:
                room -= 1
            else:
                del self.known[word]
        return out


def pair_codes(left, right, right_size: int):
    return left * right_size + right


def pair_type(left: list, right: list) -> type:
    return np.int32 if len(left) * len(right) < 2**31 else np.int64


def slices(batch: pa.RecordBatch, group: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The batch cut where ``group``, one ascending number per row, changes."""
    cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(group)].tolist()
    return (batch.slice(begin, end - begin) for begin, end in zip(cuts, cuts[1:]) if begin < end)


@lru_cache(maxsize=1)
def shared_aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner for each Python worker, so that its words stay known from task to task."""
    return Aligner(byte_level, pieces)


def token_groups(docs: DataFrame, vocabularies: tuple[str, bytes]) -> DataFrame:
    """Per document: n_a, n_b, n_groups, ``groups_sha256`` and ``pairs``, the ids of all overlapping tokens as sorted codes.

    The digest is that of ``a1,a2|b1;a3|b2,b3``: the ids of each group in order; no text, no digest.
    """
    local = Aligner(*vocabularies)
    wide = pair_type(local.left_bytes, local.right_bytes)

    def groups(batches):
        aligner = shared_aligner(*vocabularies)
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            for part in slices(batch, sizes // GROUP_BYTES):
                found = aligner.align(part.column("text").to_pylist())
                pairs = [np.sort(np.frombuffer(f[4], wide)) for f in found]
                offsets = np.r_[0, np.cumsum([len(p) for p in pairs])]
                yield pa.record_batch({
                    "row": part.column("row"), "doc_id": part.column("doc_id"),
                    **{name: pa.array([f[k] for f in found], pa.int64()) for k, name in enumerate(("n_a", "n_b", "n_groups"))},
                    "groups_sha256": pa.array([hashlib.sha256(f[3]).hexdigest() if f[0] else "" for f in found]),
                    "pairs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(pairs)))})

    schema = (f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
              f"groups_sha256 string, pairs array<{'int' if wide is np.int32 else 'bigint'}>")
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(groups, schema)


def count_pairs(groups: DataFrame, right_size: int) -> DataFrame:
    """(pair, n, best): how many overlaps in the corpus join two ids, and whether no other left id has more with the right one."""
    counts = stored(groups.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair_counts")
    most = counts.groupBy((F.col("pair") % right_size).alias("right")).agg(F.max("n").alias("most"))
    return counts.join(most, F.col("pair") % right_size == F.col("right")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, vocabularies: tuple[str, bytes], frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How two tokenizers cut every document, and how usual its overlaps are in the corpus.

    Beside the columns of :func:`token_groups`: ``n_links`` overlapping token pairs, ``n_best`` of them
    whose ids overlap as often as any left id does with that right id, and ``count_sum``,
    the corpus-wide counts added up over the links.
    """
    spark, right_size = docs.sparkSession, len(Aligner(*vocabularies).right_bytes)
    groups = stored(token_groups(docs, vocabularies), "token_groups")
    counts = stored(count_pairs(groups, right_size), "pairs")
    common = counts.orderBy(F.desc("n"), "pair").limit(frequent).toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches):
        pairs, n, best = table.value
        parts = (part for batch in batches for part in slices(batch, batch.column("pairs").offsets.to_numpy()[1:] // GROUP_LINKS))
        for batch in parts:
            lists = batch.column("pairs")
            values, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            at = np.minimum(np.searchsorted(pairs, values), max(len(pairs) - 1, 0))
            found = pairs[at] == values if len(pairs) else np.zeros(len(values), bool)
            up_to = lambda x: np.r_[0, np.cumsum(x)][offsets]
            rest = up_to(~found)
            totals = [np.diff(up_to(np.where(found, x[at], 0) if len(pairs) else found)) for x in (best.astype(np.int64), n)]
            yield pa.record_batch([*(batch.column(i) for i in range(batch.num_columns - 1)), pa.array(np.diff(offsets).astype(np.int64)),
                                   *(pa.array(t.astype(np.int64)) for t in totals),
                                   pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(values[~found]))],
                                  names=[*batch.schema.names[:-1], "n_links", "n_best", "count_sum", "rest"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in groups.schema.fields[:-1])
    done = groups.mapInArrow(look_up, f"{fields}, n_links long, n_best long, count_sum long, rest {groups.schema['pairs'].dataType.simpleString()}")
    if len(common) < frequent:  # every pair was looked up
        return done.drop("row", "rest")
    done = stored(done, "looked_up")
    rare = (done.select("row", F.explode("rest").alias("pair")).join(counts, "pair").groupBy("row")
            .agg(F.count_if("best").alias("_best"), F.sum("n").alias("_sum")))
    added = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return (done.join(rare, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", added("n_best", "_best"), added("count_sum", "_sum")))
