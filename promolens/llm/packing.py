"""Token-id output: documents packed into fixed-length training sequences.

Each document is tokenised, ended with a separator id, and split without loss when
it is longer than a sequence. Pieces are packed best-fit-decreasing: from the longest
down, each goes to the fullest sequence that still has room, found by descending a
segment tree over free capacities. Every sequence is one row of a packed id matrix, all
equally long and filled up with separators, with the cumulative lengths of its segments
and the places where positions restart.

Packing happens where the documents are read, in windows of bounded size, so no text
or token is shuffled and a source of any size is spread over all tasks.

Defined results: null and empty texts become a lone separator, so that every document
can be found in the output; repeated rows are packed as often as they occur. Ids of
documents, numbers or text, are carried as they are, null included. Extra columns are
ignored, and an empty table gives no sequences.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

SEQUENCE_TOKENS = 2048
WINDOW_TOKENS = 1 << 21
CACHED_WORDS = 600_000
# The split pattern that belongs to the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern above understands it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

SCHEMA = ("input_ids array<int>, cu_seqlens array<int>, position_resets array<int>, "
          "doc_ids array<{kind}>, piece_starts array<bigint>, n_tokens int")


class _Words(dict):
    """Token ids of words as bytes, worked out when a word is first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.encode(word)).tobytes()
        if len(self) < CACHED_WORDS:  # frequent words come early, so a full cache stays as it is
            self[word] = ids
        return ids


class Encoder:
    """Byte-pair encoding with a bounded cache of words.

    The vocabulary's pattern never joins characters across the start of a word, so
    a text's ids are those of its words in a row.
    """

    def __init__(self, ranks: bytes):
        import tiktoken
        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.separator = max(table.values()) + 1
        self.known = _Words(self.encoding.encode_ordinary)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, _CHUNKS.findall(text))), np.int32)


@lru_cache(maxsize=1)
def shared_encoder(ranks: bytes) -> Encoder:
    """One encoder for each Python worker, so that its words stay known from task to task."""
    return Encoder(ranks)


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary's rank file, a few MB at most; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers; no bin's lengths sum to more than ``capacity``.

    The tree's leaves are free capacities, each node telling whether any open bin
    below it has that much room; the search finds the smallest that is large enough.
    """
    size = 1 << capacity.bit_length()
    count = [0] * (2 * size)
    open_bins: list[list[list[int]]] = [[] for _ in range(size)]

    def add(free: int, change: int) -> None:
        at = free + size
        while at:
            count[at] += change
            at >>= 1

    def smallest_from(free: int) -> int:
        at = free + size
        if count[at]:
            return free
        while at > 1:  # climb until a sibling to the right has an open bin, then go down on its left
            if not at & 1 and count[at + 1]:
                at += 1
                while at < size:
                    at = 2 * at if count[2 * at] else 2 * at + 1
                return at - size
            at >>= 1
        return -1

    bins = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        free = smallest_from(need)
        if free < 0:
            chosen, free = [], capacity
            bins.append(chosen)
        else:
            chosen = open_bins[free].pop()
            add(free, -1)
        chosen.append(piece)
        if free > need:
            open_bins[free - need].append(chosen)
            add(free - need, 1)
    return bins


def _pack_window(ids: list, kind: pa.DataType, tokens: list[np.ndarray], capacity: int, filler: int) -> pa.RecordBatch:
    pieces = [(i, s) for i, t in enumerate(tokens) for s in range(0, len(t), capacity)]
    lengths = np.array([min(capacity, len(tokens[i]) - s) for i, s in pieces], np.int64)
    bins = best_fit_decreasing(lengths, capacity)
    order = np.array([p for b in bins for p in b], np.int64)
    flat = np.concatenate([tokens[i][s:s + capacity] for i, s in (pieces[p] for p in order.tolist())])
    counts = np.array([len(b) for b in bins])
    first = np.cumsum(counts) - counts                       # first piece of each bin
    ends = np.cumsum(lengths[order])
    base = np.repeat(ends[first] - lengths[order][first], counts)
    starts = ends - lengths[order] - base                    # where each piece begins in its sequence
    piece_offsets = np.r_[0, np.cumsum(counts)]
    used = np.diff(np.r_[0, ends[piece_offsets[1:] - 1]])
    matrix = np.full((len(bins), capacity), filler, np.int32)
    matrix[np.arange(capacity) < used[:, None]] = flat
    cumulative = np.insert((ends - base).astype(np.int32), first, 0)
    listed = lambda offsets, values: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
    return pa.record_batch({
        "input_ids": listed(np.arange(len(bins) + 1) * capacity, pa.array(matrix.ravel())),
        "cu_seqlens": listed(piece_offsets + np.arange(len(bins) + 1), pa.array(cumulative, pa.int32())),
        "position_resets": listed(piece_offsets, pa.array(starts, pa.int32())),
        "doc_ids": listed(piece_offsets, pa.array([ids[pieces[p][0]] for p in order.tolist()], kind)),
        "piece_starts": listed(piece_offsets, pa.array([pieces[p][1] for p in order.tolist()], pa.int64())),
        "n_tokens": pa.array(used, pa.int32())})


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = SEQUENCE_TOKENS,
                   window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Sequences of ``capacity`` ids, of which the first ``n_tokens`` come from documents.

    ``cu_seqlens`` are the cumulative segment lengths from 0; ``position_resets`` the
    places where positions start again at 0; ``doc_ids`` and ``piece_starts`` say which
    document each segment comes from and at which of its tokens it begins.
    """
    def pack(batches):
        encoder, ids, tokens, held = shared_encoder(vocabulary), [], [], 0
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc_id)
                tokens.append(np.append(encoder.encode(text or ""), np.int32(encoder.separator)))
                held += len(tokens[-1])
                if held >= window_tokens:
                    yield _pack_window(ids, kind, tokens, capacity, encoder.separator)
                    ids, tokens, held = [], [], 0
        if ids:
            yield _pack_window(ids, kind, tokens, capacity, encoder.separator)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA.format(kind=docs.schema["doc_id"].dataType.simpleString()))


def unpack(sequences: pd.DataFrame) -> dict[int, np.ndarray]:
    """Token ids of each document, put together again from packed rows; for checks and small extracts."""
    parts: dict[int, list] = {}
    for row in sequences.itertuples():
        for doc, start, i, j in zip(row.doc_ids, row.piece_starts, row.cu_seqlens, row.cu_seqlens[1:]):
            parts.setdefault(doc, []).append((start, row.input_ids[i:j]))
    return {doc: np.concatenate([p for _, p in sorted(x, key=lambda y: y[0])]) for doc, x in parts.items()}
