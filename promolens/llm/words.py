"""Words of many texts at once, hashed with numpy: no Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 21
_LETTER = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint64) + np.uint64(1)
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The texts in order as UTF-8, in groups of about ``limit`` bytes; null counts as empty."""
    group, held = [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "replace"))
        held += len(group[-1])
        if held >= limit:
            yield group
            group, held = [], 0
    if group:
        yield group


def hashed_words(texts: list[bytes], stem: int = 0) -> tuple[np.ndarray, ...]:
    """Hashes of all words (runs of letters and digits, A-Z lower-cased), and how many each text has.

    With ``stem``, hashes of the words' first ``stem`` bytes follow.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = _LETTER[data]
    edges = np.flatnonzero(np.diff(np.r_[False, inside].view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.r_[0, np.searchsorted(starts, ends_of_texts)])
    if not len(starts):
        return (np.zeros(0, np.uint64), counts) + ((np.zeros(0, np.uint64),) if stem else ())
    lengths = ends - starts
    letters = np.flatnonzero(inside)
    first = np.cumsum(lengths) - lengths
    within = np.arange(len(letters)) - np.repeat(first, lengths)
    values = _FOLD[data[letters]] * _POWERS[within & 63]
    if not stem:
        return _mixed(np.add.reduceat(values, first)), counts
    return _mixed(np.add.reduceat(values, first)), counts, _mixed(np.add.reduceat(np.where(within < stem, values, np.uint64(0)), first))


def _mixed(sums: np.ndarray) -> np.ndarray:
    return (sums ^ (sums >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
