"""Toxicity: a convolutional text classifier over hashed word embeddings.

A word is the sum of two rows of an embedding table, one picked by the hash of the whole
word and one by that of its first letters, so that inflected forms are known by their
stem. Filters one, two and three
words wide slide over them, the largest answer of each filter is kept, and a logistic
layer turns these into a score from 0 to 1. Embeddings and filters learn from every labelled
text: the texts are dealt to blocks, each block trains the same model on its own texts, and after each
round the blocks' models are averaged, each word by the texts that have it. Training starts from how much more often a
word stands in toxic texts than chance explains, and leaves out words of a single text,
so that a few dozen toxic texts are enough to learn from. For scoring, each filter's answer to each
table row is worked out beforehand, so a filter only adds up looked-up numbers.

The score never depends on language. Beside it stands a verdict whose threshold is
calibrated by language, so that each language has the same rate of false alarms. For this,
each labelled text is scored by a model that learned from the other half of its block. Languages with few labelled texts share the overall threshold.

Defined results: null and empty texts get the score of a text without words. Repeated
rows get equal scores. Without labelled texts of both classes every score is the share of
toxic labels.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import stored
from promolens.llm.labels import held_out, training_labels
from promolens.llm.words import chunks, hashed_words
from promolens.operators.selection import exact_quantiles
from promolens.session import cut_lineage

BUCKETS = 1 << 15  # half of the rows for words, half for stems
STEM_BYTES = 4
PAD = BUCKETS
DIMENSIONS, FILTERS, WIDTHS = 12, 6, (1, 2, 3)
BLOCK_TEXTS = 6000
RARE_TEXTS = 200  # texts of the rarer class that every block needs; fewer are shared between blocks
ROUNDS = 3
STEPS, BATCH, RATE, DECAY = 300, 64, 0.02, 1e-4
FALSE_ALARMS = 0.002
MIN_CALIBRATION = 200
DAMPING = 1e-3  # keeps words seen rarely from moving far
MIN_TEXTS = 2
HEAD_START, DOUBT = 0.5, 1.5  # weight of the log odds words start from, less this many standard errors


class Model(NamedTuple):
    answers: np.ndarray  # (BUCKETS + 1, one column per filter and offset), float32
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    thresholds: dict


def padded_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows (word, stem) of all words with padding after each text, and where the texts begin."""
    hashes, counts, stems = hashed_words(texts, STEM_BYTES)
    gap = max(WIDTHS)
    starts = np.cumsum(counts + gap) - (counts + gap)
    ids = np.full((int((counts + gap).sum()), 2), PAD, np.uint16)
    at = np.arange(len(hashes)) + np.repeat(np.arange(len(counts)) * gap, counts)
    ids[at, 0] = hashes >> np.uint64(50)
    ids[at, 1] = (stems >> np.uint64(50)) + np.uint64(BUCKETS // 2)
    return ids, starts


def _responses(answers: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Every filter's answer at every word: the sum of its offsets' lookups."""
    words = answers.take(ids[:, 0], axis=0)
    words += answers.take(ids[:, 1], axis=0)
    out, column = np.zeros((len(ids), FILTERS * len(WIDTHS)), np.float32), 0
    for k, width in enumerate(WIDTHS):
        own = out[:, k * FILTERS:(k + 1) * FILTERS]
        for offset in range(width):
            own[:len(ids) - offset] += words[offset:, column:column + FILTERS]
            column += FILTERS
    return out


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score(model: Model, texts: list[bytes]) -> np.ndarray:
    ids, starts = padded_ids(texts)
    top = np.maximum.reduceat(_responses(model.answers, ids), starts, axis=0)
    return _sigmoid(np.maximum(top + model.bias, 0) @ model.weights + model.intercept)


def texts_with(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How many clean and how many toxic texts have each table row; every text has the padding."""
    seen = np.zeros((2, BUCKETS + 1))
    for ids, label in zip(texts, labels.astype(int)):
        seen[label, np.unique(ids)] += 1
    return seen


def word_odds(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each table row the log odds by which it marks toxic texts, 0 where that may be chance, and
    whether too few texts have it to learn from."""
    clean, toxic = seen + 0.5
    n_clean, n_toxic = seen[:, PAD]
    odds = np.log(toxic / (n_toxic + 1)) - np.log(clean / (n_clean + 1))
    return np.maximum(odds - DOUBT * np.sqrt(1 / toxic + 1 / clean), 0), seen.sum(0) < MIN_TEXTS


def first_parameters(seen: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    columns = FILTERS * sum(WIDTHS)
    p = {"e": rng.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS)), "f": rng.normal(0, 0.3, (DIMENSIONS, columns)),
         "b": np.zeros(FILTERS * len(WIDTHS)), "w": rng.normal(0, 0.3, FILTERS * len(WIDTHS)), "c": np.zeros(1)}
    odds, unknown = word_odds(seen)
    unknown[PAD] = True
    p["e"][:, 0] = HEAD_START * odds
    p = {k: v.astype(np.float32) for k, v in p.items()}
    p["e"][unknown] = 0
    return p


def descend(p: dict[str, np.ndarray], seen: np.ndarray, texts: list[np.ndarray], labels: np.ndarray,
            rng: np.random.Generator, steps: int = STEPS) -> dict[str, np.ndarray]:
    """Better parameters by Adam on texts given as padded table rows. Only the words at each filter's
    maximum get a gradient, as max pooling has it. ``seen`` tells of all texts, also of other blocks."""
    p = {k: v.copy() for k, v in p.items()}
    unknown = word_odds(seen)[1]
    unknown[PAD] = True
    toxic = seen[1, PAD] / seen[:, PAD].sum()
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    # Each class weighs the same, whatever its share.
    weight = np.where(labels == 1, 0.5 / max(toxic, 1e-9), 0.5 / max(1 - toxic, 1e-9))
    column = np.concatenate([np.arange(FILTERS) + FILTERS * sum(WIDTHS[:k]) for k in range(len(WIDTHS))])
    width = np.repeat(WIDTHS, FILTERS)
    queue, flat = np.zeros(0, np.int64), np.arange(DIMENSIONS)
    for step in range(1, steps + 1):
        if len(queue) < BATCH:
            queue = np.r_[queue, rng.permutation(len(texts))]
        batch, queue = queue[:BATCH], queue[BATCH:]
        ids = np.concatenate([texts[i] for i in batch])
        starts = np.cumsum([0, *(len(texts[i]) for i in batch[:-1])])
        responses = _responses(p["e"] @ p["f"], ids)
        top = np.maximum.reduceat(responses, starts, axis=0)
        hidden = np.maximum(top + p["b"], 0)
        error = (_sigmoid(hidden @ p["w"] + p["c"]) - labels[batch]) * weight[batch] / len(batch)
        back = np.outer(error, p["w"]) * (hidden > 0)
        grad = {"w": hidden.T @ error, "c": error.sum(keepdims=True), "b": back.sum(0),
                "e": np.zeros_like(p["e"]), "f": np.zeros_like(p["f"])}
        lengths = np.diff(np.r_[starts, len(ids)])
        at, unit = np.divmod(np.flatnonzero(responses == np.repeat(top, lengths, axis=0)), len(width))
        text = np.repeat(np.arange(len(batch)), lengths)[at]
        one = np.unique(text * len(width) + unit, return_index=True)[1]  # of equal maxima the first
        at, unit, text = at[one], unit[one], text[one]
        ends = np.concatenate([ids, np.full((max(WIDTHS), 2), PAD, ids.dtype)])
        for offset in range(max(WIDTHS)):
            use = width[unit] > offset
            c, g = column[unit[use]] + offset * FILTERS, back[text[use], unit[use]].astype(np.float32)
            for rows in ends[at[use] + offset].T:
                # Added by places in the flat arrays, which is much faster than by rows.
                np.add.at(grad["f"].reshape(-1), (c[:, None] + flat * grad["f"].shape[1]).ravel(), (g[:, None] * p["e"][rows]).ravel())
                np.add.at(grad["e"].reshape(-1), (rows[:, None] * np.int64(DIMENSIONS) + flat).ravel(), (g[:, None] * p["f"].T[c]).ravel())
        grad["e"][unknown] = 0
        for k in p:
            g = grad[k] + DECAY * p[k]
            first[k] *= 0.9
            first[k] += 0.1 * g
            g *= g
            g *= 0.01
            second[k] *= 0.99
            second[k] += g
            size = np.sqrt(second[k])
            size *= (1 - 0.99 ** step) ** -0.5
            size += DAMPING
            np.divide(first[k], size, out=size)
            size *= RATE / (1 - 0.9 ** step)
            p[k] -= size
    return p


def as_model(p: dict[str, np.ndarray]) -> Model:
    return Model((p["e"] @ p["f"]).astype(np.float32), p["b"], p["w"], float(p["c"][0]), {})


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 5, steps: int = STEPS) -> Model:
    """Fit on the texts of one block alone."""
    rng, seen = np.random.default_rng(seed), texts_with(texts, labels)
    return as_model(descend(first_parameters(seen, rng), seen, texts, labels, rng, steps))


def _sample_scores(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    top = np.array([np.max(_responses(model.answers, ids), axis=0) for ids in texts])
    return _sigmoid(np.maximum(top + model.bias, 0) @ model.weights + model.intercept)


def scores_by_other_half(texts: list[np.ndarray], labels: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Scores of texts by models that have not seen them; both classes need two texts or more."""
    half = np.zeros(len(labels), int)
    for label in (0, 1):
        own = np.flatnonzero(labels == label)
        half[own] = np.arange(len(own)) % 2
    out = np.zeros(len(labels))
    for h in (0, 1):
        learn, rest = np.flatnonzero(half != h), np.flatnonzero(half == h)
        out[rest] = _sample_scores(train([texts[i] for i in learn], labels[learn], steps=steps), [texts[i] for i in rest])
    return out


def calibrate(scored: DataFrame) -> dict:
    """Per language the score that ``FALSE_ALARMS`` of its clean texts exceed; None holds for the rest."""
    clean = scored.where("label = 0")
    sizes = {r["lang"]: r["count"] for r in clean.groupBy("lang").count().collect()}
    langs = [None, *sorted(x for x, n in sizes.items() if x is not None and n >= MIN_CALIBRATION)]
    columns = clean.select(*[(F.col("score") if x is None else F.when(F.col("lang") == x, F.col("score"))).alias(f"s{i}")
                             for i, x in enumerate(langs)])
    counts = {f"s{i}": sum(sizes.values()) if x is None else sizes[x] for i, x in enumerate(langs)}
    found = exact_quantiles(columns, counts, [1 - FALSE_ALARMS])
    return {x: max(found[f"s{i}"][0] or 0.0, 0.5) for i, x in enumerate(langs)}


def labelled_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Texts with their label. Labels grow with the texts, so no machine ever holds all of them."""
    return docs.select("doc_id", "text", "lang").where("text IS NOT NULL").join(known.hint("shuffle_hash"), "doc_id")


def dealt(docs: DataFrame, known: DataFrame, block_texts: int) -> tuple[DataFrame, int]:
    """All labelled texts as padded table rows, each block of them in one part, and how many blocks there are."""
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    blocks = max(1, math.ceil(sum(sizes.values()) / block_texts))
    rare = min((0, 1), key=lambda x: sizes.get(x, 0))
    copies = min(blocks, math.ceil(RARE_TEXTS * blocks / max(sizes.get(rare, 0), 1)))

    def encode(batches):
        for batch in batches:
            rows = [padded_ids([(t or "").encode("utf-8", "replace")])[0] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "lang": batch["lang"],
                                "ids": [r.tobytes() for r in rows]})

    kind = known.schema["doc_id"].dataType.simpleString()
    texts = labelled_texts(docs, known).mapInPandas(
        encode, f"doc_id {kind}, label int, lang string, ids binary")
    places = F.sequence(F.lit(0), F.when(F.col("label") == rare, copies - 1).otherwise(0))
    block = F.explode(F.transform(places, lambda i: F.pmod(F.xxhash64("doc_id") + i, F.lit(blocks))))
    # More parts than blocks, so that few parts get several.
    return cut_lineage(texts.withColumn("block", block).repartition(4 * blocks, "block")), blocks


def each_block(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray], np.ndarray]]:
    """The rows, texts and labels of each block in a part; of rows with the same id one counts."""
    held = [b for b in batches if len(b)]
    if held:
        rows = pd.concat(held).drop_duplicates(["block", "doc_id"]).sort_values("doc_id", ignore_index=True)
        for _, own in rows.groupby("block"):
            yield own, [np.frombuffer(x, np.uint16).reshape(-1, 2) for x in own["ids"]], own["label"].to_numpy(np.float64)


def summed(texts: DataFrame, of: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``of(texts, labels)`` over all blocks, None without any."""
    def arrays(batches):
        for _, ids, labels in each_block(batches):
            yield pd.DataFrame({"sums": [of(ids, labels).astype(np.float64).tobytes()]})

    add = lambda a, b: b if a is None else a if b is None else a + b
    return texts.mapInPandas(arrays, "sums binary").rdd.map(lambda r: np.frombuffer(r[0])).treeAggregate(None, add, add, 3)


def improved(texts: DataFrame, p: dict[str, np.ndarray], seen: np.ndarray, rng: np.random.Generator,
             steps: int) -> dict[str, np.ndarray]:
    """One round: every block goes on from ``p`` with its own texts, then all are averaged."""
    def weighted(ids, labels):
        own = descend(p, seen, ids, labels, rng, max(steps, math.ceil(len(ids) / BATCH)))
        having = texts_with(ids, labels).sum(0)
        return np.concatenate([having, (own.pop("e") * having[:, None]).ravel(), [len(ids)],
                               *(v.ravel() * float(len(ids)) for v in own.values())])

    having, words, n, rest = np.split(summed(texts, weighted), np.cumsum([BUCKETS + 1, p["e"].size, 1]))
    means = [words.reshape(p["e"].shape) / np.maximum(having, 1)[:, None]]
    means += np.split(rest / n, np.cumsum([v.size for k, v in p.items() if k != "e"])[:-1])
    return {k: v.reshape(p[k].shape).astype(np.float32) for k, v in zip(p, means)}


def fit(docs: DataFrame, labels: DataFrame, block_texts: int = BLOCK_TEXTS) -> Model:
    """Train on every labelled text, in blocks of about ``block_texts``."""
    # Held-out texts have no label to learn from, so they need not be shuffled.
    texts, blocks = dealt(docs.where(~held_out(F.col("doc_id"))), stored(training_labels(labels, "toxic"), "toxicity"), block_texts)
    seen = summed(texts, lambda ids, y: texts_with(ids, y).ravel())
    seen = np.zeros((2, BUCKETS + 1)) if seen is None else seen.reshape(2, -1)
    n_clean, n_toxic = seen[:, PAD]
    if not n_clean or not n_toxic:
        share = float(n_toxic > 0)
        empty = np.zeros((BUCKETS + 1, FILTERS * sum(WIDTHS)), np.float32)
        n = FILTERS * len(WIDTHS)
        return Model(empty, np.zeros(n), np.zeros(n), float(np.log((share + 1e-6) / (1 - share + 1e-6))), {None: 0.5})
    rng = np.random.default_rng(5)
    p = first_parameters(seen, rng)
    rounds = ROUNDS if blocks > 1 else 1
    for _ in range(rounds):
        p = improved(texts, p, seen, rng, STEPS // rounds)
        rng = np.random.default_rng(rng.integers(1 << 32))  # another order of the texts
    model = as_model(p)
    half_steps = STEPS if blocks == 1 else STEPS // 2  # half of a full block, seen as often as the whole

    def unseen(batches):
        for rows, ids, y in each_block(batches):
            enough = min(y.sum(), len(y) - y.sum()) >= 2
            scores = scores_by_other_half(ids, y, half_steps) if enough else _sample_scores(model, ids)
            yield rows[["lang", "label"]].assign(score=scores)

    scored = stored(texts.mapInPandas(unseen, "lang string, label int, score double"), "toxicity")
    return model._replace(thresholds=calibrate(scored))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, toxic): the score, and the verdict by the language's own threshold."""
    def of(batches):
        for batch in batches:
            scores = np.concatenate([score(model, c) for c in chunks(batch["text"])]) if len(batch) else np.zeros(0)
            limit = np.array([model.thresholds.get(x, model.thresholds[None]) for x in batch["lang"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores.astype(float), "toxic": scores >= limit})

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", "lang").mapInPandas(
        of, "doc_id string, score double, toxic boolean").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "score", "toxic")
