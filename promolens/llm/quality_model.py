"""Quality classifier: a regularised quadratic discriminant over document statistics.

Every text is reduced to a few transformed statistics. Each class is a normal
distribution whose covariance is shrunk towards its diagonal, and a score is the
logistic of the difference of the two log densities, each a Mahalanobis distance by
a Cholesky factor worked out once.

Means and covariances come from sums over all labelled training rows, made on the
executors; only sums as large as the number of statistics squared reach the driver.

Defined results: null and empty texts have statistics of their own and are scored like
any other; repeated rows get equal scores. Without labels of both classes every score is
the share of good labels, or one half without labels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import stored
from promolens.llm.labels import training_labels
from promolens.llm.words import chunks, hashed_words

STATISTICS = ("words", "word_length", "symbols", "capitals", "marks", "breaks", "runs", "variety")
SHRINKAGE = 0.1
FLOOR = 1e-3
_CLASSES = {"symbols": b"#*$%&|<>", "capitals": bytes(range(65, 91)), "marks": b".,;:!?", "breaks": b"\n"}
_MEMBER = {k: np.isin(np.arange(256), list(v)).astype(np.int64) for k, v in _CLASSES.items()}


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row per text: sizes and shares, on logarithmic scales that make them closer to normal."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    hashes, words = hashed_words(texts)
    text = np.repeat(np.arange(len(texts)), words)
    again = np.bincount(text[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])], minlength=len(texts))
    bounds = np.r_[0, np.cumsum(words)]
    different = np.array([len(np.unique(hashes[i:j])) for i, j in zip(bounds, bounds[1:])])
    shares = {k: np.add.reduceat(m[data], starts) / sizes for k, m in _MEMBER.items()}
    return np.column_stack([
        np.log1p(words), np.log(sizes / (words + 1)), *(np.log(shares[k] + FLOOR) for k in _CLASSES),
        np.log(again / (words + 1) + FLOOR), np.log1p(different) / np.log(words + 2)])


class Model(NamedTuple):
    prior: float                 # log odds of the classes
    means: np.ndarray            # (2, k)
    inverses: np.ndarray         # (2, k, k): inverse Cholesky factors
    log_dets: np.ndarray


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, one column per statistic) of every whole text."""
    def of(batches):
        for batch in batches:
            x = np.concatenate([statistics(c) for c in chunks(batch["text"])]) if len(batch) else np.zeros((0, len(STATISTICS)))
            yield pd.DataFrame(x, columns=STATISTICS).assign(doc_id=batch["doc_id"].to_numpy())

    schema = ", ".join(f"{s} double" for s in STATISTICS) + ", doc_id string"
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(of, schema).select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), *STATISTICS)


def fit(rows: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> Model:
    """Fit on the statistics of all labelled rows outside the held-out fold."""
    known = rows.dropDuplicates(["doc_id"]).join(training_labels(labels, "quality"), "doc_id")
    k = len(STATISTICS)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = known.groupBy("label").agg(
        F.count("*"), *[F.sum(c) for c in STATISTICS], *[F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs]).collect()
    found = {row[0]: np.array(row[1:], float) for row in sums}
    if len(found) < 2:
        share = float(next(iter(found), 0.5))
        odds = np.log((share + 1e-6) / (1 - share + 1e-6))
        return Model(odds, np.zeros((2, k)), np.stack([np.eye(k)] * 2), np.zeros(2))
    means, inverses, dets = [], [], []
    for label in (0, 1):
        n, total, squares = found[label][0], found[label][1:1 + k], found[label][1 + k:]
        mean, cov = total / n, np.zeros((k, k))
        for (i, j), s in zip(pairs, squares):
            cov[i, j] = cov[j, i] = s / n - mean[i] * mean[j]
        own = np.maximum(np.diag(cov), 1e-4)
        factor = np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * np.diag(own) + 1e-4 * np.eye(k))
        means.append(mean)
        inverses.append(np.linalg.inv(factor))
        dets.append(2 * np.log(np.diag(factor)).sum())
    return Model(float(np.log(found[1][0] / found[0][0])), np.array(means), np.array(inverses), np.array(dets))


def probabilities(model: Model, x: np.ndarray) -> np.ndarray:
    distance = [((x - m) @ inv.T) ** 2 @ np.ones(x.shape[1]) for m, inv in zip(model.means, model.inverses)]
    log_odds = model.prior + (distance[0] + model.log_dets[0] - distance[1] - model.log_dets[1]) / 2
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


def score_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """(doc_id, score): how likely each document is of good quality."""
    rows = stored(document_statistics(docs), "quality-model")
    model = fit(rows, labels, shrinkage)

    @F.pandas_udf("double")
    def of(*columns: pd.Series) -> pd.Series:
        return pd.Series(probabilities(model, np.column_stack(columns)))

    return rows.select("doc_id", of(*STATISTICS).alias("score"))
