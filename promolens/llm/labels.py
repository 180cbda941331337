"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS, HELD_OUT = 3, 1


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def training_labels(labels: DataFrame, name: str) -> DataFrame:
    """(doc_id, label) of the rows to learn from; conflicting labels of an id count as their mean, rounded."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(name).isNotNull() & ~held_out(F.col("doc_id")))
            .groupBy("doc_id").agg(F.round(F.avg(name)).cast("int").alias("label")))
