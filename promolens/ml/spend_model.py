"""Predict spend inside an offer's window from demographics and offer type."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.ml.features import is_test_row
from promolens.ml.models import assemble
from promolens.session import run_dir

SPEND_FEATURES = ["gender", "age_group", "income_range", "member_type", "offer_type"]


def spend_rows(window_spend: DataFrame, people: DataFrame, offer_types: DataFrame) -> DataFrame:
    """Receipts of clean customers with coded features and spend as the target.

    ``people`` has person and the segment codes; ``offer_types`` maps
    ``offer_key`` to an ``offer_type`` code.
    """
    rows = (window_spend.join(people, "person").join(offer_types, "offer_key")
            .select("receipt_id", *[F.col(f).cast("double").alias(f) for f in SPEND_FEATURES],
                    F.col("spend").cast("double").alias("target"))
            .dropna(subset=SPEND_FEATURES))
    return rows.withColumn("is_test", is_test_row(F.col("receipt_id")))


def fit_spend_model(rows: DataFrame, num_trees: int = 40, max_depth: int = 6,
                    min_instances: int = 20, seed: int = 42) -> DataFrame:
    """A regression forest of averaged leaf means, so predictions are never negative.

    Shallow trees with a minimum leaf size keep the variance low: the target is
    noisy spend, and the model must beat predicting the training mean on held-out rows.
    The rows are written once, and training and scoring both read them from there.
    """
    path = run_dir(rows.sparkSession, "fit_spend_model")
    rows.write.parquet(path)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
    train = assemble(rows.where(~F.col("is_test")), SPEND_FEATURES).select("target", "features")
    model = RandomForestRegressor(labelCol="target", featuresCol="features", numTrees=num_trees,
                                  maxDepth=max_depth, minInstancesPerNode=min_instances,
                                  featureSubsetStrategy="all", seed=seed).fit(train)
    scored = model.transform(assemble(rows, SPEND_FEATURES))
    return scored.select("receipt_id", "is_test",
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_spend"))
