"""Response models: SQL checks where the result is fixed, laws and planted signals elsewhere."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolens import jobs
from promolens.operators.encoding import RangeScaler, RangeScalerModel
from promolens.plans import attribution, cleaning
from promolens.sources import load_inputs


def _labelled(spark, sf_dir, name):
    out = getattr(jobs, name)(spark, sf_dir)
    labels = jobs.feature_table(spark, sf_dir).select("event_id", "label")
    return out.join(labels, "event_id")


def _acc(df, test):
    return df.where(F.col("is_test") == test).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def test_split_is_about_a_quarter(spark, sf_dir):
    share = jobs.train_test_split(spark, sf_dir).agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.22 < share < 0.28


def test_decision_tree_laws(spark, sf_dir):
    df = _labelled(spark, sf_dir, "fit_decision_tree")
    assert _acc(df, False) >= 0.999 and _acc(df, True) >= 0.99


def test_random_forest_laws(spark, sf_dir):
    df = _labelled(spark, sf_dir, "fit_random_forest")
    lo, hi = df.agg(F.min("prediction"), F.max("prediction")).first()
    assert 1.0 <= lo and hi <= 2.0
    t = df.where("is_test").agg(F.avg((F.col("label") - F.col("prediction")) ** 2),
                                F.var_pop("label")).first()
    assert 1 - t[0] / t[1] >= 0.95


def test_svm_rff_parity_accuracy(spark, sf_dir):
    assert _acc(_labelled(spark, sf_dir, "fit_svm_rff"), True) >= 0.95


def test_knn_approx_agrees_with_exact(spark, sf_dir):
    exact = jobs.knn_exact(spark, sf_dir)
    approx = jobs.knn_approx(spark, sf_dir)
    j = exact.join(approx.withColumnRenamed("prediction", "p2"), "event_id")
    assert j.count() == exact.count()
    agree = j.agg(F.avg((F.col("prediction") == F.col("p2")).cast("double"))).first()[0]
    assert agree >= 0.95


def _toy(spark, rows):
    return spark.createDataFrame(rows, "event_id long, label int, a double, b double, c double, is_test boolean")


def _two_clusters(spark):
    # Made-up points: two far-apart clusters plus a constant column.
    rng = np.random.default_rng(0)
    rows = []
    for i in range(200):
        label = 1 + (i % 2)
        centre = 0.0 if label == 1 else 10.0
        rows.append((i, label, float(centre + rng.normal()), float(centre + rng.normal()), 7.0, i % 4 == 0))
    return _toy(spark, rows)


def test_saved_scaler_applies_to_new_rows(spark, tmp_path):
    df = spark.createDataFrame([(1.0, 5, None), (3.0, 5, None), (None, 5, None)], "a double, b int, c double")
    RangeScaler(columns=["a", "b", "c"]).fit(df).save(str(tmp_path / "scaler"))
    new = spark.createDataFrame([(2.0, 9, 1.0), (5.0, None, None)], "a double, b int, c double")
    scaled = RangeScalerModel.load(str(tmp_path / "scaler")).transform(new).collect()
    assert [(r.a, r.b) for r in scaled] == [(0.5, 0.0), (2.0, None)]


def test_spend_model_laws(spark, sf_dir):
    out = jobs.fit_spend_model(spark, sf_dir)
    assert out.where(F.col("predicted_spend") < 0).count() == 0
    from promolens.ml import spend_model
    i = load_inputs(spark, sf_dir)
    people = cleaning.clean_profiles(i.profiles).select("person", "gender", "age_group", "income_range", "member_type")
    types = cleaning.clean_offers(i.offers).select("offer_key", "offer_type")
    rows = spend_model.spend_rows(attribution.window_spend(i.offer_events, i.offers), people, types)
    mean = rows.where(~F.col("is_test")).agg(F.avg("target")).first()[0]
    t = rows.join(out, ["receipt_id", "is_test"]).where("is_test").agg(
        F.avg((F.col("target") - F.col("predicted_spend")) ** 2),
        F.avg((F.col("target") - F.lit(mean)) ** 2)).first()
    assert t[0] < t[1]
