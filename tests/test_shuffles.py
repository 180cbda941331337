"""Steps shared by many jobs move the log as seldom as they can."""

from pyspark.sql import functions as F

from promolens.ml.spend_model import SPEND_FEATURES, fit_spend_model
from promolens.plans import attribution, campaigns, events
from promolens.sources import load_inputs


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_hourly_purchases_are_shuffled_once(spark, tiny_dir):
    assert exchanges(events.hourly_purchases(load_inputs(spark, tiny_dir).offer_events)) == 1


def test_receipts_and_their_responses_are_shuffled_once_by_customer_and_offer(spark, tiny_dir):
    i = load_inputs(spark, tiny_dir)
    assert exchanges(attribution.receipt_hours(events.offer_log(i.offer_events), F.broadcast(i.offers))) == 1


def test_a_ten_day_window_is_copied_into_few_buckets(spark):
    copies = spark.range(0, 720, 6).select("id", attribution._buckets(F.col("id"), F.col("id") + 240)).groupBy("id").count()
    assert copies.agg(F.max("count")).first()[0] <= 3


def test_spending_in_windows_moves_receipts_and_purchases_once(spark, tiny_dir):
    i = load_inputs(spark, tiny_dir)
    assert exchanges(attribution.window_spend(i.offer_events, F.broadcast(i.offers))) == 2


def test_lift_and_incremental_spend_move_receipts_and_purchases_once(spark, tiny_dir):
    i = load_inputs(spark, tiny_dir)
    for job in (campaigns.segment_offer_lift, attribution.incremental_spend_by_segment):
        plan = job(i.offer_events, i.offers, i.profiles)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("REPARTITION_BY_COL") == 2
        assert plan.count("offer_events.parquet") <= 3  # the third is for the length of the log


def test_the_joined_log_is_shuffled_once(spark, tiny_dir):
    i = load_inputs(spark, tiny_dir)
    joined = events.joined_log(i.offer_events, F.broadcast(i.offers), i.profiles.hint("merge"))
    assert exchanges(joined) == 2  # the log and the profiles


def test_spend_rows_are_worked_out_once_for_training_and_scoring(spark):
    rows = spark.range(200).select(F.col("id").alias("receipt_id"), *[(F.col("id") % 3).cast("double").alias(f) for f in SPEND_FEATURES],
                                   (F.col("id") % 3).cast("double").alias("target"), (F.col("id") % 4 == 0).alias("is_test"))
    found = fit_spend_model(rows.repartition("receipt_id"), num_trees=2)
    assert exchanges(found) == 0 and found.count() == 200
