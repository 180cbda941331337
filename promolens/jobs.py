"""Runnable jobs: each takes ``(spark, data_dir)``, reads the input tables in
``data_dir`` with declared schemas and returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
:mod:`promolens.plans`, :mod:`promolens.ml` and :mod:`promolens.streaming`.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from promolens import DEFAULT_AS_OF
from promolens.ml import compare, features, influence, knn, models, spend_model
from promolens.plans import attribution, audits, campaigns, cleaning, history, ingest, reports, spend
from promolens.session import cut_lineage, run_dir
from promolens.streaming import jobs as streams
from promolens.sources import parts
from promolens.sources import (
    TABLE_KEYS, TABLE_SCHEMAS, load_inputs, read_offer_events, read_profiles, read_table,
)
from promolens.sources.buckets import write_bucketed
from promolens.sources.tables import read_stored, table_path


FACT_BUCKETS = 16  # for larger logs, so many that a bucket fits an executor


def _fact(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return cleaning.build_fact(i.offers, i.profiles, i.offer_events, as_of)


# -- cleaning ---------------------------------------------------------------

def clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_offers(load_inputs(spark, data_dir).offers)


def customer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.customer_codes(read_profiles(spark, data_dir))


def clean_profiles(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return cleaning.clean_profiles(read_profiles(spark, data_dir), as_of)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return cleaning.clean_events(i.offer_events, i.offers, i.profiles)


def build_fact(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
               out: str | None = None) -> DataFrame:
    """Write the fact table to ``out`` (a new folder by default), in buckets of customers, and return the stored table."""
    return write_bucketed(_fact(spark, data_dir, as_of), out or run_dir(spark, "build_fact"), "customer_id", FACT_BUCKETS)


# -- reports ----------------------------------------------------------------

def offer_type_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.offer_type_by_gender(_fact(spark, data_dir))


def responses_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.responses_by_age_group(_fact(spark, data_dir))


def viewed_vs_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.viewed_vs_completed(_fact(spark, data_dir))


def offer_type_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.offer_type_popularity(_fact(spark, data_dir))


def responses_by_income_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.responses_by_income_range(_fact(spark, data_dir))


def responses_by_member_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.responses_by_member_type(_fact(spark, data_dir))


def responses_by_membership_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.responses_by_membership_year(_fact(spark, data_dir))


def response_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.response_rollup(_fact(spark, data_dir))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gender_distribution(read_profiles(spark, data_dir))


# -- attribution ------------------------------------------------------------

def _attr(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        i = load_inputs(spark, data_dir)
        return getattr(attribution, name)(i.offer_events, i.offers)
    job.__name__ = name
    job.__doc__ = getattr(attribution, name).__doc__
    return job


def _attr_seg(name: str):
    def job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
        i = load_inputs(spark, data_dir)
        return getattr(attribution, name)(i.offer_events, i.offers, i.profiles, as_of)
    job.__name__ = name
    job.__doc__ = getattr(attribution, name).__doc__
    return job


offer_windows = _attr("offer_windows")
offer_funnel = _attr("offer_funnel")
window_spend = _attr("window_spend")
informational_influence = _attr("informational_influence")
channel_response_rates = _attr("channel_response_rates")
offer_resend_overlaps = _attr("offer_resend_overlaps")
offer_conversion_latency = _attr("offer_conversion_latency")
uninfluenced_rewards = _attr("uninfluenced_rewards")
customer_response_profile = _attr("customer_response_profile")
baseline_spend = _attr_seg("baseline_spend")
segment_response_rates = _attr_seg("segment_response_rates")
recommend_offer = _attr_seg("recommend_offer")
incremental_spend_by_segment = _attr_seg("incremental_spend_by_segment")


# -- what offers earn ---------------------------------------------------------

def attribute_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return campaigns.attribute_purchases(i.offer_events, i.offers)


def completion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return campaigns.completion_audit(i.offer_events, i.offers)


def segment_offer_lift(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return campaigns.segment_offer_lift(i.offer_events, i.offers, i.profiles, as_of)


def offer_holdout_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return campaigns.offer_holdout_lift(i.offer_events, i.offers, i.profiles)


def backtest_recommendations(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return campaigns.backtest_recommendations(i.offer_events, i.offers, i.profiles, as_of)


# -- around each receipt -------------------------------------------------------

def receipt_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return history.receipt_history_features(i.offer_events, i.offers)


def spend_around_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return history.spend_around_receipt(i.offer_events, i.offers)


def response_loss_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return history.response_loss_report(i.offer_events, i.offers, i.profiles, as_of)


# -- audits -----------------------------------------------------------------

def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_stored(spark, data_dir, name) for name in TABLE_SCHEMAS}


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.table_shapes(_raw_tables(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.column_info(_raw_tables(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.null_counts(_raw_tables(spark, data_dir))


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.repeated_rows_report(_raw_tables(spark, data_dir), TABLE_KEYS)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return audits.describe_numeric(i.offers, i.profiles)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return audits.describe_numeric_approx(i.offers, i.profiles, i.offer_events)


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.distinct_events(read_offer_events(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.event_type_counts(read_offer_events(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.age_histogram(read_profiles(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.amount_histogram(read_offer_events(spark, data_dir))


def oldest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.oldest_profiles(read_profiles(spark, data_dir))


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.profile_preview(read_profiles(spark, data_dir))


def sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.sentinel_audit(read_profiles(spark, data_dir))


def payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.payload_keys(read_offer_events(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_arrival_report(read_offer_events(spark, data_dir))


# -- spend ------------------------------------------------------------------

def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.customer_spend(read_offer_events(spark, data_dir))


def _ev_prof(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        i = load_inputs(spark, data_dir)
        return getattr(spend, name)(i.offer_events, i.profiles)
    job.__name__ = name
    job.__doc__ = getattr(spend, name).__doc__
    return job


def _ev_off(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        i = load_inputs(spark, data_dir)
        return getattr(spend, name)(i.offer_events, i.offers)
    job.__name__ = name
    job.__doc__ = getattr(spend, name).__doc__
    return job


top_transaction_by_gender = _ev_prof("top_transaction_by_gender")
income_vs_spend = _ev_prof("income_vs_spend")
age_vs_total_spend = _ev_prof("age_vs_total_spend")
approx_amount_quantiles = _ev_prof("approx_amount_quantiles")
rewards_paid_by_offer = _ev_off("rewards_paid_by_offer")
approx_distinct_viewers = _ev_off("approx_distinct_viewers")


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.daily_event_counts(read_offer_events(spark, data_dir))


# -- response models --------------------------------------------------------

def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_table(_fact(spark, data_dir))


def feature_table_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_table_leak_free(_fact(spark, data_dir))


def _split_features(spark: SparkSession, data_dir: str, leak_free: bool = False) -> DataFrame:
    fact = _fact(spark, data_dir)
    table = features.feature_table_leak_free(fact) if leak_free else features.feature_table(fact)
    return features.train_test_split(table)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_features(spark, data_dir).select("event_id", "is_test")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.scale_features(cut_lineage(_split_features(spark, data_dir)))


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fit_decision_tree(_split_features(spark, data_dir), features.PARITY_FEATURES)


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fit_naive_bayes(_split_features(spark, data_dir), features.PARITY_FEATURES)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fit_random_forest(_split_features(spark, data_dir), features.PARITY_FEATURES)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fit_logistic(_split_features(spark, data_dir), features.PARITY_FEATURES)


def fit_svm_rff(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fit_svm_rff(_split_features(spark, data_dir), features.PARITY_FEATURES)


def knn_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn.knn_exact(_split_features(spark, data_dir), features.PARITY_FEATURES)


def knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn.knn_approx(_split_features(spark, data_dir), features.PARITY_FEATURES)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six models on both feature sets; each set is worked out once for all its models."""
    sets = {
        "parity": (cut_lineage(_split_features(spark, data_dir)), features.PARITY_FEATURES),
        "leak_free": (cut_lineage(_split_features(spark, data_dir, leak_free=True)), features.LEAK_FREE_FEATURES),
    }
    return compare.compare_models(sets)


def fit_spend_model(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = load_inputs(spark, data_dir)
    people = cleaning.clean_profiles(i.profiles, as_of).select(
        "person", "gender", "age_group", "income_range", "member_type")
    types = cleaning.clean_offers(i.offers).select("offer_key", "offer_type")
    rows = spend_model.spend_rows(attribution.window_spend(i.offer_events, i.offers), people, types)
    return spend_model.fit_spend_model(rows)


def predict_influence(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                      out: str | None = None) -> DataFrame:
    """Learn who is influenced by which offer, save the model to ``out`` and score everyone with it."""
    i = load_inputs(spark, data_dir)
    people = cleaning.clean_profiles(i.profiles, as_of)
    funnel = attribution.offer_funnel(i.offer_events, i.offers)
    out = out or run_dir(spark, "predict_influence")
    influence.train_influence(influence.receipts_to_learn(funnel, people, i.offers)).save(out)
    return influence.predict_influence(PipelineModel.load(out), people, i.offers)


# -- validated ingestion ------------------------------------------------------

def _write_ingested(result, out: str) -> DataFrame:
    with ingest.checked_once(result):
        result.accepted.write.mode("overwrite").parquet(f"{out}/accepted")
        result.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    spark = result.accepted.sparkSession
    return spark.read.parquet(f"{out}/accepted")


def ingest_offers(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate the catalogue; write accepted offers and the quarantine; return the table."""
    out = out or run_dir(spark, "ingest_offers")
    return _write_ingested(ingest.validate_offers(read_table(spark, data_dir, "offers")), out)


def ingest_profiles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "ingest_profiles")
    return _write_ingested(ingest.validate_profiles(read_profiles(spark, data_dir)), out)


def ingest_offer_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "ingest_offer_events")
    return _write_ingested(ingest.validate_offer_events(read_offer_events(spark, data_dir)), out)


def parse_transcript_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "parse_transcript_lines")
    return _write_ingested(ingest.parse_feed_lines(read_table(spark, data_dir, "transcript_lines")), out)


def merge_transcript_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Accepted log plus new feed events, upserted by event_id into a parts table.

    The log is written as part ``log`` and the feed as part ``feed``; running
    the merge again (or after a stop) rewrites the same parts with the same rows.
    """
    out = out or run_dir(spark, "merge_transcript_feed")
    table = f"{out}/events"
    log = ingest.validate_offer_events(read_offer_events(spark, data_dir))
    parts.write_part(ingest.with_source(log.accepted), table, "log")
    log.quarantine.write.mode("overwrite").parquet(f"{out}/log_quarantine")
    feed = ingest.parse_feed_lines(read_table(spark, data_dir, "transcript_lines"))
    with ingest.checked_once(feed):
        feed.quarantine.write.mode("overwrite").parquet(f"{out}/feed_quarantine")
        ingest.upsert_feed(spark, table, feed.accepted, "feed")
    return ingest.read_merged(spark, table)


def campaign_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                    out: str | None = None) -> DataFrame:
    """From raw deliveries to the answers: ingest, merge the later feed, store the facts once, report.

    Every step writes below ``out``; running it again on the same deliveries gives the same tables.
    """
    out = out or run_dir(spark, "campaign_report")
    offers = ingest_offers(spark, data_dir, f"{out}/offers")
    profiles = ingest_profiles(spark, data_dir, f"{out}/profiles")
    log = merge_transcript_feed(spark, data_dir, f"{out}/log")
    fact = cleaning.build_fact(offers, ingest.as_delivered_profiles(profiles), ingest.as_delivered_events(log), as_of)
    fact.write.mode("overwrite").parquet(f"{out}/fact")
    return campaigns.campaign_report(spark.read.schema(fact.schema).parquet(f"{out}/fact"))


# -- streaming ----------------------------------------------------------------
# Each job streams the table's files from the data folder, runs until every
# available file is processed, and returns the sink's current table.

def stream_ingest_offer_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_ingest_offer_events")
    streams.ingest_log_stream(spark, table_path(data_dir, "offer_events"), f"{out}/events",
                              f"{out}/quarantine", f"{out}/_checkpoint")
    return streams.read_accepted(spark, f"{out}/events")


def stream_hourly_event_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_hourly_event_counts")
    streams.hourly_counts_stream(spark, table_path(data_dir, "offer_events"), f"{out}/counts",
                                 f"{out}/late", f"{out}/_checkpoint")
    streams.close_hourly_counts(spark, f"{out}/counts", f"{out}/_checkpoint")
    return streams.read_hourly_counts(spark, f"{out}/counts")


def stream_offer_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_offer_counts")
    streams.offer_counts_stream(spark, table_path(data_dir, "offer_events"), f"{out}/counts",
                                f"{out}/_checkpoint")
    return streams.read_offer_counts(spark, f"{out}/counts", read_table(spark, data_dir, "offers"))


def stream_customer_spend(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_customer_spend")
    streams.customer_spend_stream(spark, table_path(data_dir, "offer_events"), f"{out}/spend",
                                  f"{out}/_checkpoint")
    return streams.read_customer_spend(spark, f"{out}/spend")


def stream_offer_funnel(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_offer_funnel")
    streams.offer_funnel_stream(spark, table_path(data_dir, "offer_events"),
                                read_table(spark, data_dir, "offers"), f"{out}/funnel",
                                f"{out}/_checkpoint")
    return streams.read_offer_funnel(spark, f"{out}/funnel")


def stream_merge_transcript_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_merge_transcript_feed")
    log = ingest_offer_events(spark, data_dir, out=f"{out}/log")
    streams.merge_feed_stream(spark, log, table_path(data_dir, "transcript_lines"), f"{out}/feed",
                              f"{out}/feed_quarantine", f"{out}/_checkpoint")
    return streams.read_merged_feed(spark, log, f"{out}/feed")
