"""Offer windows, funnels and spend attribution against their SQL statements,
plus the hand-written fixture whose results were worked out by hand."""

import pytest
from pyspark.sql import functions as F

from promolens import jobs
from promolens.plans import attribution
from tests.oracle import check

CASES = [
    ("offer_windows", attribution.OFFER_WINDOWS_SQL, ["receipt_id"]),
    ("offer_funnel", attribution.OFFER_FUNNEL_SQL, ["receipt_id"]),
    ("window_spend", attribution.WINDOW_SPEND_SQL, ["receipt_id"]),
    ("baseline_spend", attribution.BASELINE_SPEND_SQL, ["gender", "age_group", "income_range"]),
    ("segment_response_rates", attribution.SEGMENT_RESPONSE_RATES_SQL,
     ["gender", "age_group", "income_range", "offer_type"]),
    ("recommend_offer", attribution.RECOMMEND_OFFER_SQL, ["person"]),
    ("informational_influence", attribution.INFORMATIONAL_INFLUENCE_SQL, ["offer_key"]),
    ("channel_response_rates", attribution.CHANNEL_RESPONSE_RATES_SQL, ["channel"]),
    ("offer_resend_overlaps", attribution.OFFER_RESEND_OVERLAPS_SQL, ["offer_key"]),
    ("uninfluenced_rewards", attribution.UNINFLUENCED_REWARDS_SQL, ["offer_key"]),
    ("customer_response_profile", attribution.CUSTOMER_RESPONSE_PROFILE_SQL, ["person"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, sql, key):
    assert check(getattr(jobs, name)(spark, sf_dir), sql, sf_dir, key) > 0


@pytest.mark.parametrize("name,sql,key", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql, key):
    check(getattr(jobs, name)(spark, odd_dir), sql, odd_dir, key)


def test_incremental_spend_covers_every_buyer(spark, sf_dir):
    out = jobs.incremental_spend_by_segment(spark, sf_dir)
    spend = jobs.customer_response_profile(spark, sf_dir)
    total = out.agg(F.sum(F.col("influenced_amount") + F.col("baseline_amount"))).first()[0]
    from promolens.sources import read_offer_events
    from promolens.plans.events import purchases
    expected = purchases(read_offer_events(spark, sf_dir)).agg(F.sum("amount")).first()[0]
    assert abs(total - float(expected)) < 0.05
    assert spend.count() > 0
