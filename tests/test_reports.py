"""Cleaning, fact table and segment reports against their SQL statements."""

import pytest

from promolens import jobs
from promolens.plans import cleaning, reports
from promolens.sources.buckets import open_bucketed
from tests.oracle import check

CASES = [
    ("clean_offers", cleaning.CLEAN_OFFERS_SQL, ["offer_key"]),
    ("customer_codes", cleaning.CUSTOMER_CODES_SQL, ["person"]),
    ("clean_profiles", cleaning.CLEAN_PROFILES_SQL, ["person"]),
    ("clean_events", cleaning.CLEAN_EVENTS_SQL, ["event_id"]),
    ("build_fact", cleaning.BUILD_FACT_SQL, ["event_id"]),
    ("offer_type_by_gender", reports.OFFER_TYPE_BY_GENDER_SQL, ["gender", "offer_type"]),
    ("responses_by_age_group", reports.RESPONSES_BY_AGE_GROUP_SQL, ["age_group"]),
    ("viewed_vs_completed", reports.VIEWED_VS_COMPLETED_SQL, ["event"]),
    ("offer_type_popularity", reports.OFFER_TYPE_POPULARITY_SQL, ["offer_type"]),
    ("responses_by_income_range", reports.RESPONSES_BY_INCOME_RANGE_SQL, ["income_range"]),
    ("responses_by_member_type", reports.RESPONSES_BY_MEMBER_TYPE_SQL, ["member_type"]),
    ("responses_by_membership_year", reports.RESPONSES_BY_MEMBERSHIP_YEAR_SQL, ["membership_year"]),
    ("response_rollup", reports.RESPONSE_ROLLUP_SQL, ["gender", "age_group", "offer_type"]),
    ("gender_distribution", reports.GENDER_DISTRIBUTION_SQL, ["gender"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, sql, key):
    assert check(getattr(jobs, name)(spark, sf_dir), sql, sf_dir, key) > 0


@pytest.mark.parametrize("name,sql,key", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql, key):
    check(getattr(jobs, name)(spark, odd_dir), sql, odd_dir, key)


def test_fact_has_no_nulls_and_unique_events(spark, sf_dir):
    from pyspark.sql import functions as F
    fact = jobs.build_fact(spark, sf_dir)
    assert fact.where(F.greatest(*[F.col(c).isNull().cast("int") for c in fact.columns]) == 1).count() == 0
    assert fact.count() == fact.select("event_id").distinct().count()


def test_stored_facts_join_on_the_customer_without_a_shuffle(spark, tiny_dir, tmp_path):
    fact = jobs.build_fact(spark, tiny_dir, out=str(tmp_path / "fact"))
    again = open_bucketed(spark, str(tmp_path / "fact"), fact.schema, "customer_id", jobs.FACT_BUCKETS)
    people = spark.createDataFrame(jobs.clean_profiles(spark, tiny_dir).select("customer_id", "person").toPandas())
    for table in (fact, again):
        joined = table.join(people.hint("merge"), "customer_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1  # only the customers move
        assert joined.count() == fact.count() > 0
