"""Rows that are easy to lose: unsent offers, missing ages, very late events, other time zones.

All rows are made up for the tests.
"""

import datetime as dt

import pytest

from promolens import jobs
from promolens.plans import attribution, audits
from promolens.sources import OFFER_EVENTS_SCHEMA, OFFERS_SCHEMA, PROFILES_SCHEMA, read_table
from promolens.streaming import jobs as streams

START = dt.datetime(2019, 9, 2, tzinfo=dt.timezone.utc)


def _event(i, event, hour, delay_days=0, person="a"):
    return i, person, event, hour, {"offer id": "sent"}, START + dt.timedelta(hours=hour, days=delay_days)


def test_informational_offer_that_was_never_sent_has_zeros(spark):
    offers = spark.createDataFrame([(k, "informational", 0, 0, 3.0, []) for k in ("sent", "unsent")], OFFERS_SCHEMA)
    events = spark.createDataFrame([_event(1, "offer received", 0), _event(2, "offer viewed", 1)], OFFER_EVENTS_SCHEMA)
    rows = {r.offer_key: r[1:4] for r in attribution.informational_influence(events, offers).collect()}
    assert rows == {"sent": (1, 1, 0), "unsent": (0, 0, 0)}


def test_latency_counts_whole_hours_and_skips_completions_without_a_view(spark):
    offers = spark.createDataFrame([("sent", "bogo", 5, 5, 3.0, []), ("unsent", "bogo", 5, 5, 3.0, [])], OFFERS_SCHEMA)
    events = []
    for i, (viewed, completed) in enumerate([(2, 10), (4, 5), (None, 6), (9, 9)]):
        for k, (event, hour) in enumerate([("received", 0), ("viewed", viewed), ("completed", completed)]):
            if hour is not None:
                events.append(_event(10 * i + k, f"offer {event}", hour, person=f"p{i}"))
    found = {r.offer_key: r[2:] for r in attribution.offer_conversion_latency(
        spark.createDataFrame(events, OFFER_EVENTS_SCHEMA), offers).collect()}
    assert found == {"sent": (4, 3, 3, 5.0, 4.0, 3.0, 1.0), "unsent": (0, 0, 0, None, None, None, None)}


def test_oldest_profiles_come_sorted_with_missing_ages_last(spark):
    ages = [("b", None), ("c", 40), ("a", None), ("d", 90)]
    profiles = spark.createDataFrame([(i, a, "F", 1.0, 20180101) for i, a in ages], PROFILES_SCHEMA)
    assert [(r.id, r.position) for r in audits.oldest_profiles(profiles).collect()] == [
        ("d", 1), ("c", 2), ("a", 3), ("b", 4)]


def test_delay_does_not_depend_on_the_session_time_zone(spark):
    events = spark.createDataFrame([_event(1, "offer viewed", 5)], OFFER_EVENTS_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert audits.late_arrival_report(events).first().max_delay_hours == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streamed_counts_keep_rows_that_are_months_behind(spark, tmp_path):
    source, table, progress = (str(tmp_path / x) for x in ("source", "table", "progress"))
    offers = spark.createDataFrame([("sent", "bogo", 5, 5, 3.0, [])], OFFERS_SCHEMA)
    batches = [[_event(1, "offer viewed", 1, 100)], [_event(2, "offer viewed", 2, 101)],
               [_event(3, "offer viewed", 3), _event(1, "offer viewed", 1, 100)]]
    for batch in batches:  # each file is a run of its own, so progress is picked up twice
        spark.createDataFrame(batch, OFFER_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        streams.offer_counts_stream(spark, source, table, progress)
    assert streams.read_offer_counts(spark, table, offers).first().n_viewed == 3


def test_fact_table_is_written(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "fact")
    assert jobs.build_fact(spark, tiny_dir, out=out).count() == spark.read.parquet(out).count() > 0


def test_renamed_column_raises(spark, tmp_path):
    spark.createDataFrame([("a", 1)], "id string, years int").write.parquet(str(tmp_path / "profiles.parquet"))
    with pytest.raises(ValueError, match="lacks the columns"):
        read_table(spark, str(tmp_path), "profiles")
