"""What offers earn: credited purchases, audited completions, lifts and the campaign report."""

import pytest
from pyspark.sql import functions as F

from promolens import jobs
from promolens.plans import attribution, campaigns, events as event_views
from promolens.sources import OFFERS_SCHEMA
from promolens.sources.tables import load_inputs, load_json_inputs, read_json_lines
from tests import fixture
from tests.oracle import check

SEGMENT = ["gender", "age_group", "income_range"]
CASES = [
    ("attribute_purchases", campaigns.ATTRIBUTE_PURCHASES_SQL, ["event_id"]),
    ("completion_audit", campaigns.COMPLETION_AUDIT_SQL, ["event_id"]),
    ("segment_offer_lift", campaigns.SEGMENT_OFFER_LIFT_SQL, [*SEGMENT, "offer_key"]),
    ("offer_holdout_lift", campaigns.OFFER_HOLDOUT_LIFT_SQL, ["wave_h", "offer_key"]),
    ("backtest_recommendations", campaigns.BACKTEST_RECOMMENDATIONS_SQL, ["offer_key", "recommended"]),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert check(getattr(jobs, name)(spark, data_dir), sql, data_dir, key) > 0


def test_report_adds_up_and_repeats(spark, tiny_dir, tmp_path):
    first = jobs.campaign_report(spark, tiny_dir, out=str(tmp_path / "o")).collect()
    facts = spark.read.parquet(str(tmp_path / "o" / "fact"))
    total = facts.count()
    for report in ("age_group", "event", "offer_type", "income_range"):
        assert sum(r.n_events for r in first if r.report == report) == total
    women = facts.where("gender = 1 and offer_type = 1").agg(F.count("*"), F.countDistinct("customer_id")).first()
    row = next(r for r in first if (r.category, r.subcategory) == ("F", "bogo"))
    assert (row.n_events, row.n_customers) == tuple(women) and row.share == round(100 * women[0] / total, 1)
    assert {r.category for r in first if r.report == "gender_offer_type"} == {"F", "M"}
    assert set(jobs.campaign_report(spark, tiny_dir, out=str(tmp_path / "o")).collect()) == set(first)


def test_json_inputs_join_like_the_tables(spark, tiny_dir, tmp_path):
    i, paths = load_inputs(spark, tiny_dir), {}
    for name in ("offers", "profiles", "offer_events"):
        paths[name] = str(tmp_path / name)
        getattr(i, name).write.option("ignoreNullFields", False).json(paths[name])
    j = load_json_inputs(spark, **paths)
    check(event_views.joined_log(j.offer_events, j.offers, j.profiles), event_views.JOINED_LOG_SQL, tiny_dir, ["event_id"])
    i.offers.withColumnRenamed("duration", "days").write.json(str(tmp_path / "renamed"))
    with pytest.raises(ValueError, match="duration"):
        read_json_lines(spark, str(tmp_path / "renamed"), OFFERS_SCHEMA)


def test_incremental_spend_by_hand(spark):
    """c1 is influenced from hour 6 to 24 and buys for 12.50 then; the log ends at hour 100."""
    offers, profiles, events = fixture.frames(spark)
    rows = {(r.gender, r.age_group): r for r in attribution.incremental_spend_by_segment(
        events, offers, profiles, "2020-08-01").collect()}
    c1 = rows[1, 1]
    assert (c1.n_customers, c1.influenced_hours, c1.baseline_hours) == (1, 19, 82)
    assert (c1.influenced_amount, c1.baseline_amount, c1.incremental_amount) == (12.5, 0.0, 12.5)
    # c5 views a copy at hour 100 and never completes it: only the log's last hour counts.
    assert rows[1, 4].influenced_hours == 1


def test_recommendations_without_any_receipt(spark):
    offers, profiles, events = fixture.frames(spark)
    out = attribution.recommend_offer(events.where("false"), offers, profiles, "2020-08-01").collect()
    assert len(out) == 6 and all(r.offer_key is None for r in out)
