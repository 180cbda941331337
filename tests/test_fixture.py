"""The hand-written fixture: expected values worked out by hand."""

from decimal import Decimal

from pyspark.sql import functions as F

from promolens.plans import attribution, cleaning, reports
from tests import fixture


def test_clean_offers(spark):
    offers, _, _ = fixture.frames(spark)
    rows = {r.offer_key: r for r in cleaning.clean_offers(offers).collect()}
    assert (rows["ob"].offer_id, rows["ob"].difficulty, rows["ob"].offer_reward,
            rows["ob"].duration_hours) == (1, 0.5, 1.0, 168.0)
    assert (rows["od"].offer_id, rows["od"].difficulty, rows["od"].offer_reward) == (2, 1.0, 0.5)
    assert (rows["oi"].offer_id, rows["oi"].duration_hours) == (3, 72.0)
    assert (rows["oi"].channel_web, rows["oi"].channel_email) == (0, 0)
    assert (rows["ob"].channel_email, rows["ob"].channel_social, rows["ob"].channel_web) == (1, 1, 0)


def test_clean_profiles_bins(spark):
    _, profiles, _ = fixture.frames(spark)
    rows = {r.person: r for r in cleaning.clean_profiles(profiles, "2020-08-01").collect()}
    assert "c3" not in rows
    got = {p: (r.age_group, r.income_range, r.member_type) for p, r in rows.items()}
    assert got == {"c1": (1, 1, 1), "c2": (2, 2, 2), "c4": (3, 2, 2), "c5": (4, 3, 3),
                   "c6": (2, 1, None), "c7": (None, None, None)}
    assert rows["c4"].customer_id == 4  # code 3 stays with the dropped customer


def test_fact_and_reports(spark):
    offers, profiles, events = fixture.frames(spark)
    fact = cleaning.build_fact(offers, profiles, events, "2020-08-01")
    assert sorted(r.event_id for r in fact.collect()) == [2, 4, 7, 8, 12, 16]
    q1 = {r.age_group: r.n_events for r in reports.responses_by_age_group(fact).collect()}
    assert q1 == {1: 2, 2: 2, 3: 1, 4: 1}
    q3 = {r.offer_type: r.n_events for r in reports.offer_type_popularity(fact).collect()}
    assert q3 == {1: 3, 2: 2, 3: 1}
    q4 = {r.income_range: r.n_events for r in reports.responses_by_income_range(fact).collect()}
    assert q4 == {1: 2, 2: 3, 3: 1}
    q5 = {(r.gender_label, r.offer_type_label): r.n_events
          for r in reports.offer_type_by_gender(fact).collect()}
    assert q5 == {("F", "bogo"): 3, ("M", "discount"): 2}


def test_funnel_and_baseline(spark):
    offers, profiles, events = fixture.frames(spark)
    funnel = attribution.offer_funnel(events, offers)
    tot = funnel.agg(F.count("*"), F.count_if("viewed"), F.count_if("completed"),
                     F.count_if("influenced")).first()
    assert tuple(tot) == (6, 5, 2, 1)
    base = attribution.baseline_purchases(events, offers).agg(
        F.sum("n_purchases"), F.sum("amount")).first()
    assert (base[0], base[1]) == (2, Decimal("29.00"))
    windows = {r.receipt_id: r for r in attribution.offer_windows(events, offers).collect()}
    assert windows[14].next_receipt_h == 96 and windows[15].next_receipt_h is None
    spend = {r.receipt_id: r for r in attribution.window_spend(events, offers).collect()}
    assert spend[1].spend == Decimal("12.50") and spend[1].reached_h == 24
    assert spend[5].spend == Decimal("25.75") and spend[5].reached_h == 12
    assert spend[11].reached_h is None
