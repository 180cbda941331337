"""What was known at each receipt, spending around it, and lost responses, against their SQL statements."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from promolens import jobs
from promolens.plans import history
from promolens.sources import OFFER_EVENTS_SCHEMA, OFFERS_SCHEMA, load_inputs
from tests.oracle import check

CASES = [
    ("receipt_history_features", history.RECEIPT_HISTORY_FEATURES_SQL, ["receipt_id"]),
    ("spend_around_receipt", history.SPEND_AROUND_RECEIPT_SQL, ["offer_key", "viewed", "day"]),
    ("response_loss_report", history.RESPONSE_LOSS_REPORT_SQL, ["event", "reason"]),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert check(getattr(jobs, name)(spark, data_dir), sql, data_dir, key) > 0


def test_later_rows_change_nothing_but_the_label(spark, tiny_dir):
    i = load_inputs(spark, tiny_dir)
    early = i.offer_events.where((F.col("time") < 300) & (F.col("logged_at") < "2019-09-14 12:00:00"))  # up to hour 300
    features = lambda events: {tuple(r) for r in history.receipt_history_features(events, i.offers)
                               .where("start_h < 300").drop("influenced").collect()}
    assert features(early) <= features(i.offer_events)


def test_features_read_the_log_twice_and_join_no_receipts(spark, tiny_dir):
    i = load_inputs(spark, tiny_dir)
    plan = history.receipt_history_features(i.offer_events, F.broadcast(i.offers))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("offer_events.parquet") == 2  # for the funnel and for what was known
    assert plan.count("Exchange hashpartitioning") == 3 and "SortMergeJoin" not in plan


def test_features_of_odd_rows(spark):
    # A made-up log: copies, missing customers, offers and ids, a late row, and two receipts in an hour.
    at = lambda hour: dt.datetime(2019, 9, 2, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    sent = lambda i, person, hour, key: (i, person, "offer received", hour, {"offer_id": key} if key else {}, at(hour))
    bought = lambda i, hour, amount, logged: (i, "c", "transaction", hour, {"amount": amount}, at(logged))
    rows = [sent(1, "c", 0, "o"), sent(2, "c", 5, "o"), sent(3, "c", 5, "o"), sent(4, "c", 9, "p"), sent(5, None, 9, "o"),
            sent(6, "c", 6, None), sent(7, "c", 7, "unknown"), sent(None, "c", 6, "o"), sent(8, "c", 20, "o"),
            bought(10, 3, "2.50", 3), bought(11, 4, "1.00", 12), bought(12, 5, "text", 5)]
    events = spark.createDataFrame(rows + rows[:2] + rows[-3:], OFFER_EVENTS_SCHEMA)
    offers = spark.createDataFrame([("o", "bogo", 5, 5, 2.0, ["web"]), ("p", "discount", 5, 5, 1.0, ["web"])], OFFERS_SCHEMA)
    found = {r.receipt_id: (r.n_received, r.n_same_offer, r.n_purchases, float(r.total_spend), r.hours_since_purchase)
             for r in history.receipt_history_features(events, offers).collect()}
    assert found == {1: (0, 0, 0, 0.0, None), 2: (1, 1, 1, 2.5, 2), 3: (1, 1, 1, 2.5, 2), 4: (6, 0, 2, 2.5, 4), 8: (7, 3, 3, 3.5, 15)}
    assert history.receipt_history_features(events.where("false"), offers).count() == 0


def test_kept_responses_are_the_facts(spark, tiny_dir):
    kept = jobs.response_loss_report(spark, tiny_dir).where("reason = 'kept'").agg(F.sum("n_events")).first()[0]
    assert kept == jobs.build_fact(spark, tiny_dir).count()
