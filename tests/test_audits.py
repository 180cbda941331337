"""Audits and purchase analyses against their SQL statements; sketches against exact values."""

import pytest
from pyspark.sql import functions as F

from promolens import jobs
from promolens.plans import audits, spend
from promolens.sources import TABLE_SCHEMAS, read_offer_events, read_profiles
from tests.oracle import check, duck

CASES = [
    ("table_shapes", audits.TABLE_SHAPES_SQL, ["table_name"]),
    ("column_info", audits.COLUMN_INFO_SQL, ["table_name", "column_name"]),
    ("null_counts", audits.NULL_COUNTS_SQL, ["table_name", "column_name"]),
    ("repeated_rows_report", audits.REPEATED_ROWS_REPORT_SQL, ["table_name"]),
    ("describe_numeric", audits.DESCRIBE_NUMERIC_SQL, ["table_name", "column_name"]),
    ("distinct_events", audits.DISTINCT_EVENTS_SQL, ["event"]),
    ("event_type_counts", audits.EVENT_TYPE_COUNTS_SQL, ["event"]),
    ("age_histogram", audits.AGE_HISTOGRAM_SQL, ["bin"]),
    ("amount_histogram", audits.AMOUNT_HISTOGRAM_SQL, ["bin"]),
    ("profile_preview", audits.PROFILE_PREVIEW_SQL, ["position"]),
    ("sentinel_audit", audits.SENTINEL_AUDIT_SQL, ["column_name"]),
    ("payload_keys", audits.PAYLOAD_KEYS_SQL, ["key"]),
    ("late_arrival_report", audits.LATE_ARRIVAL_REPORT_SQL, ["day"]),
    ("customer_spend", spend.CUSTOMER_SPEND_SQL, ["person"]),
    ("top_transaction_by_gender", spend.TOP_TRANSACTION_BY_GENDER_SQL, ["gender"]),
    ("income_vs_spend", spend.INCOME_VS_SPEND_SQL, ["income_range"]),
    ("age_vs_total_spend", spend.AGE_VS_TOTAL_SPEND_SQL, ["age_group"]),
    ("rewards_paid_by_offer", spend.REWARDS_PAID_BY_OFFER_SQL, ["offer_key"]),
    ("daily_event_counts", spend.DAILY_EVENT_COUNTS_SQL, ["day", "event"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, sql, key):
    assert check(getattr(jobs, name)(spark, sf_dir), sql, sf_dir, key) > 0


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql, key):
    check(getattr(jobs, name)(spark, odd_dir), sql, odd_dir, key)


def test_oldest_profiles_positions(spark, sf_dir):
    out = jobs.oldest_profiles(spark, sf_dir)
    rows = out.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    con = duck(sf_dir)
    expected = con.execute(audits.OLDEST_PROFILES_SQL + " ORDER BY position").fetchall()
    assert [(r.id, r.age) for r in rows] == [(e[0], e[1]) for e in expected]


def _rank_ok(sorted_vals, value, p, tol=0.01):
    n = len(sorted_vals)
    target = p * (n - 1)
    ranks = [i for i, v in enumerate(sorted_vals) if v == value]
    return ranks and min(abs(r - target) for r in ranks) <= tol * n + 1


def test_describe_numeric_approx_ranks(spark, sf_dir):
    out = {(r.table_name, r.column_name): r for r in jobs.describe_numeric_approx(spark, sf_dir).collect()}
    times = sorted(r.time for r in read_offer_events(spark, sf_dir).select("time").collect())
    row = out[("offer_events", "time")]
    assert row["count"] == len(times)
    for p, v in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
        assert _rank_ok(times, v, p)
    exact = {(r.table_name, r.column_name): r for r in jobs.describe_numeric(spark, sf_dir).collect()}
    for k, r in exact.items():
        assert out[k]["count"] == r["count"] and out[k].max == r.max


def test_approx_amount_quantiles_ranks(spark, sf_dir):
    out = {r.gender: r for r in jobs.approx_amount_quantiles(spark, sf_dir).collect()}
    events, profiles = read_offer_events(spark, sf_dir), read_profiles(spark, sf_dir)
    from promolens.plans.events import purchases
    buys = purchases(events).join(profiles.where(F.col("gender").isin("F", "M", "O"))
                                  .select(F.col("id").alias("person"), "gender").distinct(), "person")
    for g, r in out.items():
        vals = sorted(float(x.amount) for x in buys.where(F.col("gender") == g).collect()
                      if x.amount is not None)
        assert r.n == buys.where(F.col("gender") == g).count()
        for p, v in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)]:
            assert _rank_ok(vals, v, p)


def test_approx_distinct_viewers_within_5_percent(spark, sf_dir):
    con = duck(sf_dir)
    exact = dict(con.execute("""
        SELECT offer_key, count(DISTINCT person) FROM (
          SELECT DISTINCT event_id, person, coalesce(value['offer_id'], value['offer id']) AS offer_key
          FROM offer_events WHERE event = 'offer viewed') v JOIN offers o ON o.id = v.offer_key
        GROUP BY offer_key""").fetchall())
    out = {r.offer_key: r.approx_viewers for r in jobs.approx_distinct_viewers(spark, sf_dir).collect()}
    assert set(out) == set(exact)
    for k, v in exact.items():
        assert abs(out[k] - v) <= 0.05 * v


def test_audits_report_tables_as_stored(spark, tiny_dir, tmp_path):
    # The offers once more, with a made-up extra column in front and two columns in another order.
    for name in TABLE_SCHEMAS:
        stored = spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        if name == "offers":
            stored = stored.select(F.lit(None).cast("string").alias("note"), "reward", "id", "offer_type", "difficulty", "duration", "channels")
        stored.write.parquet(str(tmp_path / f"{name}.parquet"))
    shapes = {r.table_name: r.n_columns for r in jobs.table_shapes(spark, str(tmp_path)).collect()}
    assert shapes["offers"] == 7
    info = {r.position: r.column_name for r in jobs.column_info(spark, str(tmp_path)).where("table_name = 'offers'").collect()}
    assert [info[i] for i in (1, 2, 3)] == ["note", "reward", "id"]
    missing = {r.column_name: r.n_missing for r in jobs.null_counts(spark, str(tmp_path)).where("table_name = 'offers'").collect()}
    assert missing["note"] == 12
