"""What was known when an offer was sent, how spending moves around it, and which responses reports leave out.

The log is summed per customer and hour before anything meets a receipt, so the work per
customer is bounded by the hours of the test, however busy an account is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens import DEFAULT_AS_OF
from promolens.functions import payload
from promolens.functions.bins import encode
from promolens.functions.vocab import (
    AGE_UNKNOWN, EVENT_COMPLETED, EVENT_RECEIVED, EVENT_TRANSACTION, EVENT_VIEWED, TEST_HOURS, TEST_START,
)
from promolens.plans.attribution import (
    FUNNEL_CORE_SQL, PURCHASES_SQL, funnel_with_offer, purchases_in_intervals,
)
from promolens.plans.cleaning import CLEAN_EVENTS_SQL, CLEAN_PROFILES_SQL, clean_events, clean_profiles
from promolens.plans.events import hourly_purchases

DAYS_AROUND = 7
KINDS = [*enumerate([EVENT_RECEIVED, EVENT_VIEWED, EVENT_COMPLETED, EVENT_TRANSACTION], 1)]


def _known_by_hour(events: DataFrame) -> DataFrame:
    """Events per customer, kind and hour from which they are known; receipts also per offer."""
    logged_h = F.floor((F.unix_micros("logged_at") - F.unix_micros(F.to_timestamp(F.lit(TEST_START)))) / F.lit(3_600_000_000))
    value = F.col("value")
    is_receipt = (F.col("event") == EVENT_RECEIVED) & F.col("event_id").isNotNull()
    log = events.where(F.col("event").isin([label for _, label in KINDS]) & F.col("person").isNotNull()).select(
        "event_id", "person", encode(F.col("event"), KINDS).alias("kind"), "time", (F.greatest("time", logged_h) + 1).cast("long").alias("hour"),
        payload.amount(value).alias("amount"), F.when(is_receipt, payload.offer_key(value)).alias("offer_key"))
    # Dealt by hour, so that copies of a row and the rows of an hour meet in one shuffle, and a busy account in many tasks.
    return log.repartition("person", "hour").distinct().groupBy("person", "hour", "kind", "offer_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.max("time").alias("time"))


def receipt_history_features(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Each receipt with what the log knew of its customer when the offer was sent, and whether it influenced them.

    An event is known from the first whole hour after both it and its logging, so late
    rows only count for offers sent after they arrived. Receipts are sorted in among the known hours of
    their customer, so that running totals reach them without a join.
    """
    receipts = funnel_with_offer(events, offers).select(
        "receipt_id", "person", "offer_key", F.col("start_h").alias("hour"), "influenced")
    timeline = _known_by_hour(events).unionByName(receipts, allowMissingColumns=True)

    def so_far(total, column: str, *by: str, event: str | None = None):
        of_kind = F.when(encode(F.lit(event), KINDS) == F.col("kind"), F.col(column)) if event else F.col(column)
        rows = Window.partitionBy("person", *by).orderBy("hour").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return total(of_kind).over(rows)

    count = lambda *by, event=None: F.coalesce(so_far(F.sum, "n", *by, event=event), F.lit(0))
    known = timeline.select(
        "receipt_id", "person", "offer_key", "hour", "n", count(event=EVENT_RECEIVED).alias("n_received"),
        count(event=EVENT_VIEWED).alias("n_viewed"), count(event=EVENT_COMPLETED).alias("n_completed"),
        count(event=EVENT_TRANSACTION).alias("n_purchases"),
        F.coalesce(so_far(F.sum, "amount", event=EVENT_TRANSACTION), F.lit(0)).cast(payload.MONEY).alias("total_spend"),
        (F.col("hour") - so_far(F.max, "time", event=EVENT_TRANSACTION)).alias("hours_since_purchase"), "influenced")
    # What is left is receipts, and the hours from which earlier receipts are known.
    return known.where(F.col("offer_key").isNotNull()).withColumn("n_same_offer", count("offer_key")).where(
        F.col("influenced").isNotNull()).select(
        "receipt_id", "person", "offer_key", F.col("hour").alias("start_h"), "n_received", "n_viewed", "n_completed",
        "n_same_offer", "n_purchases", "total_spend", "hours_since_purchase", "influenced")


def spend_around_receipt(events: DataFrame, offers: DataFrame, around: int = DAYS_AROUND) -> DataFrame:
    """Mean spending per day from a week before an offer to a week after it, for receipts that were viewed or not.

    Only days that lie wholly in the test count. Receipts that came with another one in the same hour are left out.
    """
    lone = (funnel_with_offer(events, offers).join(offers.select(F.col("id").alias("offer_key"), "duration"), "offer_key")
            .groupBy("person", "start_h").agg(F.count("*").alias("n"), F.min(F.struct("receipt_id", "offer_key", "viewed", "duration")).alias("r"))
            .where("n = 1").select("person", "start_h", "r.*")
            .withColumn("last_day", F.ceil(F.col("duration") + around).cast("int") - 1))
    inside = (F.col("start_h") + 24 * F.col("day") >= 0) & (F.col("start_h") + 24 * (F.col("day") + 1) <= TEST_HOURS)
    by = ["offer_key", "viewed", "day"]
    sent = (lone.groupBy("offer_key", "viewed", "start_h", "last_day").agg(F.count("*").alias("n"))
            .withColumn("day", F.explode(F.sequence(F.lit(-around), "last_day"))).where(inside)
            .groupBy(*by).agg(F.sum("n").alias("n_receipts")))
    spans = lone.select(F.col("receipt_id").alias("interval_id"), "person", (F.col("start_h") - 24 * around).alias("lo"),
                        (F.col("start_h") + 24 * (F.col("last_day") + 1) - 1).alias("hi"), "start_h", "offer_key", "viewed")
    bought = (purchases_in_intervals(spans, hourly_purchases(events), extra=("start_h", "offer_key", "viewed"))
              .withColumn("day", F.floor((F.col("time") - F.col("start_h")) / 24).cast("int")).where(inside)
              .groupBy("person", "interval_id", *by).agg(F.sum("amount").alias("amount"))
              .groupBy(*by).agg(F.count("*").alias("n_buying"), F.sum("amount").alias("amount")))
    return sent.join(bought, by, "left").select(
        *by, "n_receipts", F.coalesce("n_buying", F.lit(0)).alias("n_buying"),
        (F.coalesce("amount", F.lit(0)).cast("double") / F.col("n_receipts")).alias("mean_spend"))


def response_loss_report(events: DataFrame, offers: DataFrame, profiles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Views and completions by the first reason that keeps them out of the fact table, the kept ones included."""
    ages = profiles.groupBy(F.col("id").alias("person")).agg(F.max(F.col("age") == AGE_UNKNOWN).alias("unknown_age"))
    clean = clean_profiles(profiles, as_of).select("person", F.lit(True).alias("clean"), "age_group", "income_range", "member_type")
    reason = (F.when(F.col("offer_key") == "N/A", "no offer").when(F.col("offer_id").isNull(), "unknown offer")
              .when(F.col("customer_id").isNull(), "no profile").when(F.col("unknown_age"), "unknown age")
              .when(F.col("clean").isNull(), "incomplete profile").when(F.col("age_group").isNull(), "age out of range")
              .when(F.col("income_range").isNull(), "income out of range").when(F.col("member_type").isNull(), "tenure out of range")
              .otherwise("kept"))
    counts = (clean_events(events, offers, profiles).join(ages, "person", "left").join(clean, "person", "left")
              .groupBy("event", reason.alias("reason")).agg(F.count("*").alias("n_events"), F.countDistinct("person").alias("n_customers")))
    return counts.withColumn("share", 100.0 * F.col("n_events") / F.sum("n_events").over(Window.partitionBy("event")))


# -- SQL statements of the same results, used to cross-check the jobs ----------

RECEIPT_HISTORY_FEATURES_SQL = f"""
WITH f AS ({FUNNEL_CORE_SQL}),
e AS (SELECT DISTINCT event_id, person, event, time, epoch_us(logged_at) - epoch_us(TIMESTAMPTZ '2019-09-02 00:00:00+00') AS logged_us,
        coalesce(value['offer_id'], value['offer id']) AS offer_key, try_cast(value['amount'] AS DECIMAL(18,2)) AS amount FROM offer_events)
SELECT f.receipt_id, f.person, f.offer_key, f.start_h,
  count(*) FILTER (WHERE e.event = 'offer received') AS n_received, count(*) FILTER (WHERE e.event = 'offer viewed') AS n_viewed,
  count(*) FILTER (WHERE e.event = 'offer completed') AS n_completed,
  count(*) FILTER (WHERE e.event = 'offer received' AND e.offer_key = f.offer_key) AS n_same_offer,
  count(*) FILTER (WHERE e.event = 'transaction') AS n_purchases,
  CAST(coalesce(sum(e.amount) FILTER (WHERE e.event = 'transaction'), 0) AS DECIMAL(18,2)) AS total_spend,
  f.start_h - max(e.time) FILTER (WHERE e.event = 'transaction') AS hours_since_purchase, f.influenced
FROM f LEFT JOIN e ON e.person = f.person AND e.time < f.start_h AND e.logged_us < f.start_h * 3600000000
GROUP BY f.receipt_id, f.person, f.offer_key, f.start_h, f.influenced
"""

SPEND_AROUND_RECEIPT_SQL = f"""
WITH f AS (SELECT f.*, o.duration, count(*) OVER (PARTITION BY f.person, f.start_h) AS n FROM ({FUNNEL_CORE_SQL}) f JOIN offers o ON o.id = f.offer_key),
d AS (SELECT f.*, CAST(day AS INTEGER) AS day FROM f, range(-7, 60) r(day)
      WHERE n = 1 AND day < duration + 7 AND start_h + 24 * day >= 0 AND start_h + 24 * (day + 1) <= 720),
p AS ({PURCHASES_SQL}),
s AS (SELECT d.receipt_id, d.offer_key, d.viewed, d.day, count(p.event_id) AS n_purchases, coalesce(sum(p.amount), 0) AS amount
      FROM d LEFT JOIN p ON p.person = d.person AND p.time >= d.start_h + 24 * d.day AND p.time < d.start_h + 24 * (d.day + 1)
      GROUP BY d.receipt_id, d.offer_key, d.viewed, d.day)
SELECT offer_key, viewed, day, count(*) AS n_receipts, count(*) FILTER (WHERE n_purchases > 0) AS n_buying,
  CAST(sum(amount) AS DOUBLE) / count(*) AS mean_spend FROM s GROUP BY offer_key, viewed, day
"""

RESPONSE_LOSS_REPORT_SQL = f"""
WITH e AS ({CLEAN_EVENTS_SQL}), p AS ({CLEAN_PROFILES_SQL}),
t AS (SELECT e.event, e.person, CASE WHEN e.offer_key = 'N/A' THEN 'no offer' WHEN e.offer_id IS NULL THEN 'unknown offer'
        WHEN e.customer_id IS NULL THEN 'no profile' WHEN e.person IN (SELECT id FROM profiles WHERE age = 118) THEN 'unknown age'
        WHEN p.person IS NULL THEN 'incomplete profile' WHEN p.age_group IS NULL THEN 'age out of range'
        WHEN p.income_range IS NULL THEN 'income out of range' WHEN p.member_type IS NULL THEN 'tenure out of range' ELSE 'kept' END AS reason
      FROM e LEFT JOIN p ON p.person = e.person)
SELECT event, reason, count(*) AS n_events, count(DISTINCT person) AS n_customers,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY event) AS share FROM t GROUP BY event, reason
"""
