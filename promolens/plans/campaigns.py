"""What offers earn: credited purchases, audited rewards, lift over customers without the offer,
and the campaign report.

Work per customer stays bounded by the hours of the test, as in
:mod:`promolens.plans.attribution`: purchases are summed by hour before they
meet any interval, and controls are counted as all customers less those who got
an offer, so nobody is paired with an offer they never received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens import DEFAULT_AS_OF
from promolens.functions import payload
from promolens.functions.bins import decode
from promolens.functions.vocab import (
    AGE_GROUPS, EVENT_CODES, EVENT_COMPLETED, GENDERS, INCOME_RANGES, OFFER_TYPES,
)
from promolens.plans.attribution import (
    FUNNEL_CORE_SQL, PURCHASES_SQL, RECOMMEND_OFFER_SQL, SEGMENT, WINDOWS_CORE_SQL, funnel_with_offer,
    influence_intervals, purchases_in_intervals, receipt_windows, recommend_offer, segments,
)
from promolens.plans.cleaning import CLEAN_PROFILES_SQL
from promolens.plans.events import events_of, hourly_purchases, purchases, receipts_raw


def attribute_purchases(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Every purchase with the one receipt it is credited to, if any.

    Of the influence intervals that hold a purchase, the one viewed last gets it.
    """
    intervals = influence_intervals(funnel_with_offer(events, offers), "offer_key").withColumn("viewed_h", F.col("lo"))
    credited = purchases_in_intervals(intervals, hourly_purchases(events), extra=("viewed_h", "offer_key")).groupBy(
        "person", "time").agg(F.max(F.struct("viewed_h", "interval_id", "offer_key")).alias("last"))
    # One row per person with all credited hours, so that purchases stay dealt by person.
    hours = credited.groupBy("person").agg(F.map_from_entries(F.collect_list(F.struct("time", "last"))).alias("hours"))
    return purchases(events).join(hours, "person", "left").withColumn("last", F.element_at("hours", F.col("time"))).select(
        "event_id", "person", "time", "amount", F.col("last.interval_id").alias("receipt_id"),
        F.col("last.offer_key").alias("offer_key"))


def _completions(events: DataFrame) -> DataFrame:
    return events_of(events, [EVENT_COMPLETED], "person", "time", payload.offer_key(F.col("value")).alias("offer_key"),
                     payload.reward(F.col("value")).alias("reward"))


def completion_audit(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Every logged completion with its receipt, the spending until then and a verdict by the offer's rules."""
    done = _completions(events)
    windows = receipt_windows(events, offers).select(
        "receipt_id", "person", "offer_key", "start_h", "end_h", "next_receipt_h")
    hours = done.select("person", "offer_key", "time").distinct()
    owned = hours.join(windows, ["person", "offer_key"]).where(
        F.col("time").between(F.col("start_h"), F.col("end_h"))
        & (F.col("next_receipt_h").isNull() | (F.col("time") < F.col("next_receipt_h"))))
    intervals = owned.select(F.struct("receipt_id", "time").alias("interval_id"), "person",
                             F.col("start_h").alias("lo"), F.col("time").alias("hi"))
    spent = purchases_in_intervals(intervals, hourly_purchases(events)).groupBy("interval_id").agg(
        F.sum("amount").alias("spend")).select("interval_id.*", "spend")
    owned = owned.join(spent, ["receipt_id", "time"], "left").select(
        "person", "offer_key", "time", "receipt_id", F.coalesce("spend", F.lit(0)).cast(payload.MONEY).alias("spend"))
    rules = offers.select(F.col("id").alias("offer_key"), "difficulty", F.col("reward").alias("due"))
    # Completions without a receipt are each on their own, so that they don't share one task.
    of_receipt = Window.partitionBy("receipt_id", F.when(F.col("receipt_id").isNull(), F.col("event_id"))).orderBy(
        "time", "event_id")
    verdict = (F.when(F.col("due").isNull(), "unknown offer").when(F.col("receipt_id").isNull(), "no receipt")
               .when(F.row_number().over(of_receipt) > 1, "repeated")
               .when(F.col("spend") < F.col("difficulty"), "underspent")
               .when(~F.col("reward").eqNullSafe(F.col("due")), "wrong reward").otherwise("valid"))
    return done.join(owned, ["person", "offer_key", "time"], "left").join(rules, "offer_key", "left").select(
        "event_id", "person", "offer_key", "reward", "receipt_id", "spend", verdict.alias("verdict"))


def segment_offer_lift(events: DataFrame, offers: DataFrame, profiles: DataFrame,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How much more often a segment reaches an offer's required spend after getting it than
    after getting an informational offer, which pays nothing."""
    paying = offers.where(F.col("offer_type") != "informational").select(
        F.col("id").alias("offer_key"), "difficulty", F.floor(F.col("duration") * 24).cast("long").alias("hours"))
    receipts = funnel_with_offer(events, offers).select(
        "receipt_id", "person", "offer_key", "offer_type", "start_h", "end_h", "completed").join(segments(profiles, as_of), "person")
    # Informational receipts are followed for as long as each paying offer is valid.
    lengths = F.broadcast(paying.agg(F.collect_set("hours").alias("lengths")))
    info = F.col("offer_type") == "informational"
    spans = receipts.crossJoin(lengths).withColumn("hours", F.explode(
        F.when(info, F.col("lengths")).otherwise(F.array(F.col("end_h") - F.col("start_h"))))).drop("lengths")
    intervals = spans.select(F.struct("receipt_id", "hours").alias("interval_id"), "person", F.col("start_h").alias("lo"),
                             (F.col("start_h") + F.col("hours")).alias("hi"), *SEGMENT, "hours", "completed",
                             F.when(~info, F.col("offer_key")).alias("sent_key"))
    kept = [*SEGMENT, "hours", "completed", "sent_key"]
    spent = purchases_in_intervals(intervals, hourly_purchases(events), extra=tuple(kept), how="left").groupBy(
        "person", "interval_id", *kept).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("spend"))

    # Offers that ask for the same spending in the same time are reached by the same receipts.
    asked = F.broadcast(paying.groupBy("hours").agg(F.collect_set("difficulty").alias("difficulties")))
    reached = spent.join(asked, "hours").withColumn("difficulty", F.explode("difficulties")).groupBy(
        *SEGMENT, "sent_key", "hours", "difficulty").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("completed").alias("completed"),
        F.count_if(F.col("spend") >= F.col("difficulty")).alias("reached"))
    # Each offer is compared with its own receipts and with the informational ones, which have no key here.
    sides = paying.withColumn("sent_key", F.explode(F.array("offer_key", F.lit(None)))).withColumnsRenamed(
        {"sent_key": "_key", "hours": "_hours", "difficulty": "_difficulty"})
    own = F.col("sent_key").isNotNull()
    total = lambda c, side: F.sum(F.when(side, F.col(c)))
    return reached.join(sides, F.col("sent_key").eqNullSafe(F.col("_key")) & (F.col("hours") == F.col("_hours"))
                        & (F.col("difficulty") == F.col("_difficulty"))).groupBy(*SEGMENT, "offer_key").agg(
        total("n", own).alias("n_receipts"), (total("completed", own) / total("n", own)).alias("completion_rate"),
        (total("reached", own) / total("n", own)).alias("reach_rate"),
        F.coalesce(total("n", ~own), F.lit(0)).alias("n_informational"),
        (total("reached", ~own) / total("n", ~own)).alias("informational_rate")).where("n_receipts > 0").withColumn(
        "lift", F.col("reach_rate") - F.col("informational_rate"))


def offer_holdout_lift(events: DataFrame, offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per wave of receipts and offer: spending of those who got only this offer, of those who got
    nothing, and what is left of the difference after rewards."""
    people = profiles.select(F.col("id").alias("person")).distinct()
    got = receipts_raw(events).join(people, "person").groupBy(F.col("time").alias("wave_h"), "person").agg(
        F.when((F.min("offer_key") == F.max("offer_key")) & (F.count("offer_key") == F.count(F.lit(1))),
               F.min("offer_key")).alias("offer_key"))
    # One row per hour of the log, each with the wave it belongs to.
    hours = receipts_raw(events).select("time", F.lit(True).alias("sent")).union(
        events.select("time", F.lit(False))).groupBy("time").agg(F.max("sent").alias("sent"))
    hours = hours.select("time", F.max(F.when(F.col("sent"), F.col("time"))).over(
        Window.orderBy("time")).alias("wave_h")).where("wave_h is not null")
    spend = hourly_purchases(events).join(people, "person").join(hours, "time").groupBy("wave_h", "person").agg(
        F.sum("amount").alias("spend"))
    rewards = _completions(events).join(hours, "time").groupBy("wave_h", "person", "offer_key").agg(
        F.sum("reward").alias("reward"))
    each = got.join(spend, ["wave_h", "person"], "left").join(rewards, ["wave_h", "person", "offer_key"], "left")
    per = each.groupBy("wave_h", "offer_key").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"),
        F.coalesce(F.sum("reward"), F.lit(0)).alias("reward"))
    # The control is everybody less those with a receipt.
    control = per.groupBy("wave_h").agg(F.sum("n").alias("n_sent"), F.sum("spend").alias("sent_spend")).join(
        spend.groupBy("wave_h").agg(F.sum("spend").alias("all_spend")), "wave_h", "left").crossJoin(
        F.broadcast(people.agg(F.count(F.lit(1)).alias("n_all")))).select(
        "wave_h", (F.col("n_all") - F.col("n_sent")).alias("n_control"),
        (F.coalesce("all_spend", F.lit(0)) - F.col("sent_spend")).alias("control"))

    def mean(total: str, n: str):
        return F.try_divide(F.col(total).cast("double"), F.col(n))

    return per.join(offers.select(F.col("id").alias("offer_key")), "offer_key").join(control, "wave_h").select(
        "wave_h", "offer_key", F.col("n").alias("n_customers"), mean("spend", "n").alias("mean_spend"), "n_control",
        mean("control", "n_control").alias("control_spend"), mean("reward", "n").alias("mean_reward"),
        (mean("spend", "n") - mean("control", "n_control") - mean("reward", "n")).alias("net_gain"))


def backtest_recommendations(events: DataFrame, offers: DataFrame, profiles: DataFrame,
                             as_of: str = DEFAULT_AS_OF, cutoff_h: int = 456) -> DataFrame:
    """How offers sent from ``cutoff_h`` on did with customers they had been recommended for by then, and with others."""
    advice = recommend_offer(events.where(F.col("time") < cutoff_h), offers, profiles, as_of).select(
        "person", F.col("offer_key").alias("advised"))
    later = funnel_with_offer(events, offers).where(F.col("start_h") >= cutoff_h).join(advice, "person")
    return later.groupBy("offer_key", F.col("offer_key").eqNullSafe(F.col("advised")).alias("recommended")).agg(
        F.count(F.lit(1)).alias("n_receipts"), F.countDistinct("person").alias("n_customers"),
        *[F.count_if(c).alias(f"n_{c}") for c in ("viewed", "completed", "influenced")],
        F.avg(F.col("influenced").cast("double")).alias("influence_rate"))


def campaign_report(fact: DataFrame) -> DataFrame:
    """Five breakdowns of a stored fact table in one pass, as (report, category, subcategory) rows."""
    def line(report: str, category, subcategory=F.lit(None).cast("string")):
        return F.struct(F.lit(report).alias("report"), category.alias("category"), subcategory.alias("subcategory"))

    offer_type = decode(F.col("offer_type"), OFFER_TYPES)
    lines = F.array(
        line("age_group", decode(F.col("age_group"), AGE_GROUPS)), line("event", decode(F.col("event"), EVENT_CODES)),
        line("offer_type", offer_type), line("income_range", decode(F.col("income_range"), INCOME_RANGES)),
        line("gender_offer_type", decode(F.col("gender"), GENDERS), offer_type))
    counts = fact.select("customer_id", F.inline(lines)).where("report != 'gender_offer_type' or category != 'O'").groupBy(
        "report", "category", "subcategory").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("customer_id").alias("n_customers"))
    # Every fact has an event, so that report's counts add up to all facts; a few dozen rows by now.
    total = F.sum(F.when(F.col("report") == "event", F.col("n_events"))).over(Window.partitionBy())
    return counts.withColumn("share", F.bround(F.lit(100.0) * F.col("n_events") / total, 1))


# -- SQL statements of the same results, used to cross-check the jobs ----------

_COMPLETIONS_SQL = """
SELECT DISTINCT event_id, person, time, coalesce(value['offer_id'], value['offer id']) AS offer_key,
  try_cast(trunc(try_cast(value['reward'] AS DOUBLE)) AS INTEGER) AS reward
FROM offer_events WHERE event = 'offer completed'
"""

ATTRIBUTE_PURCHASES_SQL = f"""
WITH f AS ({FUNNEL_CORE_SQL}), p AS ({PURCHASES_SQL}),
iv AS (SELECT receipt_id, offer_key, person, view_h AS lo, coalesce(complete_h, end_h) AS hi FROM f WHERE viewed),
r AS (SELECT p.*, iv.receipt_id, iv.offer_key, row_number() OVER (
        PARTITION BY p.event_id ORDER BY iv.lo DESC, iv.receipt_id DESC) AS rn
      FROM p LEFT JOIN iv ON iv.person = p.person AND p.time BETWEEN iv.lo AND iv.hi)
SELECT event_id, person, time, amount, receipt_id, offer_key FROM r WHERE rn = 1
"""

COMPLETION_AUDIT_SQL = f"""
WITH w AS ({WINDOWS_CORE_SQL}), p AS ({PURCHASES_SQL}), c AS ({_COMPLETIONS_SQL}),
m AS (SELECT c.*, o.id AS known, o.difficulty, o.reward AS due, w.receipt_id, w.start_h
      FROM c LEFT JOIN offers o ON o.id = c.offer_key
      LEFT JOIN w ON w.person = c.person AND w.offer_key = c.offer_key AND c.time BETWEEN w.start_h AND w.end_h
        AND (w.next_receipt_h IS NULL OR c.time < w.next_receipt_h)),
s AS (SELECT m.event_id, sum(p.amount) AS spend FROM m JOIN p ON p.person = m.person
        AND p.time BETWEEN m.start_h AND m.time GROUP BY m.event_id),
x AS (SELECT m.*, CASE WHEN receipt_id IS NOT NULL THEN coalesce(s.spend, 0) END AS spend,
        row_number() OVER (PARTITION BY receipt_id ORDER BY time, m.event_id) AS nth
      FROM m LEFT JOIN s ON s.event_id = m.event_id)
SELECT event_id, person, offer_key, reward, receipt_id, CAST(spend AS DECIMAL(18,2)) AS spend,
  CASE WHEN known IS NULL THEN 'unknown offer' WHEN receipt_id IS NULL THEN 'no receipt'
    WHEN nth > 1 THEN 'repeated' WHEN spend < difficulty THEN 'underspent'
    WHEN reward IS DISTINCT FROM due THEN 'wrong reward' ELSE 'valid' END AS verdict
FROM x
"""

SEGMENT_OFFER_LIFT_SQL = f"""
WITH f AS ({FUNNEL_CORE_SQL}), p AS ({PURCHASES_SQL}), cp AS ({CLEAN_PROFILES_SQL}),
r AS (SELECT f.*, cp.gender, cp.age_group, cp.income_range FROM f JOIN cp ON cp.person = f.person),
o AS (SELECT * FROM offers WHERE offer_type <> 'informational'),
t AS (SELECT r.receipt_id, r.gender, r.age_group, r.income_range, r.offer_type, r.completed, o.id AS target,
        coalesce(sum(p.amount), 0) >= o.difficulty AS reached
      FROM r JOIN o ON r.offer_type = 'informational' OR r.offer_key = o.id
      LEFT JOIN p ON p.person = r.person AND p.time >= r.start_h AND p.time <= r.start_h + 24 * o.duration
      GROUP BY r.receipt_id, r.gender, r.age_group, r.income_range, r.offer_type, r.completed, o.id, o.difficulty)
SELECT gender, age_group, income_range, target AS offer_key,
  count(*) FILTER (WHERE offer_type <> 'informational') AS n_receipts,
  avg(CAST(completed AS INT)) FILTER (WHERE offer_type <> 'informational') AS completion_rate,
  avg(CAST(reached AS INT)) FILTER (WHERE offer_type <> 'informational') AS reach_rate,
  count(*) FILTER (WHERE offer_type = 'informational') AS n_informational,
  avg(CAST(reached AS INT)) FILTER (WHERE offer_type = 'informational') AS informational_rate,
  reach_rate - informational_rate AS lift
FROM t GROUP BY gender, age_group, income_range, target HAVING n_receipts > 0
"""

OFFER_HOLDOUT_LIFT_SQL = f"""
WITH r AS (SELECT DISTINCT event_id, person, time, coalesce(value['offer_id'], value['offer id']) AS offer_key
           FROM offer_events WHERE event = 'offer received'),
wv AS (SELECT wave_h, lead(wave_h) OVER (ORDER BY wave_h) AS next_h FROM (SELECT DISTINCT time AS wave_h FROM r)),
g AS (SELECT time AS wave_h, person, CASE WHEN count(DISTINCT offer_key) = 1 AND count(offer_key) = count(*)
        THEN min(offer_key) END AS offer_key FROM r GROUP BY time, person),
s AS (SELECT wave_h, person, sum(amount) AS spend FROM ({PURCHASES_SQL})
      JOIN wv ON time >= wave_h AND (next_h IS NULL OR time < next_h) GROUP BY wave_h, person),
w AS (SELECT wave_h, person, offer_key, sum(reward) AS reward FROM ({_COMPLETIONS_SQL})
      JOIN wv ON time >= wave_h AND (next_h IS NULL OR time < next_h) GROUP BY wave_h, person, offer_key),
x AS (SELECT wv.wave_h, g.person IS NOT NULL AS sent, g.offer_key, coalesce(s.spend, 0) AS spend, coalesce(w.reward, 0) AS reward
      FROM wv CROSS JOIN (SELECT DISTINCT id FROM profiles) c
      LEFT JOIN g ON g.wave_h = wv.wave_h AND g.person = c.id
      LEFT JOIN s ON s.wave_h = wv.wave_h AND s.person = c.id
      LEFT JOIN w ON w.wave_h = wv.wave_h AND w.person = c.id AND w.offer_key = g.offer_key),
k AS (SELECT wave_h, count(*) AS n_control, avg(spend) AS control_spend FROM x WHERE NOT sent GROUP BY wave_h)
SELECT x.wave_h, x.offer_key, count(*) AS n_customers, avg(x.spend) AS mean_spend, coalesce(max(k.n_control), 0) AS n_control,
  max(k.control_spend) AS control_spend, avg(x.reward) AS mean_reward,
  avg(x.spend) - max(k.control_spend) - avg(x.reward) AS net_gain
FROM x JOIN offers o ON o.id = x.offer_key LEFT JOIN k ON k.wave_h = x.wave_h GROUP BY x.wave_h, x.offer_key
"""

BACKTEST_RECOMMENDATIONS_SQL = f"""
WITH past_events AS (SELECT * FROM offer_events WHERE time < 456),
advice AS ({RECOMMEND_OFFER_SQL.replace("offer_events", "past_events")}),
later AS (SELECT * FROM ({FUNNEL_CORE_SQL}) WHERE start_h >= 456)
SELECT l.offer_key, l.offer_key IS NOT DISTINCT FROM a.offer_key AS recommended, count(*) AS n_receipts,
  count(DISTINCT l.person) AS n_customers, count(*) FILTER (WHERE viewed) AS n_viewed,
  count(*) FILTER (WHERE completed) AS n_completed, count(*) FILTER (WHERE influenced) AS n_influenced,
  count(*) FILTER (WHERE influenced) / count(*) AS influence_rate
FROM later l JOIN advice a ON a.person = l.person GROUP BY 1, 2
"""
