"""Purchase analyses: who buys, how much, and how spend relates to demographics.

Purchases are log rows whose event is exactly ``transaction``, each event_id
once, with the payload amount as money. Aggregations by person or gender are
partial-aggregated before their shuffle, so a very busy account costs one
partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions import payload
from promolens.functions.bins import bin_column
from promolens.functions.scalars import truncate_to_int
from promolens.functions.vocab import (
    AGE_EDGES, AGE_UNKNOWN, EVENT_COMPLETED, EVENT_LABELS, EVENT_VIEWED, GENDERS, INCOME_EDGES,
)
from promolens.plans.events import events_of, purchases

CLEAN_GENDERS = [g for _, g in GENDERS]


def _person_gender(profiles: DataFrame) -> DataFrame:
    return (profiles.where(F.col("gender").isin(CLEAN_GENDERS))
            .select(F.col("id").alias("person"), "gender").distinct())


def customer_spend(events: DataFrame) -> DataFrame:
    """Per buyer: purchases, total, mean and largest amount, first and last hour."""
    return purchases(events).groupBy("person").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum("amount").cast(payload.MONEY).alias("total_amount"),
        F.avg("amount").cast("double").alias("mean_amount"),
        F.max("amount").alias("max_amount"),
        F.min("time").alias("first_h"), F.max("time").alias("last_h"))


def top_transaction_by_gender(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Largest, mean and total purchase per gender, ranked by the largest (1, 1, 3 on ties)."""
    buys = purchases(events).join(_person_gender(profiles), "person")
    agg = buys.groupBy("gender").agg(
        F.max("amount").alias("max_amount"), F.avg("amount").cast("double").alias("mean_amount"),
        F.sum("amount").cast(payload.MONEY).alias("total_amount"),
        F.count(F.lit(1)).alias("n_purchases"), F.countDistinct("person").alias("n_customers"))
    # At most one row per gender value, so ranking in one window is bounded.
    return agg.withColumn("rank", F.rank().over(Window.orderBy(F.col("max_amount").desc()))
                          .cast("int"))


def _known_incomes(profiles: DataFrame) -> DataFrame:
    return (profiles.where((F.col("age") != AGE_UNKNOWN) & F.col("income").isNotNull()
                           & ~F.isnan("income"))
            .select(F.col("id").alias("person"), "income").distinct())


def income_vs_spend(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases per income range, and the income-amount correlation over those purchases."""
    people = _known_incomes(profiles).withColumn(
        "income_range", bin_column(truncate_to_int(F.col("income")), INCOME_EDGES))
    buys = purchases(events).join(people.where(F.col("income_range").isNotNull()), "person")
    per = buys.groupBy("income_range").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.avg("amount").cast("double").alias("mean_amount"),
        F.sum("amount").cast(payload.MONEY).alias("total_amount"))
    corr = buys.agg(F.corr("income", F.col("amount").cast("double")).alias("corr_income_amount"))
    return per.crossJoin(F.broadcast(corr)).orderBy("income_range")


def age_vs_total_spend(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Total spend per customer averaged per age group, and the age-total correlation."""
    people = (profiles.where(F.col("age") != AGE_UNKNOWN).select(F.col("id").alias("person"), "age")
              .distinct().withColumn("age_group", bin_column(F.col("age"), AGE_EDGES))
              .where(F.col("age_group").isNotNull()))
    totals = purchases(events).groupBy("person").agg(F.sum("amount").alias("total"))
    per_person = people.join(totals, "person", "left").withColumn(
        "total_spend", F.coalesce(F.col("total").cast("double"), F.lit(0.0)))
    per = per_person.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("total").isNotNull()).alias("n_spenders"),
        F.avg("total_spend").alias("mean_total_spend"))
    corr = per_person.agg(F.corr(F.col("age").cast("double"), "total_spend").alias("corr_age_total"))
    return per.crossJoin(F.broadcast(corr)).orderBy("age_group")


def rewards_paid_by_offer(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Completions, completing customers and rewards paid per catalogue offer."""
    done = events_of(events, [EVENT_COMPLETED],
                     "person", payload.offer_key(F.col("value")).alias("offer_key"),
                     F.coalesce(payload.reward(F.col("value")), F.lit(0)).alias("reward"))
    agg = done.groupBy("offer_key").agg(
        F.count(F.lit(1)).alias("n_completed"), F.countDistinct("person").alias("n_customers"),
        F.sum("reward").cast("long").alias("rewards_paid"))
    cat = offers.select(F.col("id").alias("offer_key"), "offer_type")
    return cat.join(agg, "offer_key", "left").select(
        "offer_key", "offer_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["n_completed", "n_customers", "rewards_paid"]])


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events, customers and spend per test day and event label."""
    rows = events_of(events, EVENT_LABELS,
                     F.floor(F.col("time") / 24).cast("int").alias("day"), "event", "person",
                     F.coalesce(payload.amount(F.col("value")), F.lit(0).cast(payload.MONEY)).alias("amount"))
    return rows.groupBy("day", "event").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("person").alias("n_customers"),
        F.sum("amount").cast(payload.MONEY).alias("total_amount")).orderBy("day", "event")


def approx_amount_quantiles(events: DataFrame, profiles: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate purchase-amount quartiles and 99th percentile per gender (mergeable sketch)."""
    buys = purchases(events).join(_person_gender(profiles), "person")
    q = F.percentile_approx(F.col("amount").cast("double"), [0.25, 0.5, 0.75, 0.99], accuracy)
    return buys.groupBy("gender").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "gender", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q99"])])


def approx_distinct_viewers(events: DataFrame, offers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Views per catalogue offer, with a HyperLogLog++ estimate of distinct viewers."""
    views = events_of(events, [EVENT_VIEWED], "person",
                      payload.offer_key(F.col("value")).alias("offer_key"))
    cat = offers.select(F.col("id").alias("offer_key"))
    return views.join(cat, "offer_key").groupBy("offer_key").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.approx_count_distinct("person", rsd).alias("approx_viewers"))


# -- SQL statements of the same results, used to cross-check the jobs ----------

_PURCHASES_SQL = """
SELECT DISTINCT event_id, person, time, try_cast(value['amount'] AS DECIMAL(18,2)) AS amount
FROM offer_events WHERE event = 'transaction'
"""

CUSTOMER_SPEND_SQL = f"""
SELECT person, count(*) AS n_purchases, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount,
  CAST(avg(amount) AS DOUBLE) AS mean_amount, max(amount) AS max_amount,
  min(time) AS first_h, max(time) AS last_h
FROM ({_PURCHASES_SQL}) GROUP BY person
"""

TOP_TRANSACTION_BY_GENDER_SQL = f"""
WITH g AS (SELECT DISTINCT id AS person, gender FROM profiles WHERE gender IN ('F', 'M', 'O')),
a AS (SELECT g.gender, max(p.amount) AS max_amount, CAST(avg(p.amount) AS DOUBLE) AS mean_amount,
        CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_amount, count(*) AS n_purchases,
        count(DISTINCT p.person) AS n_customers
      FROM ({_PURCHASES_SQL}) p JOIN g USING (person) GROUP BY g.gender)
SELECT *, CAST(rank() OVER (ORDER BY max_amount DESC) AS INTEGER) AS rank FROM a
"""

INCOME_VS_SPEND_SQL = f"""
WITH pr AS (SELECT DISTINCT id AS person, income FROM profiles
            WHERE age <> 118 AND income IS NOT NULL AND NOT isnan(income)),
b AS (SELECT pr.person, pr.income, p.amount,
        CASE WHEN trunc(income) > 29999 AND trunc(income) <= 60000 THEN 1
             WHEN trunc(income) > 60000 AND trunc(income) <= 90000 THEN 2
             WHEN trunc(income) > 90000 AND trunc(income) <= 120001 THEN 3 END AS income_range
      FROM ({_PURCHASES_SQL}) p JOIN pr USING (person)),
c AS (SELECT corr(income, CAST(amount AS DOUBLE)) AS corr_income_amount FROM b
      WHERE income_range IS NOT NULL)
SELECT income_range, count(*) AS n_purchases, CAST(avg(amount) AS DOUBLE) AS mean_amount,
  CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount, max(c.corr_income_amount) AS corr_income_amount
FROM b, c WHERE income_range IS NOT NULL GROUP BY income_range ORDER BY income_range
"""

AGE_VS_TOTAL_SPEND_SQL = f"""
WITH pr AS (SELECT DISTINCT id AS person, age,
              CASE WHEN age > 17 AND age <= 22 THEN 1 WHEN age > 22 AND age <= 35 THEN 2
                   WHEN age > 35 AND age <= 60 THEN 3 WHEN age > 60 AND age <= 103 THEN 4 END
                AS age_group
            FROM profiles WHERE age <> 118),
t AS (SELECT person, sum(amount) AS total FROM ({_PURCHASES_SQL}) GROUP BY person),
pp AS (SELECT pr.*, t.total, coalesce(CAST(t.total AS DOUBLE), 0) AS total_spend
       FROM pr LEFT JOIN t USING (person) WHERE age_group IS NOT NULL),
c AS (SELECT corr(CAST(age AS DOUBLE), total_spend) AS corr_age_total FROM pp)
SELECT age_group, count(*) AS n_customers, count(total) AS n_spenders,
  avg(total_spend) AS mean_total_spend, max(c.corr_age_total) AS corr_age_total
FROM pp, c GROUP BY age_group ORDER BY age_group
"""

REWARDS_PAID_BY_OFFER_SQL = """
WITH d AS (SELECT DISTINCT event_id, person, coalesce(value['offer_id'], value['offer id']) AS offer_key,
             coalesce(CAST(try_cast(value['reward'] AS DOUBLE) AS INTEGER), 0) AS reward
           FROM offer_events WHERE event = 'offer completed')
SELECT o.id AS offer_key, o.offer_type, count(d.event_id) AS n_completed,
  count(DISTINCT d.person) AS n_customers, CAST(coalesce(sum(d.reward), 0) AS BIGINT) AS rewards_paid
FROM offers o LEFT JOIN d ON d.offer_key = o.id GROUP BY o.id, o.offer_type
"""

DAILY_EVENT_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, person, event, time,
             coalesce(try_cast(value['amount'] AS DECIMAL(18,2)), 0) AS amount
           FROM offer_events
           WHERE event IN ('offer received', 'offer viewed', 'offer completed', 'transaction'))
SELECT CAST(floor(time / 24) AS INTEGER) AS day, event, count(*) AS n_events,
  count(DISTINCT person) AS n_customers, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount
FROM e GROUP BY ALL ORDER BY day, event
"""
