"""Cleaning jobs and the response fact table.

Each job takes raw input DataFrames and returns a lazy DataFrame:

* :func:`clean_offers`   catalogue codes, scaled difficulty and reward, hours, channel flags
* :func:`customer_codes` dense sorted codes over every delivered customer id
* :func:`clean_profiles` valid, complete customers with gender code and binned age,
  income and tenure as of a fixed date
* :func:`clean_events`   offer views and completions with flattened payload and codes
* :func:`build_fact`     views and completions joined to their offer and customer
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens import DEFAULT_AS_OF
from promolens.functions import payload, scalars
from promolens.functions.bins import bin_column, encode
from promolens.functions.vocab import (
    AGE_EDGES, AGE_UNKNOWN, CHANNELS, EVENT_COMPLETED, EVENT_VIEWED, GENDERS, INCOME_EDGES,
    OFFER_TYPES, TENURE_EDGES,
)
from promolens.operators.encoding import RangeScaler, dense_sorted_codes
from promolens.plans.events import events_of

CLEAN_OFFER_COLUMNS = ["offer_id", "offer_key", "offer_type", "difficulty", "offer_reward",
                       "duration_hours", "channel_web", "channel_email", "channel_social",
                       "channel_mobile"]

FACT_COLUMNS = ["event_id", "customer_id", "event", "time_h", "offer_id", "amount", "reward",
                "offer_reward", "difficulty", "duration_hours", "offer_type", "channel_web",
                "channel_email", "channel_social", "channel_mobile", "gender", "age_group",
                "income_range", "membership_year", "member_type"]


def clean_offers(offers: DataFrame) -> DataFrame:
    """Encode and scale the offer catalogue (one row per offer)."""
    codes = dense_sorted_codes(offers, "id", "offer_id")
    base = offers.join(codes, "id").select(
        F.col("offer_id").cast("int").alias("offer_id"),
        F.col("id").alias("offer_key"),
        encode(F.col("offer_type"), OFFER_TYPES).cast("int").alias("offer_type"),
        F.col("difficulty"),
        F.col("reward").alias("offer_reward"),
        scalars.days_to_hours(F.col("duration")).cast("double").alias("duration_hours"),
        *[scalars.multi_hot(F.col("channels"), ch).alias(f"channel_{ch}") for ch in CHANNELS],
    )
    # Scaling constants come from the whole catalogue.
    scaler = RangeScaler(columns=["difficulty", "offer_reward"]).fit(offers.select("difficulty", F.col("reward").alias("offer_reward")))
    return scaler.transform(base).select(*CLEAN_OFFER_COLUMNS)


def customer_codes(profiles: DataFrame) -> DataFrame:
    """``(person, customer_id)``: every distinct delivered id numbered 1..n in byte order."""
    return dense_sorted_codes(profiles, "id", "customer_id").withColumnRenamed("id", "person")


def valid_profiles(profiles: DataFrame) -> DataFrame:
    """Distinct customers with a known age, a clean gender, an income and a real join date."""
    joined = scalars.parse_int_date(F.col("became_member_on"))
    return (profiles
            .where((F.col("age") != F.lit(AGE_UNKNOWN))
                   & F.col("gender").isin([g for _, g in GENDERS])
                   & F.col("income").isNotNull() & ~F.isnan(F.col("income"))
                   & joined.isNotNull())
            .distinct()
            .withColumn("member_since", joined))


def clean_profiles(profiles: DataFrame, as_of: str = DEFAULT_AS_OF,
                   codes: DataFrame | None = None) -> DataFrame:
    """Cleaned, binned customers; a value outside every bin leaves a null bin."""
    codes = customer_codes(profiles) if codes is None else codes
    valid = valid_profiles(profiles)
    tenure = scalars.days_since(F.col("member_since"), as_of)
    binned = valid.select(
        F.col("id").alias("person"),
        encode(F.col("gender"), GENDERS).cast("int").alias("gender"),
        bin_column(scalars.truncate_to_int(F.col("age")), AGE_EDGES).alias("age_group"),
        bin_column(scalars.truncate_to_int(F.col("income")), INCOME_EDGES).alias("income_range"),
        bin_column(tenure, TENURE_EDGES).alias("member_type"),
        scalars.year_of(F.col("member_since")).alias("membership_year"),
    )
    return binned.join(codes, "person").select(
        "person", "customer_id", "gender", "age_group", "income_range", "member_type",
        "membership_year")


def _flattened_responses(events: DataFrame) -> DataFrame:
    return events_of(
        events, [EVENT_VIEWED, EVENT_COMPLETED], "person",
        F.when(F.col("event") == EVENT_COMPLETED, F.lit(1)).otherwise(F.lit(2)).alias("event"),
        F.col("time").alias("time_h"),
        payload.offer_key_or(F.col("value"), "N/A").alias("offer_key"),
        F.coalesce(payload.amount(F.col("value")), F.lit(0).cast(payload.MONEY)).alias("amount"),
        F.coalesce(payload.reward(F.col("value")), F.lit(0)).alias("reward"),
    )


def clean_events(events: DataFrame, offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Offer views (2) and completions (1) with flattened payload, offer and customer codes."""
    offer_codes = clean_offers(offers).select("offer_key", "offer_id")
    flat = _flattened_responses(events)
    with_offer = flat.join(offer_codes, "offer_key", "left")
    return with_offer.join(customer_codes(profiles), "person", "left").select(
        "event_id", "person", "customer_id", "event", "time_h", "offer_key", "offer_id",
        "amount", "reward")


def build_fact(offers: DataFrame, profiles: DataFrame, events: DataFrame,
               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The response fact table: one row per view or completion with a known offer
    and a clean customer whose bins are all known; it holds no null.

    Written as inner joins: the catalogue is broadcast after a size check, and
    the customers join by a shuffle on the person key (AQE splits the partition
    of a very busy account). Customer codes come from the cleaned profiles, so
    the events never join the code dictionary separately.
    """
    offers_c = clean_offers(offers)
    people = clean_profiles(profiles, as_of).where(
        F.col("age_group").isNotNull() & F.col("income_range").isNotNull()
        & F.col("member_type").isNotNull())
    flat = _flattened_responses(events)
    fact = (flat.join(offers_c, "offer_key")
            .join(people, "person"))
    return fact.select(*FACT_COLUMNS).dropna(how="any")


# -- SQL statements of the same results, used to cross-check the jobs ----------
# They run on any engine with DuckDB-style SQL over views named after the input
# tables, and are kept deliberately naive: global sorts and plain joins.

CUSTOMER_CODES_SQL = """
SELECT id AS person, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS customer_id
FROM (SELECT DISTINCT id FROM profiles WHERE id IS NOT NULL)
"""

CLEAN_OFFERS_SQL = """
WITH o AS (
  SELECT *, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS offer_id FROM offers
), s AS (
  SELECT min(difficulty) AS dmin, max(difficulty) AS dmax, min(reward) AS rmin, max(reward) AS rmax
  FROM offers
)
SELECT offer_id, id AS offer_key,
  CASE offer_type WHEN 'bogo' THEN 1 WHEN 'discount' THEN 2 WHEN 'informational' THEN 3 END AS offer_type,
  CASE WHEN dmax = dmin THEN 0.0 ELSE (difficulty - dmin) / CAST(dmax - dmin AS DOUBLE) END AS difficulty,
  CASE WHEN rmax = rmin THEN 0.0 ELSE (reward - rmin) / CAST(rmax - rmin AS DOUBLE) END AS offer_reward,
  duration * 24 AS duration_hours,
  CASE WHEN list_contains(channels, 'web') THEN 1 ELSE 0 END AS channel_web,
  CASE WHEN list_contains(channels, 'email') THEN 1 ELSE 0 END AS channel_email,
  CASE WHEN list_contains(channels, 'social') THEN 1 ELSE 0 END AS channel_social,
  CASE WHEN list_contains(channels, 'mobile') THEN 1 ELSE 0 END AS channel_mobile
FROM o, s
"""

CLEAN_PROFILES_SQL = """
WITH codes AS (""" + CUSTOMER_CODES_SQL + """),
valid AS (
  SELECT DISTINCT id, age, gender, income,
    CAST(try_strptime(CAST(became_member_on AS VARCHAR), '%Y%m%d') AS DATE) AS member_since
  FROM profiles
  WHERE age <> 118 AND gender IN ('F', 'M', 'O') AND income IS NOT NULL AND NOT isnan(income)
    AND length(CAST(became_member_on AS VARCHAR)) = 8
    AND try_strptime(CAST(became_member_on AS VARCHAR), '%Y%m%d') IS NOT NULL
), typed AS (
  SELECT id, gender, CAST(trunc(age) AS BIGINT) AS a, CAST(trunc(income) AS BIGINT) AS inc,
    date_diff('day', member_since, DATE '2020-08-01') AS tenure, member_since
  FROM valid
)
SELECT t.id AS person, c.customer_id,
  CASE gender WHEN 'F' THEN 1 WHEN 'M' THEN 2 WHEN 'O' THEN 3 END AS gender,
  CASE WHEN a > 17 AND a <= 22 THEN 1 WHEN a > 22 AND a <= 35 THEN 2
       WHEN a > 35 AND a <= 60 THEN 3 WHEN a > 60 AND a <= 103 THEN 4 END AS age_group,
  CASE WHEN inc > 29999 AND inc <= 60000 THEN 1 WHEN inc > 60000 AND inc <= 90000 THEN 2
       WHEN inc > 90000 AND inc <= 120001 THEN 3 END AS income_range,
  CASE WHEN tenure > 390 AND tenure <= 1000 THEN 1 WHEN tenure > 1000 AND tenure <= 1600 THEN 2
       WHEN tenure > 1600 AND tenure <= 2500 THEN 3 END AS member_type,
  CAST(year(member_since) AS INTEGER) AS membership_year
FROM typed t JOIN codes c ON c.person = t.id
"""

RESPONSE_EVENTS_SQL = """
SELECT DISTINCT event_id, person,
  CASE WHEN event = 'offer completed' THEN 1 ELSE 2 END AS event,
  time AS time_h,
  CASE WHEN coalesce(value['offer_id'], value['offer id']) IS NULL
         OR coalesce(value['offer_id'], value['offer id']) = '' THEN 'N/A'
       ELSE coalesce(value['offer_id'], value['offer id']) END AS offer_key,
  coalesce(try_cast(value['amount'] AS DECIMAL(18,2)), 0) AS amount,
  coalesce(CAST(try_cast(value['reward'] AS DOUBLE) AS INTEGER), 0) AS reward
FROM offer_events
WHERE event IN ('offer viewed', 'offer completed')
"""

CLEAN_EVENTS_SQL = """
WITH e AS (""" + RESPONSE_EVENTS_SQL + """),
o AS (""" + CLEAN_OFFERS_SQL + """),
c AS (""" + CUSTOMER_CODES_SQL + """)
SELECT e.event_id, e.person, c.customer_id, e.event, e.time_h, e.offer_key, o.offer_id,
  e.amount, e.reward
FROM e LEFT JOIN o ON o.offer_key = e.offer_key LEFT JOIN c ON c.person = e.person
"""

BUILD_FACT_SQL = """
WITH e AS (""" + RESPONSE_EVENTS_SQL + """),
o AS (""" + CLEAN_OFFERS_SQL + """),
p AS (""" + CLEAN_PROFILES_SQL + """)
SELECT e.event_id, p.customer_id, e.event, e.time_h, o.offer_id, e.amount, e.reward,
  o.offer_reward, o.difficulty, o.duration_hours, o.offer_type, o.channel_web, o.channel_email,
  o.channel_social, o.channel_mobile, p.gender, p.age_group, p.income_range, p.membership_year,
  p.member_type
FROM e JOIN o ON o.offer_key = e.offer_key JOIN p ON p.person = e.person
WHERE p.age_group IS NOT NULL AND p.income_range IS NOT NULL AND p.member_type IS NOT NULL
  AND o.offer_type IS NOT NULL
"""
