"""Segment reports over the response fact table.

They count fact rows (events) per segment and, beside them, the distinct
customers behind those events. Labels come from the fixed vocabularies, so a
segment with no rows still shows up, with null counts, in the listed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.bins import decode
from promolens.functions.vocab import (
    AGE_GROUPS, EVENT_CODES, GENDERS, INCOME_RANGES, MEMBER_TYPES, OFFER_TYPES,
)
from promolens.plans.cleaning import BUILD_FACT_SQL


def _counts(fact: DataFrame, by: list[str]) -> DataFrame:
    return fact.groupBy(*by).agg(F.count(F.lit(1)).alias("n_events"),
                                 F.countDistinct("customer_id").alias("n_customers"))


def ordered_counts(fact: DataFrame, col: str, labels: list[tuple[int, str]],
                   with_share: bool = True) -> DataFrame:
    """Counts per code in the vocabulary's order; unlisted codes are dropped.

    ``share`` is 100 × n_events over all fact rows, rounded half to even to one
    decimal. The grouped result is tiny (one row per code), so the total is a
    window over it and the fact table is read once.
    """
    spark = fact.sparkSession
    order = spark.createDataFrame(labels, f"{col} int, label string")
    counts = _counts(fact, [col]).withColumn("_total", F.sum("n_events").over(Window.partitionBy()))
    out = order.join(counts, col, "left")
    cols = [F.col(col), "label", "n_events", "n_customers"]
    if with_share:
        cols.append(F.when(F.col("n_events").isNull(), F.lit(None).cast("double")).otherwise(
            F.bround(F.lit(100.0) * F.col("n_events") / F.col("_total"), 1)).alias("share"))
    return out.select(*cols).orderBy(col)


def responses_by_age_group(fact: DataFrame) -> DataFrame:
    return ordered_counts(fact, "age_group", AGE_GROUPS)


def viewed_vs_completed(fact: DataFrame) -> DataFrame:
    return ordered_counts(fact, "event", EVENT_CODES, with_share=False)


def offer_type_popularity(fact: DataFrame) -> DataFrame:
    return ordered_counts(fact, "offer_type", OFFER_TYPES)


def responses_by_income_range(fact: DataFrame) -> DataFrame:
    return ordered_counts(fact, "income_range", INCOME_RANGES)


def responses_by_member_type(fact: DataFrame) -> DataFrame:
    return ordered_counts(fact, "member_type", MEMBER_TYPES)


def offer_type_by_gender(fact: DataFrame, exclude_genders: tuple = (3,)) -> DataFrame:
    """Responses per gender and offer type, leaving out 'O' (code 3) by default."""
    kept = fact.where(~F.coalesce(F.col("gender").isin(list(exclude_genders)), F.lit(False)))
    return (_counts(kept, ["gender", "offer_type"])
            .select("gender", decode(F.col("gender"), GENDERS).alias("gender_label"),
                    "offer_type", decode(F.col("offer_type"), OFFER_TYPES).alias("offer_type_label"),
                    "n_events", "n_customers")
            .orderBy("gender", "offer_type"))


def responses_by_membership_year(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("membership_year")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("event") == 2).alias("n_viewed"),
                 F.count_if(F.col("event") == 1).alias("n_completed"),
                 F.countDistinct("customer_id").alias("n_customers"))
            .orderBy("membership_year"))


def response_rollup(fact: DataFrame) -> DataFrame:
    """Counts for every grouping of the cube over gender, age group and offer type.

    A null means 'all values'; the fact table holds no null, so it is never
    ambiguous. Partial aggregation runs before the single shuffle.
    """
    return (fact.cube("gender", "age_group", "offer_type")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("event") == 1).alias("n_completed")))


def gender_distribution(profiles: DataFrame) -> DataFrame:
    """Customers per gender value exactly as delivered (null left out)."""
    return (profiles.where(F.col("gender").isNotNull())
            .groupBy("gender").agg(F.countDistinct("id").alias("n_customers"))
            .orderBy(F.col("n_customers").desc(), F.col("gender").asc()))


# -- SQL statements of the same results, used to cross-check the jobs ----------

def _ordered_counts_sql(col: str, labels: list[tuple[int, str]], share: bool = True) -> str:
    values = ", ".join(f"({code}, '{label}')" for code, label in labels)
    share_sql = (", CASE WHEN g.n_events IS NULL THEN NULL ELSE "
                 "round_even(100.0 * g.n_events / t.total, 1) END AS share") if share else ""
    return f"""
WITH f AS ({BUILD_FACT_SQL}),
g AS (SELECT {col}, count(*) AS n_events, count(DISTINCT customer_id) AS n_customers
      FROM f GROUP BY {col}),
t AS (SELECT count(*) AS total FROM f),
l({col}, label) AS (VALUES {values})
SELECT l.{col}, l.label, g.n_events, g.n_customers{share_sql}
FROM l LEFT JOIN g ON g.{col} = l.{col} CROSS JOIN t
ORDER BY l.{col}
"""


RESPONSES_BY_AGE_GROUP_SQL = _ordered_counts_sql("age_group", AGE_GROUPS)
VIEWED_VS_COMPLETED_SQL = _ordered_counts_sql("event", EVENT_CODES, share=False)
OFFER_TYPE_POPULARITY_SQL = _ordered_counts_sql("offer_type", OFFER_TYPES)
RESPONSES_BY_INCOME_RANGE_SQL = _ordered_counts_sql("income_range", INCOME_RANGES)
RESPONSES_BY_MEMBER_TYPE_SQL = _ordered_counts_sql("member_type", MEMBER_TYPES)

OFFER_TYPE_BY_GENDER_SQL = f"""
WITH f AS ({BUILD_FACT_SQL})
SELECT gender, CASE gender WHEN 1 THEN 'F' WHEN 2 THEN 'M' WHEN 3 THEN 'O' END AS gender_label,
  offer_type,
  CASE offer_type WHEN 1 THEN 'bogo' WHEN 2 THEN 'discount' WHEN 3 THEN 'informational' END
    AS offer_type_label,
  count(*) AS n_events, count(DISTINCT customer_id) AS n_customers
FROM f WHERE gender <> 3
GROUP BY gender, offer_type ORDER BY gender, offer_type
"""

RESPONSES_BY_MEMBERSHIP_YEAR_SQL = f"""
WITH f AS ({BUILD_FACT_SQL})
SELECT membership_year, count(*) AS n_events, count(*) FILTER (WHERE event = 2) AS n_viewed,
  count(*) FILTER (WHERE event = 1) AS n_completed, count(DISTINCT customer_id) AS n_customers
FROM f GROUP BY membership_year ORDER BY membership_year
"""

RESPONSE_ROLLUP_SQL = f"""
WITH f AS ({BUILD_FACT_SQL})
SELECT gender, age_group, offer_type, count(*) AS n_events,
  count(*) FILTER (WHERE event = 1) AS n_completed
FROM f GROUP BY CUBE (gender, age_group, offer_type)
"""

GENDER_DISTRIBUTION_SQL = """
SELECT gender, count(DISTINCT id) AS n_customers FROM profiles
WHERE gender IS NOT NULL GROUP BY gender ORDER BY n_customers DESC, gender
"""
