"""Shared views of the event log: de-duplicated, filtered and flattened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions import payload
from promolens.functions.vocab import (
    EVENT_COMPLETED, EVENT_RECEIVED, EVENT_TRANSACTION, EVENT_VIEWED,
)


def events_of(events: DataFrame, labels: list[str], *cols) -> DataFrame:
    """Rows whose event is exactly one of ``labels``, projected to ``cols``
    (names or expressions; all columns by default), each event_id once.

    The filter runs first so it reaches the Parquet scan. Copies of an event_id
    are identical in every column, so de-duplicating the projected scalar
    columns is exact; it plans as a hash aggregate with map-side combining,
    where de-duplicating on the key alone would drag the payload map through a
    sort-based aggregate.
    """
    rows = events.where(F.col("event").isin(labels))
    if cols:
        return rows.select(F.col("event_id"), *cols).distinct()
    return rows.dropDuplicates(["event_id"])


OFFER_LABELS = [EVENT_RECEIVED, EVENT_VIEWED, EVENT_COMPLETED]


def offer_log(events: DataFrame, labels: list[str] = OFFER_LABELS) -> DataFrame:
    """Offer events as (event_id, person, event, time, offer_key); copies of a row are left in."""
    return events.where(F.col("event").isin(labels)).select(
        "event_id", "person", "event", "time", payload.offer_key(F.col("value")).alias("offer_key"))


def receipts_raw(events: DataFrame) -> DataFrame:
    """Offer receipts with their offer key, each event_id once."""
    return offer_log(events, [EVENT_RECEIVED]).drop("event").distinct()


def purchases(events: DataFrame) -> DataFrame:
    """Purchases with their amount as money, each event_id once.

    They are dealt by person, so that sums per hour and joins with a person's offers need no second shuffle.
    """
    return (events.where(F.col("event") == EVENT_TRANSACTION)
            .select("event_id", "person", "time", payload.amount(F.col("value")).alias("amount"))
            .repartition("person").distinct())


def hourly_purchases(events: DataFrame) -> DataFrame:
    """Purchases summed per (person, hour).

    Event times are whole hours of a bounded test, so one person has at most
    one row per hour here however many purchases they make. Range joins against
    offer windows use this table, which bounds the work for a busy account.
    """
    return (purchases(events).groupBy("person", "time")
            .agg(F.count(F.lit(1)).alias("n_purchases"),
                 F.sum("amount").cast(payload.MONEY).alias("amount")))


def joined_log(events: DataFrame, offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every event once, whatever its label, beside its offer and its customer as delivered.

    The log is dealt by person before copies are dropped, so that it meets the customers without a second shuffle.
    """
    value = F.col("value")
    log = events.select("event_id", "person", "event", "time", payload.offer_key(value).alias("offer_key"),
                        payload.amount(value).alias("amount"), payload.reward(value).alias("reward")).repartition("person").distinct()
    catalogue = offers.select(F.col("id").alias("offer_key"), "offer_type", "difficulty",
                              F.col("reward").alias("offer_reward"), "duration", "channels")
    people = profiles.withColumnRenamed("id", "person").repartition("person").distinct()
    return log.join(catalogue, "offer_key", "left").join(people, "person", "left").select(
        *log.columns, *catalogue.columns[1:], "age", "gender", "income", "became_member_on")


JOINED_LOG_SQL = """
WITH e AS (SELECT DISTINCT event_id, person, event, time, coalesce(value['offer_id'], value['offer id']) AS offer_key,
             try_cast(value['amount'] AS DECIMAL(18,2)) AS amount,
             try_cast(trunc(try_cast(value['reward'] AS DOUBLE)) AS INTEGER) AS reward FROM offer_events)
SELECT e.*, o.offer_type, o.difficulty, o.reward AS offer_reward, o.duration, o.channels,
  p.age, p.gender, p.income, p.became_member_on
FROM e LEFT JOIN offers o ON o.id = e.offer_key LEFT JOIN (SELECT DISTINCT * FROM profiles) p ON p.id = e.person
"""
