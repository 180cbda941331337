"""Streaming jobs over the offer event log and the delivered feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolens.functions import payload
from promolens.functions.vocab import (
    EVENT_COMPLETED, EVENT_LABELS, EVENT_RECEIVED, EVENT_TRANSACTION, EVENT_VIEWED, TEST_START,
)
from promolens.plans import ingest
from promolens.plans.attribution import FUNNEL, receipts_with_funnel
from promolens.plans.events import offer_log
from promolens.sources import OFFER_EVENTS_SCHEMA, TRANSCRIPT_LINES_SCHEMA, parts
from promolens.streaming.sinks import (
    batch_part, earlier_rows, file_block, id_block, latest, latest_rows, run_available, write_batch, write_blocks,
)

LATE_AFTER_HOURS = 24


def stream_parquet(spark: SparkSession, schema: T.StructType, source: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream of its files; a single local file streams alone."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def read_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, OFFER_EVENTS_SCHEMA, source, max_files_per_trigger)


def _dedup(stream: DataFrame) -> DataFrame:
    """Each event_id once across batches, however late it is logged.

    Without a watermark no row is too late; the state holds every event_id, on the
    executors' disks when the session uses the RocksDB state store.
    """
    return stream.dropDuplicates(["event_id"])


# -- accepted log -----------------------------------------------------------------

ACCEPTED_SCHEMA = T.StructType([f for f in ingest.MERGED_SCHEMA.fields if f.name != "source"])
QUARANTINE_SCHEMA = T.StructType([T.StructField("event_id", T.LongType()),
                                  T.StructField("raw", T.StringType()),
                                  T.StructField("reason", T.StringType())])


def ingest_log_stream(spark: SparkSession, source: str, sink: str, quarantine: str,
                      checkpoint: str, max_files_per_trigger: int | None = None):
    """Validate and de-duplicate the log as a stream into ``sink``.

    Each batch keeps event_ids not yet in earlier parts of the sink, so copies
    in different batches are written once, late rows included; rejected rows
    reach the quarantine once each. Both are compared only with the blocks of ids
    that the batch touches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = ingest.validate_offer_events(batch)
        for rows, table, schema, key in ((checked.accepted, sink, ACCEPTED_SCHEMA, ["event_id"]),
                                         (checked.quarantine, quarantine, QUARANTINE_SCHEMA, ["event_id", "raw"])):
            known = earlier_rows(batch, table, schema, batch_id, id_block()).select(*key)
            write_blocks(rows.join(known, key, "left_anti"), table, batch_id, id_block())

    stream = read_log_stream(spark, source, max_files_per_trigger)
    return run_available(stream.writeStream.foreachBatch(write), checkpoint)


def read_accepted(spark: SparkSession, sink: str) -> DataFrame:
    return parts.read_parts(spark, sink, ACCEPTED_SCHEMA).select(*ACCEPTED_SCHEMA.names)


# -- running aggregates ----------------------------------------------------------

def _changelog_query(agg: DataFrame, table: str, checkpoint: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
    return run_available(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def offer_counts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    """Running received, viewed and completed counts per offer key."""
    s = _dedup(read_log_stream(spark, source, max_files_per_trigger))
    rows = s.where(F.col("event").isin(EVENT_RECEIVED, EVENT_VIEWED, EVENT_COMPLETED)).select(
        "event", payload.offer_key(F.col("value")).alias("offer_key")).where(F.col("offer_key").isNotNull())
    agg = rows.groupBy("offer_key").agg(
        F.count_if(F.col("event") == EVENT_RECEIVED).alias("n_received"),
        F.count_if(F.col("event") == EVENT_VIEWED).alias("n_viewed"),
        F.count_if(F.col("event") == EVENT_COMPLETED).alias("n_completed"))
    return _changelog_query(agg, table, checkpoint)


OFFER_COUNTS_SCHEMA = T.StructType([T.StructField("offer_key", T.StringType()),
                                    T.StructField("n_received", T.LongType()),
                                    T.StructField("n_viewed", T.LongType()),
                                    T.StructField("n_completed", T.LongType())])


def read_offer_counts(spark: SparkSession, table: str, offers: DataFrame) -> DataFrame:
    """Current counts for every catalogue offer (zeros for offers without events)."""
    cur = latest(spark, table, OFFER_COUNTS_SCHEMA, ["offer_key"])
    cat = offers.select(F.col("id").alias("offer_key"))
    return cat.join(cur, "offer_key", "left").select(
        "offer_key", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                       for c in ["n_received", "n_viewed", "n_completed"]])


CUSTOMER_SPEND_SCHEMA = T.StructType([
    T.StructField("person", T.StringType()), T.StructField("n_purchases", T.LongType()),
    T.StructField("total_amount", T.DecimalType(18, 2)), T.StructField("mean_amount", T.DoubleType()),
    T.StructField("max_amount", T.DecimalType(18, 2)), T.StructField("first_h", T.LongType()),
    T.StructField("last_h", T.LongType())])


def customer_spend_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None):
    """Running purchase totals per customer; the state holds one row per buyer."""
    s = _dedup(read_log_stream(spark, source, max_files_per_trigger))
    buys = s.where(F.col("event") == EVENT_TRANSACTION).select(
        "person", "time", payload.amount(F.col("value")).alias("amount"))
    agg = buys.groupBy("person").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum("amount").cast(payload.MONEY).alias("total_amount"),
        F.avg("amount").cast("double").alias("mean_amount"),
        F.max("amount").alias("max_amount"),
        F.min("time").alias("first_h"), F.max("time").alias("last_h"))
    return _changelog_query(agg, table, checkpoint)


def read_customer_spend(spark: SparkSession, table: str) -> DataFrame:
    return latest(spark, table, CUSTOMER_SPEND_SCHEMA, ["person"])


HOURLY_KEY = ["time", "event"]
LAST_PART = "last"  # sorts behind all numbered parts
HOURLY_SCHEMA = T.StructType([T.StructField("time", T.LongType()),
                              T.StructField("event", T.StringType()),
                              T.StructField("n_events", T.LongType()),
                              T.StructField("total_amount", T.DecimalType(18, 2))])


def _event_ts() -> F.Column:
    return F.timestamp_micros(F.unix_micros(F.to_timestamp(F.lit(TEST_START)))
                              + F.col("time") * F.lit(3_600_000_000))


def hourly_counts_stream(spark: SparkSession, source: str, table: str, late_table: str,
                         checkpoint: str, max_files_per_trigger: int | None = None):
    """Events and spend per test hour and label, each hour written to ``table`` once.

    A row logged more than a day after its event time goes to ``late_table``
    instead of the counts. The counts are keyed by event time with a 24-hour
    watermark: once the stream has moved a day past an hour, its state is dropped
    and the hour is published. Hours still open when the log ends are published by
    :func:`close_hourly_counts`. Running counts are kept beside the checkpoint.
    """
    s = read_log_stream(spark, source, max_files_per_trigger).where(F.col("event").isin(EVENT_LABELS))
    delay_h = (F.unix_micros("logged_at") - F.unix_micros(_event_ts())) / F.lit(3.6e9)
    tagged = s.withColumn("event_ts", _event_ts()).withColumn("delay_h", delay_h)
    late = tagged.where(F.col("delay_h") > LATE_AFTER_HOURS).drop("delay_h", "event_ts")

    def write_late(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.dropDuplicates(["event_id"]), late_table, batch_id)

    run_available(late.writeStream.foreachBatch(write_late), f"{checkpoint}/late")
    on_time = (tagged.where(F.col("delay_h") <= LATE_AFTER_HOURS)
               .withWatermark("event_ts", f"{LATE_AFTER_HOURS} hours")
               .dropDuplicates(["event_id", "event_ts"]))
    agg = on_time.groupBy("event_ts", "time", "event").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.coalesce(payload.amount(F.col("value")), F.lit(0).cast(payload.MONEY)))
        .cast(payload.MONEY).alias("total_amount")).drop("event_ts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{checkpoint}/running", batch_id)
        running = latest(spark, f"{checkpoint}/running", HOURLY_SCHEMA, HOURLY_KEY)
        newest = running.agg(F.max("time")).first()[0]
        closed = running.where(F.col("time") <= F.lit(newest) - LATE_AFTER_HOURS)
        parts.write_part(_not_published(closed, table, batch_part(batch_id)), table, batch_part(batch_id))

    return run_available(agg.writeStream.outputMode("update").foreachBatch(publish), f"{checkpoint}/counts")


def _not_published(counts: DataFrame, table: str, before: str) -> DataFrame:
    done = parts.read_parts(counts.sparkSession, table, HOURLY_SCHEMA).where(F.col(parts.BATCH) < before)
    return counts.join(done.select(*HOURLY_KEY), HOURLY_KEY, "left_anti")


def close_hourly_counts(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Publish the hours still open, once no more rows are expected.

    They form a part of their own, which another call replaces if the log did go on.
    """
    running = latest(spark, f"{checkpoint}/running", HOURLY_SCHEMA, HOURLY_KEY)
    parts.write_part(_not_published(running, table, LAST_PART), table, LAST_PART)


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    return parts.read_parts(spark, table, HOURLY_SCHEMA).drop(parts.BATCH)


# -- offer funnel, kept current per (person, offer) -------------------------------

FUNNEL_SCHEMA = T.StructType([
    T.StructField("receipt_id", T.LongType()), T.StructField("person", T.StringType()),
    T.StructField("offer_key", T.StringType()), T.StructField("view_h", T.LongType()),
    T.StructField("complete_h", T.LongType()), T.StructField("viewed", T.BooleanType()),
    T.StructField("completed", T.BooleanType()), T.StructField("influenced", T.BooleanType())])

OFFER_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("person", T.StringType()),
    T.StructField("event", T.StringType()), T.StructField("time", T.LongType()),
    T.StructField("offer_key", T.StringType()), T.StructField("bucket", T.IntegerType())])
PERSON_BUCKETS = 16


def offer_funnel_stream(spark: SparkSession, source: str, offers: DataFrame, table: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        buckets: int = PERSON_BUCKETS):
    """Per-receipt funnel rows, written again when an event of the same person and offer may change them.

    Offer events are kept beside the checkpoint, in buckets of persons and in order
    of time. A batch can only change receipts that were still valid at its events, so
    it reads the buckets of its persons, from one validity period before its earliest
    event to one after its latest, and works out the receipts of the touched persons and offers
    anew with the same plan as the batch job. Copies and late rows need no special care.
    """
    kept = f"{checkpoint}/offer_log"
    longest = offers.agg(F.ceil(F.max(F.col("duration") * 24)).cast("long")).first()[0] or 0
    near = F.col("time").between(F.col("_from") - longest, F.col("_to") + longest)

    def update(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("person"), F.lit(buckets)).cast("int")
        log = offer_log(batch).where(F.col("offer_key").isNotNull()).withColumn("bucket", bucket)
        parts.write_part(log.repartition("bucket").sortWithinPartitions("bucket", "time"), kept, batch_part(batch_id), ["bucket"])
        history = parts.read_parts(spark, kept, OFFER_LOG_SCHEMA)
        arrived = history.where(F.col(parts.BATCH) == batch_part(batch_id))
        found = arrived.agg(F.collect_set("bucket"), F.min("time"), F.max("time")).first()
        if not found[0]:
            return
        touched = arrived.groupBy("person", "offer_key").agg(F.min("time").alias("_from"), F.max("time").alias("_to"))
        known = (history.where(F.col("bucket").isin(found[0]) & F.col("time").between(found[1] - longest, found[2] + longest))
                 .join(touched, ["person", "offer_key"]).where(near))
        # Receipts after the latest event only tell where earlier ones end.
        changed = receipts_with_funnel(known, offers).join(touched, ["person", "offer_key"]).where(F.col("start_h") <= F.col("_to"))
        write_batch(changed.select(*FUNNEL), table, batch_id)

    stream = read_log_stream(spark, source, max_files_per_trigger)
    return run_available(stream.writeStream.foreachBatch(update), f"{checkpoint}/stream")


def read_offer_funnel(spark: SparkSession, table: str) -> DataFrame:
    return latest(spark, table, FUNNEL_SCHEMA, ["receipt_id"])


# -- feed files merged into the accepted log ---------------------------------------

FEED_ROW_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("person", T.StringType()),
    T.StructField("event", T.StringType()), T.StructField("time", T.LongType()),
    T.StructField("offer_key", T.StringType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("reward", T.IntegerType())])
FEED_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.StringType()), T.StructField("reason", T.StringType())])


def merge_feed_stream(spark: SparkSession, log: DataFrame, source: str, feed_table: str,
                      quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Merge feed files into the log as they arrive.

    ``log`` is the accepted log; its events are never changed. For a new
    event_id the line with the smallest (file, line_no) wins, whichever file
    arrived first: each batch compares its lines with the current winners of
    the same event_ids and writes the new winners as its part. A file seen
    twice yields the same winners, so it changes nothing. A batch reads only the
    blocks it touches, and of the log only files with ids in its range.
    """
    def merge(parsed: ingest.Ingested, batch_id: int) -> None:
        old = earlier_rows(parsed.quarantine, quarantine, FEED_QUARANTINE_SCHEMA, batch_id, file_block()).select("file", "line_no")
        write_blocks(parsed.quarantine.join(old, ["file", "line_no"], "left_anti").dropDuplicates(["file", "line_no"]),
                     quarantine, batch_id, file_block())
        first, last = parsed.accepted.agg(F.min("event_id"), F.max("event_id")).first()
        logged = log.where(F.col("event_id").between(first, last)).select("event_id")
        fresh = parsed.accepted.join(logged, "event_id", "left_anti").select(*FEED_ROW_SCHEMA.names)
        current = latest_rows(earlier_rows(parsed.accepted, feed_table, FEED_ROW_SCHEMA, batch_id, id_block()), ["event_id"]).join(
            fresh.select("event_id").distinct(), "event_id", "left_semi")
        both = fresh.unionByName(current.select(*fresh.columns))
        winners = both.groupBy("event_id").agg(F.min(F.struct(*[
            c for c in fresh.columns if c != "event_id"])).alias("w")).select("event_id", "w.*")
        write_blocks(winners, feed_table, batch_id, id_block())

    def write(batch: DataFrame, batch_id: int) -> None:
        with ingest.checked_once(ingest.parse_feed_lines(batch)) as parsed:
            merge(parsed, batch_id)

    stream = stream_parquet(spark, TRANSCRIPT_LINES_SCHEMA, source, max_files_per_trigger)
    return run_available(stream.writeStream.foreachBatch(write), checkpoint)


def read_merged_feed(spark: SparkSession, log: DataFrame, feed_table: str) -> DataFrame:
    feed = latest(spark, feed_table, FEED_ROW_SCHEMA, ["event_id"])
    feed_rows = feed.join(log.select("event_id"), "event_id", "left_anti").select(
        *ingest.LOG_COLUMNS[:-1], F.lit(None).cast("timestamp").alias("logged_at"),
        F.lit("feed").alias("source"))
    return ingest.with_source(log).unionByName(feed_rows)


# -- SQL statements of the final results, used to cross-check the streams --------

STREAM_HOURLY_EVENT_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, event, time, logged_at,
             coalesce(try_cast(value['amount'] AS DECIMAL(18,2)), 0) AS amount
           FROM offer_events
           WHERE event IN ('offer received', 'offer viewed', 'offer completed', 'transaction')),
d AS (SELECT *, (epoch_us(logged_at) - epoch_us(TIMESTAMPTZ '2019-09-02 00:00:00+00')
                 - time * 3600000000) / 3.6e9 AS delay FROM e)
SELECT time, event, count(*) AS n_events, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount
FROM d WHERE delay <= 24 GROUP BY time, event
"""

STREAM_OFFER_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, event, coalesce(value['offer_id'], value['offer id']) AS offer_key
           FROM offer_events WHERE event IN ('offer received', 'offer viewed', 'offer completed'))
SELECT o.id AS offer_key, count(*) FILTER (WHERE e.event = 'offer received') AS n_received,
  count(*) FILTER (WHERE e.event = 'offer viewed') AS n_viewed,
  count(*) FILTER (WHERE e.event = 'offer completed') AS n_completed
FROM offers o LEFT JOIN e ON e.offer_key = o.id GROUP BY o.id
"""
