"""Streaming jobs: their final tables equal the batch results, also when the log
arrives in many files, with a stop and restart, and with a replayed batch."""

import collections
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from promolens import jobs
from promolens.plans import attribution, spend
from promolens.sources import OFFER_EVENTS_SCHEMA, OFFERS_SCHEMA, read_table
from promolens.streaming import jobs as streams
from tests.oracle import check


def _split_log(spark, data_dir, folder, n_files):
    """Write the stored log in arrival order as ``n_files`` files, named in order."""
    log = read_table(spark, data_dir, "offer_events")
    rows = log.withColumn("_i", F.monotonically_increasing_id())
    pdf = rows.toPandas().sort_values("_i").drop(columns="_i")
    chunk = (len(pdf) + n_files - 1) // n_files
    paths = []
    for i in range(n_files):
        part = pdf.iloc[i * chunk:(i + 1) * chunk]
        paths.append(_single_file(spark.createDataFrame(part, log.schema), folder, f"log-{i:04d}.parquet"))
    return paths


def _single_file(df, folder, name):
    """Write ``df`` as one Parquet file ``folder/name`` (a stream source lists files)."""
    staging = os.path.join(folder, "_staging_" + name)
    df.coalesce(1).write.parquet(staging)
    part = [p for p in os.listdir(staging) if p.endswith(".parquet")][0]
    target = os.path.join(folder, name)
    os.rename(os.path.join(staging, part), target)
    return target


def test_stateful_streams_in_many_batches(spark, tiny_dir, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    source = tmp_path / "source"
    source.mkdir()
    for f in _split_log(spark, tiny_dir, str(staged), 5):
        os.rename(f, source / os.path.basename(f))
    offers = read_table(spark, tiny_dir, "offers")
    streams.offer_funnel_stream(spark, str(source), offers, str(tmp_path / "f"), str(tmp_path / "ckf"),
                                max_files_per_trigger=1)
    check(streams.read_offer_funnel(spark, str(tmp_path / "f")), attribution.OFFER_FUNNEL_SQL,
          tiny_dir, ["receipt_id"])
    streams.customer_spend_stream(spark, str(source), str(tmp_path / "s"), str(tmp_path / "cks"),
                                  max_files_per_trigger=1)
    check(streams.read_customer_spend(spark, str(tmp_path / "s")), spend.CUSTOMER_SPEND_SQL,
          tiny_dir, ["person"])
    streams.hourly_counts_stream(spark, str(source), str(tmp_path / "h"), str(tmp_path / "late"),
                                 str(tmp_path / "ckh"), max_files_per_trigger=1)
    # A day of hours is still open; the others are published for good.
    published = {(r.time, r.event) for r in streams.read_hourly_counts(spark, str(tmp_path / "h")).collect()}
    streams.close_hourly_counts(spark, str(tmp_path / "h"), str(tmp_path / "ckh"))
    hours = {(r.time, r.event) for r in streams.read_hourly_counts(spark, str(tmp_path / "h")).collect()}
    newest = max(hours)[0]
    assert published == {x for x in hours if x[0] <= newest - streams.LATE_AFTER_HOURS} != set()
    check(streams.read_hourly_counts(spark, str(tmp_path / "h")), streams.STREAM_HOURLY_EVENT_COUNTS_SQL,
          tiny_dir, ["time", "event"])


def _event(event_id, person, event, hour, offer):
    return event_id, person, event, hour, {"offer_id": offer}, dt.datetime(2019, 9, 2)


def test_funnel_stream_with_late_rows_a_busy_pair_and_a_restart(spark, tmp_path):
    # A made-up log: one account is sent the same offer every few hours; views arrive before their receipts, and late.
    offers = spark.createDataFrame([("o", "bogo", 5, 5, 2.0, ["web"]), ("p", "discount", 5, 5, 1.0, ["web"])], OFFERS_SCHEMA)
    rng = random.Random(3)
    rows = [_event(i, "busy" if i % 3 else f"c{i % 7}", rng.choice(["offer received", "offer viewed", "offer completed"]),
                   rng.randint(0, 200), rng.choice("op")) for i in range(900)]
    rows += rows[:30]
    rng.shuffle(rows)
    source, staging = tmp_path / "log", tmp_path / "staging"
    source.mkdir()
    staging.mkdir()
    args = (spark, str(source), offers, str(tmp_path / "f"), str(tmp_path / "ck"))
    for i in range(6):
        file = _single_file(spark.createDataFrame(rows[i * 155:(i + 1) * 155], OFFER_EVENTS_SCHEMA), str(staging), f"log-{i}.parquet")
        os.rename(file, source / f"log-{i}.parquet")
        if i in (2, 5):
            streams.offer_funnel_stream(*args, max_files_per_trigger=1)
            commits = sorted(int(p) for p in os.listdir(tmp_path / "ck/stream/commits") if p.isdigit())
            for name in (str(commits[-1]), f".{commits[-1]}.crc"):  # as if it stopped before noting its last batch
                (tmp_path / "ck/stream/commits" / name).unlink(missing_ok=True)
    streams.offer_funnel_stream(*args)
    log = spark.createDataFrame(rows, OFFER_EVENTS_SCHEMA)
    expected = collections.Counter(map(tuple, attribution.offer_funnel(log, offers).collect()))
    assert collections.Counter(map(tuple, streams.read_offer_funnel(spark, str(tmp_path / "f")).collect())) == expected
    plain = [(i, p, e, t, v["offer_id"]) for i, p, e, t, v, _ in set((*r[:4], tuple(r[4].items()), r[5]) for r in rows) for v in [dict(v)]]
    receipts = sorted((r for r in plain if r[2] == "offer received"), key=lambda r: (r[1], r[4], r[3], r[0]))
    by_hand = collections.Counter()
    for i, (rid, person, _, start, offer) in enumerate(receipts):
        following = receipts[i + 1] if i + 1 < len(receipts) and receipts[i + 1][1::3] == (person, offer) else None
        end = min(start + {"o": 48, "p": 24}[offer], following[3] - 1 if following else 10**9)
        first = {e: min((t for _, p, e2, t, o in plain if (p, e2, o) == (person, e, offer) and start <= t <= end), default=None)
                 for e in ("offer viewed", "offer completed")}
        v, c = first["offer viewed"], first["offer completed"]
        by_hand[rid, person, offer, v, c, v is not None, c is not None, v is not None and c is not None and v <= c] += 1
    assert expected == by_hand


def _logged(log, rows):
    """``log`` with made-up events of the given ids."""
    return log.unionByName(log.limit(1).drop("event_id").crossJoin(rows.select("event_id")))


def test_events_logged_after_their_feed_are_not_doubled(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "o")
    merged = jobs.stream_merge_transcript_feed(spark, tiny_dir, out=out)
    new = merged.where("source = 'feed'").select("event_id").cache()
    log = spark.read.parquet(f"{out}/log/accepted")
    for later in (new, new.orderBy("event_id").limit(1), new.orderBy(F.desc("event_id")).limit(1)):
        rows = streams.read_merged_feed(spark, _logged(log, later), f"{out}/feed")
        assert rows.count() == merged.count() == rows.select("event_id").distinct().count()
        assert rows.where("source = 'feed'").count() == new.count() - later.count()


def test_a_feed_without_any_event(spark, tiny_dir, tmp_path):
    log = jobs.ingest_offer_events(spark, tiny_dir, out=str(tmp_path / "log"))
    (tmp_path / "feed").mkdir()
    lines = spark.createDataFrame([("f", 1, "made-up line")], "file string, line_no long, line string")
    _single_file(lines, str(tmp_path / "feed"), "f.parquet")
    streams.merge_feed_stream(spark, log, str(tmp_path / "feed" / "f.parquet"), str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck"))
    merged = streams.read_merged_feed(spark, log, str(tmp_path / "t"))
    assert merged.count() == log.count() and spark.read.parquet(str(tmp_path / "q")).count() == 1
