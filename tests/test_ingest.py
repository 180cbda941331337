"""Validated ingestion and the feed merge, against SQL and by rerun."""

import pytest
from pyspark.sql import functions as F

from promolens import jobs
from promolens.sources import TABLE_SCHEMAS, read_table


def test_quarantine_reasons(spark, sf_dir, tmp_path):
    jobs.ingest_offer_events(spark, sf_dir, out=str(tmp_path / "ev"))
    q = spark.read.parquet(str(tmp_path / "ev" / "quarantine"))
    assert q.where(F.col("reason").isNull()).count() == 0
    assert q.count() == q.select("event_id", "raw").distinct().count()
    assert q.count() > 0


def test_feed_lines_quarantined_with_position(spark, sf_dir, tmp_path):
    jobs.parse_transcript_lines(spark, sf_dir, out=str(tmp_path / "feed"))
    q = spark.read.parquet(str(tmp_path / "feed" / "quarantine"))
    accepted = spark.read.parquet(str(tmp_path / "feed" / "accepted"))
    total = read_table(spark, sf_dir, "transcript_lines").count()
    assert q.count() + accepted.count() == total
    assert set(q.columns) >= {"file", "line_no", "raw", "reason"}


def _counted(table, column):
    """``table``, and how many of its rows have been worked out so far."""
    seen = table.sparkSession.sparkContext.accumulator(0)

    @F.udf("string")
    def count(text):
        seen.add(1)
        return text

    return table.withColumn(column, count(column)), seen


def test_profiles_are_checked_once_for_both_tables(spark, tiny_dir, tmp_path, monkeypatch):
    people, seen = _counted(read_table(spark, tiny_dir, "profiles"), "gender")
    monkeypatch.setattr(jobs, "read_profiles", lambda *_: people)
    jobs.ingest_profiles(spark, tiny_dir, out=str(tmp_path / "p"))
    assert seen.value == 2 * people.count() > 0  # each row is compared with the others of its id


def _feed_with_a_huge_reward(spark, data_dir, folder):
    """The tables once more, with a made-up completion whose reward fits no whole number."""
    for name in TABLE_SCHEMAS:
        table = spark.read.parquet(f"{data_dir}/{name}.parquet")
        if name == "transcript_lines":
            line = '{"event_id": 987654321, "person": "%s", "event": "offer completed", "value": {"offer_id": "x", "reward": 99999999999}, "time": 5}' % ("0a" * 16)
            table = table.unionByName(spark.createDataFrame([("made-up", 1, line)], table.schema))
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_a_huge_reward_stops_no_job(spark, tiny_dir, tmp_path):
    folder = _feed_with_a_huge_reward(spark, tiny_dir, tmp_path)
    for job in (jobs.parse_transcript_lines, jobs.merge_transcript_feed, jobs.stream_merge_transcript_feed):
        row = job(spark, folder).where("event_id = 987654321").collect()
        assert [r.reward for r in row] == [None]
    assert jobs.campaign_report(spark, folder).count() > 0
