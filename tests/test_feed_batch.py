"""Batch checks of the feed: bursts split at gaps of 30 minutes or more, lateness, gaps."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tallyframe.plans import feed

from made_tables import write_tables

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
SCHEMA = "msg_id BIGINT, source STRING, seq BIGINT, sent_at TIMESTAMP, received_at TIMESTAMP, line STRING"


def at(minutes, seconds=0):
    return T0 + timedelta(minutes=minutes, seconds=seconds)


def test_sessions_split_at_thirty_minutes(spark, tmp_path):
    rows = [
        # Made-up feed messages; the gap rule is what is being tested.
        (1, "a", 1, at(0), at(0), "x y"),
        (2, "a", 2, at(29, 59), at(30), "z"),      # 29:59 after the last: same burst
        (3, "a", 3, at(59, 59), at(60), None),     # exactly 30:00 after: a new burst
        (4, "a", 4, at(200), at(201), "w"),
        (4, "a", 4, at(200), at(300), "w"),        # a redelivery counts once
        (5, "b", 1, at(15), at(15), "q r s"),
        (6, "b", 2, at(44, 59), at(45), "t"),      # b's bursts are b's own
    ]
    tables = write_tables(tmp_path, line_feed=spark.createDataFrame(rows, SCHEMA))
    got = sorted(
        (r.source, r.session_start, r.session_end, r.messages, r.words)
        for r in feed.feed_sessions(spark, tables).collect()
    )
    naive = lambda t: t.replace(tzinfo=None)
    assert got == [
        ("a", naive(at(0)), naive(at(29, 59)), 2, 3),
        ("a", naive(at(59, 59)), naive(at(59, 59)), 1, 0),
        ("a", naive(at(200)), naive(at(200)), 1, 1),
        ("b", naive(at(15)), naive(at(44, 59)), 2, 4),
    ]


def test_late_rows_and_gaps(spark, tmp_path):
    rows = [
        (1, "a", 1, at(0), at(0, 5), "x"),
        (2, "a", 2, at(1), at(61, 1), "y"),        # first arrival 3600 s + 1 s late
        (2, "a", 2, at(1), at(62), "y"),
        (3, "a", 5, at(2), at(62), "z"),           # exactly 3600 s: not late
        (4, "b", 2, at(3), at(4), None),
    ]
    tables = write_tables(tmp_path, line_feed=spark.createDataFrame(rows, SCHEMA))
    late = [(r.msg_id, r.delay_s) for r in feed.late_feed_rows(spark, tables).collect()]
    assert late == [(2, 3601)]
    gaps = sorted(tuple(r) for r in feed.feed_source_gaps(spark, tables).collect())
    assert gaps == [("a", 3, 5, 2, 4), ("b", 1, 2, 1, 1)]


def test_hour_and_day_buckets_are_utc_in_any_session_zone(spark):
    from tallyframe.plans.vocabulary import utc_day
    from tallyframe.streaming.feed import utc_hour

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = spark.sql("SELECT timestamp'2026-03-01 23:20:00 UTC' AS t").select(
            F.unix_micros(utc_hour("t")).alias("h"), utc_day("t").alias("d")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.h == int(datetime(2026, 3, 1, 23, tzinfo=timezone.utc).timestamp()) * 1_000_000
    assert str(row.d) == "2026-03-01"
