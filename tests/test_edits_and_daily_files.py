"""Word edits against a plain table of common words, and daily files of a made-up feed."""

import random
from datetime import date, datetime, timedelta, timezone

from made_tables import write_tables
from tallyframe.operators.word_edits import word_changes
from tallyframe.plans.drafts import draft_edits
from tallyframe.plans.feed import feed_to_files, run_to_end
from tallyframe.streaming.daily_files import daily_files, write_daily_files
from tallyframe.streaming.feed import FEED_SCHEMA, read_feed_stream


def fewest_edits(old, new):
    row = list(range(len(new) + 1))
    for i, a in enumerate(old, 1):
        last, row = row, [i]
        for j, b in enumerate(new, 1):
            row.append(last[j - 1] if a == b else 1 + min(last[j], row[-1]))
    return row[-1]


def applied(old, changes):
    words, at = [], 0
    for pos, dropped, added in changes:
        assert pos >= at and old[pos : pos + len(dropped)] == dropped
        words += [*old[at:pos], *added]
        at = pos + len(dropped)
    return words + old[at:]


def test_changes_turn_one_text_into_the_other_with_the_fewest_words():
    rng = random.Random(4)
    for size in [0, 1, 2, 5, 9, 30, 70, 150] * 12:
        old = [rng.choice("abcdefgh"[: rng.randrange(1, 9)]) for _ in range(size)]
        new = [rng.choice("abcdefgh") if rng.random() < 0.2 else x for x in old if rng.random() < 0.9] + ["x"] * rng.randrange(3)
        for a, b in [(old, new), (new, old)]:
            changes = word_changes(a, b)
            assert applied(a, changes) == b
            assert sum(len(x[1]) + len(x[2]) for x in changes) == fewest_edits(a, b)
            assert len({x[0] for x in changes}) == len(changes)
    long = [str(rng.randrange(3000)) for _ in range(20_000)]
    assert applied(long, word_changes(long, long[5000:] + long[:5000])) == long[5000:] + long[:5000]


def test_edits_of_drafts(spark, tmp_path):
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    bodies = ["a b c d e f g h", "a b c d\r\ne f g h i", "a b c d e f g h", None, "", "p q r s"]
    rows = [(9 - i, start + timedelta(minutes=i), body) for i, body in enumerate(bodies)]
    tables = write_tables(tmp_path, draft_files=spark.createDataFrame(rows, "draft_id long, saved_at timestamp, body string"))
    assert sorted(tuple(r) for r in draft_edits(spark, tables).collect()) == [(7, 9, 0, 0, []), (8, 9, 0, 1, [(8, [], ["i"])])]


def _message(msg_id, source, seq, day, hour, line, late=0):
    sent = datetime(2026, 3, day, hour, tzinfo=timezone.utc)
    return msg_id, source, seq, sent, sent + timedelta(hours=late), line


def test_daily_files_follow_late_messages_and_restarts(spark, tmp_path):
    feed, work = tmp_path / "feed", str(tmp_path / "work")
    first = [_message(1, "a/b 1", 2, 1, 23, " two "), _message(2, "a/b 1", 3, 2, 0, ""), _message(3, "007", 1, 1, 5, None), _message(4, "", 1, 1, 5, "é\t")]
    later = [_message(5, "a/b 1", 1, 1, 22, "one", 50), first[0], first[0][:4] + (first[0][3] + timedelta(days=1), " two "), _message(6, "007", 2, 3, 5, "x")]
    want = [{("a/b 1", date(2026, 3, 1), 1, " two \n"), ("a/b 1", date(2026, 3, 2), 1, "\n"), ("", date(2026, 3, 1), 1, "é\t\n")}]
    want.append(want[0] - {("a/b 1", date(2026, 3, 1), 1, " two \n")} | {("a/b 1", date(2026, 3, 1), 2, "one\n two \n"), ("007", date(2026, 3, 3), 1, "x\n")})
    for rows, files in zip((first, later), want):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(feed))
        for _ in range(2):  # the second run finds nothing new
            run_to_end(write_daily_files(read_feed_stream(spark, str(feed)), work, f"{work}/checkpoint"))
            got = [tuple(r) for r in daily_files(spark, work).collect()]
            assert set(got) == files and len(got) == len(files)


def test_each_day_is_one_file_when_the_feed_is_joined_by_shuffling(spark, tmp_path):
    rows = [_message(i, f"s{i % 3}", 400 - i, 1 + i % 2, 5, f"line {i}") for i in range(400)]
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    spark.createDataFrame(rows, FEED_SCHEMA).repartition(4).write.parquet(feed)
    # As with a large feed: the join is planned with a shuffle, and turns out small enough to broadcast.
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        run_to_end(write_daily_files(read_feed_stream(spark, feed), work, f"{work}/checkpoint"))
        got = {(r.source, r.day.day): r.body for r in daily_files(spark, work).collect()}
    finally:
        for key in conf:
            spark.conf.unset(key)
    assert len(list((tmp_path / "work" / "files").rglob("*.txt"))) == 6
    assert got == {(f"s{s}", 1 + d): "".join(f"line {i}\n" for i in range(399, -1, -1) if (i % 3, i % 2) == (s, d)) for s in range(3) for d in range(2)}


def test_an_empty_feed_gives_no_files(spark, tmp_path):
    tables = write_tables(tmp_path, line_feed=spark.createDataFrame([_message(1, "a", 1, 1, 1, None)], FEED_SCHEMA))
    assert feed_to_files(spark, tables).count() == 0
