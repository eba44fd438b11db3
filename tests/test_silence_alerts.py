"""Alerts for silent sources against a plain search, with deliveries out of order and a restart."""

import random
from datetime import datetime, timedelta, timezone

from tallyframe.plans.feed import feed_silence_alerts, run_to_end
from tallyframe.streaming.feed import FEED_SCHEMA, read_feed_stream
from tallyframe.streaming.kept import read_batches
from tallyframe.streaming.silence import ALERTS, raise_alerts

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def delivery(source, minutes):
    return (1, source, 1, START, START + timedelta(minutes=minutes), None)


def plain_alerts(rows):
    end, alerts = max(row[4] for row in rows), set()
    for source in {row[1] for row in rows}:
        times = sorted({row[4] for row in rows if row[1] == source})
        for last, following in zip(times, [*times[1:], None]):
            if (following or end) - last >= timedelta(hours=1):
                alerts.add((source, last, last + timedelta(hours=1), following))
    return alerts


def alerts_of(spark, folder):
    rows = feed_silence_alerts(spark, folder).collect()
    return [(row[0], *(x and x.astimezone(timezone.utc) for x in row[1:])) for row in rows]


def test_alerts_follow_the_feed(spark, tmp_path):
    rng = random.Random(6)
    rows = [delivery(rng.choice("abc"), rng.randrange(0, 3000)) for _ in range(150)]
    rows += [delivery("exact", 0), delivery("exact", 60), delivery("exact", 119), delivery("exact", 119), delivery("late", 2999)]
    rng.shuffle(rows)
    folder = tmp_path / "line_feed.parquet"
    seen = []
    for part in (rows[:80], rows[80:]):  # the second call resumes where the first one stopped
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
        seen += part
        got = alerts_of(spark, str(tmp_path))
        assert len(got) == len(set(got)) and set(got) == plain_alerts(seen)
    assert set(alerts_of(spark, str(tmp_path))) == plain_alerts(rows)


def test_an_alert_does_not_wait_for_its_source(spark, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    changes = []
    for part in ([delivery("a", 0), delivery("b", 0)], [delivery("b", 70)], [delivery("a", 90)], [delivery("a", 30)]):
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        run_to_end(raise_alerts(read_feed_stream(spark, feed), work, f"{work}/checkpoint"))
        log = read_batches(spark, f"{work}/alerts", ALERTS).orderBy("batch_id", "source", "n").collect()
        changes.append([(row["source"], row["n"]) for row in log[sum(map(len, changes)) :]])
    # b's delivery shows that both were silent; a's late one at minute 30 moves the start of its silence.
    assert changes == [[], [("a", 1), ("b", 1)], [], [("a", -1), ("a", 1)]]
