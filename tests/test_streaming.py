"""Streaming feed jobs: each message counted once across files, batches and restarts, and
cross-line pairs following seq order whatever the arrival order."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyframe.plans.feed import landed_messages
from tallyframe.plans.pairs import count_pairs
from tallyframe.operators.pairs import line_pair_rows
from tallyframe.streaming import feed as jobs
from tallyframe.streaming.kept import read_batches, summed

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
SCHEMA = "msg_id BIGINT, source STRING, seq BIGINT, sent_at TIMESTAMP, received_at TIMESTAMP, line STRING"


def make_feed(seed=5, sources=3, per_source=40):
    """Made-up feed messages with redeliveries, keep-alives (null lines) and dirty spacing."""
    rnd = random.Random(seed)
    words = ["alpha", "beta", "Gamma", "delta-", "--", "lying", "e-d", "x\ty", "cat's"]
    msgs = []
    msg_id = 0
    for s in range(sources):
        t = T0
        for seq in range(1, per_source + 1):
            msg_id += 1
            t += timedelta(minutes=rnd.choice([1, 5, 40, 90]))
            line = None if rnd.random() < 0.1 else rnd.choice([" ", "  "]).join(
                rnd.choice(words) for _ in range(rnd.randint(0, 5))
            )
            msgs.append((msg_id, f"src-{s}", seq, t, t + timedelta(seconds=rnd.choice([2, 4000, 90000])), line))
    deliveries = list(msgs)
    for m in rnd.sample(msgs, 15):
        deliveries.append(m[:4] + (m[4] + timedelta(hours=rnd.randint(1, 50)),) + m[5:])
    rnd.shuffle(deliveries)
    return msgs, deliveries


def write_feed_file(path, rows):
    cols = list(zip(*rows)) if rows else [[]] * 6
    table = pa.table(
        {
            "msg_id": pa.array(cols[0], pa.int64()),
            "source": pa.array(cols[1], pa.string()),
            "seq": pa.array(cols[2], pa.int64()),
            "sent_at": pa.array(cols[3], pa.timestamp("us", tz="UTC")),
            "received_at": pa.array(cols[4], pa.timestamp("us", tz="UTC")),
            "line": pa.array(cols[5], pa.string()),
        }
    )
    pq.write_table(table, path)


def write_feed_files(spark, folder, deliveries, files):
    os.makedirs(folder, exist_ok=True)
    chunk = (len(deliveries) + files - 1) // files
    for i in range(files):
        write_feed_file(os.path.join(folder, f"feed-{i:03d}.parquet"), deliveries[i * chunk:(i + 1) * chunk])


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_word_count_each_message_once_across_restarts(spark, tmp_path):
    msgs, deliveries = make_feed()
    landing = tmp_path / "landing"
    landing.mkdir()
    # The first half of the files arrive, the job runs one file per batch and stops.
    names = [f"feed-{i:03d}.parquet" for i in range(6)]
    staging = tmp_path / "staging"
    write_feed_files(spark, str(staging), deliveries, 6)
    for name in names[:3]:
        os.rename(staging / name, landing / name)
    table, checkpoint = str(tmp_path / "counts"), str(tmp_path / "checkpoint")

    def stream():
        return jobs.read_feed_stream(spark, str(landing), glob="feed-*.parquet", max_files_per_trigger=1)

    run(jobs.count_words(stream(), table, checkpoint))
    # The rest arrive; the job resumes from its checkpoint.
    for name in names[3:]:
        os.rename(staging / name, landing / name)
    run(jobs.count_words(stream(), table, checkpoint))
    # A third run with nothing new changes nothing.
    run(jobs.count_words(stream(), table, checkpoint))
    got = {r.word: r.n for r in summed(read_batches(spark, table, "word STRING, n BIGINT"), ["word"], ["n"]).collect()}
    brute = {}
    for m in msgs:
        if m[5] is not None:
            for w in m[5].split():
                brute[w] = brute.get(w, 0) + 1
    assert got == brute


def test_a_replaced_table_is_counted_afresh(spark, tmp_path):
    from tallyframe.plans import feed

    table = tmp_path / "line_feed.parquet"
    table.mkdir()

    def counts():
        return {r.word: r.n for r in feed.streaming_word_count(spark, str(tmp_path)).collect()}

    write_feed_file(table / "a.parquet", [(1, "s", 1, T0, T0, "old word")])
    assert counts() == {"old": 1, "word": 1}
    write_feed_file(table / "b.parquet", [(2, "s", 2, T0, T0, "word")])
    assert counts() == {"old": 1, "word": 2}
    write_feed_file(table / "a.parquet", [(1, "s", 1, T0, T0, "another word")])
    assert counts() == {"another": 1, "word": 2}
    os.remove(table / "b.parquet")
    assert counts() == {"another": 1, "word": 1}
    assert counts() == {"another": 1, "word": 1}


def test_landed_messages_count_copies(spark, tmp_path):
    msgs, deliveries = make_feed(seed=9)
    landing = str(tmp_path / "landing")
    write_feed_files(spark, landing, deliveries, 4)
    table = str(tmp_path / "deliveries")
    stream = jobs.read_feed_stream(spark, landing, glob="feed-*.parquet", max_files_per_trigger=1)
    run(jobs.land_deliveries(stream, table, str(tmp_path / "checkpoint")))
    schema = "msg_id BIGINT, source STRING, seq BIGINT, sent_at TIMESTAMP, line STRING, first_received_at TIMESTAMP, copies BIGINT"
    landed = {r.msg_id: (r.copies, r.first_received_at) for r in landed_messages(read_batches(spark, table, schema)).collect()}
    copies = Counter(d[0] for d in deliveries)
    first = {}
    for d in deliveries:
        first[d[0]] = min(first.get(d[0], d[4]), d[4])
    assert {k: v[0] for k, v in landed.items()} == dict(copies)
    assert {k: v[1].replace(tzinfo=timezone.utc) for k, v in landed.items()} == first


def test_streaming_pairs_follow_seq_not_arrival(spark, tmp_path):
    msgs, deliveries = make_feed(seed=11)
    landing = str(tmp_path / "landing")
    write_feed_files(spark, landing, deliveries, 5)
    pairs_table, records_table = str(tmp_path / "pairs"), str(tmp_path / "records")
    stream = jobs.read_feed_stream(spark, landing, glob="feed-*.parquet", max_files_per_trigger=1)
    run(jobs.count_line_pairs(stream, pairs_table, records_table, str(tmp_path / "checkpoint")))

    from tallyframe.operators.pairs import bridges_from_info

    inner = read_batches(spark, pairs_table, "w1 STRING, w2 STRING, n BIGINT").select("w1", "w2", "n")
    records = read_batches(spark, records_table, "source STRING, seq BIGINT, update STRING, first STRING")
    bridges = bridges_from_info(records.select("source", "seq", "update", "first"), ["source"], "seq")
    got = summed(inner.unionByName(bridges.select("w1", "w2", F.lit(1).cast("long").alias("n"))), ["w1", "w2"], ["n"])
    # The same messages as ordered lines of one file per source, counted in batch.
    lines = spark.createDataFrame(
        [(m[1], m[2], m[5] if m[5] is not None else "") for m in msgs], "source STRING, seq BIGINT, line STRING"
    )
    expected = count_pairs(line_pair_rows(lines, ["source"], "seq"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select("w1", "w2", "n").collect()))


def test_watermarked_hours_drop_late_arrivals(spark, tmp_path):
    t = T0
    rows = [
        (1, "s", 1, t, t, "a b"),
        (2, "s", 2, t + timedelta(hours=5), t + timedelta(hours=5), "c"),
        (3, "s", 3, t + timedelta(hours=9), t + timedelta(hours=9), "d"),
        # Sent in the first hour, arriving after that hour was closed and written: dropped.
        (4, "s", 4, t + timedelta(minutes=10), t + timedelta(hours=10), "late"),
        (5, "s", 5, t + timedelta(hours=12), t + timedelta(hours=12), "e"),
    ]
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for i, r in enumerate(rows):
        path = os.path.join(landing, f"feed-{i:03d}.parquet")
        write_feed_file(path, [r])
        # Files are taken oldest first; distinct modification times fix the arrival order.
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    table = str(tmp_path / "hours")
    stream = jobs.read_feed_stream(spark, landing, glob="feed-*.parquet", max_files_per_trigger=1)
    run(jobs.count_words_by_hour_watermarked(stream, table, str(tmp_path / "checkpoint")))
    got = sorted(
        (r.window_start.hour, r.word, r.n)
        for r in read_batches(spark, table, "window_start TIMESTAMP, word STRING, n BIGINT").collect()
    )
    # Hour 12 is still open: the watermark (two hours behind 12:00) has not passed its end.
    assert got == [(0, "a", 1), (0, "b", 1), (5, "c", 1), (9, "d", 1)]


def _land(src, dst, names):
    for name in names:
        os.rename(os.path.join(src, name), os.path.join(dst, name))


def test_word_totals_merge_files_once(spark, tmp_path):
    from tallyframe.streaming import files as file_jobs

    staging, landing = tmp_path / "staging", tmp_path / "landing"
    staging.mkdir()
    landing.mkdir()
    bodies = {
        "a.txt": "hello world\r\nworld",
        "b.txt": "Hello  world.\n",
        "c.txt": "",
        "d.txt": "hello world\r\nworld",
        "_SUCCESS": "not counted",
    }
    for name, body in bodies.items():
        with open(staging / name, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    table, checkpoint = str(tmp_path / "totals"), str(tmp_path / "checkpoint")

    def run_once():
        stream = file_jobs.read_text_file_stream(spark, str(landing), max_files_per_trigger=1)
        run(file_jobs.merge_word_totals(stream, table, checkpoint))

    _land(staging, landing, ["a.txt", "_SUCCESS"])
    run_once()
    _land(staging, landing, ["b.txt", "c.txt", "d.txt"])
    run_once()
    run_once()
    got = {r.word: r.n for r in summed(read_batches(spark, table, "word STRING, n BIGINT"), ["word"], ["n"]).collect()}
    assert got == {"hello": 2, "world": 4, "Hello": 1, "world.": 1}


def test_incremental_district_totals_across_restarts(spark, tmp_path):
    from tallyframe.plans import ballots
    from tallyframe.streaming import files as file_jobs

    staging, landing = tmp_path / "staging", tmp_path / "landing"
    staging.mkdir()
    landing.mkdir()
    csvs = {
        "p1.csv": "Code for district,n,w,People\n1,x,x,10\n 1,x,x,3\n",
        "p2.csv": "Code for district,n,w,People\n1,x,x,5\n2,x\n",
        "p3.csv": "Code for district,n,w,People\n2,x,x,n/a\n2,x,x,7\n01,x,x,1\n",
    }
    for name, text in csvs.items():
        with open(staging / name, "w", encoding="utf-8") as fh:
            fh.write(text)
    totals, bad, checkpoint = str(tmp_path / "totals"), str(tmp_path / "bad"), str(tmp_path / "checkpoint")

    def run_once():
        stream = file_jobs.read_csv_line_stream(spark, str(landing), max_files_per_trigger=1)
        run(file_jobs.keep_district_totals(stream, totals, bad, checkpoint))

    _land(staging, landing, ["p1.csv"])
    run_once()
    _land(staging, landing, ["p2.csv", "p3.csv"])
    run_once()
    kept = summed(read_batches(spark, totals, "district STRING, total BIGINT, lines BIGINT"), ["district"], ["total", "lines"])
    assert sorted(map(tuple, kept.collect())) == [(" 1", 3, 1), ("01", 1, 1), ("1", 15, 2), ("2", 7, 1)]
    reasons = sorted(r.reason for r in read_batches(spark, bad, "line STRING, reason STRING").collect())
    assert reasons == ["bad_people", "short"]
    # Everything at once, in batch, agrees with the kept totals.
    lines = spark.createDataFrame(
        [(None, f, None, line) for f, t in csvs.items() for line in t.splitlines()],
        "line_id BIGINT, file_name STRING, line_no INT, line STRING",
    )
    batch = ballots.totals(ballots.typed_rows(lines))
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, kept.collect()))


def test_kept_table_snapshots_fold_the_same_result(spark, tmp_path):
    from tallyframe.streaming.kept import delta_writer, read_current, snapshot_root, sum_fold

    msgs, deliveries = make_feed(seed=21)
    staging, landing = str(tmp_path / "staging"), tmp_path / "landing"
    landing.mkdir()
    write_feed_files(spark, staging, deliveries, 7)
    table, checkpoint = str(tmp_path / "counts"), str(tmp_path / "checkpoint")
    fold = sum_fold(["word"], ["n"])

    def run_once():
        stream = jobs.first_deliveries(
            jobs.read_feed_stream(spark, str(landing), glob="feed-*.parquet", max_files_per_trigger=1)
        )
        writer = delta_writer(table, jobs.raw_word_deltas, fold, "word STRING, n BIGINT", fold_every=2)
        query = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
        run(query.trigger(availableNow=True).start())

    names = sorted(os.listdir(staging))
    for name in names[:3]:
        os.rename(os.path.join(staging, name), landing / name)
    run_once()
    for name in names[3:]:
        os.rename(os.path.join(staging, name), landing / name)
    run_once()
    # Batches 0..6: snapshots after batches 1, 3 and 5.
    assert sorted(os.listdir(snapshot_root(table))) == ["upto=1", "upto=3", "upto=5"]
    got = {r.word: r.n for r in read_current(spark, table, "word STRING, n BIGINT", fold).collect()}
    brute = {}
    for m in msgs:
        if m[5] is not None:
            for w in m[5].split():
                brute[w] = brute.get(w, 0) + 1
    assert got == brute
