"""Repeated phrases and the lineage of drafts against plain searches over small made-up texts."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from made_tables import write_tables
from tallyframe.operators import repeats
from tallyframe.operators.repeats import repeated_phrases
from tallyframe.plans.drafts import draft_lineage


def plain_phrases(lines, least, shortest=3):
    counts, files = Counter(), {}
    for file_id, _, words in lines:
        for i in range(len(words)):
            for j in range(i + shortest, len(words) + 1):
                counts[tuple(words[i:j])] += 1
                files.setdefault(tuple(words[i:j]), set()).add(file_id)
    covered = {x for phrase, n in counts.items() for x in (phrase[1:], phrase[:-1]) if counts.get(x) == n}
    return {(" ".join(x), len(x), n, len(files[x])) for x, n in counts.items() if n >= least and x not in covered}


def test_phrases_of_any_length(spark):
    rng = random.Random(1)
    lines = [(i % 7, i, [rng.choice("abc") for _ in range(rng.randrange(0, 12))]) for i in range(60)]
    long = [str(rng.randrange(40)) for _ in range(150)]
    lines += [(8, 100 + i, long) for i in range(3)] + [(9, 103, ["x", *long[:90], "y"]), (9, 104, long[40:]), (9, 105, ["z"] * 20)]
    frame = spark.createDataFrame(lines, "file_id long, line_no int, words array<string>")
    assert set(map(tuple, repeated_phrases(frame, least=4).collect())) == plain_phrases(lines, 4)
    assert repeated_phrases(frame.where("false")).count() == 0


def test_words_that_do_not_recur_are_not_stored_again(spark, monkeypatch):
    rows, keep = [], repeats.stored

    def counted(frame):
        out = keep(frame)
        rows.append(out.count())
        return out

    monkeypatch.setattr(repeats, "stored", counted)
    lines = [(i, 1, [f"w{i}x{j}" for j in range(10)]) for i in range(200)] + [(300 + i, 1, list("abcdefgh")) for i in range(5)]
    frame = spark.createDataFrame(lines, "file_id long, line_no int, words array<string>")
    assert [tuple(r) for r in repeated_phrases(frame).collect()] == [("a b c d e f g h", 8, 5, 5)]
    assert sum(rows) < sum(len(words) for *_, words in lines)


def test_drafts_lead_to_their_originals(spark, tmp_path):
    rng, start = random.Random(2), datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(100, start, None), (101, start, ""), (102, start, "two words")]
    for i in range(60):
        words = [str(rng.randrange(500)) for _ in range(40)]
        if i > 5 and i % 3:  # a copy of an earlier text with some words replaced, or an exact one
            words = rows[3 + rng.randrange(min(i, 6 + i // 4))][2].split()
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = str(rng.randrange(500))
        rows.append((59 - i, start + timedelta(minutes=i // 2), " ".join(words)))
    sets = {i: (saved, i, {tuple(w[j : j + 3]) for j in range(len(w) - 2)}) for i, saved, body in rows if len(w := (body or "").split()) >= 3}
    want = {}
    for i, (saved, _, mine) in sorted(sets.items(), key=lambda x: x[1][:2]):
        near = [(-len(mine & other) / len(mine | other), when, j) for when, j, other in sets.values() if (when, j) < (saved, i)]
        near = min((x for x in near if x[0] <= -0.5), default=None)
        want[i] = (near[2], -near[0], want[near[2]][2], want[near[2]][3] + 1) if near else (None, None, i, 0)
    tables = write_tables(tmp_path, draft_files=spark.createDataFrame(rows, "draft_id long, saved_at timestamp, body string"))
    got = {r.draft_id: (r.parent, r.jaccard, r.root, r.depth) for r in draft_lineage(spark, tables).collect()}
    assert got == want and max(x[3] for x in want.values()) > 1
