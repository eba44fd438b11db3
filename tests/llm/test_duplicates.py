"""Exact and near duplicates against plain searches."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyframe.llm import exact_duplicates as exact
from tallyframe.llm.exact_duplicates import CuckooFilter, DigestIndex, exact_duplicates
from tallyframe.llm.near_duplicates import joining_links, near_duplicates
from tallyframe.llm.shingles import WordHasher

ODD = ["", None, " \n", "one", "ONE ", "o ne", "a b c d e f", "a b c d e f", "É x", "é x", "y" * 300_000]


def test_cuckoo_filter_inserts_deletes_and_overflows():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5_000, dtype=np.uint64)
    made = CuckooFilter.of(keys[:4_000])
    assert made.contains(keys[:4_000]).all()
    assert made.contains(keys[4_000:]).mean() < 0.01
    made.delete(keys[:2_000])
    assert made.contains(keys[2_000:4_000]).all() and made.contains(keys[:2_000]).mean() < 0.01
    assert not CuckooFilter(np.zeros((16, 4), np.uint16)).insert(keys[:100])


def test_exact_duplicates_against_a_plain_search(documents):
    got = {r.doc_id: r for r in exact_duplicates(documents(ODD)).collect()}
    groups = {}
    for i, text in enumerate(ODD):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    assert len(got) == len(ODD)
    for plain, members in groups.items():
        keep = min(members, key=lambda i: (-len(ODD[i] or ""), i))
        for i in members:
            want = (keep, len(members), i == keep, hashlib.sha256(plain.encode()).hexdigest())
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want


def test_index_follows_inserts_and_deletes(spark, documents):
    index = DigestIndex.build(documents(["a", "a ", "b"]), shard_digests=1)
    index = index.insert(spark.createDataFrame([(7, "a  "), (8, "c")], "doc_id long, text string"))
    state = lambda x: sorted((r.copies, r.chars, r.keep_id) for r in x.entries().collect())
    assert state(index) == [(1, 1, 2), (1, 1, 8), (3, 3, 7)]
    index = index.delete(spark.createDataFrame([(7,), (2,)], "doc_id long"))
    assert state(index) == [(1, 1, 8), (2, 2, 1)]


def test_a_small_index_grows_and_keeps_large_ids(spark, documents):
    index = DigestIndex.build(documents(["a", "b"]), shard_digests=2)
    big = (1 << 60) + 1
    rows = [(big + i, f"{i % 40} ") for i in range(80)] + [(None, "39 "), (big + 99, "a")]
    index = index.insert(spark.createDataFrame(rows, "doc_id long, text string"))
    assert index._rows.where("slots is not null").count() > 10
    got = {(r.copies, r.chars, r.keep_id) for r in index.entries().collect()}
    want = {(2, 2 + (i > 9), big + i) for i in range(39)} | {(3, 3, None), (2, 1, 0), (1, 1, 1)}
    assert got == want and index.entries().count() == 42


def test_a_copy_in_a_later_insert_is_found_through_the_filter(monkeypatch):
    row = {"shard": 0, "digest": bytes(range(32)), "copies": 1, "chars": 4, "unnamed": False, "keep_id": 5, "whole": False}
    first = exact._update_shard(pd.DataFrame(columns=["shard", "digest", *exact._ENTRY, "slots"]), pd.DataFrame([row]))
    entries = lambda: exact._update_shard(first, pd.DataFrame([row | {"keep_id": 3}])).dropna(subset="digest")
    assert entries()[["copies", "keep_id"]].values.tolist() == [[2, 3]]
    # A filter that knows nothing lets the digest in a second time.
    monkeypatch.setattr(CuckooFilter, "contains", lambda self, keys: np.zeros(len(keys), bool))
    assert len(entries()) == 2


def test_duplicates_of_nothing(documents):
    assert exact_duplicates(documents([])).count() == 0
    assert near_duplicates(documents([])).count() == 0


def _sets(texts):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_against_all_pairs(documents):
    rng = random.Random(5)
    base = [str(rng.randrange(10**6)) for _ in range(150)]
    texts = list(ODD)
    for _ in range(40):  # copies with one to six changed words, many of them near the threshold
        copy = list(base)
        for _ in range(rng.randrange(1, 7)):
            copy[rng.randrange(len(copy))] = str(rng.randrange(10**6))
        texts.append(" ".join(copy))
    sets, root = list(_sets(texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    got = {r.doc_id: r for r in near_duplicates(documents(texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(x) for x in sets]


def _groups(n, links):
    root = list(range(n))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if x == high else x for x in root]
    return root


def test_few_links_join_what_all_links_join():
    rng = np.random.default_rng(3)
    for n, share in [(1, 0), (30, 0.03), (60, 0.02), (60, 1), (200, 0.006)]:
        near = np.triu(rng.random((n, n)) < share, 1)
        near, joined = near | near.T | np.eye(n, dtype=bool), rng.integers(0, n, n)
        known = [(a, b) for a, b in combinations(range(n), 2) if joined[a] == joined[b]]
        links = list(zip(*(x.tolist() for x in joining_links(near, joined))))
        assert _groups(n, known + links) == _groups(n, known + np.argwhere(near).tolist())
        assert len(links) < len(set(joined.tolist()))


def test_shingles_are_distinct_like_word_runs():
    texts = ["a b c d e f a b c d e", "A B c d e", "x", None, "", "ab c d e f", "a bc d e f"]
    got = [set(x.tolist()) for x in WordHasher().shingles(pa.array(texts))]
    assert [len(x) for x in got] == [len(x) for x in _sets(texts)]
    assert got[1] <= got[0] and not got[5] & got[6]
