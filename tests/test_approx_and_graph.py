"""Sketches, sampling, near duplicates and graph algorithms against brute-force answers on small
made-up inputs."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.functions.text import raw_words
from tallyframe.operators.graph import connected_components, pagerank
from tallyframe.operators.minhash import shingle_sets, similar_pairs
from tallyframe.operators.sketches import count_min_estimates, count_min_sketch
from tallyframe.plans import approx, graph

from made_tables import make_files, write_tables


def zipf_words(n, vocabulary, seed):
    rnd = random.Random(seed)
    weights = [1.0 / (i + 1) for i in range(vocabulary)]
    return rnd.choices([f"w{i}" for i in range(vocabulary)], weights=weights, k=n)


def test_count_min_never_undercounts(spark):
    words = zipf_words(20000, 3000, seed=1)
    df = spark.createDataFrame([(w,) for w in words], "word string")
    width, depth = 512, 5
    sketch = count_min_sketch(df, "word", width, depth)
    assert sketch.count() <= width * depth
    est = {r.word: r.est for r in count_min_estimates(df.distinct(), "word", sketch, width, depth).collect()}
    exact = Counter(words)
    assert all(est[w] >= n for w, n in exact.items())
    bound = math.e / width * len(words)
    within = sum(1 for w, n in exact.items() if est[w] <= n + bound)
    assert within >= 0.99 * len(exact)


def test_approx_queries_on_tables(spark, tmp_path):
    rnd = random.Random(4)
    bodies = []
    for i in range(30):
        lines = [" ".join(zipf_words(rnd.randint(1, 12), 400, seed=i * 100 + j)) for j in range(40)]
        bodies.append("\n".join(lines))
    files = make_files(spark, bodies, dirs={i: f"input/d{i % 3}" for i in range(1, 31)})
    tables = write_tables(tmp_path, text_files=files)

    exact_words = Counter()
    per_dir = {}
    for i, body in enumerate(bodies, start=1):
        for line in body.split("\n"):
            ws = line.split()
            exact_words.update(ws)
            per_dir.setdefault(f"input/d{i % 3}", set()).update(ws)
    est = {r.dir: r.estimate for r in approx.approx_distinct_words(spark, tables).collect()}
    assert abs(est[None] - len(exact_words)) <= 0.02 * len(exact_words)
    for d, ws in per_dir.items():
        assert abs(est[d] - len(ws)) <= 0.02 * len(ws)

    total = sum(exact_words.values())
    freq = {r.word: r.est_n for r in approx.approx_word_frequencies(spark, tables).collect()}
    assert set(freq) == set(exact_words)
    assert all(freq[w] >= n for w, n in exact_words.items())
    assert sum(1 for w, n in exact_words.items() if freq[w] <= n + 0.001 * total) >= 0.99 * len(exact_words)

    heavy = {r.word: r.est_n for r in approx.approx_heavy_words(spark, tables).collect()}
    for w, n in exact_words.items():
        if n >= 0.01 * total:
            assert w in heavy
        if n < 0.005 * total:
            assert w not in heavy
    assert all(abs(heavy[w] - exact_words[w]) <= 0.001 * total for w in heavy)


def test_sampling_keeps_about_one_percent_of_lines(spark, tmp_path):
    body = "\n".join("alpha beta" for _ in range(20000))
    tables = write_tables(tmp_path, text_files=make_files(spark, [body]))
    est = {r.word: r.est_n for r in approx.sampled_word_frequencies(spark, tables).collect()}
    assert abs(est["alpha"] - 20000) <= 0.15 * 20000
    assert est["alpha"] == est["beta"]


def brute_jaccard(words_a, words_b):
    sa = {tuple(words_a[i:i + 3]) for i in range(len(words_a) - 2)}
    sb = {tuple(words_b[i:i + 3]) for i in range(len(words_b) - 2)}
    return len(sa & sb) / len(sa | sb)


def test_near_duplicates_against_all_pairs(spark):
    rnd = random.Random(8)
    base = [[f"t{rnd.randint(0, 500)}" for _ in range(200)] for _ in range(6)]
    docs = []
    for b in base:
        docs.append(b)
        docs.append(list(b))  # an exact copy
        edited = list(b)
        for _ in range(3):
            edited[rnd.randrange(len(edited))] = "edit"
        docs.append(edited)  # a near copy
        docs.append([f"u{rnd.randint(0, 500)}" for _ in range(200)])  # unrelated
    docs.append(["too", "short"])
    bodies = [" ".join(d[:100]) + "\n" + " ".join(d[100:]) for d in docs]
    files = make_files(spark, bodies)
    shingles = shingle_sets(files, "file_id", raw_words(F.col("body")))
    got = {(r.id_a, r.id_b): r.jaccard for r in similar_pairs(shingles, 0.6).collect()}
    for (i, a), (j, b) in itertools.combinations(enumerate(docs, start=1), 2):
        if len(a) < 3 or len(b) < 3:
            assert (i, j) not in got
            continue
        jac = brute_jaccard(a, b)
        if jac >= 0.9:
            assert (i, j) in got
        if (i, j) in got:
            assert jac >= 0.6
            assert got[(i, j)] == pytest.approx(jac)


def test_connected_components_against_union_find(spark):
    rnd = random.Random(2)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = {tuple(sorted(rnd.sample(nodes, 2))) for _ in range(90)}
    df = spark.createDataFrame(sorted(edges), "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    on_edges = {x for e in edges for x in e}
    groups = {}
    for x in on_edges:
        groups.setdefault(find(x), set()).add(x)
    expected = {x: min(g) for g in groups.values() for x in g}
    assert got == expected


def test_pagerank_solves_the_linear_system(spark):
    rnd = random.Random(6)
    nodes = [f"v{i}" for i in range(25)]
    edges = {}
    for _ in range(60):
        a, b = sorted(rnd.sample(nodes, 2))
        edges[(a, b)] = edges.get((a, b), 0) + rnd.randint(1, 4)
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "a string, b string, weight bigint")
    got = {r.node: r.score for r in pagerank(df).collect()}
    present = sorted({x for e in edges for x in e})
    index = {v: i for i, v in enumerate(present)}
    n = len(present)
    weights = np.zeros((n, n))
    for (a, b), w in edges.items():
        weights[index[a], index[b]] += w
        weights[index[b], index[a]] += w
    transition = weights / weights.sum(axis=1, keepdims=True)
    solution = np.linalg.solve(np.eye(n) - 0.85 * transition.T, np.full(n, 0.15 / n))
    for v, i in index.items():
        assert got[v] == pytest.approx(solution[i], rel=1e-9, abs=1e-12)
    assert sum(got.values()) == pytest.approx(1.0)


def test_word_graph_components_query(spark, tmp_path):
    body = "a b\na b\nc d\nc d\nd e\nd e\nx y\n"
    tables = write_tables(tmp_path, text_files=make_files(spark, [body]))
    got = sorted(map(tuple, graph.word_graph_components(spark, tables).collect()))
    # (b, c) and (e, x) are bridges seen once; they are not edges.
    assert got == [("a", "a", 2), ("b", "a", 2), ("c", "c", 3), ("d", "c", 3), ("e", "c", 3)]


def test_pagerank_out_of_reach_is_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "d", 1)], "a string, b string, weight long")
    with pytest.raises(RuntimeError, match="out of reach"):
        pagerank(edges, tolerance=0.0)
