"""Queries without one exact answer, checked against their error bounds on the small tables,
with exact figures computed independently (DuckDB statements and brute force in Python)."""

import itertools
import os
import re
from collections import defaultdict

import duckdb
import pytest

from tallyframe.catalog import QUERIES
from tallyframe.plans import duckdb_sql

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def sf_dir(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["text_files", "line_feed", "ballot_lines", "tax_lines", "saved_totals"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def exact_words(duck):
    rows = duck.sql(f"SELECT word, count(*) FROM ({duckdb_sql('normalized_tokens')}) GROUP BY word").fetchall()
    return dict(rows)


@pytest.fixture(scope="module")
def exact_pairs(duck):
    rows = duck.sql(f"SELECT w1, w2, n FROM ({duckdb_sql('ranked_pairs')})").fetchall()
    return {(a, b): n for a, b, n in rows}


def test_approx_word_frequencies_bounds(spark, sf_dir, exact_words):
    est = {r.word: r.est_n for r in QUERIES["approx_word_frequencies"](spark, sf_dir).collect()}
    total = sum(exact_words.values())
    assert set(est) == set(exact_words)
    assert all(est[w] >= n for w, n in exact_words.items())
    close = sum(1 for w, n in exact_words.items() if est[w] <= n + 0.001 * total)
    assert close >= 0.99 * len(exact_words)


def test_approx_heavy_words_bounds(spark, sf_dir, exact_words):
    heavy = {r.word: r.est_n for r in QUERIES["approx_heavy_words"](spark, sf_dir).collect()}
    total = sum(exact_words.values())
    for w, n in exact_words.items():
        if n >= 0.01 * total:
            assert w in heavy
        if n < 0.005 * total:
            assert w not in heavy
    assert all(abs(heavy[w] - exact_words[w]) <= 0.001 * total for w in heavy)


def test_near_duplicate_files_against_all_pairs(spark, sf_dir, duck):
    bodies = duck.sql(
        "SELECT file_id, body FROM text_files WHERE left(name, 1) NOT IN ('_', '.') AND body IS NOT NULL"
    ).fetchall()
    shingles = {}
    for file_id, body in bodies:
        words = [w for w in re.split(r"[ \t\n\r\f]+", body) if w]
        if len(words) >= 3:
            shingles[file_id] = {tuple(words[i:i + 3]) for i in range(len(words) - 2)}
    got = {(r.file_a, r.file_b): r.jaccard for r in QUERIES["near_duplicate_files"](spark, sf_dir).collect()}
    must = 0
    found = 0
    for a, b in itertools.combinations(sorted(shingles), 2):
        jac = len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        if jac >= 0.9:
            must += 1
            found += (a, b) in got
        if (a, b) in got:
            assert jac >= 0.6
            assert got[(a, b)] == pytest.approx(jac)
    assert found >= 0.95 * must


def test_approx_people_quantiles_within_rank_error(spark, sf_dir, duck):
    rows = duck.sql("SELECT district, people FROM (" + duckdb_sql("ballot_fields") + ")").fetchall()
    values = defaultdict(list)
    for district, people in rows:
        values[district].append(people)
    got = {r.district: r for r in QUERIES["approx_people_quantiles"](spark, sf_dir).collect()}
    assert set(got) == set(values)
    for district, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[district]
        assert row.lines == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = max(1, -(-int(q * n * 1000000) // 1000000))
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks, (district, q, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (district, q)
