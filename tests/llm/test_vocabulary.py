"""Spelling variants, quality rules and phrases against plain searches over small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm import phrases
from tallyframe.llm.phrases import collocations
from tallyframe.llm.quality_rules import judge_quality
from tallyframe.llm.spelling_variants import letter_runs, near_words, spelling_variants
from tallyframe.llm.tries import PhraseTrie

DOCS = "doc_id long, text string, lang string, source string, n long, word string, hash string"
ODD = ["", None, " \n", "One one; ONE.", "a b c d. a b c d", "É é", "w " * 3_000, "|||"]


def table(spark, texts, langs=("en", None, "de")):
    rows = [(i, text, langs[i % len(langs)], "s", i, "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_words_one_edit_apart_against_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 6))) for _ in range(150)}
    long = "".join(rng.choice("abcdefgh") for _ in range(200))  # longer than what is copied to neighbours
    words = sorted(words | {long, long[1:], long[:90] + "x" + long[91:], long + "xy", "日本語", "日本"})
    got = sorted(tuple(sorted(r)) for r in near_words(spark.createDataFrame(list(enumerate(words)), "place long, word string")).collect())
    assert got == [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and one_edit(a, b)]


def test_forms_lead_to_roots(spark):
    counts = {"abcdefg": 400, "abcdefgh": 40, "abcdeffgh": 4, "abcdefgi": 40, "zzzzzzzz": 2, "abcdef": 999, "single7": 1}
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,)]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {
        "abcdefg": (None, "abcdefg", 400, 2, None), "abcdefgh": ("abcdefg", "abcdefg", 40, 3, 400),
        "abcdeffgh": ("abcdefgh", "abcdefg", 4, 1, 40), "abcdefgi": ("abcdefg", "abcdefg", 40, 2, 400),
        "zzzzzzzz": (None, "zzzzzzzz", 2, 0, None),
    }


def test_letter_runs_and_no_words(spark):
    runs = [r.word for r in letter_runs(table(spark, [None, "", "Ab1ÉC d'e"])).collect()]
    assert sorted(runs) == ["ab", "d", "e", "Éc"]
    assert spelling_variants(table(spark, [])).count() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_counts_against_plain_ones(spark):
    rng = random.Random(4)
    texts = ODD + ["a b\na b\n\n \na b", "# é <b>"] + [" ".join(rng.choice("ab") for _ in range(n)) for n in (7, 8, 9, 17, 40, 300)]
    texts += ["\n".join(["one two three four five"] * 3), " ".join(map(str, [*range(30), *range(9), *range(40, 60), *range(3, 12)]))]
    got = {r.doc_id: r for r in judge_quality(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = plain_counts(text)
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert got[i].base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert got[i].kept == (not got[i].base_failed)  # too few texts to compare any with the others
    assert judge_quality(table(spark, [])).count() == 0


def test_outliers_of_their_kind_go(spark):
    rng = random.Random(5)
    plain = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(50, 300)))
    texts = [plain() for _ in range(300)] + [plain().replace(" ", " $$$### ") for _ in range(40)]
    texts += [" ".join("x" * 60 + str(rng.random()) for _ in range(80)), texts[0]]
    kept = {r.doc_id: r.kept for r in judge_quality(table(spark, texts, ["en"])).collect()}
    assert all(kept[i] for i in range(300)) and kept[341]
    assert not any(kept[i] for i in range(300, 341))


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4), min_size=1, max_size=30), st.lists(st.integers(0, 6), max_size=60))
def test_trie_counts_phrases(phrases, text):
    spread = np.array([0, *np.random.default_rng(2).integers(1, 1 << 63, 6)], np.uint64)
    phrases = sorted({tuple(x) for x in phrases})
    trie = PhraseTrie(spread[np.array([[*x, *[0] * (4 - len(x))] for x in phrases])])
    totals = np.zeros(len(trie.base), np.int64)
    trie.count(spread[np.array(text, int)], totals)
    got = {tuple(x[x != 0].tolist()): n for x, n in zip(trie.phrases, totals[trie.ends].tolist())}
    windows = Counter(tuple(text[i : i + k]) for k in range(1, 5) for i in range(len(text) - k + 1))
    assert got == {tuple(spread[list(x)].tolist()): windows[x] for x in phrases}


def test_trie_with_many_children():
    rng = np.random.default_rng(6)
    words = rng.integers(1, 1 << 63, 3_000, dtype=np.uint64)
    pairs = np.unique(np.stack((words[rng.integers(0, 3_000, 20_000) % 50], words[rng.integers(0, 3_000, 20_000)]), 1), axis=0)
    trie = PhraseTrie(pairs)
    totals = np.zeros(len(trie.base), np.int64)
    trie.count(np.concatenate((pairs, np.zeros((len(pairs), 1), np.uint64)), axis=1).ravel(), totals)
    assert (totals[trie.ends] == 1).all() and len(np.unique(trie.ends)) == len(pairs)


def plain_collocations(texts, langs, top, least):
    counts, total = {}, Counter()
    for i, text in enumerate(texts):
        lang = langs[i % len(langs)] or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        rows = []
        for p in often.keys() - inner:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, total[lang], -score


def test_collocations_against_plain_counts(spark, monkeypatch):
    rng = random.Random(7)
    langs = ("en", None, "de")
    texts = ODD + ["".join(rng.choice(["a", "B", "c", "é", "dd"]) + rng.choice([" ", " ", " ", "\t ", ". ", "\n"]) for _ in range(200)) for _ in range(12)]
    want = set(plain_collocations(texts, langs, 15, 4))
    assert set(map(tuple, collocations(table(spark, texts, langs), 15, 4, trie_phrases=40).collect())) == want
    assert len(want) == 45
    monkeypatch.setattr(phrases, "FEW_BLOCKS", 2)  # so that some of these few blocks are searched first
    scattered = table(spark, texts, langs).repartition(40)
    assert set(map(tuple, collocations(scattered, 15, 4, trie_phrases=40).collect())) == want
    assert collocations(table(spark, [])).count() == 0
