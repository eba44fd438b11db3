"""Word counts, ranked words and ranked pairs on small bodies, including the sample inputs and
saved outputs the counting programs were checked against."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.carry import carry_forward
from tallyframe.plans.pairs import count_pairs, file_pairs, rank_pairs, ranked_pairs
from tallyframe.plans.words import count_normalized_words, count_raw_words, rank_words
from tallyframe.sources.text_files import LINE_PARTITIONS, text_lines

from made_tables import make_files, write_tables


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_word_count_sample(spark):
    files = make_files(spark, ["hello world bye world world\n", "hello hadoop goodbye hadoop\n"])
    got = rows(count_raw_words(files), "word", "n")
    assert got == [("bye", 1), ("goodbye", 1), ("hadoop", 2), ("hello", 2), ("world", 3)]


def test_word_count_keeps_case_and_punctuation(spark):
    files = make_files(spark, ["A a a. \x0bb\n", None, ""])
    assert rows(count_raw_words(files), "word", "n") == sorted([("A", 1), ("\x0bb", 1), ("a", 1), ("a.", 1)])


def test_ranked_words_sample_golden(spark):
    files = make_files(spark, ["hello- world, (bye world? world:\n", "hello: hadoop goodbye! hadoop\n"])
    ranked = rank_words(count_normalized_words(files)).orderBy("rank").collect()
    assert [(r.n, r.word) for r in ranked] == [
        (3, "world"), (2, "hello"), (2, "hadoop"), (1, "goodbye"), (1, "bye"),
    ]
    assert [r.rank for r in ranked] == [1, 2, 3, 4, 5]


def test_ranked_words_cut_at_empty(spark):
    files = make_files(spark, ["alpha -- beta\nbeta gamma", None, ""])
    assert rows(count_normalized_words(files), "word", "n") == [("alpha", 1), ("beta", 1), ("gamma", 1)]


# A text made up for this test, with an em dash, a curly quote and no final line end.
PAIRS_SAMPLE = "Old- boats— (lean north.?\nOld boats” rest!"

# By hand: old boats— lean north. / bridge north. to old / old boats” rest
PAIRS_GOLDEN = [
    (1, "boats—", "old"), (1, "boats—", "lean"), (1, "lean", "north."), (1, "north.", "old"),
    (1, "boats”", "old"), (1, "boats”", "rest"),
]


def test_ranked_pairs_sample_golden(spark):
    ranked = rank_pairs(count_pairs(file_pairs(make_files(spark, [PAIRS_SAMPLE]))))
    got = ranked.orderBy("rank").collect()
    assert sorted((r.n, r.w1, r.w2) for r in got) == sorted(PAIRS_GOLDEN)
    assert [r.rank for r in got] == list(range(1, len(PAIRS_GOLDEN) + 1))
    # Count descending, then w1 and w2 descending (code point order equals UTF-8 byte order).
    keys = [(r.n, r.w1, r.w2) for r in got]
    assert keys == sorted(keys, reverse=True)


@pytest.mark.parametrize(
    "body, pairs",
    [
        ("a b\nc d", [("a", "b"), ("b", "c"), ("c", "d")]),
        ("a b\n\nc d", [("a", "b"), ("c", "d")]),
        ("a b\n--\nc d", [("a", "b"), ("c", "d")]),
        ("a b\nx\nc d", [("a", "b"), ("c", "x"), ("c", "d")]),
        ("a b\nc -- d\ne f", [("a", "b"), ("b", "c"), ("b", "e"), ("e", "f")]),
        ("a b\n-- c\ne f", [("a", "b"), ("b", "e"), ("e", "f")]),
        ("a b  c d", [("a", "b")]),
        ("b a b", [("a", "b"), ("a", "b")]),
        ("a a", [("a", "a")]),
        ("a b\r\n \r\nc d\n", [("a", "b"), ("c", "d")]),
    ],
)
def test_pair_carry_rules(spark, body, pairs):
    got = file_pairs(make_files(spark, [body]))
    assert sorted((r.w1, r.w2) for r in got.collect()) == sorted(pairs)


def test_carry_does_not_cross_files(spark):
    got = file_pairs(make_files(spark, ["a b", "c d"]))
    assert sorted((r.w1, r.w2) for r in got.collect()) == [("a", "b"), ("c", "d")]


def test_bridge_rows_have_position_zero(spark):
    got = file_pairs(make_files(spark, ["a b\nc d"])).collect()
    assert sorted((r.line_no, r.pos, r.w1, r.w2) for r in got) == [
        (1, 1, "a", "b"), (2, 0, "b", "c"), (2, 1, "c", "d"),
    ]


def test_carry_forward_across_blocks(spark):
    """Small blocks force the two-level path; the result must equal a brute-force scan."""
    import random

    rnd = random.Random(7)
    data = []
    for stream in range(3):
        for pos in range(1, 200):
            value = rnd.choice([None, None, "", f"v{pos}"])
            data.append((stream, pos, value))
    df = spark.createDataFrame(data, "s INT, p INT, v STRING")
    got = {(r.s, r.p): r.carry for r in carry_forward(df, ["s"], "p", "v", block_size=7).collect()}
    expected = {}
    for stream in range(3):
        last = None
        for s, p, v in sorted(x for x in data if x[0] == stream):
            expected[(s, p)] = last
            if v is not None:
                last = v
    assert got == expected


def test_pair_count_invariant(spark):
    """A document of N non-empty words, two or more on each line, gives N - 1 pairs."""
    import random

    rnd = random.Random(3)
    lines = [" ".join(rnd.choice("abcdefg") for _ in range(rnd.randint(2, 6))) for _ in range(40)]
    n_words = sum(len(line.split(" ")) for line in lines)
    pairs = file_pairs(make_files(spark, ["\n".join(lines)]))
    assert pairs.count() == n_words - 1
    assert pairs.where(F.col("w1") > F.col("w2")).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    bodies = ["one two three\nfour five", "two three\nthree four five six", "x y z\n\nz y x"]
    files = make_files(spark, bodies)
    base = Counter((r.w1, r.w2, r.n) for r in count_pairs(file_pairs(files)).collect())
    for parts in (1, 3, 7):
        again = Counter((r.w1, r.w2, r.n) for r in count_pairs(file_pairs(files.repartition(parts))).collect())
        assert again == base


def test_very_long_runs_of_marks(spark):
    """A token of a million marks normalises to empty like a short one."""
    files = make_files(spark, ["alpha " + "-" * 1_000_000 + " beta"])
    assert rows(count_normalized_words(files), "word", "n") == [("alpha", 1)]
    assert count_pairs(file_pairs(files)).count() >= 0


def test_lines_dealt_out_give_the_same_pairs(spark, tmp_path):
    bodies = ["one two\n\nthree four\n" * 30, None, "", "two one"]
    tables = write_tables(tmp_path, text_files=make_files(spark, bodies))
    want = [tuple(r) for r in ranked_pairs(spark, tables).orderBy("rank").collect()]
    spark.conf.set(LINE_PARTITIONS, "5")
    try:
        assert text_lines(spark, tables).rdd.getNumPartitions() == 5
        assert [tuple(r) for r in ranked_pairs(spark, tables).orderBy("rank").collect()] == want != []
    finally:
        spark.conf.unset(LINE_PARTITIONS)
