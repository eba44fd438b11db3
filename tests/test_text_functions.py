"""Line splitting, word splitting and normalisation rules."""

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.text import normalize_word, raw_words, space_split, split_lines

NORMALISED = [
    ("hello-", "hello"),
    ("(bye", "bye"),
    ("well-known", "wellknown"),
    ("end.?", "end."),
    ("a/b", "a/b"),
    ("name—", "name—"),
    ("cat's", "cats"),
    ("pursuing", "pursu"),
    ("kindness", "kind"),
    ("education", "ucation"),
    ("singing", "s"),
    ("Education", "education"),
    ("RUNNING", "running"),
    ("e-d", "ed"),
    ("--", ""),
    ("lying", ""),
    ("\x0bly", ""),
    ("-\x01a", "\x01a"),
    ("a-\x01", "a"),
    ("“quoted”", "“quot”"),
]


def test_normalize_word(spark):
    df = spark.createDataFrame([(w,) for w, _ in NORMALISED], "w string")
    got = [r[0] for r in df.select(normalize_word(F.col("w"))).collect()]
    assert got == [n for _, n in NORMALISED]


@pytest.mark.parametrize(
    "body, lines",
    [
        ("a\r\nb\rc\n\nd\n", ["a", "b", "c", "", "d"]),
        ("\n", [""]),
        ("x", ["x"]),
        ("a\n\n", ["a", ""]),
        ("", []),
        (None, []),
        ("a\r\n", ["a"]),
        ("a\r", ["a"]),
    ],
)
def test_split_lines(spark, body, lines):
    df = spark.createDataFrame([(body,)], "b string")
    assert df.select(split_lines(F.col("b"))).first()[0] == lines


def test_raw_words_separators(spark):
    df = spark.createDataFrame([(" a\tb  A\fc\x0bd e\xa0f",), (None,)], "t string")
    got = [r[0] for r in df.select(raw_words(F.col("t"))).collect()]
    assert got == [["a", "b", "A", "c\x0bd", "e\xa0f"], []]


@pytest.mark.parametrize(
    "line, words",
    [
        ("a b", ["a", "b"]),
        ("a  b", ["a", "", "b"]),
        ("a\tb c", ["a\tb", "c"]),
        ("", [""]),
        (" \t ", [""]),
        (" a b\x0b", ["a", "b"]),
    ],
)
def test_space_split(spark, line, words):
    df = spark.createDataFrame([(line,)], "l string")
    assert df.select(space_split(F.col("l"))).first()[0] == words


def test_line_level_normalisation_matches_per_word(spark):
    from tallyframe.functions.text import (
        before_first_empty,
        counted_words_of_line,
        kept_tokens,
        space_split,
        trimmed_line,
    )

    # Made-up lines with control characters at word ends and inside words, Greek capitals and
    # marks and letter groups in every position.
    lines = [
        "\x01ab\x02 c\x0bd\x0b ΟΔΟΣ ΣΑΣ. e-d",
        "Walking,\tquickly;\fthe\x0bcat's (ness) end",
        "a \x01-\x01 b",
        "x  y z",
        "\x05\x06",
        "",
        "  leading and trailing\t ",
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    per_word = df.select(
        before_first_empty(normalize_words_column("line")).alias("a"),
        counted_words_of_line(F.col("line")).alias("b"),
        before_first_empty(F.transform(space_split(F.col("line")), normalize_word)).alias("c"),
        kept_tokens(trimmed_line(F.col("line"))).alias("d"),
    ).collect()
    for row in per_word:
        assert row.a == row.b
        # The pair split keeps at least the tokens before the cut; an all-empty line keeps none.
        assert row.c == row.d or (row.c == [] and row.d == [])


def normalize_words_column(name):
    from tallyframe.functions.text import normalize_words, raw_words

    return normalize_words(raw_words(F.col(name)))
