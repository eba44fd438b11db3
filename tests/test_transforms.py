"""The composable steps, chained into the six counting jobs on small inputs."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyframe import transforms as T


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(
        [(1, "hello- world, (bye world? world:\n"), (2, "hello: hadoop goodbye! hadoop")], "doc_id BIGINT, text STRING"
    )


def test_word_count_chain(spark, docs):
    words = docs.transform(T.to_lines, "doc_id", "text").transform(T.tokenize, "line")
    counts = words.select(F.explode("tokens").alias("word")).transform(T.count_by, "word").transform(T.sort_by_key, "word")
    assert [tuple(r) for r in counts.collect()] == [
        ("(bye", 1), ("goodbye!", 1), ("hadoop", 2), ("hello-", 1), ("hello:", 1), ("world,", 1), ("world:", 1), ("world?", 1),
    ]


def test_ranked_words_chain(spark, docs):
    ranked = (
        docs.transform(T.to_lines, "doc_id", "text")
        .transform(T.tokenize, "line")
        .transform(T.normalize_tokens, "tokens")
        .transform(T.cut_at_empty, "tokens")
        .select(F.explode("tokens").alias("word"))
        .transform(T.count_by, "word")
        .transform(T.sort_by_frequency, "n", ["word"])
    )
    assert [(r.n, r.word) for r in ranked.collect()] == [(3, "world"), (2, "hello"), (2, "hadoop"), (1, "goodbye"), (1, "bye")]


def test_ranked_pairs_chain(spark):
    docs = spark.createDataFrame([(1, "a b\nc -- d\ne f")], "doc_id BIGINT, text STRING")
    lines = (
        docs.transform(T.to_lines, "doc_id", "text")
        .transform(T.split_on_space, "line")
        .transform(T.normalize_tokens, "tokens")
        .transform(T.carry_last_word, "doc_id", "line_no", "tokens")
    )
    # A bridge joins the carry to the first token of a line of two or more whose first token
    # is not empty; then the line's pairs stop at its first empty token.
    bridged = lines.withColumn(
        "tokens",
        F.when(
            (F.size("tokens") >= 2) & (F.element_at("tokens", 1) != "") & F.coalesce(F.col("carry") != "", F.lit(False)),
            F.concat(F.array("carry"), F.col("tokens")),
        ).otherwise(F.col("tokens")),
    )
    pairs = (
        bridged.transform(T.cut_at_empty, "tokens")
        .select("tokens")
        .transform(T.adjacent_pairs, "tokens")
        .transform(T.unordered_pairs, "a", "b")
        .transform(T.count_by, "w1", "w2")
    )
    assert sorted((r.w1, r.w2, r.n) for r in pairs.collect()) == [("a", "b", 1), ("b", "c", 1), ("b", "e", 1), ("e", "f", 1)]


def voting(spark, tmp_path):
    path = tmp_path / "votes.csv"
    path.write_text(
        "Code for district,c1,c2,people\n1,x,x,10\n1,x,x,30\n10,x,x,5\nCode for district,c1,c2,people\n2,x,x,14,extra\n01,x,x,2\n"
    )
    return T.read_delimited(spark, str(path))


def test_district_chains(spark, tmp_path):
    rows = voting(spark, tmp_path).transform(T.drop_header_rows, 0, "Code for district")
    typed = rows.transform(T.select_fields, {"district": (0, "string"), "people": (3, "bigint")})
    totals = typed.transform(T.sum_by, "district", "people").transform(T.sort_by_key, "district")
    assert [tuple(r) for r in totals.collect()] == [("01", 2), ("1", 40), ("10", 5), ("2", 14)]
    assert totals.transform(T.mean_of_totals, "total").first().mean == 15.25


def test_select_fields_fails_on_short_or_bad_rows(spark):
    df = spark.createDataFrame([(["1", "x"],), (["1", "x", "x", "12.5"],)], "fields array<string>")
    for row in df.collect():
        one = spark.createDataFrame([row], "fields array<string>")
        with pytest.raises(PySparkException):
            one.transform(T.select_fields, {"people": (3, "bigint")}).collect()


def test_state_level_chain(spark, tmp_path):
    path = tmp_path / "tax.csv"
    path.write_text("x,STATE,x,level,amount\n0,AL,0,1,10.90\n0,al,0,1,5.90\n0,AL,0,10,1\n0,AL,0,2,-3.7\n0,AK,0,1,7.\n")
    rows = T.read_delimited(spark, str(path)).transform(T.drop_header_rows, 1, "STATE")
    typed = rows.transform(T.select_fields, {"state": (1, "string"), "level": (3, "int"), "tax": (4, "string")})
    totals = (
        typed.transform(T.truncate_amounts, "tax")
        .transform(T.sum_by_nocase, "state", "level", "tax")
        .transform(T.sort_by_nocase, "state", "level")
    )
    assert [tuple(r) for r in totals.collect()] == [("AK", 1, 7), ("AL", 1, 15), ("AL", 2, -3), ("AL", 10, 1)]


def test_truncate_amounts_fails_on_bad_text(spark):
    df = spark.createDataFrame([(".5",)], "tax string")
    with pytest.raises(PySparkException):
        df.transform(T.truncate_amounts, "tax").collect()


def test_totals_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("am", "i", 2), ("a", "b", 1)], "w1 string, w2 string, n bigint")
    out = str(tmp_path / "pairs")
    T.write_totals(df, out, ["w1", "w2"], "n")
    back = T.read_totals(spark, out, ["w1", "w2"])
    assert sorted(tuple(r) for r in back.collect()) == [("a", "b", 1), ("am", "i", 2)]
    ranked = str(tmp_path / "ranked")
    T.write_ranked(df, ranked, ["w1", "w2"], "n")
    part = [p for p in os.listdir(ranked) if p.startswith("part-")]
    assert len(part) == 1
    assert open(os.path.join(ranked, part[0])).read() == "2\tam i\n1\ta b\n"
    mean = str(tmp_path / "mean")
    T.write_scalar(back.transform(T.mean_of_totals), mean)
    part = [p for p in os.listdir(mean) if p.startswith("part-")]
    assert open(os.path.join(mean, part[0])).read() == "1.5\n"


def test_read_lines_numbers_each_file(spark, tmp_path):
    folder = tmp_path / "docs"
    folder.mkdir()
    (folder / "a.txt").write_text("one two\n\nthree\n")
    (folder / "b.txt").write_text("four")
    (folder / "_SUCCESS").write_text("")
    lines = T.read_lines(spark, str(folder))
    assert lines.columns == ["doc_id", "line_no", "line"]
    by_doc = {}
    for r in lines.collect():
        by_doc.setdefault(r.doc_id, []).append((r.line_no, r.line))
    assert sorted(sorted(v) for v in by_doc.values()) == [[(1, "four")], [(1, "one two"), (2, ""), (3, "three")]]
