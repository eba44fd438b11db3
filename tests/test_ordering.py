"""Global and per-group row numbering across many partitions, against Python's sort."""

import random

from pyspark.sql import functions as F

from tallyframe.operators.ordering import number_rows


def test_number_rows_matches_a_sort(spark):
    rnd = random.Random(12)
    rows = [(f"w{i}", rnd.randint(1, 30)) for i in range(3000)]
    df = spark.createDataFrame(rows, "word string, n bigint").repartition(7)
    got = {r.word: r.rank for r in number_rows(df, [F.col("n").desc(), F.col("word").desc()]).collect()}
    # n descending, then word descending: the reverse of ascending (n, word).
    expected = sorted(rows, key=lambda r: (r[1], r[0]), reverse=True)
    assert got == {w: i for i, (w, _) in enumerate(expected, start=1)}


def test_number_rows_within_groups(spark):
    rnd = random.Random(13)
    # One group holds most rows, as a hot key would.
    rows = [(("hot" if rnd.random() < 0.6 else f"g{rnd.randint(0, 20)}"), f"k{i}", rnd.randint(1, 9)) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, key string, n bigint").repartition(5)
    numbered = number_rows(df, [F.col("n").desc(), F.col("key").desc()], "rank", within=["g"])
    got = {(r.g, r.key): r.rank for r in numbered.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]), reverse=True)
        expected.update({(g, r[1]): i for i, r in enumerate(members, start=1)})
    assert got == expected


def test_number_rows_of_nothing(spark):
    empty = spark.createDataFrame([], "word string, n bigint")
    assert number_rows(empty, [F.col("n").desc()]).count() == 0


def test_number_rows_with_a_column_outside_the_order(spark):
    """Ranks do not repeat when Spark may not reuse one exchange for rows and offsets."""
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(0, 200_000, 1, 7).select(F.hash("id").alias("k"), "id", F.rand().alias("other"))
        ranks = number_rows(df, [F.col("k").asc()]).agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(ranks) == (200_000, 1, 200_000)
