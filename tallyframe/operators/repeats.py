"""Repeated phrases of any length, each at its full length.

A phrase is at its full length when its occurrences are neither all preceded nor all followed by the same
word. Phrases of few words are counted at every length at once, but only where their first words
already recur.

For longer ones, every place in the texts is followed together with all places where the same phrase
begins. Such a group tries to grow by 1, 2, 4, ... words and then by smaller steps, for as long as all its
members go on alike. Where they no longer do, the phrase is as long as it can be without losing
occurrences; it is noted, and the group splits by the next word. A phrase shared by thousands of words is
thus reached in a few rounds, and each round is a join and a count over the places that are still repeated.

Phrases are named by 64-bit hashes. In the rounds, the hash of a longer phrase joins that of its beginning
with that of the words added, which come from tables of all windows of 1, 2, 4, ... words, each made from
the one before it, of the lines that hold a long repeated phrase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import stored

_PLACE = ["file_id", "line_no"]
_LONG = 16  # words from which phrases are followed in rounds


def _doubled(windows: DataFrame, width: int) -> DataFrame:
    """The windows of twice the ``width``."""
    later = windows.select(*_PLACE, (F.col("at") - width).alias("at"), F.col("name").alias("more"))
    return windows.join(later, [*_PLACE, "at"]).select(*_PLACE, "at", F.xxhash64("name", "more").alias("name"))


def repeated_phrases(lines: DataFrame, least: int = 5, shortest: int = 3) -> DataFrame:
    """``(phrase, length, n, files)`` for the phrases of ``lines`` (file_id, line_no, words) that have
    ``shortest`` words or more and occur ``least`` times or more, unless a phrase one word longer around
    them occurs as often. ``n`` counts occurrences, which may overlap, ``files`` the files that hold them.
    Phrases lie within a line."""
    lines = stored(lines.where(F.size("words") >= shortest))
    places = _long_places(lines, least, max(shortest, _LONG))
    if shortest < _LONG:
        places = [_short_places(lines, least, shortest), *places]
    return _spelled(places, lines, least)


def _repeated_starts(lines: DataFrame, least: int, width: int) -> DataFrame:
    """The places where a phrase of ``width`` words begins that occurs ``least`` times or more, with its
    ``name``, its count ``n`` and the word ``before`` it, null where it begins its line."""
    word = lambda i: F.get("words", F.col("at") + i)
    starts = lines.where(F.size("words") >= width).select("*", F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("at"))
    name = F.xxhash64(*[word(i) for i in range(width)]).alias("name")
    often = starts.select(name).groupBy("name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    places = starts.select(*_PLACE, "at", F.when(F.col("at") > 0, F.xxhash64(word(-1))).alias("before"), name)
    return stored(places.join(stored(often), "name"))


def _short_places(lines: DataFrame, least: int, shortest: int) -> DataFrame:
    """The places of all phrases under ``_LONG`` words whose first ``shortest`` words are repeated."""
    starts = _repeated_starts(lines, least, shortest).select(*_PLACE, "at", "before")
    left = F.size("words") - F.col("at")
    phrases = starts.join(lines, _PLACE).select("*", F.explode(F.sequence(F.lit(shortest), F.least(left, F.lit(_LONG - 1)))).alias("length"))
    return phrases.select(
        *_PLACE, "at", "before", F.when(left > F.col("length"), F.xxhash64(F.get("words", F.col("at") + F.col("length")))).alias("after"),
        F.xxhash64(F.slice("words", F.col("at") + 1, F.col("length"))).alias("name"), "length",
    )


def _long_places(lines: DataFrame, least: int, shortest: int) -> list[DataFrame]:
    """The places of the phrases of ``shortest`` words or more that cannot grow to the right without losing
    occurrences."""
    open_places = _repeated_starts(lines, least, shortest).select(
        "*", F.lit(shortest).alias("length"), F.lit(1).alias("step"), F.lit(True).alias("rising")
    )
    lines = lines.join(open_places.select(*_PLACE).distinct(), _PLACE, "left_semi")
    windows = {1: stored(lines.select(*_PLACE, F.posexplode("words").alias("at", "word")).select(*_PLACE, "at", F.xxhash64("word").alias("name")))}
    found = []
    while steps := [row["step"] for row in open_places.select("step").distinct().collect()]:  # powers of two
        while max(windows) < max(steps):
            width = max(windows)
            windows[2 * width] = stored(_doubled(windows[width], width))
        parts = [windows[step].withColumn("step", F.lit(step)) for step in steps]
        ahead = parts[0]
        for part in parts[1:]:
            ahead = ahead.unionByName(part)
        ahead = ahead.select(*_PLACE, "step", F.col("at").alias("end"), F.col("name").alias("more"))
        tried = stored(
            open_places.withColumn("end", F.col("at") + F.col("length")).join(ahead, [*_PLACE, "step", "end"], "left")
            .withColumn("longer", F.when(F.col("more").isNotNull(), F.xxhash64("name", "more")))
        )
        counts = stored(tried.where("longer is not null").groupBy("longer").agg(F.count(F.lit(1)).alias("m")).where(F.col("m") >= least))
        judged = stored(tried.join(counts, "longer", "left").withColumn("alike", F.coalesce(F.col("m") == F.col("n"), F.lit(False))))
        ended = (~F.col("alike")) & (F.col("step") == 1)
        found.append(judged.where(ended).select(*_PLACE, "at", "before", F.lit(None).cast("long").alias("after"), "name", "length"))
        grown = F.col("alike") | ended  # a group that splits goes on with one more word
        step = F.when(ended, 1).when(F.col("alike") & F.col("rising"), F.col("step") * 2).otherwise(F.greatest(F.floor(F.col("step") / 2), F.lit(1)))
        open_places = stored(judged.where(~ended | F.col("m").isNotNull()).select(
            *_PLACE, "at", "before", F.when(grown, F.col("longer")).otherwise(F.col("name")).alias("name"),
            F.when(ended, F.col("m")).otherwise(F.col("n")).alias("n"),
            F.when(grown, F.col("length") + F.col("step")).otherwise(F.col("length")).alias("length"),
            step.cast("int").alias("step"), (ended | (F.col("alike") & F.col("rising"))).alias("rising"),
        ))
    return found


def _spelled(found: list[DataFrame], lines: DataFrame, least: int) -> DataFrame:
    """The phrases at the places ``found`` that occur ``least`` times or more, without those that always
    follow the same word or are always followed by the same."""
    if not found:
        return lines.sparkSession.createDataFrame([], "phrase string, length int, n long, files long")
    places = found[0]
    for more in found[1:]:
        places = places.unionByName(more)
    sides = ["before", "after"]
    in_files = places.groupBy("name", "length", "file_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("line_no", "at")).alias("first"),
        *[f(side).alias(f"{side}_{kind}") for side in sides for kind, f in (("low", F.min), ("high", F.max), ("n", F.count))],
    )
    phrases = in_files.groupBy("name", "length").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"), F.min(F.struct("file_id", "first.line_no", "first.at")).alias("first"),
        *[f(f"{side}_{kind}").alias(f"{side}_{kind}") for side in sides for kind, f in (("low", F.min), ("high", F.max), ("n", F.sum))],
    ).where(F.col("n") >= least)
    for side in sides:
        phrases = phrases.where(f"{side}_n < n or {side}_low < {side}_high")
    placed = stored(phrases.select("length", "n", "files", "first.*"))
    text = F.array_join(F.slice("words", F.col("at") + 1, F.col("length")), " ")
    return placed.join(lines, _PLACE).select(text.alias("phrase"), "length", "n", "files")
