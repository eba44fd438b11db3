"""Quality rules for texts: fixed limits, then robust outliers among texts of the same kind.

Every text is described by a few statistics. After fixed limits have rejected the plainly unusable
texts, the others are compared with their own kind, the texts of the same language and source. A
minimum-covariance-determinant estimate gives the centre and spread of the bulk of each kind, whatever
the rest looks like, and a text whose Mahalanobis distance from that centre is too large is rejected.

The estimate starts from medians and median deviations and takes concentration steps: measure all
texts, keep the share ``COVERAGE`` nearest to the centre, and estimate anew from these. Each step
lowers the determinant of the covariance; the steps end when it settles. Only sums and quantile
sketches of each kind are shuffled, so a source with most of the texts is no bottleneck. All work is
done by built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import stored
from tallyframe.sources.tables import read_table

#: Words in a window that counts as repeated when it occurs twice in a text.
WINDOW = 8
#: The share of each kind's texts that its estimate rests on.
COVERAGE = 0.75
#: A spread below this is taken as this much: where nearly all texts agree in a statistic, only a
#: clear departure counts.
LEAST_SPREAD = 0.1
#: Kinds with fewer texts are judged together with the other small ones of their language.
LEAST_TEXTS = 100
#: Texts further from the centre than this many standard deviations are rejected.
LARGEST_DISTANCE = 9.0

_SPACE = "\\x20\\x09-\\x0D"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _joined(hashes: Column, step: int) -> Column:
    """The hash of each element with the one ``step`` places on."""

    def join(x: Column) -> Column:
        n = F.greatest(F.size(x) - step, F.lit(0))
        return F.zip_with(F.slice(x, F.lit(1), n), F.slice(x, F.lit(1 + step), n), lambda a, b: F.xxhash64(a, b))

    return _let(hashes, join)


def _covered(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs more than once among ``windows``."""

    def repeated(placed: Column) -> Column:
        same = lambda x, i: (F.get(placed, i - 1)["hash"] == x["hash"]) | (F.get(placed, i + 1)["hash"] == x["hash"])
        return F.array_sort(F.transform(F.filter(placed, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))

    placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    step = lambda found, at: F.struct(
        (found["words"] + F.least(F.lit(WINDOW), at - found["last"])).alias("words"), at.alias("last")
    )
    return F.aggregate(_let(placed, repeated), start, step, lambda found: found["words"])


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in windows of ``WINDOW`` words that occur twice or more."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    step = 1
    while step < WINDOW:
        hashes, step = _joined(hashes, step), 2 * step
    some = lambda x: F.when(F.size(F.array_distinct(x)) < F.size(x), _covered(x)).otherwise(F.lit(0))
    return _let(hashes, some)


def text_counts(text: Column) -> Column:
    """A struct of what is counted in a text; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{_SPACE}]"))
    words = F.array_remove(F.split(text, f"[{_SPACE}]+", -1), "")
    of_words = lambda x: F.struct(
        F.size(x).cast("long").alias("n_words"),
        F.length(F.array_join(x, "")).cast("long").alias("word_chars"),
        repeated_words(x).cast("long").alias("n_repeat_words"),
    )
    of_lines = lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")
    return F.struct(
        _let(words, of_words).alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, of_lines).alias("n_dup_lines"),
    )


def _vector() -> list[Column]:
    """The statistics that texts are compared by. Logarithms and roots bring their long tails near
    to the normal distribution that the distances assume."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.log1p("n_words") / 2,
        F.log(chars / words) * 2,
        F.sqrt(F.col("n_symbols") / chars) * 2,
        F.sqrt(F.least(F.col("n_dup_lines") / words * 10, F.lit(1.0))),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


SIZE = 5
_PLACES = [(i, j) for i in range(SIZE) for j in range(i + 1)]
_CENTRE = [f"m{i}" for i in range(SIZE)]
_FACTOR = [f"l{i}{j}" for i, j in _PLACES]


def _factored(covariances: DataFrame) -> DataFrame:
    """``kind, m0.., l00..``: the Cholesky factors of the covariances ``c00..``, none of whose
    spreads is below ``LEAST_SPREAD``, and the logarithm of their determinant."""
    out = covariances
    for i, j in _PLACES:
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        value = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD**2))) if i == j else rest / F.col(f"l{j}{j}")
        out = out.withColumn(f"l{i}{j}", value)
    volume = sum((F.log(f"l{i}{i}") for i in range(SIZE)), F.lit(0.0))
    return out.select("kind", *_CENTRE, *_FACTOR, volume.alias("volume"))


def _measured(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """``vectors`` with ``far``, the squared Mahalanobis distance from the centre of their kind."""
    out = vectors.join(estimates, "kind")
    for i in range(SIZE):
        rest = F.col(f"v{i}") - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"y{k}")
        out = out.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    far = sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(SIZE)), F.lit(0.0))
    return out.select(*vectors.columns, far.alias("far"))


def _first_estimates(vectors: DataFrame) -> DataFrame:
    """Medians as centres, and median deviations as spreads without covariances."""
    middle = stored(vectors.groupBy("kind").agg(*[F.percentile_approx(f"v{i}", 0.5).alias(f"m{i}") for i in range(SIZE)]))
    apart = [F.percentile_approx(F.abs(F.col(f"v{i}") - F.col(f"m{i}")), 0.5).alias(f"d{i}") for i in range(SIZE)]
    spread = vectors.join(middle, "kind").groupBy("kind").agg(*apart).join(middle, "kind")
    # 1.4826 median deviations of a normal distribution are its standard deviation.
    square = lambda i, j: F.pow(1.4826 * F.col(f"d{i}"), 2) if i == j else F.lit(0.0)
    return stored(_factored(spread.select("kind", *_CENTRE, *[square(i, j).alias(f"c{i}{j}") for i, j in _PLACES])))


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """The centre and the Cholesky factor of the covariance of the bulk of each ``kind`` of
    ``vectors`` (kind, v0..), by concentration steps until the determinants settle."""
    estimates, best = _first_estimates(vectors), math.inf
    while True:
        measured = stored(_measured(vectors, estimates))
        limits = measured.groupBy("kind").agg(F.percentile_approx("far", COVERAGE).alias("limit"))
        near = measured.join(stored(limits), "kind").where("far <= limit")
        sums = [F.avg(f"v{i}").alias(f"m{i}") for i in range(SIZE)]
        covariances = [F.covar_pop(f"v{i}", f"v{j}").alias(f"c{i}{j}") for i, j in _PLACES]
        newer = stored(_factored(near.groupBy("kind").agg(*sums, *covariances)))
        volume = newer.agg(F.avg("volume")).first()[0]
        if volume is None or not volume < best - 1e-3:
            return estimates if math.isfinite(best) else newer
        estimates, best = newer, volume


def outlier_distances(texts: DataFrame) -> DataFrame:
    """``(row, distance)`` for ``texts`` (row, lang, source and the counts): how many standard
    deviations each is away from the bulk of its kind. Kinds with fewer than ``LEAST_TEXTS`` texts
    are put together for each language; where even these are too few, no row is returned."""
    lang, source = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("lang", "source"))
    vectors = stored(
        texts.select("row", lang.alias("lang"), source.alias("source"), *[x.alias(f"v{i}") for i, x in enumerate(_vector())])
    )
    sizes = vectors.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "kind", F.when(F.col("n") >= LEAST_TEXTS, F.to_json(F.array("lang", "source"))).otherwise(F.to_json(F.array("lang")))
    )
    sizes = stored(sizes)
    enough = sizes.groupBy("kind").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TEXTS)
    kinds = stored(sizes.join(enough.select("kind"), "kind").select("lang", "source", "kind"))
    vectors = stored(vectors.join(kinds, ["lang", "source"]).drop("lang", "source"))
    far = stored(_measured(vectors, robust_estimates(vectors)))
    # The bulk alone spreads less than all texts. Its distances are brought to the scale on which half
    # of the texts of a normal distribution lie within the median of a chi-square distribution.
    half = SIZE * (1 - 2 / (9 * SIZE)) ** 3
    scale = stored(far.groupBy("kind").agg(F.greatest(F.percentile_approx("far", 0.5) / half, F.lit(1.0)).alias("scale")))
    return far.join(scale, "kind").select("row", F.sqrt(F.col("far") / F.col("scale")).alias("distance"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source): ``doc_id``, ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier
    one), ``n_repeat_words``, ``base_failed`` (fewer than 20 words, or more than 30 percent of them in
    repeated windows), ``distance`` (null where nothing was compared) and ``kept``.

    Null and empty texts have no words and fail. A null language or source counts as an empty one.
    Repeated rows are judged like any other."""
    counted = stored(
        docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("c"))
        .select("doc_id", "lang", "source", "c.words.*", "c.n_symbols", "c.n_dup_lines")
        .withColumn("row", F.monotonically_increasing_id())
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    distances = stored(outlier_distances(counted.where(~failed)))
    near = F.coalesce(F.col("distance") <= LARGEST_DISTANCE, F.lit(True))
    return counted.join(distances, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & near).alias("kept"), "distance",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every text of the ``documents`` table."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
