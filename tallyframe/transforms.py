"""The library's building blocks as composable DataFrame steps.

Each step takes a DataFrame (plus column names) and returns one, so a job reads as a chain:

    lines = to_lines(docs, "doc_id", "text")
    ranked = (
        lines.transform(tokenize, "line")
        .transform(normalize_tokens, "tokens")
        .transform(cut_at_empty, "tokens")
        .select(F.explode("tokens").alias("word"))
        .transform(count_by, "word")
        .transform(sort_by_frequency, "n", ["word"])
    )

The steps are built from Spark's built-in expressions; the query modules under ``plans`` use the
same expressions, fused into fewer projections where that saves work.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import records, text
from tallyframe.operators.carry import carry_forward
from tallyframe.plans.ballots import mean_over_groups
from tallyframe.plans.saved import parse_saved_lines
from tallyframe.sinks import text as sinks
from tallyframe.sources.text_files import lines_of, read_folder_lines

# Sources and sinks ------------------------------------------------------------------------


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, line_no, line)``: one row per line of every non-hidden file under ``path``;
    ``doc_id`` identifies the file."""
    return read_folder_lines(spark, path).withColumnRenamed("file_id", "doc_id")


def to_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, line_no, line)``: one row per line of a text column (LF, CR and CRLF end a
    line; a final line end adds no line; null or empty text has none)."""
    lines = lines_of(df, id_col=id_col, body_col=text_col)
    return lines.withColumnRenamed("file_id", id_col)


def read_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``(file_name, line, fields)``: every line of the files under ``path`` split at every
    ``sep``, with no quoting and trailing empty fields dropped."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )
    return raw.withColumn("fields", records.split_fields(F.col("line"), sep))


def read_totals(spark: SparkSession, path: str, keys: Sequence[str] = ("key",)) -> DataFrame:
    """``(*keys, total)`` from a saved ``key<TAB>count`` result folder. The key is everything
    before the last tab; with two key names it is split at its first space."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    parsed = parse_saved_lines(lines)
    keys = list(keys)
    if len(keys) == 1:
        return parsed.select(F.col("key").alias(keys[0]), "total")
    if len(keys) == 2:
        return parsed.select(
            F.substring_index("key", " ", 1).alias(keys[0]),
            F.regexp_extract("key", "^[^ ]* (.*)$", 1).alias(keys[1]),
            "total",
        )
    raise ValueError("a saved result key has one or two parts")


def write_totals(df: DataFrame, path: str, keys: Sequence[str], value: str) -> None:
    """Write ``k1 k2<TAB>value`` lines ascending by the keys to the new folder ``path``."""
    sinks.write_totals(df, path, list(keys), value)


def write_ranked(df: DataFrame, path: str, keys: Sequence[str], count: str) -> None:
    """Write ``count<TAB>k1 k2`` lines, highest count first (ties by keys descending), as one
    file in the new folder ``path``."""
    order = [F.col(count).desc(), *[F.col(k).desc() for k in keys]]
    sinks.write_lines(df, sinks.ranked_line(count, list(keys)), path, order, single_file=True)


def write_scalar(df: DataFrame, path: str, column: str | None = None) -> None:
    """Write a one-row, one-value result as one text line in the new folder ``path``."""
    sinks.write_scalar(df, path, column or df.columns[0])


# Projections and filters ------------------------------------------------------------------


def drop_header_rows(df: DataFrame, index: int, marker: str, fields: str = "fields") -> DataFrame:
    """Drop every row whose field ``index`` equals ``marker`` exactly, wherever it stands."""
    value = records.field(F.col(fields), index)
    return df.where(~F.coalesce(value == marker, F.lit(False)))


def select_fields(df: DataFrame, spec: Mapping[str, tuple[int, str]], fields: str = "fields") -> DataFrame:
    """Turn field positions into named, typed columns: ``{name: (index, type)}``. A missing
    field, or an integer field that is not integer text, raises an error that fails the job."""
    cols = []
    for name, (index, kind) in spec.items():
        value = records.field(F.col(fields), index)
        fail = F.raise_error(F.concat(F.lit(f"bad field {index} ({name}): "), F.coalesce(value, F.lit("missing"))))
        if kind in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
            checked = F.when(records.is_integer_text(value), value.cast(kind)).otherwise(fail)
        else:
            checked = F.when(value.isNotNull(), value.cast(kind)).otherwise(fail)
        cols.append(checked.alias(name))
    return df.select(*[c for c in df.columns if c != fields], *cols)


def truncate_amounts(df: DataFrame, col: str) -> DataFrame:
    """Replace a decimal-text column by its integer part, cut textually before the first '.'
    (12.99 gives 12, -0.5 gives 0, 1.5E3 gives 1); anything else fails the job."""
    cut = records.before_dot(F.col(col))
    fail = F.raise_error(F.concat(F.lit(f"bad amount in {col}: "), F.coalesce(F.col(col), F.lit("missing"))))
    return df.withColumn(col, F.when(records.is_integer_text(cut), cut.cast("long")).otherwise(fail))


def cut_at_empty(df: DataFrame, tokens: str) -> DataFrame:
    """Keep only the tokens before the first empty one."""
    return df.withColumn(tokens, text.before_first_empty(F.col(tokens)))


# Text -------------------------------------------------------------------------------------


def tokenize(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    """Add the raw words of ``col``: runs of characters other than space, tab, LF, CR and form
    feed (never an empty token)."""
    return df.withColumn(out, text.raw_words(F.col(col)))


def split_on_space(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    """Add ``col`` stripped of U+0000..U+0020 at both ends and split at every single space
    (two spaces give an empty token)."""
    return df.withColumn(out, text.space_split(F.col(col)))


def normalize_tokens(df: DataFrame, tokens: str) -> DataFrame:
    """Normalise every token of an array column (strip, delete marks and letter groups in one
    pass, lower-case)."""
    return df.withColumn(tokens, text.normalize_words(F.col(tokens)))


def adjacent_pairs(df: DataFrame, tokens: str) -> DataFrame:
    """One row per two neighbouring tokens: the other columns, ``a`` and ``b``."""
    others = [c for c in df.columns if c != tokens]
    return df.select(*others, F.inline(text.neighbour_pairs(F.col(tokens))))


def unordered_pairs(df: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Replace ``a`` and ``b`` by ``w1`` (the byte-order smaller) and ``w2``."""
    w1, w2 = text.unordered(F.col(a), F.col(b))
    others = [c for c in df.columns if c not in (a, b)]
    return df.select(*others, w1.alias("w1"), w2.alias("w2"))


def carry_last_word(df: DataFrame, doc: str, order: str, tokens: str) -> DataFrame:
    """Add ``carry``: the word earlier lines of the same document hand to this one.

    A line (its normalised tokens, before any cut) sets the carry to its last token when it has
    one token or no empty token (an empty last token clears it) and leaves it unchanged
    otherwise. The carry of a line is the last such update among earlier lines."""
    size = F.size(tokens)
    update = F.when((size == 1) | (text.first_empty(F.col(tokens)) == 0), F.element_at(tokens, -1))
    with_update = df.withColumn("__update", update)
    return carry_forward(with_update, [doc], order, "__update", "carry").drop("__update")


# Aggregations and sorts -------------------------------------------------------------------


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, n)``: rows per distinct key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def sum_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, total)``: the 64-bit sum of ``value`` per exact key."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias("total"))


def sum_by_nocase(df: DataFrame, text_key: str, int_key: str, value: str) -> DataFrame:
    """``(text_key, int_key, total)``: sums per key ignoring the case of ``text_key``, shown
    in the byte-smallest spelling of each group."""
    grouped = df.groupBy(F.lower(F.col(text_key)).alias("__nocase"), int_key).agg(
        F.min(text_key).alias(text_key), F.sum(F.col(value).cast("long")).alias("total")
    )
    return grouped.select(text_key, int_key, "total")


def mean_of_totals(df: DataFrame, total: str = "total") -> DataFrame:
    """``(mean)``: the sum of the group totals over the number of groups; null with none."""
    return mean_over_groups(df, total).select("mean")


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Ascending byte order of the key (``19`` before ``2``)."""
    return df.orderBy(F.col(key).asc())


def sort_by_nocase(df: DataFrame, text_key: str, int_key: str) -> DataFrame:
    """Ascending by lower-cased text, then by number."""
    return df.orderBy(F.lower(F.col(text_key)).asc(), F.col(int_key).asc())


def sort_by_frequency(df: DataFrame, count: str, keys: Sequence[str]) -> DataFrame:
    """Highest count first, ties by the keys descending; every row kept."""
    return df.orderBy(F.col(count).desc(), *[F.col(k).desc() for k in keys])
