"""Voting district jobs over ballot CSV lines.

Layout: ``district,district name,ward,people,households`` and sometimes more fields. Field 0 is
the district code, kept as exact untrimmed text (``01``, ``1`` and `` 1`` are different
districts); field 3 is the people count. A line whose field 0 is exactly the header marker is a
header, skipped wherever it stands. A data line is malformed when it has fewer than four fields
(``short``) or its field 3 is not integer text (``bad_people``).

The strict jobs fail on the first malformed line, without output. The checked jobs set malformed
lines aside in a quarantine and total the rest. Sums are 64-bit. Every total is a partial
aggregation before the shuffle, so a district holding a large share of the rows costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.records import (
    canonical_code,
    field_equals,
    field_is_integer,
    field_text,
    has_fields,
    integer_or_null,
    quoted_fields,
)
from tallyframe.operators.ordering import number_rows
from tallyframe.sinks.text import totals_line, write_lines, write_scalar, write_totals
from tallyframe.sources.delimited import lines_from_table, read_delimited_lines

# Field 0 of a header row of the voting CSV files.
HEADER_MARK = "Code for district"

TABLE = "ballot_lines"


def parse_ballot_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_header``, ``reason`` (null for good data lines and headers), ``district`` and
    ``people_text`` to raw ``(line_id, file_name, line_no, line)`` rows.

    The checks are pattern tests on the raw line and the fields are substrings of it, so a
    filter on them stays cheap wherever Spark evaluates it."""
    line = F.col("line")
    is_header = field_equals(line, 0, HEADER_MARK)
    long_enough = has_fields(line, 4)
    reason = (
        F.when(is_header, F.lit(None).cast("string"))
        .when(~long_enough, F.lit("short"))
        .when(~field_is_integer(line, 3), F.lit("bad_people"))
    )
    return lines.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        is_header.alias("is_header"),
        reason.alias("reason"),
        F.when(has_fields(line, 1), field_text(line, 0)).alias("district"),
        F.when(long_enough, field_text(line, 3)).alias("people_text"),
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Malformed data lines with the reason: ``(line_id, file_name, line_no, line, reason)``."""
    parsed = parse_ballot_lines(lines)
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reason"
    )


def typed_rows(lines: DataFrame) -> DataFrame:
    """Good data lines as ``(line_id, file_name, district, people)``."""
    parsed = parse_ballot_lines(lines).where(~F.col("is_header") & F.col("reason").isNull())
    return parsed.select("line_id", "file_name", "district", F.col("people_text").cast("long").alias("people"))


def strict_rows(lines: DataFrame) -> DataFrame:
    """Data lines as ``(district, people)``; evaluating a malformed line raises an error that
    names it, which fails the whole job."""
    parsed = parse_ballot_lines(lines).where(~F.col("is_header"))
    failure = F.raise_error(
        F.concat(
            F.lit("malformed ballot line "),
            F.col("line_id").cast("string"),
            F.lit(" of "),
            F.col("file_name"),
            F.lit(" ("),
            F.col("reason"),
            F.lit(")"),
        )
    )
    good = F.col("reason").isNull()
    return parsed.select(
        # In both columns, so that no action can leave the check out.
        F.when(good, F.col("district")).otherwise(failure).alias("district"),
        F.when(good, F.col("people_text").cast("long")).otherwise(failure).alias("people"),
    )


def totals(rows: DataFrame) -> DataFrame:
    """``(district, total, lines)`` per exact district text."""
    return rows.groupBy("district").agg(
        F.sum("people").alias("total"), F.count(F.lit(1)).alias("lines")
    )


def strict_totals(lines: DataFrame) -> DataFrame:
    """``(district, total)``, failing on any malformed line."""
    return strict_rows(lines).groupBy("district").agg(F.sum("people").alias("total"))


def mean_over_groups(group_totals: DataFrame, total: str = "total") -> DataFrame:
    """``(groups, total, mean)``: the mean of the group totals, over groups, never over rows;
    null with no groups."""
    agg = group_totals.agg(F.count(F.lit(1)).alias("groups"), F.sum(total).alias("total"))
    mean = F.when(F.col("groups") > 0, F.col("total").cast("double") / F.col("groups").cast("double"))
    return agg.select("groups", "total", mean.alias("mean"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_from_table(spark, tables_dir, TABLE)


def ballot_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed ballot data line with its reason."""
    return quarantine(_lines(spark, tables_dir))


def ballot_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good ballot data lines as ``(line_id, district, people)``."""
    return typed_rows(_lines(spark, tables_dir)).select("line_id", "district", "people")


def district_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per exact district text; fails when any data line is malformed."""
    return strict_totals(_lines(spark, tables_dir))


def district_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the district totals (over districts); fails when any data line is malformed."""
    return mean_over_groups(strict_totals(_lines(spark, tables_dir))).select("mean")


def district_totals_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(district, total, lines)`` over good data lines; malformed lines are set aside."""
    return totals(typed_rows(_lines(spark, tables_dir)))


def district_mean_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(districts, total, mean)`` over the checked district totals."""
    checked = totals(typed_rows(_lines(spark, tables_dir)))
    return mean_over_groups(checked).withColumnRenamed("groups", "districts")


def district_totals_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_name, district, total, lines)`` over good data lines."""
    rows = typed_rows(_lines(spark, tables_dir))
    return rows.groupBy("file_name", "district").agg(
        F.sum("people").alias("total"), F.count(F.lit(1)).alias("lines")
    )


def district_row_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district: lines, smallest and largest people value, total and mean per line."""
    rows = typed_rows(_lines(spark, tables_dir))
    stats = rows.groupBy("district").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("people").alias("min_people"),
        F.max("people").alias("max_people"),
        F.sum("people").alias("total"),
    )
    return stats.withColumn("avg_people", F.col("total").cast("double") / F.col("lines").cast("double"))


def district_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's share of all people counted over good lines (null when that is 0)."""
    checked = totals(typed_rows(_lines(spark, tables_dir)))
    grand = checked.agg(F.sum("total")).scalar()
    share = F.when(grand != 0, F.col("total").cast("double") / grand.cast("double"))
    return checked.select("district", "total", share.alias("share"))


def district_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts ranked by total: rank = 1 + the number of districts with a larger total."""
    checked = totals(typed_rows(_lines(spark, tables_dir)))
    ordered = number_rows(checked, [F.col("total").desc(), F.col("district").asc()], "ordinal")
    rank = F.min("ordinal").over(Window.partitionBy("total"))
    return ordered.select("district", "total", rank.alias("rank"))


def district_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District codes written several ways (``01``, ``1``, `` 1``): per raw spelling of a shared
    canonical code, its lines and people."""
    rows = typed_rows(_lines(spark, tables_dir))
    per_spelling = rows.groupBy("district").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("people").alias("total")
    )
    with_code = per_spelling.withColumn("canonical", canonical_code(F.col("district")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (
        with_code.withColumn("spellings", spellings)
        .where(F.col("spellings") >= 2)
        .select("canonical", "district", "lines", "total")
    )


def quoted_ballot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines holding a double quote: people as the plain comma split reads it and as a
    quote-aware reading gives it (null when absent or not integer text)."""
    parsed = parse_ballot_lines(_lines(spark, tables_dir))
    quoted = parsed.where(~F.col("is_header") & F.col("line").contains('"'))
    aware = quoted_fields(F.col("line"), 4)
    return quoted.select(
        "line_id",
        "line",
        integer_or_null(F.col("people_text")).alias("naive_people"),
        integer_or_null(aware.getField("f3")).alias("quoted_people"),
    )


def ballot_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, header lines, headers after line 1, malformed and good data lines."""
    parsed = parse_ballot_lines(_lines(spark, tables_dir))
    header = F.col("is_header").cast("long")
    profile = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(header).alias("header_lines"),
        F.sum((F.col("is_header") & (F.col("line_no") > 1)).cast("long")).alias("inner_headers"),
        F.count("reason").alias("bad_lines"),
    )
    return profile.withColumn("data_lines", F.col("lines") - F.col("header_lines") - F.col("bad_lines"))


def approx_people_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district: exact line count and approximate 50th, 90th and 99th percentiles of people,
    each an actual value whose rank is within 1/10000 of the lines of the exact rank."""
    rows = typed_rows(_lines(spark, tables_dir))
    agg = rows.groupBy("district").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("people", [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    return agg.select(
        "district",
        "lines",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def totals_text(checked: DataFrame) -> DataFrame:
    """``(line_no, line)``: ``district<TAB>total`` lines numbered in byte order of district."""
    lines = checked.select(totals_line(["district"], "total").alias("line"), "district")
    return number_rows(lines, [F.col("district").asc()], "line_no").select("line_no", "line")


def write_totals_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of the checked district totals result file, numbered."""
    return totals_text(totals(typed_rows(_lines(spark, tables_dir))))


def district_totals_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Total people per district over the CSV files under ``input_path`` and write
    ``district<TAB>total`` lines in byte order; fails without output on a malformed line."""
    write_totals(strict_totals(read_delimited_lines(spark, input_path)), output_path, ["district"], "total")


def district_mean_job(spark: SparkSession, input_path: str, totals_path: str, mean_path: str) -> None:
    """Write the district totals, then read them back and write their mean as one line.

    The written totals cut the lineage: the mean is computed from that small result rather than
    by scanning the input again."""
    from tallyframe.plans.saved import parse_saved_lines

    district_totals_job(spark, input_path, totals_path)
    saved = parse_saved_lines(spark.read.text(totals_path).withColumnRenamed("value", "line"))
    write_scalar(mean_over_groups(saved), mean_path, "mean")


def district_totals_checked_job(
    spark: SparkSession, input_path: str, totals_path: str, quarantine_path: str
) -> None:
    """Write checked district totals, and beside them the malformed lines with reasons."""
    lines = read_delimited_lines(spark, input_path)
    write_totals(totals(typed_rows(lines)), totals_path, ["district"], "total")
    bad = quarantine(lines)
    write_lines(bad, F.concat_ws("\t", "file_name", "reason", "line"), quarantine_path)


def district_mean_checked_job(
    spark: SparkSession, input_path: str, totals_path: str, mean_path: str, quarantine_path: str
) -> None:
    """Write checked district totals, then their mean (read back from the written totals) as one
    line in its own folder, and the malformed lines with reasons."""
    from tallyframe.plans.saved import parse_saved_lines

    district_totals_checked_job(spark, input_path, totals_path, quarantine_path)
    saved = parse_saved_lines(spark.read.text(totals_path).withColumnRenamed("value", "line"))
    write_scalar(mean_over_groups(saved), mean_path, "mean")


def write_totals_text_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the checked district totals as one text file of ``district<TAB>total`` lines in
    byte order of district."""
    checked = totals(typed_rows(read_delimited_lines(spark, input_path)))
    write_lines(checked, totals_line(["district"], "total"), output_path, [F.col("district")], single_file=True)
