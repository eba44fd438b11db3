"""Ballot and tax CSV line rules: headers, splitting, integer text, truncation, failures."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyframe.functions.records import before_dot, is_integer_text, split_fields
from tallyframe.plans import ballots

from made_tables import make_lines

# Made-up voting and tax CSV lines covering headers, short rows and textual truncation.
VOTING = [
    "Code for district,c1,c2,people",
    "1,x,x,10",
    "1,x,x,30",
    "10,x,x,5",
    "Code for district,c1,c2,people",
    "2,x,x,14,extra",
    "01,x,x,2",
]

TAX = [
    "x,STATE,x,level,amount",
    "0,AL,0,1,10.90",
    "0,al,0,1,5.90",
    "0,AL,0,10,1",
    "0,AL,0,2,-3.7",
    "x,STATE,x,level,amount",
    "0,AK,0,1,7.",
]


def test_split_fields_drops_trailing_empties(spark):
    df = spark.createDataFrame([("1,x,x,",), ("",), ("a,,b",), (",,,",), ("1,x,x,12,",)], "l string")
    got = [r[0] for r in df.select(split_fields(F.col("l"))).collect()]
    assert got == [["1", "x", "x"], [""], ["a", "", "b"], [], ["1", "x", "x", "12"]]


@pytest.mark.parametrize(
    "text, ok", [("12", True), ("+4", True), ("-0", True), (" 12", False), ("12.5", False), ("", False), ("n/a", False), ("1E3", False)]
)
def test_integer_text(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_integer_text(F.col("t"))).first()[0] is ok


@pytest.mark.parametrize(
    "amount, cut", [("12.99", "12"), ("-0.5", "-0"), ("+4", "+4"), ("1.5E3", "1"), ("7.", "7"), (".5", "")]
)
def test_truncation_is_textual(spark, amount, cut):
    df = spark.createDataFrame([(amount,)], "t string")
    assert df.select(before_dot(F.col("t"))).first()[0] == cut


def test_district_totals_fixture(spark):
    lines = make_lines(spark, VOTING)
    got = sorted((r.district, r.total) for r in ballots.strict_totals(lines).collect())
    assert got == [("01", 2), ("1", 40), ("10", 5), ("2", 14)]
    mean = ballots.mean_over_groups(ballots.strict_totals(lines)).first()
    assert mean.mean == 15.25 and mean.groups == 4 and mean.total == 61


def test_quoted_comma_shifts_fields(spark):
    lines = make_lines(spark, ['1,"a,b",7,9'])
    assert [(r.district, r.total) for r in ballots.strict_totals(lines).collect()] == [("1", 7)]


@pytest.mark.parametrize("bad", ["", "1,x", "1,x,x,", "1,x,x,12.5", "1,x,x, 12"])
def test_malformed_ballot_line_fails_the_job(spark, bad):
    lines = make_lines(spark, VOTING + [bad])
    with pytest.raises(PySparkException, match="malformed ballot line"):
        ballots.strict_totals(lines).collect()


def test_ballot_quarantine_reasons(spark):
    lines = make_lines(spark, VOTING + ["", "1,x", "1,x,x,", "1,x,x,12.5", '1,"a,b",7,9'])
    got = sorted((r.line, r.reason) for r in ballots.quarantine(lines).collect())
    assert got == [("", "short"), ("1,x", "short"), ("1,x,x,", "short"), ("1,x,x,12.5", "bad_people")]
    checked = sorted((r.district, r.total, r.lines) for r in ballots.totals(ballots.typed_rows(lines)).collect())
    assert checked == [("01", 2, 1), ("1", 47, 3), ("10", 5, 1), ("2", 14, 1)]


def test_mean_of_no_groups_is_null(spark):
    empty = spark.createDataFrame([], "district string, total bigint")
    row = ballots.mean_over_groups(empty).first()
    assert row.groups == 0 and row.total is None and row.mean is None


def test_quoted_rows_against_python_csv(spark, tmp_path):
    import csv
    import re

    from made_tables import write_tables

    # Made-up ballot lines with quoted names, doubled quotes and quotes inside fields.
    lines = [
        'Code for district,District name,Ward,People,Households',
        '7,"Tarn, Upper",4,120,40',
        '8,"Say ""hi"", then",2,55,10',
        '9,"plain",3,77',
        '10,"a,b",c',
        '11,x"y,2,30,1',
        '12,"unclosed,1,2,3',
        '13,"",5,-6,1',
    ]
    table = spark.createDataFrame(
        [(i, "f.csv", i, line) for i, line in enumerate(lines, start=1)],
        "line_id BIGINT, file_name STRING, line_no INT, line STRING",
    )
    tables = write_tables(tmp_path, ballot_lines=table)
    got = {r.line_id: (r.naive_people, r.quoted_people) for r in ballots.quoted_ballot_rows(spark, tables).collect()}

    def integer(text):
        return int(text) if text is not None and re.fullmatch(r"[+-]?[0-9]+", text) else None

    for i, line in enumerate(lines, start=1):
        if '"' not in line or line.startswith("Code for district"):
            assert i not in got
            continue
        plain = line.rstrip(",").split(",")
        fields = next(csv.reader([line]))
        assert got[i] == (
            integer(plain[3] if len(plain) > 3 else None),
            integer(fields[3] if len(fields) > 3 else None),
        ), line


@pytest.mark.parametrize("sep", ["|", ".", "\t", ";", ","])
def test_split_fields_takes_any_separator_literally(spark, sep):
    df = spark.createDataFrame([(sep.join(["1", "", "x", "", ""]),)], "line STRING")
    assert df.select(split_fields(F.col("line"), sep).alias("f")).first().f == ["1", "", "x"]
