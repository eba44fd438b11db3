"""District totals over corrected files, against plain recounts of made-up exports."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from made_tables import write_tables
from tallyframe.functions.records import split_at
from tallyframe.plans import offices
from tallyframe.streaming.kept import read_batches, read_current
from tallyframe.streaming.offices import DISTRICT_CHANGES, fold_changes, keep_restated_totals

HEADER = "Code for district{0}District name{0}Ward{0}People{0}Households"
MARKS = {"a": ";", "b": ".", "c": "\t", "d": "|"}


def exports(spark, files, seed=1):
    """Lines of ``files``, {(office, revision): [(district, people)]}, in random order."""
    rows = []
    for (office, revision), counts in files.items():
        mark = MARKS[office]
        lines = [HEADER.format(mark), *[mark.join((district, "x,y", "3", people, "9")) for district, people in counts]]
        rows += [(office, revision, mark, no, line) for no, line in enumerate(lines, 1)]
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], offices.EXPORTS)


FILES = {
    ("a", 1): [("1", "10"), ("1", "10"), ("2", "5")],
    ("a", 2): [("1", "7"), ("2", "n/a")],
    ("b", 1): [("2", "100"), (" 2", "1")],
    ("b", 3): [],  # replaces the earlier file by one with a header only
    ("c", 2): [("1", "-4"), ("3", "+0")],
    ("d", 1): [("2", "5")],
    ("d", 4): [("2", "5")],  # sent again unchanged
}


def recount(files, upto=99):
    newest = {office: max(r for o, r in files if o == office and r <= upto) for office, r in files if r <= upto}
    totals = defaultdict(lambda: [0, 0])
    for office, revision in newest.items():
        for district, people in files[office, revision]:
            if people != "n/a":
                totals[district][0] += int(people)
                totals[district][1] += 1
    return {district: tuple(x) for district, x in totals.items()}


def test_lines_split_at_their_own_separator(spark):
    cases = {
        ("1;;x;;", ";"): ["1", "", "x"], (";;", ";"): [], ("", ";"): [""], ("a|b.c", "|"): ["a", "b.c"], ("a|b.c", "."): ["a|b", "c"],
        ("xaaa", "aa"): ["x", "a"], ("a;b", ""): ["a;b"], ("", ""): [""], ("a\\Eb", "\\E"): ["a", "b"], ("a\\Q;b", "\\Q;"): ["a", "b"], ("a;b", None): ["a;b"],
    }
    rows = spark.createDataFrame([(i, *case) for i, case in enumerate(cases)], "i int, line string, separator string")
    got = rows.select("i", split_at(F.col("line"), F.col("separator")).alias("fields")).orderBy("i").collect()
    assert [r.fields for r in got] == list(cases.values())


def test_totals_follow_corrections_across_restarts(spark, tmp_path):
    """Revisions and their lines arrive in three parts; the job stops after each."""
    lines, folder = exports(spark, FILES), str(tmp_path / "exports")
    for part in range(3):
        lines.where(F.col("line_id") % 3 == part).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(offices.EXPORTS).parquet(folder)
        keep_restated_totals(stream, str(tmp_path / "kept"), str(tmp_path / "checkpoint")).awaitTermination()
    totals = read_current(spark, str(tmp_path / "kept/totals"), DISTRICT_CHANGES, fold_changes).where("lines <> 0")
    assert {r.district: (r.total, r.lines) for r in totals.collect()} == recount(FILES)
    bad = read_batches(spark, str(tmp_path / "kept/quarantine"), "reason string").collect()
    assert [(r.office, r.revision, r.reason) for r in bad] == [("a", 2, "bad_people")]


def test_history_gives_the_totals_at_every_revision(spark, tmp_path):
    tables = write_tables(tmp_path, office_exports=exports(spark, FILES, seed=2))
    rows = offices.district_totals_history(spark, tables).collect()
    for revision in range(1, 7):
        known = [r for r in rows if r.from_revision <= revision and (r.until_revision is None or revision < r.until_revision)]
        assert {r.district: (r.total, r.lines) for r in known} == recount(FILES, revision)
        assert len(known) == len({r.district for r in known})
    by_district = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.from_revision):
        by_district[r.district].append(r)
    for ranges in by_district.values():
        assert all(a.until_revision < b.from_revision or (a.total, a.lines) != (b.total, b.lines) for a, b in zip(ranges, ranges[1:]))
    current = offices.restated_district_totals(spark, tables).collect()
    assert {(r.district, r.total, r.lines) for r in current} == {(r.district, r.total, r.lines) for r in rows if r.until_revision is None}


def test_no_exports(spark, tmp_path):
    tables = write_tables(tmp_path, office_exports=exports(spark, {}))
    assert offices.restated_district_totals(spark, tables).count() == offices.district_totals_history(spark, tables).count() == 0
