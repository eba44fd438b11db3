"""Path-to-path jobs: read folders of text files, write text results, refuse to overwrite."""

import os

import pytest
from pyspark.errors import PySparkException

from tallyframe.plans import ballots, pairs, words


def write_inputs(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return str(folder)


def read_output(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    text = ""
    for p in parts:
        with open(os.path.join(folder, p), encoding="utf-8", newline="") as fh:
            text += fh.read()
    return text, parts


def test_word_count_job(spark, tmp_path):
    src = write_inputs(
        tmp_path / "in",
        {"file1.txt": "hello world bye world world\n", "file2.txt": "hello hadoop goodbye hadoop\n", "_SUCCESS": "x y"},
    )
    out = str(tmp_path / "out")
    words.word_count_job(spark, src, out)
    text, _ = read_output(out)
    assert text == "bye\t1\ngoodbye\t1\nhadoop\t2\nhello\t2\nworld\t3\n"
    with pytest.raises(FileExistsError):
        words.word_count_job(spark, src, out)


def test_ranked_words_job_writes_one_file(spark, tmp_path):
    src = write_inputs(tmp_path / "in", {"a.txt": "hello- world, (bye world? world:\n", "b.txt": "hello: hadoop goodbye! hadoop"})
    out = str(tmp_path / "out")
    words.ranked_words_job(spark, src, out)
    text, parts = read_output(out)
    assert len(parts) == 1
    assert text == "3\tworld\n2\thello\n2\thadoop\n1\tgoodbye\n1\tbye\n"


def test_ranked_pairs_job(spark, tmp_path):
    src = write_inputs(tmp_path / "in", {"b.txt": "b a b\r\nc"})
    out = str(tmp_path / "out")
    pairs.ranked_pairs_job(spark, src, out)
    text, parts = read_output(out)
    assert len(parts) == 1
    assert text == "2\ta b\n"


def test_district_jobs(spark, tmp_path):
    csv = "Code for district,c1,c2,people\n1,x,x,10\n1,x,x,30\n10,x,x,5\n2,x,x,14,extra\n01,x,x,2\n"
    src = write_inputs(tmp_path / "in", {"votes.csv": csv})
    totals, mean = str(tmp_path / "totals"), str(tmp_path / "mean")
    ballots.district_mean_job(spark, src, totals, mean)
    assert read_output(totals)[0] == "01\t2\n1\t40\n10\t5\n2\t14\n"
    assert read_output(mean)[0] == "15.25\n"


def test_strict_job_fails_without_output(spark, tmp_path):
    src = write_inputs(tmp_path / "in", {"votes.csv": "1,x,x,10\n1,x\n"})
    out = str(tmp_path / "out")
    with pytest.raises(PySparkException):
        ballots.district_totals_job(spark, src, out)
    assert not os.path.exists(out)


def test_checked_job_writes_quarantine(spark, tmp_path):
    src = write_inputs(tmp_path / "in", {"votes.csv": "1,x,x,10\n1,x\n2,x,x,n/a\n"})
    totals, bad = str(tmp_path / "totals"), str(tmp_path / "bad")
    ballots.district_totals_checked_job(spark, src, totals, bad)
    assert read_output(totals)[0] == "1\t10\n"
    quarantined = sorted(line.split("\t", 1)[1] for line in read_output(bad)[0].splitlines())
    assert quarantined == ["bad_people\t2,x,x,n/a", "short\t1,x"]


def test_folder_lines_numbered_across_splits(spark, tmp_path):
    import random

    from tallyframe.sources.text_files import read_folder_lines

    rnd = random.Random(1)
    expected = []
    folder = tmp_path / "in"
    folder.mkdir()
    for f, end in enumerate(["\n", "\r\n", "\r"]):
        lines = [" ".join(str(rnd.randint(0, 99)) for _ in range(rnd.randint(0, 12))) for _ in range(400 + f * 200)]
        with open(folder / f"f{f}.txt", "w", newline="") as fh:
            fh.write(end.join(lines) + (end if f != 1 else ""))
        expected.append(lines)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 3
        rows = read_folder_lines(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    files = {}
    for r in rows:
        files.setdefault(r.file_id, {})[r.line_no] = r.line
    got = [[lines[i] for i in range(1, len(lines) + 1)] for lines in files.values()]
    assert sorted(got, key=len) == sorted(expected, key=len)


def test_checked_mean_and_text_jobs(spark, tmp_path):
    src = write_inputs(tmp_path / "in", {"votes.csv": "Code for district,a,b,c\n1,x,x,10\n2,x\n2,x,x,4\n01,x,x,-2\n"})
    totals, mean, bad = str(tmp_path / "totals"), str(tmp_path / "mean"), str(tmp_path / "bad")
    ballots.district_mean_checked_job(spark, src, totals, mean, bad)
    assert read_output(totals)[0] == "01\t-2\n1\t10\n2\t4\n"
    assert read_output(mean)[0] == "4.0\n"
    assert [line.split("\t")[1:] for line in read_output(bad)[0].splitlines()] == [["short", "2,x"]]
    text = str(tmp_path / "text")
    ballots.write_totals_text_job(spark, src, text)
    content, parts = read_output(text)
    assert len(parts) == 1 and content == "01\t-2\n1\t10\n2\t4\n"


# A saved district-totals result (district codes in byte order, with their totals), and the mean
# a counting run printed for it: 109,009,032 over 84 districts.
SAVED_DISTRICTS = (
    "1 10 11 12 13 14 15 16 17 18 19 2 20 21 22 23 24 25 26 27 28 29 3 30 31 32 33 34 35 36 37 38 39 4 "
    "40 42 43 44 45 46 47 48 49 5 50 51 52 53 54 55 56 57 58 6 60 61 62 63 64 65 66 67 68 69 7 70 71 72 "
    "73 74 76 77 78 79 8 83 86 87 89 9 90 91 92 99"
).split()
SAVED_TOTALS = [
    274934, 560944, 743161, 533233, 656132, 625569, 511363, 2875030, 163001, 1223682, 376057, 151402,
    614109, 981161, 1968689, 3750091, 2183881, 1520670, 1987827, 1054480, 655315, 988921, 3017712,
    764652, 1206316, 1042619, 1271740, 1988160, 982905, 1911786, 847416, 1898855, 771837, 670122,
    797616, 2091969, 1127124, 564042, 760063, 949075, 1321066, 956501, 120194, 1643804, 5508664,
    674118, 2716081, 528604, 2124564, 1564594, 1647576, 660996, 1124870, 192557, 581005, 3309664,
    966985, 2550263, 1985524, 395894, 3506202, 818502, 881360, 1140195, 531612, 782817, 1260975,
    1045051, 1053971, 2750117, 1056538, 7181973, 3645378, 135580, 215713, 35497, 1082458, 34224,
    355680, 319479, 2121805, 257219, 822503, 336998,
]


def test_text_folder_reader_gives_one_row_per_visible_file(spark, tmp_path):
    from tallyframe.plans.words import count_normalized_words
    from tallyframe.sources.text_files import read_text_folder

    src = write_inputs(tmp_path / "in", {"a.txt": "x y\r\nz", "b.txt": "", ".b.txt.crc": "junk", "_SUCCESS": ""})
    files = read_text_folder(spark, src)
    rows = sorted((r.name, r.body) for r in files.collect())
    # An empty file has no split, so no row; it has no lines or words either.
    assert rows == [("a.txt", "x y\r\nz")]
    assert sorted(tuple(r) for r in count_normalized_words(files).collect()) == [("x", 1), ("y", 1), ("z", 1)]
