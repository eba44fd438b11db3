"""Plan checks: everything stays in the JVM, and big results are never ordered in one task."""

import os

import pytest

from tallyframe.catalog import QUERIES
from tallyframe.operators import ordering
from tallyframe.plans import words

# These run a streaming job or iterate when the DataFrame is built, so their plans are checked
# elsewhere (their tests run them).
EAGER = {
    "feed_dedup",
    "streaming_word_count",
    "streaming_ranked_words",
    "streaming_ranked_pairs",
    "windowed_word_count",
    "windowed_word_count_watermark",
    "word_totals_merge",
    "incremental_district_totals",
    "word_graph_components",
    "word_rank",
    "near_duplicate_files",
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf_dir(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture
def whole_plan(spark, sf_dir, monkeypatch):
    """The plan of a query, with the plans of the rows that numbering stores on the way."""

    def plan(name):
        plans = []
        stored = ordering.stored
        with monkeypatch.context() as patch:
            patch.setattr(ordering, "stored", lambda df: plans.append(plan_text(df)) or stored(df))
            plans.append(plan_text(QUERIES[name](spark, sf_dir)))
        return "\n".join(plans)

    return plan


@pytest.mark.parametrize("name", sorted(set(QUERIES) - EAGER))
def test_no_python_in_plans(whole_plan, name):
    plan = whole_plan(name)
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["ranked_words", "ranked_pairs", "write_totals_text"])
def test_ranks_use_range_partitioning(whole_plan, name):
    plan = whole_plan(name)
    assert "rangepartitioning" in plan
    # The only single-partition step is the per-partition offset table.
    assert "row_number()" not in plan


def test_carry_window_is_partitioned_by_block(whole_plan):
    plan = whole_plan("ranked_pairs")
    assert "hashpartitioning(file_id" in plan and "__block" in plan


def test_top_k_is_cut_before_the_shuffle(spark, sf_dir):
    plan = plan_text(QUERIES["top_words_per_dir"](spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_word_count_job_reads_the_text_once(spark, tmp_path, monkeypatch):
    (tmp_path / "a.txt").write_text("some words\n")
    plans = []
    monkeypatch.setattr(words, "write_totals", lambda df, *rest: plans.append(plan_text(df)))
    words.word_count_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert plans[0].count("FileScan text") == 1 and "Join" not in plans[0]


@pytest.mark.parametrize("name", ["tf_idf", "pair_association", "duplicate_files"])
def test_joins_that_may_meet_a_hot_key_can_be_split(spark, sf_dir, monkeypatch, name):
    # Without broadcasts, as for large tables. Spark splits a hot key only where both sides of the
    # join are sorted straight from their exchanges.
    for setting in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        spark.conf.set(setting, "-1")
    try:
        lines = plan_text(QUERIES[name](spark, sf_dir)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    last_join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    depth = lines[last_join].index("SortMergeJoin")
    sides = [i for i, line in enumerate(lines) if i > last_join and line[depth:].startswith(("+- Sort", ":- Sort"))]
    assert len(sides) == 2 and all("Exchange" in lines[i + 1] for i in sides)


def test_filters_reach_the_scan(spark, sf_dir):
    plan = plan_text(QUERIES["word_count"](spark, sf_dir))
    assert "DataFilters: [NOT substring(name" in plan
    assert "ReadSchema: struct<name:string,body:string>" in plan
