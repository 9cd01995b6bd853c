"""The physical plans of the core jobs: pushed-down scans, broadcast stop words,
two-phase aggregates and no Python in the row path."""

from __future__ import annotations

import os

import pytest

from tally.plans import flow_queries, saved_count_queries, text_queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


CORE = {
    "word_count": text_queries.word_count,
    "word_frequency": text_queries.word_frequency_counts,  # the ranking reads these counts back
    "term_doc_counts": text_queries.term_doc_counts,
    "inverted_index": text_queries.inverted_index,
    "postings_from_counts": saved_count_queries.postings_from_counts,
    "flow_sum": flow_queries.flow_sum,
}


@pytest.mark.parametrize("name", sorted(CORE))
def test_no_python_in_core_jobs(spark, root, name):
    plan = plan_text(CORE[name](spark, root))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["word_frequency", "term_doc_counts"])
def test_stop_words_are_broadcast_before_the_shuffle(spark, root, name):
    plan = plan_text(CORE[name](spark, root))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan, plan


@pytest.mark.parametrize("name", ["word_count", "term_doc_counts", "flow_sum"])
def test_aggregates_are_two_phase(spark, root, name):
    plan = plan_text(CORE[name](spark, root))
    assert "partial_count" in plan or "partial_sum" in plan, plan


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_flow_scan_reads_only_the_needed_columns(spark, root):
    plan = formatted(spark, flow_queries.flow_sum(spark, root))
    assert "ReadSchema: struct<log_file:string,offset:bigint,line:string>" in plan


def test_null_filter_reaches_the_scan(spark, root):
    plan = formatted(spark, text_queries.word_count(spark, root))
    assert "PushedFilters: [IsNotNull(path), IsNotNull(line)]" in plan


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :|+-"))


@pytest.mark.parametrize("name", ["boolean_search", "ranked_search", "phrase_search"])
def test_search_filters_lines_below_the_deduplication_shuffle(spark, root, name):
    lines = plan_text(getattr(text_queries, name)(spark, root)).splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(path" in line]
    filters = [i for i, line in enumerate(lines) if "Contains(lower(line" in line]
    assert shuffles and filters, "\n".join(lines)
    assert all(any(f > s and _depth(lines[f]) > _depth(lines[s]) for s in shuffles)
               for f in filters), "\n".join(lines)


def test_phrase_matching_splits_each_line_once(spark, root):
    # The look-ahead count runs as the size of all zero-width matches, with no lambda
    # over token positions.
    plan = plan_text(text_queries.phrase_search(spark, root))
    assert "lambdafunction" not in plan and "regexp_extract_all" in plan, plan


def test_log_lines_are_split_once(spark, root):
    plan = plan_text(flow_queries.flow_sum(spark, root))
    assert plan.count("split(line") == 1, plan


@pytest.mark.parametrize("query", [text_queries.top_words_per_document, flow_queries.flow_phone_top_hosts])
def test_groups_are_cut_before_the_shuffle(spark, root, query):
    plan = plan_text(query(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan, plan


@pytest.mark.parametrize("query", [text_queries.tf_idf, text_queries.word_frequency])
def test_no_window_over_words(spark, root, query):
    plan = plan_text(query(spark, root))
    windows = [line for line in plan.splitlines() if "Window " in line]
    assert all("_range" in line for line in windows), plan


def test_heavy_hitters_take_one_pass_without_python(spark, root):
    plan = plan_text(text_queries.approx_heavy_hitters(spark, root))
    assert plan.count("corpus_lines.parquet") <= 1 and not any(node in plan for node in PYTHON_NODES), plan


def test_cooccurrence_deals_lines_among_more_tasks_as_the_text_grows(spark, data_root, monkeypatch):
    from tally.operators import corpus
    from tally.plans import text_queries

    monkeypatch.setattr(corpus, "TASK_CHARS", 5000)
    root = f"{data_root}/sf0.001"
    tasks = corpus.text_tasks(text_queries.read_table(spark, root, "corpus_lines"))
    plan = text_queries.word_cooccurrence(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in plan
