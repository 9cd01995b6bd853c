"""Queries without an exact SQL statement, checked against exact answers over the tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tally.operators import flow
from tally.plans import flow_queries, text_queries


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_words_within_five_percent(spark, root):
    exact = {r["doc"]: r["distinct_words"] for r in text_queries.corpus_stats(spark, root).collect()
             if r["tokens"] > 0}
    est = {r["doc"]: r["distinct_words"] for r in
           text_queries.approx_distinct_words(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_hosts_within_five_percent(spark, root):
    lines = flow.valid_lines(flow_queries.raw_log(spark, root), keep_empty=True,
                             columns=["phone", "host"]).where(F.col("host") != "")
    exact = {r[0]: r[1] for r in lines.groupBy("phone").agg(F.count_distinct("host")).collect()}
    est = {r["phone"]: r["hosts"] for r in
           flow_queries.approx_distinct_hosts_per_phone(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


@pytest.mark.parametrize("share", [0.01, 0.002])
def test_heavy_hitters_against_exact_counts(spark, root, share):
    exact = {r["word"]: r["cnt"] for r in text_queries.word_frequency_counts(spark, root).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["est_cnt"] for r in text_queries.approx_heavy_hitters(spark, root, share).collect()}
    assert got or share == 0.01
    assert {w for w, c in exact.items() if c >= share * total} <= set(got)
    assert all(exact[w] >= (share - 0.001) * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.001 * total for w in got)


def test_flow_quantiles_against_exact_ranks(spark, root):
    totals = sorted(r["total_flow"] for r in flow_queries.flow_sum(spark, root).collect())
    n = len(totals)
    got = {r["q"]: r["total_flow"] for r in flow_queries.approx_flow_quantiles(spark, root).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        assert v in totals
        at_most = sum(1 for t in totals if t <= v)
        assert (q - 0.01) * n <= at_most <= (q + 0.01) * n


def test_sampled_frequencies_scale_a_one_percent_sample(spark, root):
    got = text_queries.sampled_word_frequency(spark, root).collect()
    assert got and all(r["est_cnt"] == pytest.approx(r["sample_cnt"] * 100) for r in got)
    exact = {r["word"]: r["cnt"] for r in text_queries.word_frequency_counts(spark, root).collect()}
    assert all(r["sample_cnt"] <= exact[r["word"]] for r in got)
    sampled = sum(r["sample_cnt"] for r in got)
    assert 0.002 * sum(exact.values()) <= sampled <= 0.03 * sum(exact.values())


def test_phone_clusters_cover_each_phone_once(spark, root):
    got = flow_queries.phone_traffic_clusters(spark, root, k=4).collect()
    phones = [r["phone"] for r in got]
    assert len(phones) == len(set(phones)) == flow_queries.flow_sum(spark, root).count()
    assert {r["cluster"] for r in got} <= set(range(4))


def test_document_clusters_cover_weighted_documents(spark, root):
    got = text_queries.document_clusters(spark, root, k=3, iterations=2).collect()
    docs = [r["doc"] for r in got]
    assert len(docs) == len(set(docs)) > 0
    assert {r["cluster"] for r in got} <= {0, 1, 2}
    assert all(-1e-9 <= r["similarity"] <= 1 + 1e-9 for r in got)


def test_fail_fast_totals(spark, root, tmp_path):
    with pytest.raises(flow_queries.InvalidLogLine, match="offset"):
        flow_queries.flow_sum_fail_fast(spark, root)
    clean = flow_queries.raw_log(spark, root).where(
        F.col("log_file").isNotNull()).transform(flow.parse_flow).where("valid").select(
        "log_file", "offset", "arrived", "line")
    clean.write.parquet(str(tmp_path / "flow_log.parquet"))
    strict = flow_queries.flow_sum_fail_fast(spark, str(tmp_path))
    lenient = flow_queries.flow_sum(spark, str(tmp_path))
    assert sorted(map(tuple, strict.collect())) == sorted(map(tuple, lenient.collect()))
