"""Estimates checked against exact answers on data built here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tally.operators import sketches


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(1)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(len(vocab))]
    toks = rnd.choices(vocab, weights=weights, k=60_000)
    df = spark.createDataFrame([(t,) for t in toks], "token string").repartition(6)
    got = {r["word"]: r["est_cnt"] for r in sketches.heavy_hitters(df, "token").collect()}
    total = len(toks)
    exact = {}
    for t in toks:
        exact[t] = exact.get(t, 0) + 1
    for w, c in exact.items():
        if c >= 0.01 * total:
            assert w in got
        if c < 0.009 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * total


def test_approx_distinct_within_five_percent(spark):
    data = [(f"d{g}", f"t{i % (50 * (g + 1))}") for g in range(4) for i in range(5000)]
    df = spark.createDataFrame(data, "doc string, token string")
    got = {r["doc"]: r["n"] for r in sketches.approx_distinct(df, ["doc"], "token", "n").collect()}
    for g in range(4):
        exact = 50 * (g + 1)
        assert abs(got[f"d{g}"] - exact) <= 0.05 * exact


def test_quantiles_are_inputs_near_their_rank(spark):
    values = list(range(1, 1001))
    df = spark.createDataFrame([(v,) for v in values], "total_flow bigint")
    got = dict((r["q"], r["total_flow"]) for r in
               sketches.approx_quantiles(df, "total_flow", [0.5, 0.9, 0.99]).collect())
    for q, v in got.items():
        assert v in values
        rank = sum(1 for x in values if x <= v)
        assert (q - 0.01) * len(values) <= rank <= (q + 0.01) * len(values)
    assert df.select(F.count("*")).first()[0] == 1000


def test_document_clusters_recover_topics(spark):
    from tally.operators.clusters import spherical_kmeans

    rnd = random.Random(4)
    topics = {"sea": ["ship", "wave", "salt", "tide", "sail"],
              "farm": ["corn", "plow", "barn", "hay", "seed"],
              "war": ["sword", "siege", "army", "wall", "spear"]}
    rows_ = []
    for topic, words in topics.items():
        for d in range(8):
            for w in words:
                rows_.append((f"{topic}-{d}", w, float(rnd.randint(1, 5))))
            rows_.append((f"{topic}-{d}", "common", 1.0))
    df = spark.createDataFrame(rows_, "doc string, word string, weight double")
    got = {r["doc"]: r["cluster"] for r in spherical_kmeans(df, k=3, iterations=4).collect()}
    for topic in topics:
        assert len({got[f"{topic}-{d}"] for d in range(8)}) == 1
    assert len(set(got.values())) == 3


def test_kmeans_does_not_shuffle_the_rows_of_documents_again(spark):
    from tally.operators.clusters import spherical_kmeans

    df = spark.createDataFrame([(f"d{i}", w, 1.0 + i) for i in range(9) for w in (f"w{i % 3}", "all")],
                               "doc string, word string, weight double")
    plan = spherical_kmeans(df, k=3, iterations=2)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange hashpartitioning" not in plan
