"""Laws the queries must satisfy, checked over the smallest tables and the odd ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tally.functions.text import token_array
from tally.operators import flow, index
from tally.plans import flow_queries, io_queries, saved_count_queries, text_queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_word_counts_add_up_to_the_tokens(spark, root):
    lines = text_queries.lines(spark, root)
    n_tokens = lines.select(F.sum(F.size(token_array("line", "space")))).first()[0]
    assert text_queries.word_count(spark, root).select(F.sum("cnt")).first()[0] == n_tokens


def test_collections_add_up_to_the_word_count(spark, root):
    by_coll = text_queries.word_count_by_collection(spark, root).groupBy("word").agg(
        F.sum("cnt").alias("cnt"))
    assert as_set(by_coll) == as_set(text_queries.word_count(spark, root))


def test_results_do_not_depend_on_partitioning(spark, root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = as_set(text_queries.word_frequency(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = as_set(text_queries.word_frequency(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_exploded_index_is_the_term_counts(spark, root):
    exploded = text_queries.inverted_index(spark, root).select(
        "word", F.explode("postings").alias("p")).select("word", "p.doc", "p.cnt")
    assert as_set(exploded) == as_set(text_queries.term_doc_counts(spark, root))


def test_saved_counts_rebuild_the_index(spark, root):
    back = io_queries.term_count_export_roundtrip(spark, root)
    assert as_set(index.collect_postings(back).select("word", F.to_json("postings"))) == as_set(
        text_queries.inverted_index(spark, root).select("word", F.to_json("postings")))


def test_document_frequency_laws(spark, root):
    dfs = text_queries.document_frequency(spark, root)
    assert dfs.where((F.col("df") < 1) | (F.col("df") > F.col("cnt"))).count() == 0
    lengths = text_queries.inverted_index(spark, root).select("word", F.size("postings"))
    assert as_set(lengths) == as_set(dfs.select("word", "df"))


def test_tf_idf_is_zero_exactly_where_every_document_holds_the_word(spark, root):
    tfidf = text_queries.tf_idf(spark, root)
    n_docs = tfidf.select(F.count_distinct("doc")).first()[0]
    assert tfidf.where(F.col("tfidf") < 0).count() == 0
    assert tfidf.where((F.col("tfidf") == 0) != (F.col("df") == n_docs)).count() == 0


def test_top_words_are_the_head_of_the_ranking(spark, root):
    top = as_set(text_queries.word_frequency_top(spark, root).select("rank", "word", "cnt"))
    head = as_set(text_queries.word_frequency(spark, root).where("rank <= 100")
                  .select("rank", "word", "cnt"))
    assert top == head


def test_bigrams_count_adjacent_positions(spark, root):
    lines = text_queries.lines(spark, root)
    sizes = lines.select(F.size(token_array("line", "punct")).alias("n")).where("n > 0")
    expected = sizes.select(F.sum(F.col("n") - 1)).first()[0] or 0
    got = text_queries.bigram_frequency(spark, root).select(F.sum("cnt")).first()[0] or 0
    assert got == expected


def test_cooccurrence_pairs_are_ordered_and_distinct(spark, root):
    pairs = text_queries.word_cooccurrence(spark, root)
    assert pairs.where(F.col("word_a") >= F.col("word_b")).count() == 0


def test_flow_totals_add_up(spark, root):
    totals = flow_queries.flow_sum(spark, root)
    assert totals.where(F.col("total_flow") != F.col("up_flow") + F.col("down_flow")).count() == 0


def test_rejects_and_used_lines_split_the_log(spark, root):
    raw = flow_queries.raw_log(spark, root)
    places = raw.select("log_file", "offset").distinct()
    rejected = flow_queries.flow_log_rejects(spark, root).select("log_file", "offset")
    used = flow.parse_flow(raw).where("valid").select("log_file", "offset").distinct()
    assert rejected.join(used, ["log_file", "offset"]).count() == 0
    assert rejected.count() + used.count() == places.count()


def test_saved_count_rejects_and_parsed_lines_split_the_export(spark, root):
    parsed = saved_count_queries.parse_term_count_lines(spark, root).select("export_file", "offset")
    rejected = saved_count_queries.term_count_rejects(spark, root).select("export_file", "offset")
    everything = saved_count_queries.parsed_lines(spark, root).select("export_file", "offset")
    assert parsed.join(rejected, ["export_file", "offset"]).count() == 0
    assert parsed.count() + rejected.count() == everything.count()


def test_deduplicated_totals_never_exceed_the_totals(spark, tmp_path):
    # Log lines made up for the test; one text is re-sent at a second place.
    t = "\t"
    a = t.join(["1", "p1", "m", "i", "h", "c", "1", "5", "6", "200"])
    b = t.join(["2", "p1", "m", "i", "h", "c", "1", "1", "1", "200"])
    c = t.join(["3", "p2", "m", "i", "h", "c", "1", "7", "0", "200"])
    rows = [("/f1", 0, None, a), ("/f1", 40, None, b), ("/f2", 0, None, a), ("/f2", 40, None, c)]
    spark.createDataFrame(rows, "log_file string, offset bigint, arrived timestamp, line string") \
        .write.parquet(str(tmp_path / "flow_log.parquet"))
    full = {r["phone"]: r["total_flow"] for r in flow_queries.flow_sum(spark, str(tmp_path)).collect()}
    dedup = {r["phone"]: r["total_flow"]
             for r in flow_queries.flow_sum_deduplicated(spark, str(tmp_path)).collect()}
    assert full == {"p1": 24, "p2": 7} and dedup == {"p1": 13, "p2": 7}
    assert all(dedup[p] <= full[p] for p in dedup)
