"""Tokenizers, normalization and the classic text jobs on small hand-worked inputs."""

from __future__ import annotations

import pytest
from conftest import rows
from pyspark.sql import functions as F

from tally.functions import text as tx
from tally.operators import corpus, counts, index
from tally.operators.stopwords import remove_stopwords
from tally.operators.tokenize import tokenize

# Two small documents and a stop list, worked out by hand.
CORPUS = [
    ("/corpus/a.txt", 0, "The cat, the Cat!"),
    ("/corpus/a.txt", 18, "Don't stop-me"),
    ("/corpus/king-lear.txt", 0, "[Exit] the  cat"),
    ("/corpus/king-lear.txt", 16, "café 42nd"),
]
STOPS = ["the", "Cat", "don't"]


@pytest.fixture()
def lines(spark):
    raw = spark.createDataFrame(CORPUS, "path string, offset bigint, line string")
    return corpus.with_doc(corpus.corpus_lines(raw))


@pytest.fixture()
def stops(spark):
    return spark.createDataFrame([(w,) for w in STOPS], "word string")


def test_space_word_count(lines):
    toks = tokenize(lines, mode="space", keep=[], out="word")
    got = rows(counts.count_by(toks, ["word"]).orderBy("word"))
    assert got == [("42nd", 1), ("Cat!", 1), ("Don't", 1), ("The", 1), ("[Exit]", 1), ("café", 1),
                   ("cat", 1), ("cat,", 1), ("stop-me", 1), ("the", 2)]


def test_frequency_ranking_with_stop_words(lines, stops):
    toks = remove_stopwords(tokenize(lines, mode="punct", keep=[], out="token"), stops)
    cnt = counts.count_by(toks, ["token"]).withColumnRenamed("token", "word")
    ranked = counts.rank_by_count(cnt).orderBy("rank")
    assert rows(ranked, "cnt", "word") == [(3, "cat"), (1, "42nd"), (1, "[exit"), (1, "café"),
                                           (1, "don"), (1, "me"), (1, "stop"), (1, "t")]
    assert rows(ranked, "rank") == [(i,) for i in range(1, 9)]
    assert rows(counts.at_least(cnt, 3), "word") == [("cat",)]
    assert counts.at_least(cnt, 4).count() == 0


def test_inverted_index_postings(lines, stops):
    idx = index.inverted_index(lines, stops).orderBy("word")
    got = {r["word"]: [(p["doc"], p["cnt"]) for p in r["postings"]] for r in idx.collect()}
    assert got == {
        "caf": [("king-lear.txt", 1)],
        "cat": [("a.txt", 2), ("king-lear.txt", 1)],
        "don": [("a.txt", 1)],
        "exit": [("king-lear.txt", 1)],
        "me": [("a.txt", 1)],
        "nd": [("king-lear.txt", 1)],
        "stop": [("a.txt", 1)],
        "t": [("a.txt", 1)],
    }
    lines_out = dict(rows(index.index_lines(idx)))
    assert lines_out["cat"] == "cat\ta.txt-->2 king-lear.txt-->1 "
    assert all(v.endswith(" ") and v.count("\t") == 1 for v in lines_out.values())


@pytest.mark.parametrize("text,mode,expected", [
    ("", "punct", []),
    ("a\tb", "space", ["a\tb"]),
    ("a\tb", "punct", ["a", "b"]),
    ("a\tb", "alpha", ["a", "b"]),
    ("a/b #1 R&D", "punct", ["a/b", "1", "r", "d"]),
    ("  lead  and trail  ", "space", ["lead", "and", "trail"]),
    ("x\u000by y z", "punct", ["x\u000by", "y z"]),
    ("Don't [Exit]", "punct", ["don", "t", "[exit"]),
    ("café 42nd", "alpha", ["caf", "nd"]),
    ("İstanbul", "alpha", ["i", "stanbul"]),
])
def test_tokenizer_modes(spark, text, mode, expected):
    df = spark.createDataFrame([(text,)], "line string")
    assert df.select(tx.token_array("line", mode)).first()[0] == expected


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert tokenize(df, mode="punct", keep=[]).count() == 0


def test_positions_count_all_tokens_before_dropping(spark, stops):
    df = spark.createDataFrame([("p", 0, "the cat sat")], "path string, offset bigint, line string")
    toks = tokenize(df, mode="punct", keep=["path", "offset"], with_pos=True)
    kept = remove_stopwords(toks, stops)
    assert sorted(rows(kept, "pos", "token")) == [(2, "cat"), (3, "sat")]


def test_normalizations(spark):
    df = spark.createDataFrame([("Hello, World! 42 Ünïcode",)], "line string")
    low = tx.lowered("line")
    got = df.select(low, tx.depunct(low), tx.letters_only(low)).first()
    assert got[0] == "hello, world! 42 ünïcode"
    assert got[1] == "hello  world  42 ünïcode"
    assert len(got[0]) == len(got[1])
    assert got[2] == "hello world n code"


def test_stop_words_match_exactly(spark):
    toks = spark.createDataFrame([("the",), ("and",), ("The",)], "token string")
    stops = spark.createDataFrame([("The",), ("and ",), (None,)], "word string")
    assert sorted(rows(remove_stopwords(toks, stops))) == [("and",), ("the",)]


def test_hidden_files_and_copies_are_dropped(spark):
    raw = spark.createDataFrame([
        ("/c/a.txt", 0, "x"), ("/c/a.txt", 0, "x"), ("/c/_hidden.txt", 0, "y"),
        ("/c/.swp", 0, "z"), ("/c/b.txt", 0, None)], "path string, offset bigint, line string")
    assert rows(corpus.corpus_lines(raw)) == [("/c/a.txt", 0, "x")]
    assert corpus.corpus_lines(raw, keep_null=True).count() == 2


def test_rank_by_count_matches_a_full_sort(spark):
    import random

    rnd = random.Random(3)
    words = [("".join(rnd.choice("abcde") for _ in range(rnd.randint(1, 4))), rnd.randint(1, 6))
             for _ in range(400)]
    data = {w: c for w, c in words}
    df = spark.createDataFrame(list(data.items()), "word string, cnt bigint").repartition(5)
    got = rows(counts.rank_by_count(df).orderBy("rank"), "rank", "word")
    expected = sorted(data.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    assert got == [(i + 1, w) for i, (w, _) in enumerate(expected)]


def test_top_k_per_group_matches_brute_force(spark):
    import random

    rnd = random.Random(5)
    # One hot group with many items, plus small groups and ties.
    data = [("hot", f"w{i}", rnd.randint(1, 30)) for i in range(500)]
    data += [(f"g{g}", f"w{i}", rnd.randint(1, 3)) for g in range(20) for i in range(rnd.randint(1, 5))]
    df = spark.createDataFrame(data, "doc string, word string, cnt bigint")
    got = rows(counts.top_k_per_group(df, ["doc"], [F.col("cnt").desc(), F.col("word").asc()], 10), "doc", "rank", "word")
    expected = []
    for doc in sorted({d for d, _, _ in data}):
        items = sorted([(w, c) for d, w, c in data if d == doc], key=lambda x: (-x[1], x[0]))
        expected += [(doc, i + 1, w) for i, (w, _) in enumerate(items[:10])]
    assert sorted(got) == sorted(expected)


def test_lines_of_a_file_are_counted_in_one_task(spark):
    from tally.operators.corpus import BLOCK_BITS, corpus_lines

    rows_ = [(f"/c/{f}.txt", i * 10, f"line {i}") for f in range(3) for i in range(50)] * 2 + [("/c/0.txt", 5 << BLOCK_BITS, "far")]
    found = corpus_lines(spark.createDataFrame(rows_, "path string, offset long, line string"), by_block=True)
    tasks = found.withColumn("task", F.spark_partition_id()).where(F.col("offset") < 1 << BLOCK_BITS).groupBy("path").agg(
        F.count_distinct("task").alias("n"), F.count("*").alias("lines"))
    assert sorted((r.path, r.n, r.lines) for r in tasks.collect()) == [(f"/c/{f}.txt", 1, 50) for f in range(3)]
    assert found.columns == ["path", "offset", "line"] and found.count() == 151


def test_term_counts_keep_lines_of_a_file_together(spark, tmp_path):
    from tally.plans import text_queries

    spark.createDataFrame([("/c/a.txt", 0, "b a b")] * 2, "path string, offset long, line string").write.parquet(str(tmp_path / "corpus_lines.parquet"))
    spark.createDataFrame([("s", 1, "a")], "list_file string, line_no long, word string").write.parquet(str(tmp_path / "stop_words.parquet"))
    found = text_queries.term_counts(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(path") == 1 and "_block" in plan
    assert rows(found, "word", "doc", "cnt") == [("b", "a.txt", 2)]
