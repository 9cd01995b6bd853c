"""Near spellings, patterns, phrases and keywords against brute force over small made-up words."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tally.operators.ngrams import frequent_phrases
from tally.operators.stored_index import _possible_documents, search_batch, store_index
from tally.operators.vocabulary import fit_patterns, keyness, near_pairs
from tally.plans import text_queries


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_pairs_of_all_lengths_match_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("ab", k=rng.randint(1, 6))) for _ in range(60)}
    for length in (11, 12, 13, 14, 15, 16, 17, 40):
        base = "".join(rng.choices("abcdefgh", k=length))
        for _ in range(12):
            word = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(word))
                word[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
            words.add("".join(word))
    words = sorted(words)
    wanted = {(a, b, e) for i, a in enumerate(words) for b in words[i + 1:] if (e := edits(a, b)) <= 2}
    found = near_pairs(spark.createDataFrame([(w,) for w in words] * 2, "word string")).collect()
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted


def test_patterns_match_whole_words(spark):
    words = spark.createDataFrame([(w, 1) for w in ["light", "night", "lighter", "a", "ab", "kelp", "m_th", "math", "moth"]], "word string, df long")
    found = fit_patterns(words, ["*ight*", "*", "a", "KEL*", "m*th", "m_th", "*ight*", "", "*b"])
    by = {}
    for r in found.collect():
        by.setdefault(r.pattern, set()).add(r.word)
    assert by == {"*ight*": {"light", "night", "lighter"}, "*": {"light", "night", "lighter", "a", "ab", "kelp", "m_th", "math", "moth"},
                  "a": {"a"}, "KEL*": {"kelp"}, "m*th": {"m_th", "math", "moth"}, "m_th": {"m_th"}, "*b": {"ab"}}


def test_a_search_reads_the_stored_index_and_not_the_corpus(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    index = store_index(text_queries.term_counts(spark, root))
    queries = spark.createDataFrame([("people little",), ("Little, PEOPLE!",), ("the",), ("123",), (None,)], "query string")
    found = search_batch(index, queries, text_queries.stop_words(spark, root), 3)
    assert "corpus_lines" not in found._jdf.queryExecution().toString()
    answers = {}
    for r in found.orderBy("query", "rank").collect():
        answers.setdefault(r.query, []).append((r["rank"], r.doc, r.score))
    assert set(answers) == {"people little", "Little, PEOPLE!"} and answers["people little"] == answers["Little, PEOPLE!"]
    assert [rank for rank, *_ in answers["people little"]] == [1, 2, 3]


def test_phrases_overlap_and_stay_in_their_line(spark):
    rows = [("a", i, line) for i, line in enumerate(["x x x x", "one two three", "one two three four", "three four", "", None])]
    found = frequent_phrases(spark.createDataFrame(rows, "path string, offset long, line string"), 2)
    assert set(map(tuple, found.collect())) == {("x x", 2, 3), ("x x x", 3, 2), ("one two", 2, 2), ("two three", 2, 2),
                                                ("one two three", 3, 2), ("three four", 2, 2)}


def test_keyness_has_a_sign_and_counts_words_of_one_side(spark):
    own = spark.createDataFrame([("both", 30), ("mine", 10)], "word string, cnt long")
    other = spark.createDataFrame([("both", 30), ("theirs", 20), ("theirs", 10)], "word string, cnt long")
    found = {r.word: (r.own_cnt, r.other_cnt, r.keyness) for r in keyness(own, other).collect()}
    assert found["mine"] == (10, 0, round(20 * math.log(10 / (40 * 10 / 100)), 4))
    assert found["theirs"] == (0, 30, -round(60 * math.log(30 / (60 * 30 / 100)), 4))
    assert found["both"][2] == round(2 * (30 * math.log(30 / 24) + 30 * math.log(30 / 36)), 4)
    assert keyness(own.where("false"), other.where("false")).where(F.lit(True)).count() == 0


def test_phrases_of_all_lengths_are_counted_after_one_shuffle(spark):
    lines = spark.createDataFrame([("a b c d e f g",), ("a b c d e f",), ("b c",), ("c",), (None,)], "line string")
    found = frequent_phrases(lines, 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    words = "a b c d e f".split()
    expected = {(" ".join(words[i:j]), j - i, 3 if (i, j) == (1, 3) else 2) for i in range(6) for j in range(i + 2, 7)}
    assert {tuple(r) for r in found.collect()} == expected


def test_searches_meet_only_documents_that_can_be_among_the_best(spark):
    counted = [(w, f"d{i:03d}", 1 + (i * step) % 97) for w, step in (("aa", 7), ("bb", 31)) for i in range(0, 200, 1 + step % 3)]
    counted += [("cc", f"d{i:03d}", 2) for i in range(150)] + [("zz", "e", 1)]
    index = store_index(spark.createDataFrame(counted, "word string, doc string, cnt long"))
    asked = {"aa bb": 3, "cc": 1, "aa zz cc": 3}
    found = search_batch(index, spark.createDataFrame([(q,) for q in asked], "query string"), k=4).collect()
    weights = [(r["word"], r["doc"], r["weight"]) for r in index.collect()]
    for query in asked:
        scores = {}
        for word, doc, weight in weights:
            if word in query.split():
                scores[doc] = scores.get(doc, 0) + weight
        best = sorted(((-round(s, 6), d) for d, s in scores.items()))[:4]
        assert [(r["doc"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query"] == query] == [
            (d, pytest.approx(-s)) for s, d in best]
    terms = spark.createDataFrame([(["aa", "bb"], w) for w in ("aa", "bb")], "words array<string>, word string")
    held = len({d for w, d, _ in weights if w in ("aa", "bb")})
    assert _possible_documents(index, terms, 4).select("doc").distinct().count() < held
