"""Phrase, boolean and ranked search on small hand-worked corpora, checked by brute force."""

from __future__ import annotations

import math
import re

import pytest
from conftest import rows

from tally.operators import corpus, index, search

CORPUS = [
    ("/c/a.txt", 0, "The the THE end"),
    ("/c/a.txt", 16, "other theme of-the day"),
    ("/c/a.txt", 40, "of"),
    ("/c/a.txt", 43, "the"),
    ("/c/b.txt", 0, "Most of the way, of the rest"),
    ("/c/b.txt", 29, "of 1the"),
    ("/c/sub/b.txt", 0, "the the"),
    ("/c/d.txt", 0, "nothing here"),
]


@pytest.fixture()
def lines(spark):
    raw = spark.createDataFrame(CORPUS, "path string, offset bigint, line string")
    return corpus.with_doc(corpus.corpus_lines(raw))


def brute_phrase(words):
    """(doc, lines, occurrences) by scanning every start position of every line."""
    out = {}
    k = len(words)
    for path, _, line in CORPUS:
        toks = re.findall("[a-z]+", line.lower())
        occ = sum(1 for i in range(len(toks) - k + 1) if toks[i:i + k] == words) if k else 0
        if occ:
            doc = path.rsplit("/", 1)[1]
            n, o = out.get(doc, (0, 0))
            out[doc] = (n + 1, o + occ)
    return sorted((d, n, o) for d, (n, o) in out.items())


@pytest.mark.parametrize("phrase", ["the the", "of the", "Of-THE!", "the", "the end",
                                    "the the the", "of the way of", "missing words"])
def test_phrase_search_matches_brute_force(spark, lines, phrase):
    words = search.phrase_tokens(spark, phrase)
    got = rows(search.phrase_search(lines, words).orderBy("doc"))
    assert got == brute_phrase(words)


def test_phrase_matches_overlap_and_stay_within_a_line(spark, lines):
    got = dict((d, (n, o)) for d, n, o in rows(search.phrase_search(lines, ["the", "the"])))
    # a.txt: "The the THE" holds two overlapping starts; "of" and "the" on separate
    # lines never join into "of the".
    assert got["a.txt"] == (1, 2)
    assert got["b.txt"] == (1, 1)
    of_the = dict((d, (n, o)) for d, n, o in rows(search.phrase_search(lines, ["of", "the"])))
    assert of_the == {"a.txt": (1, 1), "b.txt": (2, 3)}


def test_empty_phrase_matches_nothing(spark, lines):
    assert search.phrase_tokens(spark, "  42 ! ") == []
    assert rows(search.phrase_search(lines, [])) == []


def test_boolean_and_ranked_search_match_brute_force(spark, lines):
    counts = index.term_doc_counts(lines)
    table = {(w, d): c for w, d, c in rows(counts)}
    docs = sorted({d for _, d in table})
    terms = search.query_terms(spark, "the, OF", None)
    got = sorted(rows(search.boolean_search(counts, terms)))
    want = sorted((d, table[("the", d)] + table[("of", d)]) for d in docs
                  if ("the", d) in table and ("of", d) in table)
    assert got == want

    n = len(docs)
    df = {w: sum(1 for (x, _) in table if x == w) for w in ("the", "of")}
    score = {d: sum(table.get((w, d), 0) * math.log(n / df[w]) for w in df
                    if (w, d) in table) for d in docs
             if any((w, d) in table for w in df)}
    best = sorted(score.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
    ranked = rows(search.ranked_search(counts, terms, k=2))
    assert [(r, d) for r, d, _ in ranked] == [(i + 1, d) for i, (d, _) in enumerate(best)]
    assert all(abs(s - score[d]) < 1e-9 for _, d, s in ranked)


def test_phrase_words_are_matched_literally(spark):
    # Space-mode tokens keep case and punctuation, including regular-expression characters.
    lines = spark.createDataFrame([("x", "a+b (c) a+b (c) a+b"), ("y", "aab (c)"), ("z", r"\E. \Q*")],
                                  "doc string, line string")
    hits = lines.select("doc", search.phrase_occurrences(["a+b", "(c)", "a+b"], mode="space"))
    assert sorted(rows(hits)) == [("x", 2), ("y", 0), ("z", 0)]
    quoted = lines.select("doc", search.phrase_occurrences([r"\E.", r"\Q*"], mode="space"))
    assert sorted(rows(quoted)) == [("x", 0), ("y", 0), ("z", 1)]


def test_counts_of_terms_equal_the_full_counts_cut_to_the_words(spark, lines):
    full = rows(index.term_doc_counts(lines).where("word IN ('the', 'of', 'way', 'zzz')")
                .orderBy("word", "doc"))
    cut = rows(search.counts_of_terms(lines, ["of", "the", "way", "zzz"]).orderBy("word", "doc"))
    assert cut == full
    assert rows(search.counts_of_terms(lines, [])) == []
