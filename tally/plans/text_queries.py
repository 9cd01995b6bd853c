"""Corpus queries over the Parquet tables ``corpus_lines`` and ``stop_words``.

Every function takes a session and the folder holding the tables and returns a lazy
DataFrame. Lines are always read the same way: hidden files (base name starting with
``_`` or ``.``) are skipped, NULL lines are dropped where the job counts tokens, and a
re-ingested ``(path, offset)`` counts once. A document is the base name of its path,
so files sharing a base name form one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import text as tx
from tally.functions.paths import base_name, is_hidden_name
from tally.operators import clusters, corpus, counts, index, ngrams, search, sketches, stats, vocabulary
from tally.operators.joins import semi_join_small
from tally.operators.stopwords import remove_stopwords, stop_set
from tally.operators.stored_index import search_batch, store_index
from tally.operators.tokenize import tokenize as explode_tokens
from tally.session import scratch_path
from tally.sources.tables import read_table, stored
from tally.sources.text import write_lines

DEFAULT_BOOLEAN_QUERY = "People, little"
DEFAULT_RANKED_QUERY = "little way back"
DEFAULT_PHRASE = "of the"
DEFAULT_PATTERNS = ("*lor*", "KEL*", "*dun", "m*r*th", "little")


def lines(spark: SparkSession, root: str, keep_null: bool = False, by_block: bool = False,
          tasks: int | None = None) -> DataFrame:
    """Visible corpus lines, one per ``(path, offset)``, with ``doc``."""
    return corpus.with_doc(corpus.corpus_lines(read_table(spark, root, "corpus_lines"),
                                               keep_null=keep_null, by_block=by_block, tasks=tasks))


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")


def kept_tokens(spark: SparkSession, root: str, mode: str = "punct",
                drop_stop_words: bool = True, keep: list[str] | None = None) -> DataFrame:
    toks = explode_tokens(lines(spark, root), mode=mode, keep=keep or [], out="token")
    return remove_stopwords(toks, stop_words(spark, root)) if drop_stop_words else toks


def term_counts(spark: SparkSession, root: str, drop_stop_words: bool = True) -> DataFrame:
    stops = stop_words(spark, root) if drop_stop_words else None
    return index.term_doc_counts(lines(spark, root, by_block=True), stops)


# --- the classic jobs -------------------------------------------------------------------

def word_count(spark: SparkSession, root: str) -> DataFrame:
    """``(word, cnt)`` over space-separated tokens, case and punctuation kept."""
    toks = kept_tokens(spark, root, mode="space", drop_stop_words=False)
    return counts.count_by(toks, ["token"]).withColumnRenamed("token", "word")


def word_frequency_counts(spark: SparkSession, root: str, min_count: int = 0) -> DataFrame:
    toks = kept_tokens(spark, root, mode="punct")
    cnt = counts.count_by(toks, ["token"]).withColumnRenamed("token", "word")
    return counts.at_least(cnt, min_count)


def word_frequency(spark: SparkSession, root: str, min_count: int = 0) -> DataFrame:
    """``(rank, cnt, word)``: lower-cased, punctuation-split, stop words dropped, ranked
    by count descending then word, keeping words seen at least ``min_count`` times."""
    ranked = counts.rank_by_count(word_frequency_counts(spark, root, min_count))
    return ranked.select("rank", "cnt", "word")


def word_frequency_top(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """``(rank, word, cnt)``: the ``k`` most frequent words of the ranking."""
    best = counts.top_k(word_frequency_counts(spark, root), k,
                        [F.col("cnt").desc(), F.col("word").asc()])
    return best.select("rank", "word", "cnt")


def term_doc_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(word, doc, cnt)`` of letters-only words, stop words dropped."""
    return term_counts(spark, root).select("word", "doc", "cnt")


def term_doc_counts_unfiltered(spark: SparkSession, root: str) -> DataFrame:
    """``(word, doc, cnt)`` of letters-only words, stop words kept."""
    return term_counts(spark, root, drop_stop_words=False).select("word", "doc", "cnt")


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """``(word, postings)`` with postings ordered by document."""
    return index.collect_postings(term_counts(spark, root))


def inverted_index_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(word, line)``: the index as the text lines the index job writes."""
    return index.index_lines(inverted_index(spark, root))


# --- reading and normalizing ----------------------------------------------------------

def read_lines_with_file(spark: SparkSession, root: str) -> DataFrame:
    """``(path, offset, doc, line)`` for every visible line, NULL lines included."""
    return lines(spark, root, keep_null=True).select("path", "offset", "doc", "line")


def read_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """The stop set: distinct entries of both list files exactly as written."""
    return stop_set(stop_words(spark, root))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """``(path, offset, lowered, depunct, letters)`` for every line, hidden files included."""
    raw = corpus.distinct_places(read_table(spark, root, "corpus_lines")
                                 .select("path", "offset", "line"), ("path", "offset"))
    low = tx.lowered("line")
    return raw.select("path", "offset", low.alias("lowered"), tx.depunct(low).alias("depunct"),
                      tx.letters_only(low).alias("letters"))


def _tokens_at(spark: SparkSession, root: str, mode: str, with_doc: bool = False) -> DataFrame:
    keep = (["doc"] if with_doc else []) + ["path", "offset"]
    return explode_tokens(lines(spark, root), mode=mode, keep=keep, out="token", with_pos=True)


def tokenize_space(spark: SparkSession, root: str) -> DataFrame:
    """``(path, offset, pos, token)`` split at the space character only."""
    return _tokens_at(spark, root, "space")


def tokenize_punct(spark: SparkSession, root: str) -> DataFrame:
    """``(path, offset, pos, token)`` of the lower-cased line split at white space and punctuation."""
    return _tokens_at(spark, root, "punct")


def tokenize_alpha(spark: SparkSession, root: str) -> DataFrame:
    """``(doc, path, offset, pos, token)`` of letters-only tokens."""
    return _tokens_at(spark, root, "alpha", with_doc=True).select("doc", "path", "offset", "pos",
                                                                  "token")


def remove_stopwords_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``(path, offset, pos, token)`` of punctuation-split tokens that are not stop words;
    ``pos`` counts all of the line's tokens, before dropping."""
    kept = remove_stopwords(_tokens_at(spark, root, "punct"), stop_words(spark, root))
    return kept.select("path", "offset", "pos", "token")


# --- document statistics -----------------------------------------------------------------

def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """``(word, df, cnt)``: documents holding each word and its total count."""
    return search.document_frequency(term_counts(spark, root))


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """``(word, doc, cnt, df, tfidf)`` with tfidf = cnt * ln(N / df)."""
    return search.tf_idf(term_counts(spark, root)).select("word", "doc", "cnt", "df", "tfidf")


def top_words_per_document(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``(doc, rank, word, cnt)``: each document's ``k`` most frequent words."""
    best = counts.top_k_per_group(term_counts(spark, root), ["doc"],
                                  [F.col("cnt").desc(), F.col("word").asc()], k)
    return best.select("doc", "rank", "word", "cnt")


def _search_counts(spark: SparkSession, root: str, query: str):
    """The query's kept terms and the term counts of just those words."""
    terms = search.query_terms(spark, query, stop_words(spark, root))
    return terms, search.counts_of_terms(lines(spark, root), search.term_list(terms))


def counted_documents(spark: SparkSession, root: str) -> F.Column:
    """N, the documents with at least one kept letters-only token, as a scalar subquery.

    A copy of a line never changes whether its document holds a kept token, so the
    lines are read without de-duplication: each task reduces its tokens to distinct
    documents before the shuffle.
    """
    raw = corpus.with_doc(corpus.corpus_lines(read_table(spark, root, "corpus_lines"),
                                              dedupe=False))
    toks = explode_tokens(raw, mode="alpha", keep=["doc"], out="word")
    kept = remove_stopwords(toks, stop_words(spark, root), token_col="word")
    return kept.select(F.count_distinct("doc")).scalar()


def boolean_search(spark: SparkSession, root: str, query: str = DEFAULT_BOOLEAN_QUERY) -> DataFrame:
    """``(doc, hits)``: documents holding every term of ``query``.

    Only lines holding a query word reach the shuffles, so the cost beyond one scan
    follows the matches, not the corpus.
    """
    terms, hits = _search_counts(spark, root, query)
    return search.boolean_search(hits, terms)


def ranked_search(spark: SparkSession, root: str, query: str = DEFAULT_RANKED_QUERY,
                  k: int = 10) -> DataFrame:
    """``(rank, doc, score)``: the ``k`` best documents by summed tf-idf of the query terms.

    Document frequencies come from the counts of the query words alone; N comes from
    one pass over the lines that keeps only distinct documents.
    """
    terms, hits = _search_counts(spark, root, query)
    return search.ranked_search(hits, terms, k, n_docs=counted_documents(spark, root))


def phrase_search(spark: SparkSession, root: str, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """``(doc, lines, occurrences)``: documents with the phrase's letters-only words in
    order within a line, with the number of such lines and of match positions."""
    words = search.phrase_tokens(spark, phrase)
    return search.phrase_search(lines(spark, root), words)


def word_cooccurrence(spark: SparkSession, root: str, window: int = 2) -> DataFrame:
    """``(word_a, word_b, cnt)``: different kept letters-only words at most ``window`` apart."""
    tasks = corpus.text_tasks(read_table(spark, root, "corpus_lines"))
    return ngrams.cooccurrence_counts(lines(spark, root, tasks=tasks), stop_words(spark, root), window)


def bigram_frequency(spark: SparkSession, root: str) -> DataFrame:
    """``(first, second, cnt)`` of adjacent punctuation-split tokens within a line."""
    return ngrams.bigram_counts(lines(spark, root))


def hapax_words(spark: SparkSession, root: str) -> DataFrame:
    """``(word, doc)`` of tokens occurring exactly once in the corpus."""
    return stats.hapax(kept_tokens(spark, root, drop_stop_words=False, keep=["doc"]))


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    """``(doc, lines, chars, tokens, distinct_words)`` per document."""
    return stats.document_stats(lines(spark, root))


def line_counts_by_file(spark: SparkSession, root: str) -> DataFrame:
    """``(doc, lines, bytes)`` per document, NULL lines counted as lines."""
    return stats.line_counts(lines(spark, root, keep_null=True))


def duplicate_base_names(spark: SparkSession, root: str) -> DataFrame:
    """``(doc, n_paths, paths)`` for base names carried by two or more paths."""
    paths = read_table(spark, root, "corpus_lines").select("path").distinct()
    named = paths.withColumn("doc", base_name("path")).where(~is_hidden_name(F.col("doc")))
    grouped = named.groupBy("doc").agg(F.count(F.lit(1)).alias("n_paths"),
                                       F.sort_array(F.collect_list("path")).alias("paths"))
    return grouped.where(F.col("n_paths") >= 2)


def stopword_hits(spark: SparkSession, root: str) -> DataFrame:
    """``(list_file, line_no, word, hits)``: tokens each stop-list entry removes.

    Tokens are first reduced to those in the stop set (a semi-join that Spark
    broadcasts when the list is small), so only stop-word counts reach the shuffle.
    """
    stops = stop_words(spark, root)
    toks = kept_tokens(spark, root, drop_stop_words=False)
    wanted = stop_set(stops).withColumnRenamed("word", "token")
    hits = counts.count_by(semi_join_small(toks, wanted, "token"), ["token"], "hits")
    entries = stops.select("list_file", "line_no", "word")
    return (entries.join(hits, entries.word == hits.token, "left")
            .select("list_file", "line_no", "word",
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


def collection_stats(spark: SparkSession, root: str) -> DataFrame:
    """``(collection, files, lines, tokens, distinct_words)`` per collection folder, with
    punctuation-split tokens and no stop words dropped."""
    coll = corpus.with_collection(lines(spark, root))
    sizes = coll.groupBy("collection").agg(F.count_distinct("path").alias("files"),
                                           F.count(F.lit(1)).alias("lines"))
    pairs = counts.count_by(explode_tokens(coll, mode="punct", keep=["collection"], out="token"),
                            ["collection", "token"])
    vocab = pairs.groupBy("collection").agg(F.sum("cnt").alias("tokens"),
                                            F.count(F.lit(1)).alias("distinct_words"))
    return sizes.join(vocab, "collection", "left").select(
        "collection", "files", "lines", F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"))


def word_count_by_collection(spark: SparkSession, root: str) -> DataFrame:
    """``(collection, word, cnt)``: space-separated word counts per collection folder."""
    coll = corpus.with_collection(lines(spark, root))
    toks = explode_tokens(coll, mode="space", keep=["collection"], out="word")
    return counts.count_by(toks, ["collection", "word"])


# --- estimates -------------------------------------------------------------------------------

def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """``(doc, distinct_words)``: estimated vocabulary size per document."""
    # Copies of a line cannot change a distinct count, so they are not removed first.
    every = corpus.with_doc(corpus.corpus_lines(read_table(spark, root, "corpus_lines"), dedupe=False))
    toks = explode_tokens(every, mode="punct", keep=["doc"], out="token")
    return sketches.approx_distinct(toks, ["doc"], "token", "distinct_words")


def approx_heavy_hitters(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """``(word, est_cnt)``: words holding at least ``share`` of the kept tokens."""
    return sketches.heavy_hitters(kept_tokens(spark, root), "token", share)


def zipf_exponent(spark: SparkSession, root: str, max_words: int = 1000) -> DataFrame:
    """``(s, intercept, r2, n_words)``: fit of ln(cnt) against ln(rank) over the top words."""
    toks = kept_tokens(spark, root, drop_stop_words=False)
    return stats.zipf_fit(stats.vocabulary_count(toks), max_words)


def sampled_word_frequency(spark: SparkSession, root: str, fraction: float = 0.01,
                           seed: int = 7) -> DataFrame:
    """``(word, sample_cnt, est_cnt)``: counts over a random sample of about ``fraction``
    of the lines, scaled up by ``1 / fraction``.

    A seeded hash of a line's place chooses it before the lines are shuffled. All copies
    of a line are chosen alike, and the sample does not depend on partitioning."""
    draw = F.pmod(F.xxhash64("path", "offset", F.lit(seed)), F.lit(1_000_000))
    chosen = read_table(spark, root, "corpus_lines").where(draw < F.lit(fraction * 1_000_000))
    sample = corpus.corpus_lines(chosen)
    toks = remove_stopwords(explode_tokens(sample, mode="punct", keep=[], out="token"),
                            stop_words(spark, root))
    cnt = counts.count_by(toks, ["token"], "sample_cnt").withColumnRenamed("token", "word")
    return cnt.withColumn("est_cnt", F.col("sample_cnt") / F.lit(fraction))


def document_clusters(spark: SparkSession, root: str, k: int = 4, iterations: int = 6,
                      seed: int = 7) -> DataFrame:
    """``(doc, cluster, similarity)``: documents grouped by spherical k-means over their
    tf-idf word weights."""
    weights = search.tf_idf(term_counts(spark, root)).select("doc", "word",
                                                            F.col("tfidf").alias("weight"))
    return clusters.spherical_kmeans(weights, k=k, iterations=iterations, seed=seed)


# --- the stored index and the vocabulary ---------------------------------------------------

def stored_index_search(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``(query, rank, doc, score)``: the names of all listed files as searches, answered from a stored index."""
    queries = read_table(spark, root, "corpus_files").select(F.col("name").alias("query"))
    return search_batch(store_index(term_counts(spark, root)), queries, stop_words(spark, root), k)


def wildcard_search(spark: SparkSession, root: str, patterns: tuple[str, ...] = DEFAULT_PATTERNS) -> DataFrame:
    """``(pattern, word, df, cnt)``: indexed words that fit each pattern, with their documents and occurrences."""
    return vocabulary.fit_patterns(search.document_frequency(store_index(term_counts(spark, root))), list(patterns))


def near_words(spark: SparkSession, root: str) -> DataFrame:
    """``(word_a, word_b, edits, cnt_a, cnt_b)``: corpus words within two edits of each other."""
    tokens = kept_tokens(spark, root, mode="alpha")
    words = stored(counts.count_by(tokens, ["token"]).withColumnRenamed("token", "word"), "vocabulary")
    pairs = vocabulary.near_pairs(words)
    for side in ("a", "b"):
        pairs = pairs.join(words.select(F.col("word").alias(f"word_{side}"), F.col("cnt").alias(f"cnt_{side}")), f"word_{side}")
    return pairs.select("word_a", "word_b", "edits", "cnt_a", "cnt_b")


def corpus_keywords(spark: SparkSession, root: str) -> DataFrame:
    """``(word, corpus_cnt, saved_cnt, keyness)``: words that set this corpus apart from the one behind
    the saved term counts. Repeated saved pairs add up."""
    own = counts.count_by(kept_tokens(spark, root, mode="alpha"), ["token"]).withColumnRenamed("token", "word")
    saved = index.parse_term_count_lines(read_table(spark, root, "term_count_lines")).where("valid and cnt > 0").select("word", "cnt")
    found = vocabulary.keyness(own, remove_stopwords(saved, stop_words(spark, root), token_col="word"))
    return found.select("word", F.col("own_cnt").alias("corpus_cnt"), F.col("other_cnt").alias("saved_cnt"), "keyness")


def inverted_index_by_path(spark: SparkSession, root: str) -> DataFrame:
    """``(word, postings)`` with the full path of each file in ``path``, so that files sharing a name stay apart.
    The index is also written as text lines below ``spark.checkpoint.dir``."""
    found = stored(index.inverted_index(lines(spark, root, by_block=True), stop_words(spark, root), doc_col="path"), "index-by-path")
    write_lines(index.index_lines(found), scratch_path(spark, "index-by-path-text"), "line", mode="overwrite", order=[F.col("word").asc()])
    return found.select("word", F.transform("postings", lambda p: F.struct(p["doc"].alias("path"), p["cnt"].alias("cnt"))).alias("postings"))


def recurring_phrases(spark: SparkSession, root: str, min_count: int = 10) -> DataFrame:
    """``(phrase, words, cnt)``: phrases of two to six words of one line that occur at least ``min_count`` times."""
    tasks = corpus.text_tasks(read_table(spark, root, "corpus_lines"))
    return ngrams.frequent_phrases(lines(spark, root), min_count, tasks=tasks)
