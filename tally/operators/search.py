"""Document frequency, tf-idf and query evaluation over term counts ``(word, doc, cnt)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.counts import top_k
from tally.operators.stopwords import remove_stopwords
from tally.functions.text import LOWERED_MODES, col_of, lowered, token_array
from tally.operators.tokenize import tokenize


def document_frequency(counts: DataFrame) -> DataFrame:
    """``(word, df, cnt)``: documents holding the word and its total occurrences."""
    return counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"),
                                      F.sum("cnt").alias("cnt"))


def document_count(counts: DataFrame) -> Column:
    """N, the number of documents with a counted word, as a scalar subquery.

    The subquery reads ``cnt`` so that its plan below the aggregate is the same as the
    main query's, and Spark reuses the shuffled term counts instead of counting again.
    """
    return counts.select(F.count_distinct(F.when(F.col("cnt") > 0, F.col("doc")))).scalar()


def tf_idf(counts: DataFrame) -> DataFrame:
    """``(word, doc, cnt, df, tfidf)`` with tfidf = cnt * ln(N / df).

    df is aggregated by word and joined back, so that a word found in most documents is
    counted in every task and its join can be broadcast or split by adaptive execution.
    Like ``document_count`` it reads ``cnt``, which lets Spark reuse the term counts.
    """
    n_docs = document_count(counts)
    df = counts.groupBy("word").agg(F.count_if(F.col("cnt") > 0).alias("df"))
    return counts.join(df, "word").withColumn("tfidf", F.col("cnt") * F.ln(n_docs / F.col("df")))


def query_terms(spark: SparkSession, query: str, stop_words: DataFrame | None,
                mode: str = "alpha") -> DataFrame:
    """Distinct kept tokens of a query string, by the same rule as the documents."""
    q = spark.createDataFrame([(query,)], "line string")
    terms = tokenize(q, mode=mode, keep=[], out="word")
    if stop_words is not None:
        terms = remove_stopwords(terms, stop_words, token_col="word")
    return terms.distinct()


def term_list(terms: DataFrame) -> list[str]:
    """The words of a query's term table, which a query string bounds in number."""
    return sorted(r[0] for r in terms.collect())


def counts_of_terms(lines: DataFrame, words: list[str], doc_col: str = "doc",
                    text_col: str = "line", mode: str = "alpha") -> DataFrame:
    """``(word, doc, cnt)`` for only the given words: the term counts a search reads.

    A token is a substring of the lower-cased line, so a line holding none of the words
    as a substring is dropped before it is split. When the lines come from the
    de-duplication of re-ingested rows, Catalyst moves this filter below it, and only
    candidate lines are shuffled.
    """
    hold = F.lit(False)
    text = lowered(text_col) if mode in LOWERED_MODES else col_of(text_col)
    for w in words:
        hold = hold | text.contains(w)
    toks = tokenize(lines.where(hold), mode=mode, text_col=text_col, keep=[doc_col], out="word")
    picked = toks.where(F.col("word").isin(words))
    return picked.groupBy("word", F.col(doc_col).alias("doc")).agg(F.count(F.lit(1)).alias("cnt"))


def boolean_search(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """``(doc, hits)`` for documents holding every term; hits adds up their counts.

    The terms come from a query string, so their number is bounded by its length and
    they are broadcast to filter the counts before the shuffle on ``doc``.
    """
    n_terms = terms.select(F.count(F.lit(1))).scalar()
    matched = counts.join(F.broadcast(terms), "word")
    per_doc = matched.groupBy("doc").agg(F.count(F.lit(1)).alias("_m"), F.sum("cnt").alias("hits"))
    return per_doc.where((F.col("_m") == n_terms) & (n_terms > 0)).select("doc", "hits")


def ranked_search(counts: DataFrame, terms: DataFrame, k: int = 10,
                  n_docs: Column | None = None) -> DataFrame:
    """``(rank, doc, score)``: the ``k`` documents with the largest summed tf-idf of the terms.

    ``n_docs`` gives N when ``counts`` holds only the query's words; by default N is
    taken from ``counts``.
    """
    n_docs = document_count(counts) if n_docs is None else n_docs
    hits = counts.join(F.broadcast(terms), "word")
    dfs = hits.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    weights = hits.join(F.broadcast(dfs), "word").withColumn(
        "w", F.col("cnt") * F.ln(n_docs / F.col("df")))
    scores = weights.groupBy("doc").agg(F.sum("w").alias("score"))
    ranked = top_k(scores, k, [F.col("score").desc(), F.col("doc").asc()])
    return ranked.select("rank", "doc", "score")


def phrase_tokens(spark: SparkSession, phrase: str, mode: str = "alpha") -> list[str]:
    """The ordered tokens of a phrase, by the same rule as the documents.

    Spark tokenizes the phrase so that lower-casing matches the documents' exactly; the
    result is bounded by the length of the phrase string.
    """
    row = spark.createDataFrame([(phrase,)], "line string").select(
        token_array("line", mode).alias("t")).first()
    return list(row["t"] or [])


def _quoted(word: str) -> str:
    """A Java regular expression matching ``word`` literally."""
    return "\\Q" + word.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def phrase_occurrences(words: list[str], text_col: str = "line", mode: str = "alpha") -> Column:
    """Number of positions in a line where the token sequence ``words`` starts.

    Overlapping matches all count: ``the the`` occurs twice in ``the the the``. No
    tokenizer keeps a space inside a token, so with the line's tokens joined by single
    spaces and framed by one more on each side, the phrase starts at a token exactly
    where `` w1 w2 ... `` follows; a zero-width look-ahead counts every such place in
    one scan. Every token is a substring of the (lower-cased) line, so lines lacking
    one of the words are ruled out by a plain string search before any splitting.
    """
    if not words:
        return F.lit(0).cast("bigint")
    text = lowered(text_col) if mode in LOWERED_MODES else col_of(text_col)
    may_hold = F.lit(True)
    for w in dict.fromkeys(words):
        may_hold = may_hold & text.contains(w)
    joined = F.concat(F.lit(" "), F.array_join(token_array(text_col, mode), " "), F.lit(" "))
    ahead = "(?= " + " ".join(_quoted(w) for w in words) + " )"
    return F.when(may_hold, F.regexp_count(joined, F.lit(ahead))).otherwise(0).cast("bigint")


def phrase_search(lines: DataFrame, words: list[str], doc_col: str = "doc",
                  text_col: str = "line", mode: str = "alpha") -> DataFrame:
    """``(doc, lines, occurrences)`` for documents where ``words`` occur in this order,
    one after another, within a line.

    Stop words are kept, since they are part of the sequence. The match count is
    computed per line inside the scan, and only matching lines reach the partial
    aggregate before the shuffle on ``doc``.
    """
    occ = lines.select(F.col(doc_col).alias("doc"),
                       phrase_occurrences(words, text_col, mode).alias("_occ"))
    matched = occ.where(F.col("_occ") > 0)
    return matched.groupBy("doc").agg(F.count(F.lit(1)).alias("lines"),
                                      F.sum("_occ").alias("occurrences"))
