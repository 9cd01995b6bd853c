"""Corpus figures: sizes per document, vocabulary, rare words and the rank-frequency law."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.counts import count_by, top_k
from tally.operators.tokenize import tokenize


def document_stats(lines: DataFrame, mode: str = "punct") -> DataFrame:
    """``(doc, lines, chars, tokens, distinct_words)`` per document.

    Lines are tokenized once: counting ``(doc, token)`` pairs gives both the token
    total (the sum of the pair counts) and the exact vocabulary size (the number of
    pairs), each stage a partial aggregate before its shuffle. Line and character
    totals come from the lines themselves.
    """
    sizes = lines.groupBy("doc").agg(F.count(F.lit(1)).alias("lines"),
                                     F.sum(F.char_length("line")).cast("bigint").alias("chars"))
    pairs = count_by(tokenize(lines, mode=mode, keep=["doc"], out="token"), ["doc", "token"])
    vocab = pairs.groupBy("doc").agg(F.sum("cnt").alias("tokens"),
                                     F.count(F.lit(1)).alias("distinct_words"))
    return (sizes.join(vocab, "doc", "left")
            .select("doc", "lines", "chars",
                    F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
                    F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words")))


def line_counts(lines: DataFrame) -> DataFrame:
    """``(doc, lines, bytes)``: lines (NULL and empty included) and UTF-8 bytes plus one
    line end per non-NULL line."""
    return lines.groupBy("doc").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(F.col("line").isNotNull(), F.octet_length("line") + 1)),
                   F.lit(0)).cast("bigint").alias("bytes"))


def hapax(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """``(word, doc)`` for tokens occurring exactly once, with the document holding them.

    Tokens are first counted per (token, doc) by a hash aggregate. Only those pairs,
    far fewer than the tokens, reach the per-token step, which keeps a document name
    and so runs as a sort-based aggregate.
    """
    pairs = count_by(tokens, [token_col, "doc"])
    agg = pairs.groupBy(token_col).agg(F.sum("cnt").alias("_n"), F.min("doc").alias("doc"))
    return agg.where(F.col("_n") == 1).select(F.col(token_col).alias("word"), "doc")


def zipf_fit(counts: DataFrame, max_words: int = 1000) -> DataFrame:
    """Least-squares fit of ln(cnt) = intercept - s ln(rank) over the top words.

    Only the ``max_words`` most frequent words are ranked (a per-task top-k and one
    merge); the fit itself is three built-in regression aggregates.
    """
    best = top_k(counts, max_words, [F.col("cnt").desc(), F.col("word").asc()])
    x, y = F.ln(F.col("rank").cast("double")), F.ln(F.col("cnt").cast("double"))
    return best.agg((-F.regr_slope(y, x)).alias("s"), F.regr_intercept(y, x).alias("intercept"),
                    F.regr_r2(y, x).alias("r2"), F.count(F.lit(1)).alias("n_words"))


def vocabulary_count(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    return count_by(tokens, [token_col]).withColumnRenamed(token_col, "word")
