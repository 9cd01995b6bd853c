"""Stop-word sets and their removal."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tally.operators.joins import anti_join_small


def stop_set(stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Distinct entries exactly as written: no trimming, case folding or normalization."""
    return stop_words.select(col).where(stop_words[col].isNotNull()).distinct()


def remove_stopwords(tokens: DataFrame, stop_words: DataFrame, token_col: str = "token",
                     stop_col: str = "word") -> DataFrame:
    """Drop tokens exactly equal to a stop-word entry.

    An anti-join rather than ``NOT IN``: a NULL entry in the list cannot empty the
    result. Spark broadcasts the list when its size is within the broadcast threshold,
    so the filter runs in each task before the shuffle of the counts.
    """
    stops = stop_set(stop_words, stop_col).withColumnRenamed(stop_col, token_col)
    return anti_join_small(tokens, stops, token_col)
