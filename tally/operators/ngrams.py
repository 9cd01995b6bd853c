"""Pairs of nearby words, and phrases, within one line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import token_array
from tally.operators.counts import count_by
from tally.operators.stopwords import remove_stopwords
from tally.operators.tokenize import tokenize


def bigram_counts(lines: DataFrame, mode: str = "punct", text_col: str = "line") -> DataFrame:
    """``(first, second, cnt)`` for tokens adjacent in the same line.

    Pairs are built from each line's token array, so no line's tokens are shuffled
    before the pair counts are partially aggregated.
    """
    toks = lines.select(token_array(text_col, mode).alias("t")).where(F.size("t") >= 2)
    n = F.size("t") - 1
    pairs = toks.select(F.explode(F.zip_with(F.slice("t", 1, n), F.slice("t", 2, n),
                                             lambda a, b: F.struct(a.alias("first"),
                                                                   b.alias("second"))))
                        .alias("p"))
    return count_by(pairs.select("p.first", "p.second"), ["first", "second"])


def cooccurrence_counts(lines: DataFrame, stop_words: DataFrame | None, window: int = 2,
                        mode: str = "alpha", keys: tuple[str, ...] = ("path", "offset"),
                        text_col: str = "line") -> DataFrame:
    """``(word_a, word_b, cnt)``: unordered pairs of different kept tokens at most
    ``window`` positions apart in a line, positions counted among kept tokens.

    Stop words are removed by a broadcast anti-join on the exploded tokens; the
    positions are then renumbered per line. Lines arrive hash-partitioned by their
    place from the de-duplication, so the per-line window needs no further shuffle.
    """
    tokens = tokenize(lines, mode=mode, text_col=text_col, keep=list(keys), out="w",
                      with_pos=True)
    if stop_words is not None:
        tokens = remove_stopwords(tokens, stop_words, token_col="w")
    per_line = Window.partitionBy(*keys).orderBy("pos")
    ahead = tokens.select(*keys, "w", *[F.lead("w", d).over(per_line).alias(f"n{d}")
                                        for d in range(1, window + 1)])
    pairs = ahead.select("w", F.explode(F.array(*[F.col(f"n{d}") for d in range(1, window + 1)]))
                         .alias("v"))
    pairs = pairs.where(F.col("v").isNotNull() & (F.col("v") != F.col("w")))
    ordered = pairs.select(F.least("w", "v").alias("word_a"), F.greatest("w", "v").alias("word_b"))
    return count_by(ordered, ["word_a", "word_b"])


def frequent_phrases(lines: DataFrame, min_count: int, longest: int = 6, mode: str = "punct",
                     text_col: str = "line", tasks: int | None = None) -> DataFrame:
    """``(phrase, words, cnt)``: phrases of 2 to ``longest`` tokens that occur at least ``min_count`` times.

    Each place of a line is sent once, with the ``longest`` words from there on, to the task of its first
    two words. All phrases that start with these two words are counted there, without another shuffle.
    ``tasks`` sets the number of these tasks. Overlapping occurrences count.
    """
    # explode(array(x)) splits a line once; a plain column would be split again for every place.
    split = lines.select(F.explode(F.array(token_array(text_col, mode))).alias("t")).where(F.size("t") >= 2)
    places = split.select(F.explode(F.transform(F.sequence(F.lit(1), F.size("t") - 1), lambda i: F.struct(
        F.array_join(F.slice("t", i, 2), " ").alias("start"),
        F.array_join(F.slice("t", i + 2, longest - 2), " ").alias("rest")))).alias("p")).select("p.start", "p.rest")
    dealt = places.repartition(tasks, "start") if tasks else places.repartition("start")
    # A place near the end of its line has fewer words left, and then the longer pieces are equal.
    pieces = F.array_distinct(F.array(F.lit(""), *[F.substring_index("rest", " ", n) for n in range(1, longest - 1)]))
    cnt = count_by(dealt.select("start", F.explode(pieces).alias("rest")), ["start", "rest"]).where(F.col("cnt") >= min_count)
    phrase = F.when(F.col("rest") == "", F.col("start")).otherwise(F.concat_ws(" ", "start", "rest"))
    return cnt.select(phrase.alias("phrase"), "cnt").select(
        "phrase", F.size(F.split("phrase", " ")).cast("bigint").alias("words"), "cnt")
