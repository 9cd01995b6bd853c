"""Finding words in a large vocabulary: by pattern, by similar spelling, and against another corpus."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.numbers import checked_sum
from tally.sources.tables import stored

SHORT = 14
"""Words up to this length are matched by what is left of them without two letters, longer ones by thirds."""


def _sequences(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(len(text) - 2)}


def fit_patterns(words: DataFrame, patterns: list[str]) -> DataFrame:
    """``(pattern, word, ...)``: the rows of ``words`` whose ``word`` fits each pattern as a whole.

    ``*`` stands for any number of letters; case is ignored. Words are indexed by their sequences of
    three letters, with a mark at either end. Only words that hold all sequences of a pattern are
    compared with it. A pattern too short to have any is compared with the whole vocabulary.
    """
    spark = words.sparkSession
    asked = {p: _sequences_of_pattern(p) for p in dict.fromkeys(patterns)}
    framed = F.concat(F.lit("^"), F.col("word"), F.lit("$"))
    grams = words.select("word", F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length("word")), lambda i: F.substring(framed, i, F.lit(3))))).alias("gram"))
    keys = [(p, like_pattern(p), g, len(gs)) for p, gs in asked.items() for g in sorted(gs)]
    wanted = spark.createDataFrame(keys, "pattern string, fits string, gram string, grams int")
    held = grams.where(F.col("gram").isin(sorted({k[2] for k in keys}))).join(wanted, "gram")
    candidates = held.groupBy("pattern", "fits", "grams", "word").agg(F.count("*").alias("held")).where("held = grams")
    found = candidates.where(F.expr("word like fits")).select("pattern", "word").join(words, "word").select("pattern", *words.columns)
    for pattern, sequences in asked.items():
        if not sequences:
            found = found.unionByName(words.where(F.col("word").like(like_pattern(pattern))).select(F.lit(pattern).alias("pattern"), *words.columns))
    return found


def like_pattern(pattern: str) -> str:
    """The pattern in lower case as SQL's LIKE takes it."""
    return re.sub(r"([%_\\])", r"\\\1", pattern.lower()).replace("*", "%")


def _sequences_of_pattern(pattern: str) -> set[str]:
    return set().union(*(_sequences(part) for part in f"^{pattern.lower()}$".split("*")))


def _without_one(words: DataFrame, column: str, at: str, start: Column) -> DataFrame:
    """Each row as it is (``at`` = 0), and once for each letter of ``column`` from ``start`` on, without that letter."""
    text, place = F.col(column), F.col(at)
    places = F.when(start <= F.length(text), F.sequence(start, F.length(text))).otherwise(F.array().cast("array<int>"))
    return words.withColumn(at, F.explode(F.array_prepend(places, 0))).withColumn(column, F.when(place == 0, text).otherwise(
        F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))))


def _rests(words: DataFrame) -> DataFrame:
    """``(word, rest)``: each word, and what is left of it without any one or two letters."""
    one = _without_one(words.withColumn("rest", F.col("word")), "rest", "first", F.lit(1))
    two = _without_one(one, "rest", "second", F.when(F.col("first") > 0, F.col("first")).otherwise(F.length("rest") + 1))
    return two.select("word", "rest").distinct()


def _third(length: Column, k: int) -> Column:
    return F.floor(length * k / 3).cast("int")


def near_pairs(words: DataFrame) -> DataFrame:
    """``(word_a, word_b, edits)``: pairs of different words that one or two edits turn into each other.

    An edit inserts, deletes or replaces a letter; ``word_a`` is the smaller. Two short words that are near leave a
    common rest when up to two letters are taken out of each. Of a long word, two edits leave one third whole, which
    the other word then holds at most two places away. So near words meet in a hash join, which a final
    comparison confirms.
    """
    distinct = words.select("word").distinct()
    rests = _rests(distinct.where(F.length("word") <= SHORT))
    short = rests.alias("a").join(rests.alias("b"), "rest").where("a.word < b.word").select(
        F.col("a.word").alias("word_a"), F.col("b.word").alias("word_b"))

    size = F.length("word")
    parts = distinct.where(size > SHORT).select("word", size.alias("size"), F.inline(F.array(*(F.struct(
        F.lit(k).alias("part"), F.substring(F.col("word"), _third(size, k) + 1, _third(size, k + 1) - _third(size, k)).alias("letters"))
        for k in range(3)))))
    probes = distinct.where(size >= SHORT - 1).select("word", F.explode(F.array(*(size + more for more in range(3)))).alias("size"))
    probes = probes.where(F.col("size") > SHORT).select("word", "size", F.inline(F.array(*(F.struct(
        F.lit(k).alias("part"), F.substring(F.col("word"), F.greatest(_third(F.col("size"), k) + 1 + shift, F.lit(1)),
                                            _third(F.col("size"), k + 1) - _third(F.col("size"), k)).alias("letters"))
        for k in range(3) for shift in range(-2, 3))))).distinct()
    long = parts.alias("a").join(probes.alias("b"), ["size", "part", "letters"]).where("a.word <> b.word").select(
        F.least("a.word", "b.word").alias("word_a"), F.greatest("a.word", "b.word").alias("word_b"))
    return (short.unionByName(long).distinct().withColumn("edits", F.levenshtein("word_a", "word_b", 2).cast("bigint"))
            .where("edits between 1 and 2"))


def keyness(own: DataFrame, other: DataFrame) -> DataFrame:
    """``(word, own_cnt, other_cnt, keyness)``: how far each word's share differs between two corpora.

    Both sides have ``word`` and ``cnt``. ``keyness`` is the log-likelihood of the two counts against equal shares,
    to four decimals, and negative where the word is rarer in the first corpus.
    """
    own, other = (side.groupBy("word").agg(checked_sum("cnt").alias(name)) for side, name in ((own, "own_cnt"), (other, "other_cnt")))
    both = stored(own.join(other, "word", "full").fillna(0, ["own_cnt", "other_cnt"]), "keyness")
    totals = both.agg(F.sum(F.col("own_cnt").cast("double")).alias("own"), F.sum(F.col("other_cnt").cast("double")).alias("other")).first()
    own_total, other_total = totals["own"] or 0.0, totals["other"] or 0.0
    a, b = F.col("own_cnt").cast("double"), F.col("other_cnt").cast("double")

    def part(count: Column, total: float) -> Column:
        return F.when(count > 0, count * F.ln(count * (own_total + other_total) / (total * (a + b)))).otherwise(0.0)

    size = 2 * (part(a, own_total) + part(b, other_total))
    return both.select("word", "own_cnt", "other_cnt", (F.round(
        F.when(a * other_total < b * own_total, -size).otherwise(size), 4) + 0.0).alias("keyness"))
