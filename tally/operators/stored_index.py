"""An inverted index kept as a table, and batches of searches answered from it.

The table has one row per word and document, with the word's count and its tf-idf weight. It is
bucketed by word, so that a batch of searches meets it in one join in which only the searches are
shuffled, and the corpus is not read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.text import token_array
from tally.operators.counts import top_k_per_group
from tally.operators.search import tf_idf
from tally.operators.stopwords import remove_stopwords
from tally.session import scratch_path

BUCKETS = 64

ROUNDING = 1e-5
"""More than the rounding of two scores to six decimals can change their difference."""


def store_index(counts: DataFrame, path: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Writes term counts ``(word, doc, cnt)`` as an index table and returns it.

    The table has ``word``, ``doc``, ``cnt``, ``df`` and ``weight`` = cnt * ln(N / df). Without a ``path`` it lies
    below ``spark.checkpoint.dir``. One file per bucket is written, sorted by word.
    """
    spark = counts.sparkSession
    name = f"tally_index_{uuid.uuid4().hex[:12]}"
    rows = tf_idf(counts).select("word", "doc", "cnt", "df", F.col("tfidf").alias("weight"))
    (rows.repartition(buckets, "word").write.bucketBy(buckets, "word").sortBy("word")
     .option("path", path or scratch_path(spark, "index")).saveAsTable(name))
    return spark.table(name)


def _possible_documents(index: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """``(words, doc, word)``: for each search, the documents that can be among its ``k`` best, with all of its words.

    A document scores at least its largest weight, so the ``k``-th largest weight of any one word is a score that
    ``k`` documents reach. To reach it too, a document needs a weight of at least that score divided by the number
    of words. All other documents are left out before searches and documents are paired.
    """
    reached = (top_k_per_group(index.select("word", "weight"), ["word"], [F.col("weight").desc()], k)
               .where(F.col("rank") == k).select("word", F.col("weight").alias("reached")))
    least = terms.join(reached, "word", "left").groupBy("words").agg(F.max("reached").alias("reached")).select(
        "words", ((F.coalesce("reached", F.lit(0.0)) - ROUNDING) / F.size("words")).alias("least"))
    needed = least.select("words", "least", F.explode("words").alias("word"))
    lowest = needed.groupBy("word").agg(F.min("least").alias("lowest"))
    strong = index.join(lowest, "word").where(F.col("weight") >= F.col("lowest")).select("word", "doc", "weight")
    pairs = strong.join(needed, "word").where(F.col("weight") >= F.col("least")).select("words", "doc").distinct()
    return pairs.select("words", "doc", F.explode("words").alias("word"))


def search_batch(index: DataFrame, queries: DataFrame, stop_words: DataFrame | None = None, k: int = 10) -> DataFrame:
    """``(query, rank, doc, score)``: the ``k`` best documents for every distinct ``query``.

    A document scores the sum of its weights for the query's distinct letters-only words, to six
    decimals; ties go by name. Queries with the same words are answered once. One without kept
    words, or whose words no document holds, has no rows.
    """
    asked = queries.select("query").distinct()
    words = asked.select("query", F.explode(F.array_distinct(token_array("query", "alpha"))).alias("word"))
    if stop_words is not None:
        words = remove_stopwords(words, stop_words, token_col="word")
    asked = words.groupBy("query").agg(F.sort_array(F.collect_set("word")).alias("words"))
    terms = asked.select("words").distinct().select("words", F.explode("words").alias("word"))
    wanted = index.join(terms.select("word").distinct(), "word", "left_semi")
    found = _possible_documents(wanted, terms, k).join(wanted.select("word", "doc", "weight"), ["word", "doc"])
    scores = found.groupBy("words", "doc").agg(F.round(F.sum("weight"), 6).alias("score"))
    best = top_k_per_group(scores, ["words"], [F.col("score").desc(), F.col("doc").asc()], k)
    return asked.join(best, "words").select("query", F.col("rank").cast("bigint").alias("rank"), "doc", "score")
