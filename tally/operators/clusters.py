"""Spherical k-means of documents over sparse word weights, as joins and aggregates.

Documents stay in the long form ``(doc, word, weight)``: no document is gathered into
one row. They are stored once, bucketed by document. Each iteration joins them with the
centroids, one row per word with a value for each cluster, sums the products into cosine
similarities per document, and averages the rows of each cluster's documents into new
centroids. Spark broadcasts the centroids while they are small, and then no document's
rows are shuffled again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_root, scratch_path
from tally.sources.tables import stored

BUCKETS = 64


def unit_rows(weights: DataFrame, doc: str = "doc", word: str = "word",
              weight: str = "weight") -> DataFrame:
    """``(doc, word, x)`` with each document's weights scaled to unit length."""
    nonzero = weights.where(F.col(weight) != 0).select(
        F.col(doc).alias("doc"), F.col(word).alias("word"), F.col(weight).cast("double").alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("doc")))
    return nonzero.repartition(BUCKETS, "doc").select("doc", "word", (F.col("w") / norm).alias("x"))


def _by_document(x: DataFrame) -> DataFrame:
    """The rows stored with all rows of a document in one bucket."""
    spark, name = x.sparkSession, f"tally_weights_{uuid.uuid4().hex[:12]}"
    x.write.bucketBy(BUCKETS, "doc").option("path", scratch_path(spark, "weights")).saveAsTable(name)
    return spark.table(name)


def _normalized_centroids(rows: DataFrame) -> DataFrame:
    norms = rows.groupBy("cluster").agg(F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("_n"))
    return rows.join(norms, "cluster").select("cluster", "word", (F.col("c") / F.col("_n")).alias("c"))


def _by_word(centroids: DataFrame, k: int) -> DataFrame:
    """One stored row per word, with its value in each of the ``k`` centroids or null."""
    values = [F.sum(F.when(F.col("cluster") == j, F.col("c"))).alias(f"c{j}") for j in range(k)]
    return stored(centroids.groupBy("word").agg(*values), "centroids")


def _products(k: int) -> list[Column]:
    """The similarity of a document to each centroid, null where they share no word."""
    return [F.sum(F.col("x") * F.col(f"c{j}")) for j in range(k)]


def _closest(similarities: list[Column]) -> Column:
    """``(similarity, cluster)`` of the most similar centroid, the first of equal ones.

    A document sharing no word with any centroid is equally far from all of them.
    """
    known = [F.when(s.isNotNull(), F.struct(s.alias("similarity"), F.lit(-j).alias("last")))
             for j, s in enumerate(similarities)]
    best = F.array_max(F.array(*known))
    return F.struct(F.coalesce(best["similarity"], F.lit(0.0)).alias("similarity"),
                    F.coalesce(-best["last"], F.lit(0)).alias("cluster"))


def _farthest_first_seeds(x: DataFrame, docs: DataFrame, k: int, seed: int) -> list[str]:
    """``k`` starting documents: the first by seeded hash, each next one the document
    least similar to those already chosen (ties by hash). Only the ``k`` names reach
    the driver."""
    ranked = docs.withColumn("_h", F.xxhash64("doc", F.lit(seed)))
    chosen = [ranked.orderBy("_h", "doc").first()["doc"]]
    while len(chosen) < k:
        seeds = stored(x.where(F.col("doc").isin(chosen)).select(
            F.col("doc").alias("_seed"), "word", F.col("x").alias("c")), "seeds")
        sims = x.join(seeds, "word").groupBy("doc", "_seed").agg(
            F.sum(F.col("x") * F.col("c")).alias("_s"))
        closest = sims.groupBy("doc").agg(F.max("_s").alias("_s"))
        candidates = ranked.where(~F.col("doc").isin(chosen)).join(closest, "doc", "left")
        nxt = candidates.orderBy(F.coalesce("_s", F.lit(0.0)).asc(), "_h", "doc").first()
        if nxt is None:
            break
        chosen.append(nxt["doc"])
    return chosen


def spherical_kmeans(weights: DataFrame, k: int = 4, iterations: int = 6, seed: int = 7,
                     doc: str = "doc", word: str = "word", weight: str = "weight") -> DataFrame:
    """``(doc, cluster, similarity)``: each document's cluster and its cosine similarity
    to that cluster's centroid.

    The starting centroids are chosen farthest-first from a seeded hash, so a run is
    repeatable and well-separated groups start in different clusters. A document whose
    weights are all zero has no direction and gets no row.
    """
    spark = weights.sparkSession
    checkpoint_root(spark)
    x = _by_document(unit_rows(weights, doc, word, weight))
    docs = x.select("doc").distinct()
    if x.isEmpty():
        return x.select("doc", F.lit(0).alias("cluster"), F.lit(0.0).alias("similarity"))
    chosen = _farthest_first_seeds(x, docs, k, seed)
    seeds = spark.createDataFrame([(d, i) for i, d in enumerate(chosen)], "doc string, cluster int")
    centroids = _by_word(x.join(F.broadcast(seeds), "doc").select("cluster", "word", F.col("x").alias("c")), k)
    of_doc = Window.partitionBy("doc")
    for _ in range(iterations):
        near = x.join(centroids, "word", "left").select(
            "doc", "word", "x", *[s.over(of_doc).alias(f"s{j}") for j, s in enumerate(_products(k))])
        members = near.select("word", "x", _closest([F.col(f"s{j}") for j in range(k)])["cluster"].alias("cluster"))
        sums = stored(members.groupBy("cluster", "word").agg(F.sum("x").alias("c")), "cluster-sums")
        centroids = _by_word(_normalized_centroids(sums), k)
    near = x.join(centroids, "word", "left").groupBy("doc").agg(
        *[s.alias(f"s{j}") for j, s in enumerate(_products(k))])
    best = near.select("doc", _closest([F.col(f"s{j}") for j in range(k)]).alias("b"))
    return best.select("doc", "b.cluster", "b.similarity")
