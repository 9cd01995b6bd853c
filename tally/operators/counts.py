"""Counting, ranking and top-k.

Counts use Spark's two-phase hash aggregate: each task adds up its own tokens before
the shuffle, so a word as common as ``the`` crosses the network once per task, not
once per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import scratch_path


def count_by(df: DataFrame, keys: list[str], out: str = "cnt") -> DataFrame:
    """Occurrences of each key combination, as BIGINT."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def at_least(df: DataFrame, min_count: int, col: str = "cnt") -> DataFrame:
    """Keep groups whose count is at least ``min_count`` (the ranking's threshold)."""
    return df.where(F.col(col) >= F.lit(min_count)) if min_count > 0 else df


def rank_by_count(counts: DataFrame, count_col: str = "cnt", key_col: str = "word",
                  rank_col: str = "rank") -> DataFrame:
    """Dense 1-based position of each row ordered by count descending, then key ascending.

    A window with no partition would put the whole vocabulary into one task. Instead the
    rows are sorted in ranges and written below the shared checkpoint folder with their
    range and their place in it. A row's rank is its place plus the sizes of the ranges
    before its own, which are one small row per range.
    """
    spark = counts.sparkSession
    path = scratch_path(spark, "ranking")
    in_order = counts.orderBy(F.col(count_col).desc(), F.col(key_col).asc())
    in_order.withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    placed = (spark.read.parquet(path).withColumn("_range", F.shiftright("_id", 33))
              .withColumn("_place", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
              .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    return (placed.join(F.broadcast(starts), "_range")
            .withColumn(rank_col, (F.col("_start") + F.col("_place") + 1).cast("bigint"))
            .drop("_id", "_range", "_place", "_start"))


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge of at
    most ``k`` rows per task, so nothing but candidates crosses the shuffle.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1; exact.

    Spark cuts each group to its first ``k`` rows within every task before the shuffle
    (``WindowGroupLimit``), so a hot group sends at most ``k`` rows a task.
    """
    final = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(final).cast("bigint"))
            .where(F.col(rank_col) <= k))
