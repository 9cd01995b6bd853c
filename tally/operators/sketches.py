"""Bounded-memory estimates: distinct counts, frequent items and quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct counts keep 2^14 registers per group, an error of about 1%. Small groups are
# kept as plain lists by the sketch and counted exactly.
DISTINCT_LOG_REGISTERS = 14

# Rank accuracy of the quantile summaries: rank errors stay below 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: list[str], col: str, out: str) -> DataFrame:
    """Estimated distinct values of ``col`` per group, as DOUBLE.

    Sketches merge by register-wise maximum, so the estimate does not depend on how
    the input is split into tasks.
    """
    return df.groupBy(*group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(DISTINCT_LOG_REGISTERS))).cast("double").alias(out))


def approx_quantiles(df: DataFrame, col: str, qs: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(q, value)`` rows; each value is one of the inputs near that rank."""
    arr = df.agg(F.percentile_approx(col, qs, accuracy).alias("v"))
    return arr.select(F.posexplode("v").alias("_i", col)).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), col)


def heavy_hitters(tokens: DataFrame, token_col: str = "token", share: float = 0.01,
                  error: float = 0.0005) -> DataFrame:
    """``(word, est_cnt)`` for items holding at least ``share`` of all tokens.

    One pass: every task keeps a frequent-items sketch of bounded size, and the sketches
    are merged. Estimates are within ``error * T`` of the exact counts (T the number of
    tokens), so reporting estimates of at least ``(share - error) * T`` finds every item
    with ``share * T`` occurrences and none below ``(share - 2 * error) * T``.
    """
    tracked = math.ceil(3.5 / error)  # the sketch's error is at most 3.5 * T over its size
    reported = math.ceil(1 / (share - 2 * error))
    found = tokens.agg(F.expr(f"approx_top_k({token_col}, {reported}, {tracked})").alias("top"),
                       F.count(token_col).alias("total"))
    return (found.select("total", F.inline("top"))
            .where(F.col("count") >= F.lit(share - error) * F.col("total"))
            .select(F.col("item").alias("word"), F.col("count").cast("double").alias("est_cnt")))
