"""Fingerprints of texts by consistent weighted sampling.

A text is a bag of adjacent word pairs, weighted by how often each occurs. For every sample,
a pair draws two gamma values and a uniform one from its hash, which give it a rank and a
level that depend on its weight only in steps. The best-ranked pair and its level are the
sample. Two texts agree on a sample with a probability equal to the generalised Jaccard
similarity of their bags: the sum of smaller weights over the sum of larger ones.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
"""The standard error of an estimated similarity is at most 1/16 with so many."""

SAMPLES_PER_ROW = 8
"""A pair is repeated for every so many samples: the compiled code of more would be too long
for the Java runtime to optimise, and twice as slow."""

CELLS = 1 << 9
"""Steps of the tables that gamma values are looked up in. Spark prints these tables with
every plan, so long ones fill the driver's memory."""


_LEVEL_STEP = 0x1E3779B1
"""An odd number; levels of one pair are told apart by multiples of it."""


def weighted_pairs(text: Column) -> Column:
    """The distinct adjacent word pairs of a text as (``pair``, ``weight``): hash and count.

    The ends of the text count as words, so that every text has a pair. Words are runs of
    anything but ASCII white space.
    """
    padded = F.split(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), "[\\x20\\x09-\\x0D]+", -1)
    size = F.size(padded) - 1
    pairs = F.array_sort(F.zip_with(F.slice(padded, F.lit(1), size), F.slice(padded, F.lit(2), size),
                                    lambda a, b: F.xxhash64(a, b)))

    def counted(bag: Column) -> Column:
        """Equal hashes stand together: a run's length is the next run's start less its own."""
        starts = F.filter(F.sequence(F.lit(0), F.size(bag) - 1), lambda i: (i == 0) | (F.get(bag, i) != F.get(bag, i - 1)))
        return F.transform(F.array(F.struct(bag.alias("bag"), starts.alias("starts"))), lambda x: F.zip_with(
            x["starts"], F.concat(F.slice(x["starts"], F.lit(2), F.size(x["starts"])), F.array(F.size(x["bag"]))),
            lambda start, following: F.struct(F.get(x["bag"], start).alias("pair"), (following - start).alias("weight"))))[0]

    return F.transform(F.array(pairs), counted)[0]


@functools.cache
def gamma_quantiles() -> np.ndarray:
    """Quantiles of the gamma distribution with shape 2, in the middle of ``CELLS`` even
    steps, behind as many for the first of these steps, where the smallest values differ most.
    """
    middles = (np.arange(CELLS) + 0.5) / CELLS
    share = np.concatenate([middles / CELLS, middles])
    low, high = np.zeros(2 * CELLS), np.full(2 * CELLS, 64.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = -np.expm1(-middle) - middle * np.exp(-middle) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low


def _sample(term: Column, log_weight: Column, number: Column, gamma: Column, log_gamma: Column) -> Column:
    """Rank (upper half) and identity (lower half) of a weighted term as one integer, so that
    the best term of a bag is a plain minimum.

    One hash gives all draws: a gamma value r, a uniform one and a second gamma value c. Both
    gamma values are looked up, as logarithms cost more than all the rest.
    """
    bits = F.xxhash64(term, number)
    r = F.get(gamma, bits.bitwiseAND(F.lit(CELLS - 1)).cast("int"))
    uniform = F.shiftrightunsigned(bits, 40) * (1.0 / (1 << 24))
    cell = F.shiftrightunsigned(bits, 12).bitwiseAND(F.lit(CELLS - 1)).cast("int")
    inside = F.shiftrightunsigned(bits, 24).bitwiseAND(F.lit(CELLS - 1)).cast("int")
    log_c = F.get(log_gamma, F.when(cell == 0, inside).otherwise(cell + CELLS))
    level = F.floor(log_weight / r + uniform)
    rank = log_c - r * (level - uniform + 1.0)
    place = F.least(F.greatest(rank + 112.0, F.lit(0.0)), F.lit(127.0)) * float(1 << 24)
    identity = (F.shiftrightunsigned(bits, 20) + level * _LEVEL_STEP).bitwiseAND(F.lit((1 << 31) - 1))
    return F.shiftleft(place.cast("long"), 31).bitwiseOR(identity)


def fingerprint(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(``keys``, ``samples``): the samples of each text as an array of integers.

    Equal texts have equal samples, also texts that differ only in white space. Null, empty
    and blank texts are one and the same bag. Rows with the same keys share a fingerprint,
    that of their pairs together, each with its highest-ranked weight; null keys are keys
    like others.

    Pairs are counted inside their row and reduced to one partial fingerprint before the
    shuffle, which moves a few hundred bytes per text.
    """
    pairs = texts.select(*keys, F.inline(weighted_pairs(F.col(text)))).select(
        *keys, "pair", F.log("weight").alias("log_weight"),
        F.explode(F.array(*map(F.lit, range(0, SAMPLES, SAMPLES_PER_ROW)))).alias("first"))
    quantiles = gamma_quantiles()
    gamma, log_gamma = F.lit(quantiles[CELLS:]), F.lit(np.log(quantiles))
    best = pairs.groupBy(*keys, "first").agg(F.array(*(
        F.min(_sample(F.col("pair"), F.col("log_weight"), F.col("first") + k, gamma, log_gamma))
        .bitwiseAND(F.lit((1 << 31) - 1)) for k in range(SAMPLES_PER_ROW))).alias("part"))
    return best.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("first", "part"))).alias("parts")).select(
        *keys, F.flatten("parts.part").alias("samples"))


def as_text(samples: Column) -> Column:
    """A fingerprint as one string of hexadecimal samples."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples, from 0 to 1."""
    equal = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)
    return F.size(equal) / F.lit(float(SAMPLES))
