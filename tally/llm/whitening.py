"""Whitening of vectors: projections on their principal components, scaled to variance one.

Every task updates an eigendecomposition of its own with one vector after another, so it needs
memory for a single small matrix. The decompositions are combined in two steps, a
direction at a time. Their errors add up over billions of updates, so a last pass over all vectors
takes the covariance of the projections, and a small rotation makes it diagonal.

Vectors lie on a grid of whole numbers. Sums over them are exact and do not depend on how
rows are dealt, and each vector is centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm import spectrum
from tally.llm.tables import saved

COMPONENTS = 32
GROUPS = 64
"""Decompositions of tasks are combined in so many groups, and these in one."""

_SPECTRUM = "n long, mean array<double>, values array<double>, vectors array<double>"


def on_grid(embedding: Column, steps: int, origin: int = 0) -> Column:
    """The entries as whole numbers of 1/``steps``, rounded down and counted from ``-origin``.

    Null for a null or empty vector and for one with null or non-finite entries.
    """
    usable = F.forall(embedding, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return F.when((F.size(embedding) > 0) & usable,
                  F.transform(embedding, lambda e: F.floor(e.cast("double") * steps) + F.lit(origin).cast("long")))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors; only these sums reach the driver."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(_matrix(batch)).ravel()
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    rows = vectors.select("vector").mapInArrow(sums, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in rows.orderBy("at").collect()])


def _row(s: spectrum.Spectrum) -> list[pa.Array]:
    return [pa.array([s.n]), *(pa.array([x.ravel()], pa.list_(pa.float64())) for x in (s.mean, s.values, s.vectors))]


def _decompose(centre: np.ndarray):
    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = spectrum.empty(len(centre))
        for batch in batches:
            for x in (_matrix(batch) - centre).astype(float) if batch.num_rows else ():
                s = spectrum.add_vector(s, x)
        if s.n:
            yield pa.RecordBatch.from_arrays(_row(s), ["n", "mean", "values", "vectors"])
    return decompose


def _combine(rows: pa.Table) -> pa.Table:
    total = None
    for row in rows.to_pylist():
        size = len(row["mean"])
        s = spectrum.Spectrum(row["n"], *(np.array(row[c]) for c in ("mean", "values")), np.array(row["vectors"]).reshape(size, size))
        total = spectrum.combine(total, s) if total else s
    return pa.Table.from_arrays(_row(total), ["n", "mean", "values", "vectors"])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened coordinates of every vector.

    Takes ``vec_id`` and ``vector`` (whole numbers, as ``on_grid`` gives them). Returns one row for each
    vector and ``component`` (from 1, by falling variance): ``n`` vectors in all, the ``deviation`` of the vector (the
    squared distance of n times the vector from the sum of all, exact), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the covariance of the whitened coordinates is from the
    identity at most, the same in every row).

    Null vectors are left out, and so are those whose length is not the most frequent one (of equally frequent ones,
    the largest). Repeated rows count and come back each. Components without variance are not returned, so
    there are no rows for an empty table or equal vectors. A deviation beyond 64 bits fails.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).where("size(vector) > 0")
    rows = saved(rows, "vectors")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = common
    rows = rows.where(F.size("vector") == size)

    total = _total(rows, lambda x: x.sum(axis=0), "long")
    centre = total // n
    rest = (total - centre * n) / n
    parts = rows.select("vector").mapInArrow(_decompose(centre), _SPECTRUM).withColumn("group", F.spark_partition_id() % GROUPS)
    first = saved(parts.groupBy("group").applyInArrow(_combine, _SPECTRUM), "spectra")
    basis = np.array(first.groupBy().applyInArrow(_combine, _SPECTRUM).first()["vectors"]).reshape(size, size)

    def scatter(x: np.ndarray) -> np.ndarray:
        projected = (x - centre - rest) @ basis
        return projected.T @ projected

    variances, turn = np.linalg.eigh(_total(rows, scatter, "double").reshape(size, size) / n)
    order = np.argsort(-variances)
    order = order[variances[order] > size * np.finfo(float).eps * variances.max()][:components]
    scaled = basis @ turn[:, order]
    scaled *= np.sign(scaled[np.abs(scaled).argmax(axis=0), np.arange(len(order))]) / np.sqrt(variances[order])
    if not len(order):
        return vectors.sparkSession.createDataFrame([], schema)

    def white(x: np.ndarray) -> np.ndarray:
        return (x - centre - rest) @ scaled

    sums = _total(rows, lambda x: np.vstack([white(x).sum(axis=0), white(x).T @ white(x)]), "double").reshape(-1, len(order)) / n
    error = float(np.abs(sums[1:] - np.outer(sums[0], sums[0]) - np.eye(len(order))).max())
    share = variances[order] / variances.sum()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            off = n * x - total
            if (np.square(off.astype(float)).sum(axis=1) > 9.2e18).any():
                raise OverflowError("a squared deviation does not fit 64 bits")
            count = len(order)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * count, n)),
                pa.array(np.repeat(np.square(off).sum(axis=1), count)), pa.array(white(x).ravel()),
                pa.array(np.tile(share, len(x))), pa.array(np.full(len(x) * count, error))], [c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(project, schema)
