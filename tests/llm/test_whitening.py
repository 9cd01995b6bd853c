"""Whitening against a direct eigendecomposition of all vectors. The vectors are random or made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import spectrum
from tally.llm.whitening import on_grid, whiten

SCHEMA = "vec_id long, embedding array<double>, component string"


def made_up(rng, n, size):
    x = rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) / 4
    x[n // 2:n // 2 + n // 4] = x[0]
    x[:, 3] = 0.25
    return x


def test_coordinates_match_a_direct_decomposition(spark):
    x = made_up(np.random.default_rng(1), 400, 12)
    rows = [(i, v, "clash") for i, v in enumerate(x.tolist())]
    bad = [(1000, None, ""), (1001, [1.0, float("nan")] * 6, ""), (1002, [float("inf")] * 12, ""), (1003, [None] * 12, ""), (1004, [1.0], ""), (1005, [], "")]
    table = spark.createDataFrame(rows + bad, SCHEMA).repartition(7).withColumn("vector", on_grid(F.col("embedding"), 64, 1_000_000))
    found = whiten(table, 8).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 400 * 8 and found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9

    grid = np.floor(64 * x).astype(int) + 1_000_000
    assert found["deviation"].tolist() == np.repeat([sum(int(e) ** 2 for e in row) for row in 400 * grid - grid.sum(axis=0)], 8).tolist()
    centred = grid - grid.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    wanted = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    white = found["whitened"].to_numpy().reshape(400, 8)
    assert np.abs(np.abs(white) - np.abs(wanted)).max() < 1e-7
    assert np.allclose(found["explained"].to_numpy()[:8], values[::-1][:8] / values.sum(), rtol=1e-9)


def test_repeated_null_and_equal_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (None, [3, 2])], "vec_id long, vector array<long>")
    found = whiten(table).collect()
    assert sorted((r.vec_id or 0, r.component, r.n, r.deviation) for r in found) == [(0, 1, 3, 16), (1, 1, 3, 4), (1, 1, 3, 4)]
    assert whiten(table.where("vec_id = 1")).collect() == []
    assert whiten(table.where("false")).collect() == []


@pytest.mark.parametrize("size", [1, 2, 30])
def test_updates_and_combinations_match_a_direct_decomposition(size):
    rng = np.random.default_rng(size)
    x = np.floor(20 * rng.normal(size=(300, size)))
    x[50:120] = x[50]
    x[:, -1] = x[:, 0]
    parts = []
    for rows in (x[:1], x[1:90], x[90:]):
        s = spectrum.empty(size)
        for row in rows:
            s = spectrum.add_vector(s, row)
        parts.append(s)
    s = spectrum.combine(spectrum.combine(parts[0], parts[1]), parts[2])
    centred = x - x.mean(axis=0)
    assert s.n == 300 and np.allclose(s.mean, x.mean(axis=0))
    assert np.allclose(s.vectors.T @ s.vectors, np.eye(size), atol=1e-11)
    assert np.allclose(s.vectors * s.values @ s.vectors.T, centred.T @ centred, atol=1e-7 * s.values.max())
