"""Connected components of a link table, by alternating star contractions.

Links that fit in one block are joined inside a single task, which spares many short jobs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.tables import saved

BLOCK_LINKS = 1 << 20
"""Links that one task joins at most: 16 MB."""


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links (a, b), and the smallest node that each can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[a], least[b])
        before = least.copy()
        for end in (least[a], least[b], a, b):
            np.minimum.at(least, end, low)
        while not np.array_equal(least, least[least]):
            least = least[least]
        if np.array_equal(before, least):
            return nodes, nodes[least]


def _join_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [(b.column("node").to_numpy(), b.column("other").to_numpy()) for b in batches]
    if links:
        ids, least = smallest_reachable(*map(np.concatenate, zip(*links)))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(least)], ["id", "component"])


def _contract(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Links every node's neighbours to the smallest node among them.

    ``edges`` holds (node, other) with node > other. With ``both_ways`` only the larger
    neighbours move (large star), otherwise all smaller ones and the node itself do
    (small star). The minimum is taken before the join, so a hot node sends one partial
    row per task, and the join itself can be split by adaptive execution.
    """
    if both_ways:
        ends = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    else:
        ends = edges
    least = ends.groupBy("node").agg(F.min("other").alias("least"))
    joined = ends.join(least, "node")
    if both_ways:
        moved = (joined.where("other > node")
                 .select(F.col("other").alias("node"), F.least("least", "node").alias("other")))
    else:
        moved = (joined.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .unionByName(least.select("node", F.col("least").alias("other"))))
    return moved.distinct()


def components(links: DataFrame, block: int = BLOCK_LINKS) -> DataFrame:
    """(id, component) for every node of the links (a, b); the component is its smallest id.

    Each round only ever replaces a link by one to a smaller node, and the number of
    rounds grows with the logarithm of the longest chain. Links to null or to the node
    itself are ignored.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                               F.least("a", "b").alias("other")).distinct(), "links")
    if edges.count() <= block:
        return edges.coalesce(1).mapInArrow(_join_block, "id long, component long")
    mark = None
    while True:
        edges = saved(_contract(_contract(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return (edges.select(F.col("node").alias("id"), F.col("other").alias("component"))
            .unionByName(edges.select(F.col("other").alias("id"), F.col("other").alias("component")).distinct()))
