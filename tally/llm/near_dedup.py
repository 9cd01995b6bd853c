"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct five-word shingles (ASCII letters lower-cased), or
its whole word sequence when it has fewer words. Two permutations give all signature
coordinates: the first scatters the shingles over 32-bit places, the second is shifted by
one place for every further coordinate. Documents that agree on one band of coordinates
are candidates, and a link counts only after both full sets have been compared.

Inputs that may be skewed stay distributed:

* Copies with equal sets become one class before any pair is formed.
* Inside a band, documents are compared with one of them, which then leaves the band, then
  with another. What these links have joined is never compared again, so a large group of near
  copies costs a few comparisons per copy.
* After a few rounds, the documents outside a band's main component are compared with all
  others that are left, in blocks of bounded size inside a task, which returns at most one row
  a document. Every pair of a band is then either compared or in one component; no band is cut off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm import words
from tally.llm.components import components
from tally.llm.tables import saved

ROWS_PER_BAND = 4
BANDS = 32
"""A pair at a similarity of 0.75 shares no band with a probability of about 5 in a million."""

STAR_ROUNDS = 3
"""Rounds in which a band's documents are compared with a single one."""

BLOCK_DOCUMENTS = 2048
BLOCK_SHINGLES = 1 << 21
"""What one side of a block holds at most on average: 16 MB of shingles."""

ESTIMATE_MARGIN = 0.17
"""Candidates whose 128 coordinates agree this far below the threshold are not compared in
full: a true link is more than 4.4 standard deviations above that."""

_BLOCK = 1 << 15


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in one array, and each text's number."""
    flat, counts = words.split(pc.ascii_lower(texts))
    codes = words.codes(flat)
    hashes, starts = words.windows(codes, counts, width)
    owner = np.repeat(np.arange(len(counts)), counts)[starts]
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = np.empty(len(short), np.uint64)
    with np.errstate(over="ignore"):
        for i, d in enumerate(short):
            value = np.uint64(counts[d])
            for code in codes[ends[d] - counts[d]:ends[d]]:
                value = words.mix(value * np.uint64(31) + code)
            whole[i] = value
    owner = np.concatenate([owner, short])
    hashes = np.concatenate([hashes, whole])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[fresh], np.bincount(owner[fresh], minlength=len(counts))


def _second_permutation(places: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit integers; works on its argument in place."""
    places *= np.uint32(0x7FEB352D)
    places ^= places >> np.uint32(15)
    places *= np.uint32(0x846CA68B)
    places ^= places >> np.uint32(16)
    return places


def signatures(hashes: np.ndarray, sizes: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of minima per non-empty set; ``hashes`` holds the sets one after another."""
    sizes = sizes[sizes > 0]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    places = (words.mix(hashes) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sizes), coordinates), np.uint32)
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK, side="right")))
        part, begin = places[starts[first]:ends[last - 1]], starts[first:last] - starts[first]
        for k in range(coordinates):
            out[first:last, k] = np.minimum.reduceat(_second_permutation(part + np.uint32(k)), begin)
        first = last
    return out


def _blobs(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value per set, holding its slice of ``values``."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(sizes),
                                 [None, pa.py_buffer(offsets.astype(np.int64)),
                                  pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _sketcher(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                hashes, sizes = _shingle_sets(part.column("text"), width)
                some = np.flatnonzero(sizes)
                minima = signatures(hashes, sizes, ROWS_PER_BAND * BANDS)
                with np.errstate(over="ignore"):
                    starts = (np.cumsum(sizes) - sizes)[some]
                    keys = np.zeros((len(sizes), 2), np.int64)
                    if len(some):
                        for k, salt in enumerate((0, 0x5851F42D4C957F2D)):
                            keys[some, k] = np.add.reduceat(words.mix(hashes ^ np.uint64(salt)), starts).view(np.int64)
                    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(some), 1))
                    for k in range(ROWS_PER_BAND):
                        bands = words.mix(bands ^ minima[:, k::ROWS_PER_BAND].astype(np.uint64)) + np.uint64(k)
                lengths = np.where(sizes > 0, BANDS, 0)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(sizes, pa.int64()),
                    pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                                             pa.array(bands.ravel().view(np.int64))),
                    _blobs(minima.astype(np.uint8).ravel(), np.where(sizes > 0, minima.shape[1], 0)),
                ], ["doc_id", "n_shingles", "key_a", "key_b", "bands", "signature"])
    return sketch


def _set_reader(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                hashes, sizes = _shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _blobs(hashes, sizes)], ["id", "shingles"])
    return read


def _alike(share: float):
    """Keeps the pairs whose signatures agree on at least ``share`` of the coordinates."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)) >= share
                    for a, b in zip(batch.column("sign_a").to_pylist(), batch.column("sign_b").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return check


def _linked(percent: int):
    """Keeps the pairs whose full sets are similar enough, in whole numbers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return check


def _compare(pairs: DataFrame, reps: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links among candidate pairs (a, b): by sizes, by signatures, then by full sets."""
    def side(x: str) -> DataFrame:
        return reps.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                           F.col("signature").alias(f"sign_{x}"))

    likely = (pairs.join(side("a"), "a").join(side("b"), "b")
              .where(F.expr(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"))
              .select("a", "b", "sign_a", "sign_b")
              .mapInArrow(_alike(percent / 100 - ESTIMATE_MARGIN), "a long, b long"))
    return (likely.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(_linked(percent), "a long, b long"))


def _shared(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each of ``right`` (positions in ``sets``)."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses > 1
    number = np.cumsum(common) - 1
    keep = common[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(left), len(right)))
    step = max(1, (1 << 22) // len(sets))
    for first in range(0, int(common.sum()), step):
        a, b = np.searchsorted(column, [first, first + step])
        holds = np.zeros((len(sets), step), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        both += holds[left] @ holds[right].T
    return both


def _joined(percent: int):
    """Compares the outsiders of a block with its other side, on full sets.

    Returns (a, b) for each document that a link has brought to a smaller component b.
    """
    def join(block: pa.Table) -> pa.Table:
        outside = block.column("outside").to_numpy()
        left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
        ids, component = (block.column(c).to_numpy() for c in ("id", "component"))
        label = component.copy()
        if len(left) and len(right):
            sets = [np.frombuffer(x, np.uint64) for x in block.column("shingles").to_pylist()]
            sizes = np.array([len(x) for x in sets])
            both = _shared(sets, left, right)
            linked = 100 * both >= percent * (sizes[left][:, None] + sizes[right] - both)
            a, b = np.nonzero(linked)
            a, b = left[a], right[b]
            while (label[a] != label[b]).any():
                np.minimum.at(label, a, label[b])
                np.minimum.at(label, b, label[a])
        moved = label != component
        return pa.table({"a": ids[moved], "b": label[moved]})
    return join


def _compare_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the documents outside each band's main component and all of the band.

    ``members`` holds (band, id, component, main). Outsiders and members are dealt into parts,
    and every part of the one meets every part of the other in a group of its own.
    """
    sized = members.join(sets, "id").withColumn("outsider", F.expr("component <> main"))

    def parts(which) -> F.Column:
        shingles = F.sum(F.when(which, F.length("shingles") / 8))
        return F.greatest(F.lit(1), F.ceil(F.count_if(which) / BLOCK_DOCUMENTS), F.ceil(shingles / BLOCK_SHINGLES))

    plan = sized.groupBy("band").agg(parts(F.col("outsider")).alias("left_parts"), parts(F.lit(True)).alias("right_parts"))
    dealt = sized.join(plan, "band")

    def side(outside: bool) -> DataFrame:
        own, other = ("left", "right") if outside else ("right", "left")
        return (dealt.where("outsider" if outside else "true")
                .withColumn(own, F.expr(f"pmod(xxhash64(id), {own}_parts)"))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {other}_parts - 1L)")))
                .select("band", "left", "right", F.lit(outside).alias("outside"), "id", "component", "shingles"))

    # Grouping alone would leave all blocks of a band in the task that its rows were joined in.
    return (side(True).unionByName(side(False)).repartition("band", "left", "right").groupBy("band", "left", "right")
            .applyInArrow(_joined(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Groups of documents linked by 100 * intersection >= ``percent`` * union.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over
    links) and ``kept`` (whether that is the document itself).

    Null, empty and blank texts have no shingles and stand alone, as do rows without a
    doc_id, whose component is null and which are kept. Rows that share a doc_id count as
    one document. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = saved(texts.mapInArrow(
        _sketcher(width), "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>, signature binary"),
        "sketches")
    key = ["key_a", "key_b", "n_shingles"]
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = saved(named.groupBy(*key).agg(F.min("doc_id").alias("id")), "classes")
    reps = saved(classes.join(named.withColumnRenamed("doc_id", "id"), [*key, "id"])
                 .dropDuplicates([*key, "id"]), "representatives")

    banded = reps.select("id", F.explode("bands").alias("band")).distinct()
    crowded = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").select("band")
    active = saved(banded.join(crowded, "band"), "bands")
    wanted = active.select(F.col("id").alias("doc_id")).distinct()
    sets = saved(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_set_reader(width), "id long, shingles binary"), "sets")

    labels = active.select("id", F.col("id").alias("component")).distinct()
    for turn in range(STAR_ROUNDS + 1):
        placed = active.select("band", "id").join(labels, "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
        still_open = placed.groupBy("band", "component").agg(
            F.count("*").alias("size"), F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id")).alias("star")).groupBy("band").agg(
            F.min("star")["id"].alias("star"), F.max_by("component", F.struct("size", "component")).alias("main"),
            F.count("*").alias("parts")).where("parts > 1").drop("parts")
        active = saved(placed.join(still_open, "band"), "bands")
        if active.isEmpty():
            break
        if turn < STAR_ROUNDS:
            stars = active.where("id = star").select("band", F.col("id").alias("a"), F.col("component").alias("component_a"))
            pairs = (active.join(stars, "band").where("component <> component_a")
                     .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct())
            links = _compare(pairs, reps, sets, percent)
            active = active.where("id <> star")
        else:
            links = _compare_blocks(active, sets, percent)
        labels = components(links.unionByName(labels.select(F.col("component").alias("a"), F.col("id").alias("b"))))

    groups = classes.join(labels, "id", "left").select(*key, F.coalesce("component", "id").alias("component_id"))
    return (sketches.select("doc_id", *key).join(groups, key, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
