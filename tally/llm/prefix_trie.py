"""The trie of conversations that start with the same turns, and what sharing them saves.

Conversations are ordered by their turns and cut into ranges. The trie of a range is a string of
balanced parentheses, one pair a node, in the order of a walk through it. Blocks with their least
excess find the parenthesis that closes a node, and with it the node's subtree; leaf pairs and
savings inside it are differences of cumulative sums. Only the nodes on a range's outer
paths also lie in other ranges. Their sums are added up between ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.tables import saved

RANGE_TURNS = 500_000
"""Turns of different conversations in one range, on average."""

BLOCK = 64

_TURNS = "array<struct<a:long,b:long,bytes:long>>"
_NODES = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string")


def turn_keys(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``turns``): the turns of each conversation in order, as two hashes and a size each.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, nulls first, then by
    role and the start of the text. Null roles and texts count as empty. Texts themselves are not shuffled.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    keyed = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), F.substring(text, 1, 64).alias("start"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("bytes")).alias("t"))
    return keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["bytes"].alias("bytes"))).alias("turns"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each run of equal (``a``, ``b``), read in order and never held whole."""
    open_run, digest = None, None
    for batch in batches:
        a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
        if not len(a):
            continue
        begins = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        done: list[tuple[int, int, str]] = []
        for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(a)]):
            text = ",".join(map(str, ids[begin:end].tolist())).encode()
            run = (int(a[begin]), int(b[begin]))
            if run == open_run:
                digest.update(b"," + text)
                continue
            if open_run:
                done.append((*open_run, digest.hexdigest()))
            open_run, digest = run, hashlib.sha256(text)
        yield _digest_rows(done)
    if open_run:
        yield _digest_rows([(*open_run, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["a", "b", "ends"])


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The place of the parenthesis that closes each one at ``opens``.

    ``excess`` counts how many are open after each place. It changes by one, so the first place behind
    an opening one with a smaller count is the one sought. Least counts of blocks, and of 1, 2, 4, ...
    blocks in a row, lead to its block.
    """
    size = -(-len(excess) // BLOCK)
    blocks = np.full((size, BLOCK), -1, excess.dtype)
    blocks.ravel()[:len(excess)] = excess
    least = [np.append(blocks.min(axis=1), -1)]
    while 1 << len(least) <= size:
        step = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1], np.append(least[-1][step:], np.full(step, -1, excess.dtype))[:size + 1]))
    close = np.empty(len(opens), np.int64)
    for first in range(0, len(opens), 1 << 16):
        at = opens[first:first + (1 << 16)]
        below = excess[at][:, None]
        inside = (blocks[at // BLOCK] < below) & (np.arange(BLOCK) > (at % BLOCK)[:, None])
        block = np.where(inside.any(axis=1), at // BLOCK, at // BLOCK + 1)
        far = ~inside.any(axis=1)
        for level in range(len(least) - 1, -1, -1):
            block[far & (least[level][np.minimum(block, size)] >= below[:, 0])] += 1 << level
        inside[far] = blocks[block[far]] < below[far]
        close[first:first + (1 << 16)] = block * BLOCK + inside.argmax(axis=1)
    return close


def _prefix_keys(a: np.ndarray, b: np.ndarray) -> list[bytes]:
    """A key for each beginning of a path, the empty one first."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in np.stack([a, b], axis=1):
        digest.update(turn.tobytes())
        keys.append(digest.digest())
    return keys


def range_nodes(rows: pa.Table) -> pa.RecordBatch:
    """The nodes of one range of distinct paths, which come in order.

    ``side`` is 0 for the range's own paths, -1 for the last path before it and 1 for the first one
    behind it. These two show which nodes other ranges share; shared ones get a ``key``.
    """
    side, count, first_id = (rows.column(c).to_numpy() for c in ("side", "n", "first_id"))
    turns = rows.column("turns").combine_chunks()
    lengths = np.diff(turns.offsets.to_numpy())
    a, b, size = (turns.flatten().field(i).to_numpy() for i in range(3))
    starts = np.cumsum(lengths) - lengths
    paths = len(lengths)

    owner = np.repeat(np.arange(paths), lengths)
    level = np.arange(len(a)) - starts[owner]
    before = np.where((owner > 0) & (level < lengths[owner - 1]), starts[owner - 1] + level, -1)
    differs = (before < 0) | (a != a[before]) | (b != b[before])
    common = lengths.astype(np.int64).copy()
    np.minimum.at(common, owner[differs], level[differs])
    common[0] = -1

    fresh = lengths - common
    closing = np.r_[0, lengths[:-1] - common[1:]]
    signs = np.repeat(np.tile([-1, 1], paths), np.stack([closing, fresh], axis=1).ravel())
    signs = np.append(signs, np.full(lengths[-1] + 1, -1))
    excess = np.cumsum(signs).astype(np.int32)
    opens = np.flatnonzero(signs == 1)
    depth = excess[opens].astype(np.int64) - 1
    nodes = np.arange(len(opens))
    behind = nodes + (find_close(excess, opens) - opens + 1) // 2
    maker = np.repeat(np.arange(paths), fresh)
    order = np.lexsort((nodes, depth))
    places = depth[order] * len(nodes) + order
    parent = order[np.searchsorted(places, (depth - 1) * len(nodes) + nodes, side="right") - 1]
    parent[0] = -1

    def subtree(values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(values))
        return total[behind] - total[nodes]

    own = side == 0
    members = np.append(0, np.cumsum(np.where(own, count, 0)))
    last = maker[behind - 1]
    n_convs = members[last + 1] - members[maker]
    ids = np.append(np.where(own, first_id, np.iinfo(np.int64).max), np.iinfo(np.int64).max)
    least_id = np.minimum.reduceat(ids, np.stack([maker, last + 1], axis=1).ravel())[::2]
    made_here = own[maker]
    text = np.where(depth > 0, np.append(size, 0)[np.minimum(starts[maker] + depth - 1, len(size))], 0)
    n_leaves = subtree(made_here & (signs[opens + 1] == -1))
    saving = subtree((n_convs - made_here) * text)
    children = np.bincount(parent[1:][made_here[1:]], minlength=len(nodes))
    ends = np.full(len(nodes), None, object)
    ends[np.cumsum(fresh)[own] - 1] = rows.column("ends").to_numpy()[own]

    keys = np.full(len(nodes), None, object)
    for path, shared in ((0, (maker == 0) & ~own[0]), (paths - 1, (last == paths - 1) & ~own[-1])):
        if shared.any():
            known = _prefix_keys(*(x[starts[path]:starts[path] + lengths[path]] for x in (a, b)))
            keys[shared] = [known[d] for d in depth[shared]]
    keep = np.flatnonzero(n_convs > 0)
    above = parent[keep]
    inner = above >= 0
    return pa.RecordBatch.from_arrays([
        pa.array(keys[keep], pa.binary()), pa.array(np.where(inner, keys[above], None), pa.binary()),
        pa.array(least_id[keep]), pa.array(depth[keep]), pa.array(least_id[above], mask=~inner), pa.array(n_convs[keep]),
        pa.array(children[keep].astype(np.int64)), pa.array(n_leaves[keep]), pa.array(saving[keep]), pa.array(ends[keep], pa.string()),
    ], [c.split()[0] for c in _NODES.split(", ")])


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each range; the rows come ordered by range and path."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        numbers = batch.column("range").to_numpy()
        begins = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]]) if len(numbers) else []
        for begin, end in zip(begins, [*begins[1:], len(numbers)]):
            if held and numbers[begin] != current:
                yield range_nodes(pa.Table.from_batches(held))
                held = []
            current = numbers[begin]
            held.append(batch.slice(begin, end - begin))
    if held:
        yield range_nodes(pa.Table.from_batches(held))


def prefix_trie(conversations: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one to each whole.

    Takes one row per ``conv_id`` with its ``turns`` as ``turn_keys`` gives them; a conversation may
    have none. Returns the smallest ``conv_id`` that starts so and the ``depth`` (together unique), the
    parent's smallest ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves`` below or at
    the node, ``saved_tokens`` (over the subtree, the bytes of each node's turn for all conversations but
    one), and ``ends_sha256`` of the ascending ids of conversations that end there.

    Without conversations there are no nodes. Rows without an id or with null turns are left out. Equal
    conversations are one path, however many there are; a digest reads their ids in one sorted pass.
    """
    whole = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turns").cast(_TURNS).alias("turns"),
                                 F.xxhash64("turns").alias("a"), F.xxhash64(F.lit(1), "turns").alias("b")
                                 ).where("conv_id is not null and turns is not null")
    whole = saved(whole, "conversations")
    ends = (whole.select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
            .mapInArrow(_digests, "a long, b long, ends string"))
    paths = saved(whole.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("conv_id").alias("first_id"))
                  .join(ends, ["a", "b"]).join(whole.select(F.col("conv_id").alias("first_id"), "turns"), "first_id"), "paths")
    turns = paths.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    placed = saved(paths.repartitionByRange(-(-turns // range_turns) or 1, "turns")
                   .select(F.spark_partition_id().alias("range"), F.lit(0).alias("side"), "turns", "n", "first_id", "ends"), "ranges")
    outer = placed.groupBy("range").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    by_range = Window.orderBy("range")
    outer = outer.select("range", F.lag("high").over(by_range).alias("before"), F.lead("low").over(by_range).alias("behind"))
    outer = (outer.select("range", F.lit(-1).alias("side"), F.col("before").alias("turns"))
             .unionByName(outer.select("range", F.lit(1).alias("side"), F.col("behind").alias("turns"))).where("turns is not null"))
    nodes = saved(placed.unionByName(outer, allowMissingColumns=True).fillna(0, ["n", "first_id"])
                  .repartition("range").sortWithinPartitions("range", "turns").mapInArrow(_ranges, _NODES), "nodes")
    shared = saved(nodes.where("key is not null").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256")), "shared-nodes")
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    return (nodes.where("key is null").unionByName(shared).join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
