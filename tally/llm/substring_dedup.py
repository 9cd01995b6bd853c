"""Removing passages that repeat anywhere in the corpus, by prefix-partitioned suffix trees.

Every word starts a suffix. A passage of ``width`` words that occurs twice is an internal
node at depth ``width`` with two or more suffixes below it, so each tree is built to that
depth: its edges are hashes of the word path from the root, and a subtree's suffixes are
sorted by path, where a node is a run of equal ones.

Suffixes are split into groups that fit in memory by prefixes of variable length. Exact
counts of the one-word prefixes decide which of them are groups as they stand; a frequent
one is extended to three words, and a three-word prefix that is still frequent is split by
the whole path. Equal paths always meet in one group.

A passage copied into a large share of all documents cannot overload its group: suffixes
that repeat within one slice of texts are marked there, and only their path is sent, once,
so that other slices learn of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm import words

PREFIXES = (1, 3)
"""Words in the short and the extended prefix."""

SLOTS = 1 << 12
"""Prefixes are counted in this many slots per length."""

GROUP_SUFFIXES = 1_500_000
"""Suffixes that one group may hold: below 110 MB while its tree is built."""

def _suffixes(texts: pa.Array, width: int):
    """All suffixes of at least ``width`` words: path hash, prefix slots, text, word number."""
    flat, counts = words.split(texts)
    codes = words.codes(flat)
    paths, starts = words.windows(codes, counts, width)
    slots = []
    for length in PREFIXES:
        prefix = np.zeros(len(starts), np.uint64)
        for k in range(length):
            prefix = words.mix(prefix + codes[starts + k])
        slots.append((prefix % np.uint64(SLOTS)).astype(np.int64))
    owner = np.repeat(np.arange(len(counts)), counts)[starts]
    return paths, slots, owner, starts - (np.cumsum(counts) - counts)[owner]


def _prefix_counter(width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(PREFIXES), SLOTS), np.int64)
        for batch in batches:
            for part in words.slices(batch):
                for level, slot in enumerate(_suffixes(part.column("text"), width)[1]):
                    totals[level] += np.bincount(slot, minlength=SLOTS)
        level, slot = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(level, pa.int32()), pa.array(slot, pa.int32()),
                                          pa.array(totals[level, slot])], ["level", "slot", "suffixes"])
    return count


def plan_groups(counts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The first group of each prefix slot, and into how many groups its suffixes go.

    ``counts`` has a row of slots for each prefix length. Small prefixes share a group.
    Zero groups mean that the prefix is extended; at the last length it is split instead.
    """
    first = np.zeros(counts.shape, np.int64)
    ways = np.ones(counts.shape, np.int64)
    following, room = 0, 0
    for level, row in enumerate(counts):
        for slot in np.flatnonzero(row):
            size = int(row[slot])
            if size > limit:
                ways[level, slot] = 0 if level + 1 < len(counts) else -(-size // limit)
                first[level, slot] = following
                following += int(ways[level, slot])
                room = 0
            else:
                if size > room:
                    following, room = following + 1, limit
                first[level, slot] = following - 1
                room -= size
    return first, ways


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the end."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])


def _pack(values: np.ndarray, steps: bool = True, width: int = 8) -> bytes:
    """Integers byte plane by byte plane, as steps from one to the next: the shuffle's
    compression then leaves about one byte of values that rise slowly."""
    if steps and len(values):
        values = np.diff(values, prepend=values.dtype.type(0))
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)[:, :width].T.tobytes()


def _unpack(blobs: pa.ChunkedArray, kind: type, steps: bool = True, width: int | None = None) -> list[np.ndarray]:
    """The integers of each row; ``width`` is the number of byte planes, if not all."""
    size = np.dtype(kind).itemsize
    out = []
    for blob in blobs.to_pylist():
        planes = np.frombuffer(blob, np.uint8).reshape(width or size, -1)
        whole = np.zeros((planes.shape[1], size), np.uint8)
        whole[:, :len(planes)] = planes.T
        values = whole.view(kind)[:, 0]
        out.append(np.cumsum(values, dtype=kind) if steps else values)
    return out


PATH_BYTES = 7
"""Bytes of a path hash that are sent. Inside a group, two different paths meet in them with
a probability of about one in 10^16."""

_SENT = "part long, slice long, paths binary, known binary, documents binary, texts binary, lengths binary, places binary"


def _sender(width: int, first: np.ndarray, ways: np.ndarray):
    """One row per slice of texts and group, with its suffixes as packed arrays.

    ``paths`` belong to ``places`` in ``documents`` with ``texts``, ``lengths`` of them each;
    ``known`` are paths that repeat in the slice. What is already marked as repeated goes
    to parts below zero, dealt by slice, without paths.
    """
    parts = int((first + ways).max()) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch):
                paths, slots, owner, place = _suffixes(piece.column("text"), width)
                if not len(paths):
                    continue
                documents, marks = (piece.column(c).to_numpy() for c in ("doc_key", "text_key"))
                number = int(words.mix(documents[:1].view(np.uint64) ^ marks[:1].astype(np.uint64))[0] >> np.uint64(1))
                group = np.full(len(paths), -1, np.int64)
                for level, slot in enumerate(slots):
                    here = (group < 0) & (ways[level][slot] > 0)
                    group[here] = first[level][slot[here]] + (
                        (paths[here] >> np.uint64(20)) % ways[level][slot[here]].astype(np.uint64)).astype(np.int64)
                order = np.argsort(paths)
                ends = _runs(paths[order])
                sizes = np.diff(ends)
                repeated = np.zeros(len(paths), bool)
                repeated[order] = np.repeat(sizes > 1, sizes)
                known = order[ends[:-1][sizes > 1]]
                known = known[np.argsort(group[known], kind="stable")]
                single = np.flatnonzero(~repeated)
                single = single[np.argsort(group[single], kind="stable")]

                def packed(chosen: np.ndarray) -> list[bytes]:
                    cuts = _runs(owner[chosen])
                    who = owner[chosen[cuts[:-1]]] if len(chosen) else np.empty(0, np.int64)
                    return [_pack(documents[who]), _pack(marks[who], steps=False),
                            _pack(np.diff(cuts)[:len(who)].astype(np.uint32)), _pack(place[chosen].astype(np.uint32))]

                out = []
                single_groups, known_groups = group[single], group[known]
                for g in np.union1d(single_groups, known_groups):
                    a, b = np.searchsorted(single_groups, [g, g + 1])
                    c, d = np.searchsorted(known_groups, [g, g + 1])
                    sent = (_pack(paths[x], steps=False, width=PATH_BYTES) for x in (single[a:b], known[c:d]))
                    out.append([int(g), number, *sent, *packed(single[a:b])])
                marked = np.flatnonzero(repeated)
                if len(marked):
                    out.append([-1 - number % parts, number, b"", b"", *packed(marked)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64() if k < 2 else pa.binary()) for k, column in enumerate(zip(*out))],
                    ["part", "slice", "paths", "known", "documents", "texts", "lengths", "places"])
    return send


_FOUND = "slice long, documents binary, texts binary, lengths binary, places binary"


def _repeated_in(group: pa.Table) -> pa.Table:
    """The places of a group whose node at full depth has two suffixes or more, in one row for
    each slice of texts that they came from."""
    answer = group.select(["slice", "documents", "texts", "lengths", "places"])
    if group.column("part")[0].as_py() < 0:
        return answer
    places, lengths = (_unpack(group.column(c), np.uint32) for c in ("places", "lengths"))
    documents, texts = _unpack(group.column("documents"), np.int64), _unpack(group.column("texts"), np.int32, steps=False)
    paths = np.concatenate([x for c in ("paths", "known") for x in _unpack(group.column(c), np.uint64, False, PATH_BYTES)])
    order = np.argsort(paths)
    sizes = np.diff(_runs(paths[order]))
    repeated = np.zeros(len(paths), bool)
    repeated[order] = np.repeat(sizes > 1, sizes)
    rows, at = [], 0
    for place, length, document, text in zip(places, lengths, documents, texts):
        deep = repeated[at:at + len(place)]
        at += len(place)
        before = np.concatenate([[0], np.cumsum(deep)])
        left = np.diff(before[np.concatenate([[0], np.cumsum(length, dtype=np.int64)])]).astype(np.uint32)
        some = left > 0
        rows.append([_pack(document[some]), _pack(text[some], steps=False), _pack(left[some]), _pack(place[deep])])
    return pa.table([answer.column("slice"), *(pa.array(c, pa.binary()) for c in zip(*rows))], answer.column_names)


def _by_document(found: pa.Table) -> pa.Table:
    """All repeated places of a slice's documents, one row for each."""
    places, lengths = (np.concatenate(_unpack(found.column(c), np.uint32)) for c in ("places", "lengths"))
    documents = np.repeat(np.concatenate(_unpack(found.column("documents"), np.int64)), lengths)
    texts = np.repeat(np.concatenate(_unpack(found.column("texts"), np.int32, steps=False)), lengths)
    order = np.lexsort((texts, documents))
    documents, texts, places = documents[order], texts[order], places[order]
    if not len(places):
        return pa.schema([("doc_key", pa.int64()), ("text_key", pa.int32()), ("places", pa.binary())]).empty_table()
    cuts = np.union1d(_runs(documents), _runs(texts))
    blobs = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(4 * cuts), pa.py_buffer(places)])
    return pa.table([pa.array(documents[cuts[:-1]]), pa.array(texts[cuts[:-1]]), blobs.cast(pa.binary())],
                    ["doc_key", "text_key", "places"])


def _remover(width: int):
    """Drops every word covered by a repeated window."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                flat, counts = words.split(part.column("text"))
                ends = np.cumsum(counts)
                change = np.zeros(len(flat) + 1, np.int64)
                for i, lists in enumerate(part.column("places")):
                    for blob in lists.values or ():
                        at = np.frombuffer(blob.as_buffer(), np.uint32) + (ends[i] - counts[i])
                        np.add.at(change, at, 1)
                        np.add.at(change, at + width, -1)
                keep = np.cumsum(change[:-1]) == 0
                left = np.bincount(np.repeat(np.arange(len(counts)), counts)[keep], minlength=len(counts))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(left)]), pa.int32()),
                                                 flat.filter(pa.array(keep)))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pc.binary_join(lists, " "),
                    pa.array(counts, pa.int64()), pa.array(counts - left, pa.int64())],
                    ["doc_id", "text", "n_words", "n_removed"])
    return remove


def remove_repeated_passages(docs: DataFrame, width: int = 35, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Texts without the words of any passage of ``width`` words that also starts elsewhere.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row per input
    row: ``doc_id``, ``text`` (the words left, joined by one space), ``n_words`` and
    ``n_removed``. Repeats are judged on the input: every copy goes, the first one too, and
    a repeat inside one document counts.

    Null, empty and blank texts give an empty text with no words, and so does an empty
    table no rows. Repeated rows are copies of each other like any others.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumns({
        "doc_key": F.coalesce("doc_id", F.lit(0).cast("long")), "text_key": F.hash("text")})
    counts = np.zeros((len(PREFIXES), SLOTS), np.int64)
    for row in (texts.select("text").mapInArrow(_prefix_counter(width), "level int, slot int, suffixes long")
                .groupBy("level", "slot").agg(F.sum("suffixes").alias("suffixes")).collect()):
        counts[row.level, row.slot] = row.suffixes
    first, ways = plan_groups(counts, group_suffixes)
    repeated = (texts.mapInArrow(_sender(width, first, ways), _SENT)
                .groupBy("part").applyInArrow(_repeated_in, _FOUND)
                .groupBy("slice").applyInArrow(_by_document, "doc_key long, text_key int, places binary")
                .groupBy("doc_key", "text_key").agg(F.collect_list("places").alias("places")))
    return (texts.join(repeated, ["doc_key", "text_key"], "left").select("doc_id", "text", "places")
            .mapInArrow(_remover(width), "doc_id long, text string, n_words long, n_removed long"))
