"""Finding benchmark questions in a corpus, also when their numbers or names were changed.

Texts are reduced to templates: numbers, quantities, units behind a number and names become
typed placeholders, everything else is lower-cased without outer punctuation. Windows of
five template words are hashed and joined between documents and benchmark items. A document
that holds half of an item's windows is a candidate, and counts as a leak if the values in
the placeholders correspond: one value in the item is always the same one in the document.
An item with fewer than two telling windows, such as a short sum, is also looked up by its
whole wording, signs included. If that has two placeholders and three other words or signs, the
placeholders may hold other values; a shorter or plainer item must stand there word for word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm import words
from tally.llm.tables import saved

WIDTH = 5
LEAST_LITERAL = 3
"""Words of a window that are not placeholders, so that tables of numbers match nothing."""

LEAST_SHARE = 0.5
"""Share of an item's windows that a document must hold."""

LEAST_CONSISTENT = 0.8
"""Share of the placeholders that must follow the correspondence."""

FILTER_HASHES = 2_000_000
"""Up to this many benchmark windows (16 MB), documents drop all other windows before the
join; beyond it, all windows are joined."""

ITEMS_AT_ONCE = 1000
"""Items compared with a document in one go; the document is split into words once for them."""

LEAST_SLOTS = 2
"""Placeholders of a short item whose values may differ; with fewer, plain sentences would match."""

PLACES_AT_ONCE = 1 << 20
"""Values compared at a time when the places of a document are tried, which bounds memory."""

UNITS = ("mm cm m km in ft yd mi mg g kg lb oz ml l gal s sec min h hr hours minutes seconds days weeks months years "
         "meters metres kilometers kilometres miles feet inches grams kilograms pounds liters litres dollars euros "
         "cents percent degrees mph kmh kg/m w kw v a hz").split()

_ENDS = ".,:;!?()[]{}'\"«»“”‘’…¿¡"
_FACTOR = 0x9E3779B97F4A7C15
_TRIM = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])) + "«»“”‘’…–—¿¡"
_NUMBER = r"^[0-9][0-9.,:/]*(st|nd|rd|th)?$"
_QUANTITY = rf"^[0-9][0-9.,]*({'|'.join(map(re.escape, UNITS))})$"
_PLACEHOLDERS = {"number": 1, "quantity": 2, "unit": 3, "name": 4}


def templates(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts without outer punctuation, and the number of words of each
    text, a hash for each word's template form, and its placeholder type (0: none)."""
    flat, _ = words.split(texts)
    owner = np.repeat(np.arange(len(texts)), words.split(texts)[1])
    coded = flat.dictionary_encode()
    at, raw = coded.indices.to_numpy(), coded.dictionary
    core = pc.utf8_trim(raw, characters=_TRIM)
    low = pc.utf8_lower(core)

    def flags(values) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False)[at]

    number = flags(pc.match_substring_regex(low, _NUMBER))
    quantity = flags(pc.match_substring_regex(low, _QUANTITY))
    first = np.ones(len(at), bool)
    first[1:] = owner[1:] != owner[:-1]
    after_number, after_end = np.zeros(len(at), bool), np.ones(len(at), bool)
    after_number[1:] = number[:-1] & ~first[1:]
    after_end[1:] = flags(pc.match_substring_regex(raw, r'[.!?:;|"”»]$'))[:-1] | first[1:]
    kind = np.zeros(len(at), np.int8)
    kind[flags(pc.match_substring_regex(core, r"^\p{Lu}\p{Ll}+$")) & ~after_end] = _PLACEHOLDERS["name"]
    kind[flags(pc.is_in(low, value_set=pa.array(UNITS))) & after_number] = _PLACEHOLDERS["unit"]
    kind[quantity] = _PLACEHOLDERS["quantity"]
    kind[number] = _PLACEHOLDERS["number"]
    hashes = words.codes(low)[at]
    hashes = np.where(kind > 0, kind.astype(np.uint64), hashes)
    keep = flags(pc.greater(pc.binary_length(core), 0))
    counts = np.bincount(owner[keep], minlength=len(texts))
    return low.take(pa.array(at[keep])), counts, hashes[keep], kind[keep]


def _windows(hashes: np.ndarray, counts: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the windows with enough words that are no placeholders."""
    found, starts = words.windows(hashes, counts, WIDTH)
    literal = np.concatenate([[0], np.cumsum(kind == 0)])
    telling = literal[starts + WIDTH] - literal[starts] >= LEAST_LITERAL
    return found[telling], starts[telling]


class Wording(NamedTuple):
    """The words of all texts in lower case, with each number and sign a word of its own."""

    words: pa.Array
    counts: np.ndarray
    exact: np.ndarray
    """A hash for each word."""
    template: np.ndarray
    """The same, but with one value for all placeholders of a type."""
    kind: np.ndarray


def _wording(texts: pa.Array) -> Wording:
    flat, counts = words.split(pc.replace_substring_regex(
        texts, r"([0-9]+(?:[.,][0-9]+)*|[^\p{L}\p{M}\p{N}\s])", r" \1 "))
    coded = flat.dictionary_encode()
    at, raw = coded.indices.to_numpy(), coded.dictionary
    low = pc.utf8_lower(raw)

    def flags(values) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False)[at]

    number = flags(pc.match_substring_regex(raw, "^[0-9]"))
    owner = np.repeat(np.arange(len(counts)), counts)
    inner = np.zeros(len(at), bool)
    inner[1:] = owner[1:] == owner[:-1]
    after_number, after_end = np.roll(number, 1) & inner, np.roll(flags(pc.match_substring_regex(raw, r'^[.!?:;|"”»]')), 1) | ~inner
    kind = np.zeros(len(at), np.int8)
    kind[flags(pc.match_substring_regex(raw, r"^\p{Lu}\p{Ll}+$")) & ~after_end] = _PLACEHOLDERS["name"]
    kind[flags(pc.is_in(low, value_set=pa.array(UNITS))) & after_number] = _PLACEHOLDERS["unit"]
    kind[number] = _PLACEHOLDERS["number"]
    exact = words.codes(low)[at]
    return Wording(low.take(pa.array(at)), counts, exact, np.where(kind > 0, kind.astype(np.uint64), exact), kind)


def _short_items(wording: Wording) -> Iterator[tuple[int, int, bool]]:
    """First and last word (exclusive) of each item without punctuation at its ends, and
    whether its placeholders may hold other values. Items without a letter or digit are empty."""
    flat, at = wording.words.to_pylist(), 0
    for count in wording.counts.tolist():
        telling = [k for k in range(at, at + count) if flat[k] not in _ENDS]
        start, end = (telling[0], telling[-1] + 1) if any(flat[k][0].isalnum() for k in telling) else (at, at)
        slots = int((wording.kind[start:end] > 0).sum())
        yield start, end, slots >= LEAST_SLOTS and end - start - slots >= LEAST_LITERAL
        at += count


def _runs(codes: np.ndarray, counts: np.ndarray, lengths: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the hashes and first words of all runs of so many words in one text.

    A run's hash is a difference of running sums, so its cost does not grow with the length.
    """
    n = len(codes)
    ends = np.repeat(np.cumsum(counts), counts)
    with np.errstate(over="ignore"):
        def powers(factor: int) -> np.ndarray:
            return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, factor, np.uint64)]))

        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers(_FACTOR)[:n])])
        back = powers(pow(_FACTOR, -1, 1 << 64))
        for length in lengths:
            starts = np.flatnonzero(np.arange(n) + length <= ends)
            yield words.mix((sums[starts + length] - sums[starts]) * back[starts] + np.uint64(length)), starts


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, window, length) rows; ``length`` is 0 but for hashes of a whole wording."""
    for batch in batches:
        for part in words.slices(batch):
            _, counts, hashes, kind = templates(part.column("text"))
            found, starts = _windows(hashes, counts, kind)
            owner = np.repeat(np.arange(len(counts)), counts)[starts]
            distinct = np.bincount(np.unique(np.stack([owner.astype(np.uint64), found]), axis=1)[0].astype(np.int64),
                                   minlength=len(counts))
            few = np.flatnonzero(distinct < 2)
            wording = _wording(part.column("text").take(pa.array(few)))
            owners, windows, lengths = [owner], [found], [np.zeros(len(found), np.int64)]
            for item, (start, end, free) in zip(few, _short_items(wording)):
                if end > start:
                    codes = (wording.template if free else wording.exact)[start:end]
                    owners.append([item])
                    windows.append(next(_runs(codes, np.array([end - start]), [end - start]))[0])
                    lengths.append([end - start])
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id").take(pa.array(np.concatenate(owners))),
                 pa.array(np.concatenate(windows).view(np.int64)), pa.array(np.concatenate(lengths), pa.int64())],
                ["item_id", "window", "length"])


def _document_windows(wanted: np.ndarray | None, lengths: list[int]):
    """(document, window) rows, also for runs of ``lengths`` words; with ``wanted`` only the
    windows in that sorted array."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(part: pa.RecordBatch, found: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            if wanted is not None:
                near = np.searchsorted(wanted, found).clip(max=max(len(wanted) - 1, 0))
                hit = wanted[near] == found if len(wanted) else np.zeros(len(found), bool)
                found, starts = found[hit], starts[hit]
            owner = np.searchsorted(np.cumsum(counts), starts, side="right")
            return pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(owner)), pa.array(found.view(np.int64))],
                                              ["doc_id", "window"])

        for batch in batches:
            for part in words.slices(batch):
                _, counts, hashes, kind = templates(part.column("text"))
                yield rows(part, *_windows(hashes, counts, kind), counts)
                if lengths:
                    wording = _wording(part.column("text"))
                    for codes in (wording.exact, wording.template):
                        for found, starts in _runs(codes, wording.counts, lengths):
                            yield rows(part, found, starts, wording.counts)
    return hashed


def correspondences(document: str, items: list[str]) -> Iterator[tuple[int, int]]:
    """For each item, its placeholders that matching windows cover, and how many of them
    follow one correspondence: equal values in the item are equal in the document.

    A document can hold the same windows in many places. Every place is tried: a placeholder
    takes its value from the match nearest to where it would stand in an unbroken copy there,
    and the place with the best correspondence counts. In an exact copy all of them follow.
    Short items without matching windows are compared where their whole wording stands.
    """
    texts = pa.array([document, *items], pa.string())
    low, counts, hashes, kind = templates(texts)
    values = low.dictionary_encode().indices.to_numpy()
    found, starts = _windows(hashes, counts, kind)
    ends = np.searchsorted(starts, np.cumsum(counts))
    order = np.argsort(found[:ends[0]], kind="stable")
    held, places = found[:ends[0]][order], starts[:ends[0]][order]

    wording = _wording(texts)
    said = wording.words.dictionary_encode().indices.to_numpy()
    own = slice(0, int(wording.counts[0]))
    runs: dict[tuple[int, bool], tuple[np.ndarray, np.ndarray]] = {}

    def standing(start: int, end: int, free: bool) -> np.ndarray:
        """Where the document holds these words of an item one after another."""
        codes, key = wording.template if free else wording.exact, (end - start, free)
        if key not in runs:
            runs[key] = next(_runs(codes[own], wording.counts[:1], [end - start]))
        wanted = next(_runs(codes[start:end], np.array([end - start]), [end - start]))[0]
        return runs[key][1][runs[key][0] == wanted]

    whole = list(_short_items(wording))[1:]
    for item, (start, end, free) in enumerate(whole, 1):
        offsets = defaultdict(list)
        for k in range(ends[item - 1], ends[item]):
            there = places[np.searchsorted(held, found[k]):np.searchsorted(held, found[k], side="right")]
            if len(there):
                for slot in starts[k] + np.flatnonzero(kind[starts[k]:starts[k] + WIDTH]):
                    offsets[int(slot)].append(there - starts[k])
        if offsets:
            covered, agreeing = _agreement(offsets, values)
            if agreeing < covered and end > start and len(standing(start, end, False)):
                agreeing = covered
            yield covered, agreeing
        elif free and len(there := standing(start, end, True)):
            yield _agreement({int(slot): [there - start] for slot in start + np.flatnonzero(wording.kind[start:end])}, said)
        else:
            yield 0, 0


def _agreement(offsets: dict[int, list[np.ndarray]], values: np.ndarray) -> tuple[int, int]:
    """Number of placeholders, and how many follow one correspondence at the best place.

    ``offsets`` gives for each placeholder how far before it its matches stand.
    """
    near = {slot: np.unique(np.concatenate(found_here)) for slot, found_here in offsets.items()}
    same = defaultdict(list)
    for slot in near:
        same[values[slot]].append(slot)
    copies, best = np.unique(np.concatenate(list(near.values()))), 0
    step = max(1, PLACES_AT_ONCE // len(near))
    for at in range(0, len(copies), step):
        if best == len(near):
            break
        block = copies[at:at + step]
        agree = np.zeros(len(block), np.int64)
        for slots in same.values():
            agree += _most_common(np.sort([values[slot + _nearest(near[slot], block)] for slot in slots], axis=0))
        best = max(best, int(agree.max()))
    return len(near), best


def _nearest(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each wanted number the nearest one in a sorted array."""
    after = np.searchsorted(known, wanted).clip(max=len(known) - 1)
    before = (after - 1).clip(min=0)
    return np.where(np.abs(known[before] - wanted) < np.abs(known[after] - wanted), known[before], known[after])


def _most_common(ordered: np.ndarray) -> np.ndarray:
    """How often the most common value of each column occurs; columns are sorted."""
    run = np.ones(ordered.shape[1], np.int64)
    longest = run
    for above, row in zip(ordered, ordered[1:]):
        run = np.where(row == above, run + 1, 1)
        longest = np.maximum(longest, run)
    return longest


def _check_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text, items in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "items"))):
            checked = zip(items, correspondences(text, [i["item"] for i in items]))
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": doc_id, **{c: i[c] for c in ("item_id", "n_windows", "n_matched")}, "n_slots": n, "n_consistent": k}
                 for i, (n, k) in checked], _CHECKED)


_CHECKED = pa.schema([(c, pa.int64()) for c in ("doc_id", "item_id", "n_windows", "n_matched", "n_slots", "n_consistent")])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The pairs of documents and benchmark items where the document holds the item.

    Takes ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of ``benchmark``
    (other columns are ignored). Returns ``doc_id``, ``item_id``, ``n_windows`` (distinct
    windows of the item, and its whole wording if they are fewer than two), ``n_matched``
    (those in the document), ``n_slots`` (placeholders they cover) and ``n_consistent``, one row per pair.

    Null, empty and blank texts hold nothing and are held by nothing, like items without a
    letter or digit. Rows without an id are ignored; rows that share one count as one text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
    asked = saved(items.mapInArrow(_item_windows, "item_id long, window long, length long").distinct(), "benchmark")
    sizes = asked.groupBy("item_id").agg(F.count("*").alias("n_windows"))
    known = asked.select("window").distinct()
    wanted = None
    if known.count() <= FILTER_HASHES:
        wanted = np.sort(known.toPandas()["window"].to_numpy(np.int64).view(np.uint64))
    lengths = sorted(r.length for r in asked.where("length > 0").select("length").distinct().collect())
    held = (texts.mapInArrow(_document_windows(wanted, lengths), "doc_id long, window long").distinct()
            .join(asked, "window").groupBy("doc_id", "item_id").agg(F.count("*").alias("n_matched"))
            .join(sizes, "item_id").where(F.col("n_matched") >= LEAST_SHARE * F.col("n_windows")))
    held = saved(held, "candidates")
    # A document comes once for each block of its items, however many it holds.
    block = F.floor(F.row_number().over(Window.partitionBy("doc_id").orderBy("item_id")) / ITEMS_AT_ONCE)
    wanted_items = (held.join(items.select("item_id", F.col("text").alias("item")).where("item is not null"), "item_id")
                    .withColumn("block", block).groupBy("doc_id", "block")
                    .agg(F.collect_list(F.struct("item_id", "n_windows", "n_matched", "item")).alias("items")))
    return (texts.where("text is not null").join(wanted_items, "doc_id").select("doc_id", "text", "items")
            .mapInArrow(_check_slots, "doc_id long, item_id long, n_windows long, n_matched long, "
                                      "n_slots long, n_consistent long")
            .where(F.col("n_consistent") >= LEAST_CONSISTENT * F.col("n_slots"))
            .dropDuplicates(["doc_id", "item_id"]))
