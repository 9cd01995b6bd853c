"""Packing tokenized documents into fixed-length training sequences.

Documents are packed by best-fit decreasing inside groups of bounded size. A lower bound
from dual-feasible functions tells how many sequences a group needs at least. A group that
meets it is certified and final. The others keep their well-filled sequences and exchange
the documents of the rest: these are dealt into new groups across the old ones and packed
again, until everything is certified, one last group is left or ``TURNS`` are over.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm import words
from tally.llm.tables import saved

GROUP_PIECES = 20_000
"""Pieces packed by one task at a time."""

TURNS = 4
"""How often documents are dealt into groups at most."""

WELL_FILLED = 0.995
"""Sequences of an uncertified group that are at least this full stay as they are."""

CACHED_WORDS = 500_000
"""Words whose ids one Python process remembers before it starts anew, about 100 MB."""


class WordIds:
    """Token ids of single words; white space never joins two of them."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}

    def __call__(self, names: pa.StringArray) -> list[bytes]:
        """The ids of each word as packed 32-bit integers.

        A stop or comma behind an ASCII letter is a token of its own, so ``word`` serves
        ``word,``. Other letters can end in a combining mark once normalised, which joins it.
        """
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        cut = pc.match_substring_regex(names, "[A-Za-z][.,]$")
        stems = pc.if_else(cut, pc.utf8_slice_codeunits(names, 0, -1), names).to_pylist()
        fresh = list({*stems, ",", "."} - known.keys())
        for w, e in zip(fresh, self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)):
            known[w] = array("I", e.ids).tobytes()
        endings = (b"", known[","], known["."])
        ending = cut.to_numpy(zero_copy_only=False) * (1 + pc.ends_with(names, ".").to_numpy(zero_copy_only=False))
        return [known[stem] + endings[e] for stem, e in zip(stems, ending.tolist())]


@functools.lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def _tokenize(texts: pa.Array, word_ids: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, and the number of ids of each text."""
    # The tokenizer ignores case, but for its special strings.
    flat, counts = words.split(pc.if_else(pc.match_substring(pc.fill_null(texts, ""), "<|"), texts, pc.ascii_lower(texts)))
    coded = flat.dictionary_encode()
    packed = word_ids(coded.dictionary)
    table = np.frombuffer(b"".join(packed), np.uint32)
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    at = coded.indices.to_numpy()
    lengths = sizes[at]
    begin = (np.cumsum(sizes) - sizes)[at]
    ends = np.cumsum(lengths)
    ids = table[np.repeat(begin - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
    return ids, np.diff(bounds)


def _cutter(tokenizer_json: str, capacity: int, end_id: int):
    """One row per piece of at most ``capacity`` ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(tokenizer_json)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for part in words.slices(batch):
                ids, sizes = _tokenize(part.column("text"), word_ids)
                out, at = [], 0
                for doc, size in zip(part.column("doc_id").to_pylist(), sizes):
                    all_ids = np.concatenate([ids[at:at + size], end])
                    at += size
                    out += [(doc, k, start, len(x := all_ids[start:start + capacity]), zlib.crc32(x))
                            for k, start in enumerate(range(0, len(all_ids), capacity))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its place there; items go to the fullest bin with room.

    Free room is a small integer, so the open bins are kept by room and one bit mask shows
    which rooms exist: the best fit is its lowest bit at or above the item's length.
    """
    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[i], places[i] = chosen, capacity - room
        left = room - need
        if left:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins, places


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins, from two families of dual-feasible functions.

    Such a function maps lengths so that no full bin exceeds 1; the mapped lengths' sum is
    then a bound. One rounds large items up and drops small ones, the other rounds all
    items down to multiples of 1/k.
    """
    n = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    count, total = np.cumsum(n), np.cumsum(n * size)
    best = -(-int(total[-1]) // capacity)
    for small in range(1, capacity // 2 + 1):
        large = int(count[-1] - count[capacity - small])
        middle = int(total[capacity - small] - total[small - 1])
        best = max(best, large - (-middle // capacity))
    for k in range(1, 51):
        scaled = (k + 1) * size
        exact = scaled % capacity == 0
        value = np.where(exact, k * size, scaled // capacity * capacity)
        best = max(best, -(-int((n * value).sum()) // (k * capacity)))
    return best


def _packer(capacity: int, turn: int, last: bool):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "start"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins, places = best_fit_decreasing(lengths, capacity)
        used = np.bincount(bins, lengths)
        certified = len(used) <= bins_needed(lengths, capacity)
        final = last | certified | (used >= WELL_FILLED * capacity)
        rows["sequence_id"] = (turn << 56) + int(rows["part"].iloc[0]) * (1 << 24) + bins
        rows["offset"] = places
        rows["final"] = final[bins] if isinstance(final, np.ndarray) else bool(final)
        return rows.drop(columns="part")
    return pack


def pack_sequences(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Places every document in a sequence of at most ``capacity`` token ids.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose tokens never span white
    space. A document is its ids followed by ``end_id``; only longer ones are cut, and only
    the last piece of a document may then be shorter than a sequence.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (places in a sequence are gapless from 0). Null, empty and
    blank texts are the end id alone; repeated rows are packed once each.
    """
    pieces = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cutter(tokenizer_json, capacity, end_id),
        "doc_id long, piece long, start long, length long, ids_crc32 long"), "pieces")
    columns = [*pieces.columns, "sequence_id", "offset"]
    types = ", ".join(f"{c} long" for c in columns)
    full = pieces.where(F.col("length") == capacity).select(
        *pieces.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, rest, turn = [full], pieces.where(F.col("length") < capacity), 0
    while left := rest.count():
        parts = -(-left // group_pieces)
        dealt = rest.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(parts)))
        last = parts == 1 or turn == TURNS - 1
        packed = saved(dealt.groupBy("part").applyInPandas(_packer(capacity, turn, last),
                                                           f"{types}, final boolean"), "packed")
        done.append(packed.where("final").select(*columns))
        rest, turn = packed.where("not final").select(*pieces.columns), turn + 1
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result
