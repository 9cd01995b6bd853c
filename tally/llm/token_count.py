"""Exact token counts of a byte-pair vocabulary, without producing token ids.

A text starts as a linked list of characters. A heap holds every adjacent pair that forms a
vocabulary piece; the best-ranked pair, leftmost among equals, is merged until none is
left. Each merge removes one symbol, so the count is the number of initial symbols minus
the merges. Characters outside the vocabulary count one per UTF-8 byte.

No piece crosses from a visible character to a following space, so a text falls into
chunks (spaces, then the word behind them) that merge on their own, and a chunk met before
is looked up.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm import words

SPACE = "\u2581"
"""The visible sign that stands for a space in the vocabulary."""

CACHED_CHUNKS = 300_000
"""Chunks that one Python process remembers, about 60 MB."""


def read_vocabulary(model: bytes) -> dict[str, float]:
    """The mergeable pieces of a sentencepiece BPE model, each with its rank (lower first).

    Raises ValueError for models whose text treatment differs from what is counted here.
    """
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    trained, normal = proto.trainer_spec, proto.normalizer_spec
    if (trained.model_type != trained.BPE or not trained.byte_fallback or normal.precompiled_charsmap
            or not normal.add_dummy_prefix or normal.remove_extra_whitespaces or not normal.escape_whitespaces):
        raise ValueError("only BPE models with byte fallback and unchanged text can be counted")
    ranks = {p.piece: -p.score for p in proto.pieces if p.type == p.NORMAL}
    if any(SPACE in piece.lstrip(SPACE) for piece in ranks) or any(
            p.type in (p.USER_DEFINED, p.UNUSED) for p in proto.pieces):
        raise ValueError("the vocabulary has pieces that cross words, or user-defined ones")
    return ranks


def count_merged(symbols: str, ranks: dict[str, float]) -> int:
    """Symbols left of a text after all merges."""
    n = len(symbols)
    pieces: list[str] = list(symbols)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        rank = ranks.get(symbols[i:i + 2])
        if rank is not None:
            heap.append((rank, i, 2))
    heapq.heapify(heap)
    left = n
    while heap:
        _, i, length = heapq.heappop(heap)
        piece, j = pieces[i], after[i]
        if not piece or j >= n or len(piece) + len(pieces[j]) != length:
            continue
        merged = piece + pieces[j]
        pieces[i], pieces[j] = merged, ""
        left -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            rank = ranks.get(merged + pieces[k])
            if rank is not None:
                heapq.heappush(heap, (rank, i, length + len(pieces[k])))
        h = before[i]
        if h >= 0:
            rank = ranks.get(pieces[h] + merged)
            if rank is not None:
                heapq.heappush(heap, (rank, h, length + len(pieces[h])))
    return left + sum(len(c.encode()) - 1 for c in pieces if len(c) == 1 and c not in ranks)


@functools.lru_cache(maxsize=1)
def _chunk_counter(model: bytes):
    """A remembering counter, one per Python process and model."""
    ranks = read_vocabulary(model)
    return functools.lru_cache(maxsize=CACHED_CHUNKS)(lambda chunk: count_merged(chunk, ranks))


def _counter(model: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_tokens = _chunk_counter(model)
        for batch in batches:
            for part in words.slices(batch):
                texts = pc.replace_substring(pc.fill_null(part.column("text"), ""), SPACE, " ")
                spaced = pc.match_substring_regex(texts, "^ |  | $")
                lists = pc.split_pattern(pc.if_else(spaced, "", texts), " ")
                coded = lists.flatten().dictionary_encode()
                sizes = np.fromiter((chunk_tokens(SPACE + w) if w else 0 for w in coded.dictionary.to_pylist()),
                                    np.int64, len(coded.dictionary))
                totals = np.bincount(lists.value_parent_indices().to_numpy(),
                                     sizes[coded.indices.to_numpy()], len(texts)).astype(np.int64)
                for i in np.flatnonzero(spaced.to_numpy(zero_copy_only=False)):
                    text = SPACE + texts[i].as_py().replace(" ", SPACE)
                    totals[i] = sum(map(chunk_tokens, re.findall(f"{SPACE}+[^{SPACE}]*", text)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.cast(pc.fill_null(pc.binary_length(part.column("text")), 0), pa.int64()),
                     pa.array(totals)], ["doc_id", "n_bytes", "n_tokens"])
    return count


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """The number of tokens of every text, as the vocabulary's own library gives it.

    ``model`` is the content of a sentencepiece BPE model file. Takes ``doc_id`` and
    ``text`` (other columns are ignored) and returns one row per input row: ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` (no begin, end or special tokens) and ``over_limit``
    (more than ``limit`` tokens). Null and empty texts have 0 tokens.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_counter(model), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
