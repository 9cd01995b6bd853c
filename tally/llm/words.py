"""Words of whole texts as flat arrays, for the operators that compare texts by words.

A word is a run of anything but ASCII white space (U+0020 and U+0009 to U+000D). The
functions take one Arrow batch of texts and return NumPy arrays over all of its words, so
that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
"""Texts are worked on in slices of about this many bytes, which bounds a task's arrays."""

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def slices(batch: pa.RecordBatch, column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows with at most ``size`` text bytes, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of words of each text.

    Null, empty and blank texts have no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    owner = lists.value_parent_indices().to_numpy()
    keep = filled.to_numpy(zero_copy_only=False)
    counts = np.bincount(owner[keep], minlength=len(lists))
    return words.filter(filled), counts


def mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def codes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash for each word; every process gives a word the same one."""
    coded = words.dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.empty(0, np.uint64)
    return hashes[coded.indices.to_numpy()]


def windows(word_codes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` consecutive words inside one text.

    Returns the hashes and, for each, the index of its first word in ``word_codes``.
    """
    n = len(word_codes)
    if n < width:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    ends = np.repeat(np.cumsum(counts), counts)
    starts = np.flatnonzero(np.arange(n) + width <= ends)
    with np.errstate(over="ignore"):
        total = np.zeros(n - width + 1, np.uint64)
        factor = _ODD
        for k in range(width):
            total += word_codes[k:n - width + 1 + k] * factor
            factor = factor * _ODD + np.uint64(2)
        return mix(total[starts]), starts
