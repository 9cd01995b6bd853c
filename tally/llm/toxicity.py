"""Toxicity of whole texts, by a bidirectional gated network over overlapping windows.

A word enters as the sum of learned vectors for the word itself and for its character
sequences, so inflected and unseen forms of an insult are known by their stem. Every text
is cut into windows of 32 words that overlap by half, and its score is that of its most
toxic window.

Only whole texts are labelled. Training therefore scores all windows of a document and
learns from the top one, with the document's label: a clean text must have no toxic
window, a toxic one at least one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm import words
from tally.llm.gated_network import Adam, GatedNetwork, _sigmoid

WINDOW, STRIDE = 32, 16
INPUTS, HIDDEN = 16, 8
SLOTS = 1 << 15
"""Words and character sequences share this many learned vectors by hash."""

SEQUENCES = (4, 6)
"""Bytes in a character sequence; a word is framed by one sign on either side."""

SAMPLE_ROWS = 1500
"""Labelled documents of each class that the network is fitted on, at most."""

VECTOR_RATE = 2000
"""Word vectors take plain steps, this much longer than the network's, so that parts shared
by many words learn faster than single words do."""

TRAINED_TEXTS = 36_000
"""Texts shown to the network during a fit, repeats included."""

SAMPLE_CHARS = 20_000
"""Longer documents are left out of that sample (not of scoring), which bounds it to 60 MB."""

_TRIM = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))


class Model(NamedTuple):
    vectors: np.ndarray
    network: GatedNetwork


def word_parts(names: pa.Array, size: int = 1 << 14) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the parts of each word, one word after another, and where each starts.

    ``size`` words are taken apart at a time, which bounds the memory.
    """
    found = [_take_apart(names.slice(a, size)) for a in range(0, len(names), size)]
    if not found:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    before = np.cumsum([0, *(len(slots) for slots, _ in found)])
    return np.concatenate([slots for slots, _ in found]), np.concatenate([n + begin for n, (_, begin) in zip(before, found)])


def _take_apart(names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    framed = pc.binary_join_element_wise("<", pc.utf8_trim(pc.utf8_lower(names), characters=_TRIM), ">", "")
    framed = framed.cast(pa.binary()).cast(pa.large_binary())
    _, offsets, data = framed.buffers()
    ends = np.frombuffer(offsets, np.int64)[framed.offset:framed.offset + len(framed) + 1]
    letters = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].astype(np.uint64)
    begin = ends[:-1] - ends[0]
    sizes = np.diff(ends)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    stop = np.repeat(begin + sizes, sizes)
    found = [words.codes(framed.cast(pa.binary()).cast(pa.string()))]
    owners = [np.arange(len(sizes))]
    for length in SEQUENCES:
        if len(letters) >= length:
            code = np.full(len(letters) - length + 1, length, np.uint64)
            for k in range(length):
                code = code * np.uint64(1_099_511_628_211) + letters[k:len(letters) - length + 1 + k]
            whole = np.flatnonzero(np.arange(len(code)) + length <= stop[:len(code)])
            found.append(words.mix(code[whole]))
            owners.append(owner[whole])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    slots = (np.concatenate(found) % np.uint64(SLOTS)).astype(np.int32)[order]
    return slots, np.searchsorted(owners[order], np.arange(len(sizes)))


def _embed(vectors: np.ndarray, slots: np.ndarray, begin: np.ndarray, size: int = 4096) -> np.ndarray:
    """The sum of the part vectors of each word, for ``size`` words at a time: the vectors of
    all parts take many times the memory of the sums."""
    sums = np.empty((len(begin), INPUTS), np.float32)
    for a in range(0, len(begin), size):
        own = begin[a:a + size]
        end = begin[a + size] if a + size < len(begin) else len(slots)
        np.add.reduceat(vectors[slots[own[0]:end]], own - own[0], axis=0, out=sums[a:a + size])
    return sums


def cut_windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over all words of all texts: the word of each step, which steps
    are filled, and the text of each window. The last window of a text ends with it."""
    per_text = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = np.minimum(number * STRIDE, np.maximum(counts[text] - WINDOW, 0))
    step = np.arange(WINDOW)[:, None]
    filled = start + step < counts[text]
    at = np.where(filled, (np.cumsum(counts) - counts)[text] + start + step, 0)
    return at, filled, text


def _top_windows(logits: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The window with the highest logit of each text that has any."""
    order = np.lexsort((-logits, text))
    return order[np.flatnonzero(np.r_[True, text[order][1:] != text[order][:-1]])] if len(order) else order


def _score_windows(network: GatedNetwork, gates: dict, at: np.ndarray, filled: np.ndarray, size: int = 2048) -> np.ndarray:
    return np.concatenate([np.empty(0, np.float32), *(
        network.logits(gates, at[:, a:a + size], filled[:, a:a + size]) for a in range(0, at.shape[1], size))])


def fit(texts: list[str], labels: np.ndarray, seed: int = 7) -> Model:
    """A model for texts labelled 0 or 1; the same rows give the same model.

    Small samples are gone over more often, so that every fit takes about as many steps,
    which shorten towards the end.
    """
    rng = np.random.default_rng(seed)
    model = Model((0.03 * rng.standard_normal((SLOTS, INPUTS))).astype(np.float32), GatedNetwork(INPUTS, HIDDEN, rng))
    flat, counts = words.split(pa.array(texts, pa.string()))
    if not len(flat):
        return model
    coded = flat.dictionary_encode()
    slots, begin = word_parts(coded.dictionary)
    ends = np.append(begin[1:], len(slots))
    at, filled, text = cut_windows(counts)
    at = coded.indices.to_numpy()[at]
    adam = Adam(model.network.weights, 0.01)
    epochs = int(np.clip(TRAINED_TEXTS // len(texts), 12, 100))
    for epoch in range(epochs):
        adam.rate = 0.01 * min(1.0, 1.5 * (1 - epoch / epochs))
        if epoch == 0:
            chosen = rng.permutation(len(text))[:4 * len(texts)]
        else:
            gates = model.network.gate_inputs(_embed(model.vectors, slots, begin))
            logits = _score_windows(model.network, gates, at, filled)
            clean = np.flatnonzero(labels[text] == 0)
            chosen = np.concatenate([_top_windows(logits, text), rng.choice(clean, min(len(clean), len(texts)))])
        for part in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 128)):
            names, local = np.unique(at[:, part], return_inverse=True)
            sizes = ends[names] - begin[names]
            starts = np.cumsum(sizes) - sizes
            own = slots[np.repeat(begin[names] - starts, sizes) + np.arange(sizes.sum())]
            _, grads, d_words = model.network.gradients(
                _embed(model.vectors, own, starts), local.reshape(WINDOW, len(part)), filled[:, part], labels[text[part]])
            adam.step(grads)
            np.subtract.at(model.vectors, own, np.repeat(VECTOR_RATE * adam.rate * d_words, sizes, axis=0))
    return model


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """The highest window score of each text, from 0 to 1; 0 for texts without words."""
    flat, counts = words.split(texts)
    coded = flat.dictionary_encode()
    gates = model.network.gate_inputs(_embed(model.vectors, *word_parts(coded.dictionary)))
    at, filled, text = cut_windows(counts)
    scores = np.zeros(len(texts))
    if len(text):
        logits = _score_windows(model.network, gates, coded.indices.to_numpy()[at], filled)
        top = _top_windows(logits, text)
        scores[text[top]] = _sigmoid(logits[top].astype(float))
    return scores


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Fits the network on at most ``rows`` documents of each label, chosen by hash.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are ignored. Without
    labelled texts the model is untrained.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").where("doc_id is not null and toxic in (0, 1)")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.length("text") <= SAMPLE_CHARS)
    mark = F.xxhash64("doc_id")
    picked = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(mark, "doc_id").limit(rows)
        picked = part if picked is None else picked.unionByName(part)
    sample = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    fitted = sample.repartition(1).mapInArrow(_fit_sample, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit([], np.empty(0))


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of a whole sample, which is bounded, fitted in one task."""
    rows = sorted(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    model = fit([text for _, text, _ in rows], np.array([toxic for *_, toxic in rows], np.float32))
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """(``doc_id``, ``score``, ``predicted``) for every row, from the text alone.

    Null, empty and blank texts score 0. ``predicted`` is 1 from a score of 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score_texts(model, part.column("text")))],
                                                 ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_clean(docs: DataFrame, model: Model) -> DataFrame:
    """The rows whose text is not predicted toxic, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                yield part.filter(pa.array(score_texts(model, part.column("text")) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
