"""Secrets in source code, configuration and prose.

Three fixed patterns find what always counts: a literal behind a telling name, access key
ids, and long hexadecimal strings. Beyond them, assignments are read as a lexer would:
``name = literal`` in source and configuration syntax, with a literal followed through the
names it is passed on to, so that ``x = "..."`` and ``db_password = x`` are one secret. A
literal is scored by the most sensitive name that it reaches and by how random it looks.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm import words

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "literal")

SENSITIVE_NAMES = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "private": 0.8, "auth": 0.7, "bearer": 0.8, "signing": 0.7,
    "encryption": 0.7, "key": 0.6,
}
"""How sensitive a part of a name is, from 0 to 1."""

LEAST_SCORE = 0.6
LEAST_LENGTH = 8

_TARGET = re.compile(r"""(?<![\w.-])["']?([A-Za-z_][\w.-]*+)(?:\[[0-9]*+\])?+["']?+\]?+[\x20\t]*+(:=|=>|=(?!=)|:(?![:/]))[\x20\t(]*+""", re.ASCII)
_QUOTED = re.compile(r"""[bBfFrRuU@$]{0,2}(?:"([^"\\\n]*+(?:\\.[^"\\\n]*+)*+)"|'([^'\\\n]*+(?:\\.[^'\\\n]*+)*+)')""")
_BARE = re.compile(r"""[^\s"',;(){}\[\]]++""", re.ASCII)
_NAME = re.compile(r"[A-Za-z_][\w.-]*+", re.ASCII)
_JOINED = re.compile(r"[\s)]*+\+[\s(]*+")
_GENERIC = re.compile(r"[\w.]*+\[?")
_BETWEEN = re.compile(r"[\s,]*+")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", re.ASCII)
_MAY_ASSIGN = (r"""(?i)(pass|pwd|secret|token|key|credential|private|auth|bearer|signing|encryption)[\w.-]*(\[[0-9]*\])?["']?"""
               r"""[\s,\]]*(["']?value["']?[ \t]*)?(:|=)""")
_MAY_HOLD = rf"{_MAY_ASSIGN}|AKIA|[0-9a-f]{{32}}"


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def name_sensitivity(name: str) -> float:
    """The highest value among the parts of a name such as ``dbPassword`` or ``api_key``."""
    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE_NAMES.get(p, 0.0) for p in parts + joined), default=0.0)


def randomness(counts: Counter, n: int) -> float:
    """From 0 for one repeated character to 1 for 4 bits a character or more, by the counts
    of ``n`` characters."""
    return min(1.0, -sum(c / n * math.log2(c / n) for c in counts.values()) / 4)


class Assignment:
    """One ``name = value``: the literals in the value and the names that it refers to."""

    def __init__(self, name: str, constant: bool):
        self.name, self.constant = name, constant
        self.literals: list[tuple[int, int]] = []
        self.names: list[tuple[str, tuple[int, int] | None]] = []
        self.shares_next = False


def read_assignments(text: str) -> list[Assignment]:
    """All assignments of a text in order.

    Read are ``name = "value"`` with ``:``, ``:=`` or ``=>`` as well, subscripts
    (``env["NAME"] = ...``), type annotations (``name: str = ...``), brackets around the value,
    parts joined with ``+``, and pairs such as ``key="NAME" value="..."``. An assignment as the
    value of another (``a = b = ...``) shares its value. Assignments inside a bare value, as in
    ``config: DB_PWD=...``, count as well; their literals end where that value ends.
    """
    found: list[Assignment] = []
    at = bare_end = 0
    open_at, after_colon = -1, False  # a bare value that may turn out to be an assignment
    label, label_end = "", -1  # the name in key="NAME", for the value that follows
    while m := _TARGET.search(text, at):
        shared = open_at >= 0 and _GENERIC.fullmatch(text, open_at, m.start()) is not None
        name = m[1]
        if label and name.lower() == "value" and _BETWEEN.fullmatch(text, label_end, m.start()):
            name = label
        if shared:
            found[-1].shares_next = True
        # What stands behind a colon may be a type, whose name holds nothing.
        new = Assignment(name, constant=not (shared and after_colon))
        found.append(new)
        at, open_at, label, after_colon = m.end(), -1, "", m[2] == ":"
        span, joined = (at, at), None
        while True:
            if quoted := _QUOTED.match(text, at):
                span, at = quoted.span(quoted.lastindex), quoted.end()
                if span[0] < span[1]:
                    new.literals.append(span)
                joined = _JOINED.match(text, at)
            else:
                if at >= bare_end:
                    bare = _BARE.match(text, at)
                    if not bare:
                        break
                    bare_end = bare.end()
                span, alone = (at, bare_end), not joined
                named = _NAME.fullmatch(text, *span)
                joined = _JOINED.match(text, bare_end) if named else None
                if named:
                    new.names.append((named[0].rstrip("."), span if alone and not joined else None))
                elif alone:
                    new.literals.append(span)
                if not joined:
                    open_at = at
            if not joined:
                break
            at = joined.end()
        if name.lower() in ("key", "name", "id") and _NAME.fullmatch(text, *span):
            label, label_end = text[span[0]:span[1]], text.startswith(("'", '"'), span[1]) + span[1]
    return found


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """Start, end and score of every literal that an assignment gives to some name.

    A name in a value stands for what it was last assigned before, or else for what it is
    assigned first afterwards; a name that is never assigned is a literal itself, unless it is
    joined to others. Each literal takes the most sensitive name that it reaches. Of literals
    with one end that score enough, only the longest is returned.
    """
    found = read_assignments(text)
    holders: dict[str, list[int]] = defaultdict(list)
    for k, one in enumerate(found):
        if one.constant:
            holders[one.name].append(k)
    sensitivity = [name_sensitivity(one.name) for one in found]
    scores: dict[tuple[int, int], float] = {}
    seen = [False] * len(found)
    # From the most sensitive name on, so that the first to reach a literal gives its score.
    for first in sorted((k for k, s in enumerate(sensitivity) if s), key=lambda k: -sensitivity[k]):
        reached = [first]
        while reached:
            k = reached.pop()
            if seen[k]:
                continue
            seen[k] = True
            literals = list(found[k].literals)
            if found[k].shares_next:
                reached.append(k + 1)
            else:
                for name, span in found[k].names:
                    known = holders.get(name, ())
                    before, after = bisect_left(known, k), bisect_right(known, k)
                    if before:
                        reached.append(known[before - 1])
                    elif after < len(known):
                        reached.append(known[after])
                    elif span:
                        literals.append(span)
            for span in literals:
                scores.setdefault(span, sensitivity[first])
    # Literals with one end are counted from the shortest on, each character once.
    found: dict[int, tuple[int, int, float]] = {}
    counts, start, last = Counter(), 0, -1
    for a, b in sorted((k for k in scores if k[1] - k[0] >= LEAST_LENGTH), key=lambda k: (k[1], -k[0])):
        if b != last:
            counts, start, last = Counter(), b, b
        counts.update(text[a:start])
        start = a
        score = scores[a, b] * randomness(counts, b - a)
        if score >= LEAST_SCORE:
            found[b] = (a, b, score)
    return list(found.values())


def find_secrets(text: str) -> list[Span]:
    """All spans of a text in code points, by start and then kind.

    A scored literal is left out where a fixed pattern already covers it.
    """
    found = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    starts, reach = [f.start for f in found], list(accumulate((f.end for f in found), max))
    for a, b, _ in assigned_literals(text):
        before = bisect_right(starts, a)
        if not before or reach[before - 1] < b:
            found.append(Span(a, 3, b))
    return sorted(found)


def redact(text: str, spans: list[Span], sign: str = "[SECRET]") -> str:
    """The text with the literals of all spans replaced by ``sign``; names stay."""
    stretches = sorted((ASSIGN.match(text, s.start).start(2) if s.kind == 0 else s.start, s.end) for s in spans)
    out, at = [], 0
    for start, end in stretches:
        if start >= at:
            out += [text[at:start], sign]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _scan_texts(texts: pa.Array) -> tuple[list[list[Span]], list[str | None]]:
    """The spans of each text and the text without them; most texts need no search."""
    clean = texts.to_pylist()
    spans: list[list[Span]] = [[] for _ in clean]
    for i in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, _MAY_HOLD), False)).to_pylist():
        spans[i] = find_secrets(clean[i])
        clean[i] = redact(clean[i], spans[i])
    return spans, clean


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch):
            spans, clean = _scan_texts(part.column("text"))
            named = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in found] for found in spans]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(named, _SPANS), pa.array(clean, pa.string())],
                                             ["doc_id", "spans", "clean_text"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every whole text, and the text without them.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row per input
    row: ``doc_id``, ``spans`` (``kind``, ``start`` and ``end`` in code points, end
    exclusive; by start, then kind) and ``clean_text``. Null and empty texts have no spans
    and stay as they are.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>, clean_text string")


def remove_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by a sign."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), pa.array(_scan_texts(part.column(at))[1], part.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
