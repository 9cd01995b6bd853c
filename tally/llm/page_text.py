"""The main text of web pages, by one wrapper for each host.

The expressions of all pages are reduced to distinct ones inside every task, and to one
wrapper per host by aligning them in two steps: first within parts of a host that a hash
picks, then the wrappers of these parts. A host with a third of all pages is therefore spread over
many tasks, and none of them holds more than distinct expressions. Each page is then aligned
with its host's wrapper, which knows where the article stands.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm import wrappers
from tally.llm.tables import saved
from tally.llm.words import slices

PARTS_OF_HOST = 64
"""Groups that a host's distinct expressions are dealt into before they meet in one."""

HELD = 2000
"""Distinct expressions that a task keeps before it hands them on."""

_WRAPPER = "host string, part int, layout string, sums array<long>"


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty for null or anything without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))


def _add(total: list[int], more: list[int]) -> None:
    """Adds the sums of equal slots; each has pages, letters, letters in links and two hashes."""
    for i in range(0, len(total), 5):
        for k in range(3):
            total[i + k] += more[i + k]
        total[i + 3], total[i + 4] = min(total[i + 3], more[i + 3]), max(total[i + 4], more[i + 4])


def _described(wrapper: wrappers.Part) -> tuple[str, list[int]]:
    return (json.dumps(wrapper.layout(), separators=(",", ":"), ensure_ascii=False),
            [n for slot in wrapper.slots() for n in slot.seen])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct expressions of a task's pages with the sums of their slots."""
    held: dict[tuple[str, str], list[int]] = {}

    def rows() -> pa.RecordBatch:
        hosts, layouts = [k[0] for k in held], [k[1] for k in held]
        parts = [zlib.crc32(x.encode("utf-8", "replace")) % PARTS_OF_HOST for x in layouts]
        return pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(parts, pa.int32()), pa.array(layouts, pa.string()),
             pa.array(list(held.values()), pa.list_(pa.int64()))], ["host", "part", "layout", "sums"])

    for batch in batches:
        for part in slices(batch, "html"):
            for name, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                if not page:
                    continue
                layout, sums = _described(wrappers.read_page(page))
                if (name, layout) in held:
                    _add(held[name, layout], sums)
                else:
                    held[name, layout] = sums
            if len(held) >= HELD:
                yield rows()
                held.clear()
    yield rows()


def _aligned(rows: pd.DataFrame) -> pd.DataFrame:
    """One wrapper for a group of expressions, aligned in the order of their text."""
    distinct: dict[str, list[int]] = {}
    for layout, sums in zip(rows["layout"], rows["sums"]):
        if layout in distinct:
            _add(distinct[layout], sums)
        else:
            distinct[layout] = list(map(int, sums))
    wrapper = None
    for layout in sorted(distinct):
        sums = distinct[layout]
        part = wrappers.from_layout(json.loads(layout), (sums[i:i + 5] for i in range(0, len(sums), 5)))
        wrapper = wrappers.merge(wrapper, part) if wrapper else part
    layout, sums = _described(wrapper)
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "part": [0], "layout": [layout], "sums": [sums]})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(``host``, ``layout``, ``sums``): one wrapper for each host, from its pages' ``url`` and ``html``."""
    found = pages.select(host(F.col("url")).alias("host"), F.col("html").cast("string").alias("html")).mapInArrow(_describe, _WRAPPER)
    return (found.groupBy("host", "part").applyInPandas(_aligned, _WRAPPER)
            .groupBy("host").applyInPandas(_aligned, _WRAPPER).drop("part"))


@functools.lru_cache(256)
def _ranked(layout: str, sums: tuple[int, ...]) -> wrappers.Part:
    wrapper = wrappers.from_layout(json.loads(layout), (list(sums[i:i + 5]) for i in range(0, len(sums), 5)))
    wrappers.rank_regions(wrapper)
    return wrapper


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            known = zip(part.column("layout").to_pylist(), part.column("sums").to_pylist())
            texts = ["\n\n".join(wrappers.extract(_ranked(layout, tuple(sums)), wrappers.read_page(page))) if page else ""
                     for (layout, sums), page in zip(known, part.column("html").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page, without menus, notices, adverts, forms, comments and markup.

    Takes ``page_id``, ``url`` and ``html`` (other columns are ignored) and returns one row per
    input row: ``page_id``, ``url``, ``text`` (blocks in page order, with an empty line between) and
    ``n_chars``. White space inside a block counts as one space, and character references are
    decoded. Null and empty pages, and pages without an article text, give an empty text. Pages
    without a host share one wrapper. Repeated rows stay. An empty table gives an empty result.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host(F.col("url")).alias("host"))
    known = saved(host_wrappers(pages), "wrappers")
    return (rows.join(known, "host", "left").drop("host")
            .mapInArrow(_extract, rows.select("page_id", "url", F.lit("").alias("text")).schema)
            .withColumn("n_chars", F.length("text").cast("long")))
