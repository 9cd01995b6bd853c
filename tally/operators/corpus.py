"""Preparing raw corpus lines: de-duplication, hidden files and document names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.paths import base_name, is_hidden_name, segment

BLOCK_BITS = 20

TASK_CHARS = 4_000_000
"""Characters of text for one task of the jobs that hold several rows for each word."""


def text_tasks(raw: DataFrame, text_col: str = "line") -> int:
    """Tasks among which to deal the text of ``raw``, so that the memory of one does not grow with the corpus."""
    return 1 + (raw.agg(F.sum(F.length(text_col))).first()[0] or 0) // TASK_CHARS


def distinct_places(df: DataFrame, keys: tuple[str, ...], tasks: int | None = None) -> DataFrame:
    """One row per place (for example ``(path, offset)``).

    Re-ingested copies agree in every column, so a distinct over all columns keeps
    exactly one row per place. Unlike ``dropDuplicates(keys)``, which carries the other
    columns through ``first()`` and falls back to a sort-based aggregate for strings,
    this is a hash aggregate. Rows are first hash-partitioned by the place, which
    spreads evenly even when one file holds a large share of the rows; the distinct then
    needs no second shuffle, and later per-line steps (windows over a line's tokens)
    find their rows already together. ``tasks`` sets the number of partitions.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"place columns {missing} are not in {df.columns}")
    return (df.repartition(tasks, *keys) if tasks else df.repartition(*keys)).distinct()


def with_doc(df: DataFrame, path_col: str = "path", doc_col: str = "doc") -> DataFrame:
    """Add the document name: the base name of the path, exactly as written."""
    return df.withColumn(doc_col, base_name(path_col))


def visible(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Drop rows of hidden files (base name starting with ``_`` or ``.``)."""
    return df.where(~is_hidden_name(base_name(path_col)))


def distinct_lines_by_block(df: DataFrame) -> DataFrame:
    """One row per ``(path, offset)``, with the lines of each megabyte of a file in one task.

    Counts per file then add up almost fully before their shuffle, and a large file is still spread.
    """
    block = F.shiftright("offset", BLOCK_BITS)
    return df.withColumn("_block", block).repartition("path", "_block").distinct().drop("_block")


def corpus_lines(raw: DataFrame, keep_null: bool = False, dedupe: bool = True, by_block: bool = False,
                 tasks: int | None = None) -> DataFrame:
    """The lines the text jobs read: visible files, one row per ``(path, offset)``.

    NULL (unreadable) lines are dropped unless ``keep_null``. Filters run before the
    de-duplication so that fewer rows cross the shuffle. ``by_block`` keeps neighbouring lines together.
    """
    df = visible(raw.select("path", "offset", "line"))
    if not keep_null:
        df = df.where(F.col("line").isNotNull())
    if dedupe:
        return distinct_lines_by_block(df) if by_block else distinct_places(df, ("path", "offset"), tasks)
    return df


def with_collection(df: DataFrame, path_col: str = "path", out: str = "collection") -> DataFrame:
    """Add the collection: the second segment of the path (``/corpus/plays/x`` gives ``plays``)."""
    return df.withColumn(out, segment(path_col, 2))
