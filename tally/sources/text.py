"""Text sources and sinks: folders of text files in, tab-separated lines out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.paths import url_decoded_file_name
from tally.session import checkpoint_root
from tally.sources import fs

SAVE_MODES = ("overwrite", "error", "errorifexists", "append", "ignore")


def decoded(value: Column) -> Column:
    """The line as UTF-8 text, with each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the text files under ``path``, searched recursively.

    Spark's file listing skips files and folders whose names start with ``_`` or ``.``,
    so markers and hidden files are never read. Lines end at LF, CR or CRLF.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("recursiveFileLookup", "true").text(paths).select(
        decoded(F.col("value")).alias("line"))


def read_lines_with_file(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(path, doc, line)``: each line tagged with its file's full path and base name.

    The base name is decoded from the URL form Spark reports, so spaces, ``+`` and ``%``
    come back exactly as written.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("recursiveFileLookup", "true").text(paths)
    return raw.select(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"),
                                             F.lit("%2B"))).alias("path"),
                      url_decoded_file_name(F.col("_metadata.file_name")).alias("doc"),
                      decoded(F.col("value")).alias("line"))


def read_stopwords(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per distinct line of the stop-word files, taken exactly as written.

    A missing or unreadable file raises: Spark checks that every path exists before
    planning the read.
    """
    if not paths:
        return spark.createDataFrame([], "word string")
    return spark.read.text(list(paths)).select(F.col("value").alias("word")).distinct()


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` for a text file, numbered from 1 in file order.

    Each task reads one split of the file in order, so a row's number is the number of
    rows in earlier splits plus its position in its own split; the per-split counts
    are one small aggregate.
    """
    raw = spark.read.text(path).select(F.col("value").alias("line"),
                                       F.monotonically_increasing_id().alias("_id"))
    split = F.shiftright(F.col("_id"), 33)
    sizes = raw.groupBy(split.alias("_split")).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_split", F.coalesce(F.sum("_n").over(
        Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_start"))
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (raw.join(F.broadcast(starts), split == F.col("_split"))
            .select((F.col("_start") + local + 1).cast("bigint").alias("line_no"), "line"))


def refuse_overlap(spark: SparkSession, output: str, inputs: list[str]) -> None:
    """Raise before anything is written or deleted if the output overlaps an input."""
    for src in inputs:
        if fs.overlaps(spark, output, src):
            raise ValueError(f"output folder {output} overlaps input {src}")


def write_lines(df: DataFrame, path: str, line: Column | str, mode: str = "error",
                order: list[Column] | None = None, single_file: bool = False,
                partition_by: list[str] | None = None) -> None:
    """Write one text line per row, with no header, quoting or trimming.

    ``order`` sorts the rows first: a range-partitioned sort, so part files follow one
    another in order. ``single_file`` gathers the sorted rows into one file, keeping the
    order: the ranges are sorted in parallel and saved as a checkpoint under the shared
    checkpoint folder, and one task then only reads them back in range order and writes
    the file, instead of also sorting every range itself. ``partition_by`` writes one
    folder per value of those columns.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    text = F.col(line) if isinstance(line, str) else line
    out = df.orderBy(*order) if order else df
    out = out.select(text.alias("value"), *[F.col(c) for c in (partition_by or [])])
    if single_file:
        if order:
            checkpoint_root(out.sparkSession)
            out = out.checkpoint()
        out = out.coalesce(1)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
