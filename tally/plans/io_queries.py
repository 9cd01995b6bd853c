"""Queries that write results to files and read them back through the sources.

Their scratch folders are new folders below the session's checkpoint folder unless a
folder is given, and a folder made only for the round trip is removed afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.format import tab_joined, term_key
from tally.operators import corpus, counts, index
from tally.plans import text_queries
from tally.session import scratch_path
from tally.sources import fs
from tally.sources.files import export_files as write_export
from tally.sources.files import read_export
from tally.sources.sequence import read_counts_sequence_file, write_counts_sequence_file
from tally.sources.tables import read_table
from tally.sources.text import read_numbered_lines, write_lines



def _rank_order() -> list:
    return [F.col("cnt").desc(), F.col("word").asc()]


def text_output_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(line_no, line)``: the frequency ranking written as one ordered text file of
    ``cnt<TAB>word`` lines, read back with each line's position."""
    out_dir = out_dir or scratch_path(spark, "ranking")
    ranking = text_queries.word_frequency_counts(spark, root)
    write_lines(ranking, out_dir, tab_joined("cnt", "word"), mode="overwrite", order=_rank_order(),
                single_file=True)
    return read_numbered_lines(spark, out_dir)


def word_frequency_via_sequence_file(spark: SparkSession, root: str,
                                     out_dir: str | None = None) -> DataFrame:
    """``(rank, cnt, word)``: stage one stores the counts as a SequenceFile of
    (text, 32-bit integer) pairs; stage two reads them back, ranks them and writes one
    text file of ``cnt<TAB>word`` lines. The intermediate folder is removed afterwards.
    """
    out_dir = out_dir or scratch_path(spark, "ranking")
    stage = scratch_path(spark, "counts-seq")
    write_counts_sequence_file(text_queries.word_frequency_counts(spark, root), stage)
    stored = read_counts_sequence_file(spark, stage)
    write_lines(stored, out_dir, tab_joined("cnt", "word"), mode="overwrite", order=_rank_order(),
                single_file=True)
    # The ranking is read back from the written text file, so the staged pairs can go.
    fs.delete_tree(spark, stage)
    back = spark.read.text(out_dir).select(F.split("value", "\t", 2).alias("p"))
    parsed = back.select(F.col("p")[0].cast("bigint").alias("cnt"), F.col("p")[1].alias("word"))
    return counts.rank_by_count(parsed).select("rank", "cnt", "word")


def export_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(collection, line)``: visible corpus lines exported as text files under one
    folder per collection, replacing an earlier export, and read back."""
    out_dir = out_dir or scratch_path(spark, "export")
    lines = corpus.with_collection(corpus.corpus_lines(read_table(spark, root, "corpus_lines")))
    write_export(lines, out_dir, "collection", "line", mode="overwrite")
    return read_export(spark, out_dir, "collection")


def term_count_export_roundtrip(spark: SparkSession, root: str,
                                out_dir: str | None = None) -> DataFrame:
    """``(word, doc, cnt)``: the term counts written as ``word-->doc<TAB>cnt`` lines, read
    back and unpacked by the saved-count parser; equal to the counts themselves."""
    out_dir = out_dir or scratch_path(spark, "term-counts")
    counted = text_queries.term_counts(spark, root)
    write_lines(counted, out_dir, F.concat(term_key("word", "doc"), F.lit("\t"),
                                           F.col("cnt").cast("string")), mode="overwrite")
    back = spark.read.text(out_dir).select(F.col("value").alias("line"))
    return index.parse_term_count_lines(back).where("valid").select("word", "doc", "cnt")
