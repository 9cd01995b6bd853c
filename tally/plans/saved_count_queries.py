"""Queries over ``term_count_lines``: the lines of a term-count export saved by an earlier run.

Each line should read ``word-->document<TAB>count``. The document is kept whole,
``-`` and ``>`` included, and a pair saved twice stays two postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import index
from tally.sources.tables import read_table


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    return index.parse_term_count_lines(read_table(spark, root, "term_count_lines"))


def parse_term_count_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(export_file, offset, word, doc, cnt)`` for every valid line."""
    return parsed_lines(spark, root).where("valid").select("export_file", "offset", "word", "doc",
                                                          "cnt")


def term_count_rejects(spark: SparkSession, root: str) -> DataFrame:
    """``(export_file, offset, line)`` for every line that does not parse."""
    return parsed_lines(spark, root).where("NOT valid").select("export_file", "offset", "line")


def postings_from_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(word, postings)`` from the valid saved lines, postings ordered by doc then cnt."""
    return index.postings_from_counts(parsed_lines(spark, root))
