"""Queries over the corpus file listing ``corpus_files`` and the line dump ``corpus_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources import files
from tally.sources.tables import read_table

DEFAULT_ROOT = "/corpus"


def file_inventory(spark: SparkSession, root: str, tree_root: str = DEFAULT_ROOT) -> DataFrame:
    """``(path, name, length)`` of the data files under ``tree_root``."""
    return files.data_files(read_table(spark, root, "corpus_files"), tree_root)


def list_children(spark: SparkSession, root: str, tree_root: str = DEFAULT_ROOT) -> DataFrame:
    """``(name, is_dir)``: direct children of ``tree_root`` that hold data files."""
    return files.children(file_inventory(spark, root, tree_root), tree_root)


def corpus_file_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """``(path, status)`` for files on only one side: ``not_listed`` when dumped but not
    listed, ``not_dumped`` when listed as a data file but absent from the dump."""
    dumped = read_table(spark, root, "corpus_lines").select("path").distinct().withColumn(
        "_d", F.lit(True))
    listing = read_table(spark, root, "corpus_files")
    listed = (listing.where(~F.col("is_dir") & (F.col("length") > 0)).select("path").distinct()
              .withColumn("_l", F.lit(True)))
    both = dumped.join(listed, "path", "full_outer")
    return both.where(F.col("_d").isNull() | F.col("_l").isNull()).select(
        "path", F.when(F.col("_l").isNull(), F.lit("not_listed")).otherwise(F.lit("not_dumped"))
        .alias("status"))
