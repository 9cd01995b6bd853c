"""SequenceFile storage of (text, 32-bit integer) pairs, the format of saved word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.numbers import INT32_MAX
from tally.session import scratch_path

TEXT_CLASS = "org.apache.hadoop.io.Text"
INT_CLASS = "org.apache.hadoop.io.IntWritable"


class CountTooLarge(ValueError):
    """A count that does not fit the 32-bit integers of the pair format."""


def write_counts_sequence_file(df: DataFrame, path: str, key_col: str = "word",
                               count_col: str = "cnt") -> None:
    """Store ``(key, count)`` rows as a SequenceFile of (Text, IntWritable) pairs.

    Counts beyond 2^31 - 1 fail the write before anything is stored at ``path``. The counts
    are saved below the checkpoint folder for this check, so they are computed once. The pairs are
    written through the RDD API, the only SequenceFile writer PySpark offers; only the
    aggregated counts take that path.
    """
    stored = scratch_path(df.sparkSession, "counts")
    df.select(key_col, count_col).write.parquet(stored)
    df = df.sparkSession.read.parquet(stored)
    too_big = df.where(F.col(count_col) > INT32_MAX).select(key_col, count_col).limit(1).collect()
    if too_big:
        raise CountTooLarge(f"count {too_big[0][count_col]} of {too_big[0][key_col]!r} "
                            "does not fit a 32-bit integer")
    pairs = df.select(F.col(key_col).cast("string"), F.col(count_col).cast("int")).rdd.map(tuple)
    pairs.saveAsNewAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass=TEXT_CLASS, valueClass=INT_CLASS)


def read_counts_sequence_file(spark: SparkSession, path: str, key_col: str = "word",
                              count_col: str = "cnt") -> DataFrame:
    """Read (Text, IntWritable) pairs back as ``(key, count)`` with a BIGINT count."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT_CLASS, INT_CLASS)
    return spark.createDataFrame(rdd, f"{key_col} string, {count_col} int").withColumn(
        count_col, F.col(count_col).cast("bigint"))
