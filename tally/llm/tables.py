"""Intermediate tables of the text operators, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tally.session import scratch_path


def saved(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage: a lost executor costs only the tasks it was running, and a
    result used twice is computed once. The files stay until the checkpoint folder is
    cleaned, because the returned DataFrame reads them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
