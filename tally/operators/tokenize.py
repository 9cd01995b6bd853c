"""Turning lines into one row per token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.text import token_array


def tokenize(df: DataFrame, mode: str = "punct", text_col: str = "line",
             keep: list[str] | None = None, out: str = "token",
             with_pos: bool = False, separator: str | None = None) -> DataFrame:
    """One row per token of ``text_col``.

    ``keep`` names the columns carried to each token row (by default all but the text).
    With ``with_pos`` a ``pos`` column gives the 1-based position among the line's tokens.
    Empty and NULL texts give no rows.
    """
    keep = [c for c in df.columns if c != text_col] if keep is None else keep
    tokens = token_array(text_col, mode, separator)
    if with_pos:
        exploded = df.select(*keep, F.posexplode(tokens).alias("_pos", out))
        return exploded.select(*keep, (F.col("_pos") + 1).cast("bigint").alias("pos"), out)
    return df.select(*keep, F.explode(tokens).alias(out))
