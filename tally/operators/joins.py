"""Join helpers for a small side whose size Spark checks before broadcasting it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def anti_join_small(big: DataFrame, small: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``big`` with no match in ``small``.

    No broadcast hint is given: Spark broadcasts ``small`` when its estimated size
    (for a list read from files, at most the size of those files) is under
    ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution does the same from
    the measured size at run time. The anti-join then filters each task's rows before
    any shuffle; a side beyond the threshold is joined by shuffling both sides instead.
    """
    return big.join(small, on, "left_anti")


def semi_join_small(big: DataFrame, small: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``big`` with a match in ``small``; broadcast as for ``anti_join_small``."""
    return big.join(small, on, "left_semi")
