"""Strict integer parsing and overflow-checked sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.functions.text import col_of

# An integer as the log and export formats write it: optional sign, then ASCII digits.
# No padding, no decimal point, no exponent.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

INT64_MAX = 9223372036854775807
INT32_MAX = 2147483647


def parse_int64(c: Column | str) -> Column:
    """The value of a strictly written 64-bit integer, else NULL.

    Spark's own cast would accept surrounding blanks, so the text is checked against
    ``INTEGER_TEXT`` first; ``try_cast`` then turns values beyond 64 bits into NULL.
    """
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def floor_div(c: Column | str, d: int) -> Column:
    """``c`` divided by the positive integer ``d``, rounded down, as BIGINT.

    ``floor(c / d)`` divides in double precision, which is inexact past 2^53: a time
    just before a bucket boundary can round into the next bucket. The quotient is taken
    as a decimal instead, which Spark keeps to 18 fractional digits. A quotient below an
    integer is below it by at least ``1/d``, more than rounding at 18 digits can move it
    for any ``d`` under 10^18, so the floor is exact over the whole 64-bit range. ``c``
    is referenced once, which matters when it stands for a parsed field inside a filter.
    """
    return F.floor(col_of(c).cast("decimal(20,0)") / F.lit(d).cast("decimal(20,0)")).cast("bigint")


def fit_int64(wide: Column) -> Column:
    """A whole decimal as BIGINT; the job fails if it does not fit, in any arithmetic mode."""
    return F.when(wide.between(-INT64_MAX - 1, INT64_MAX), wide.cast("bigint")).when(
        wide.isNotNull(), F.raise_error(F.lit("overflow: sum exceeds the signed 64-bit range")).cast("bigint"))


def checked_sum(c: Column | str) -> Column:
    """Sum of a BIGINT column that fails the job instead of wrapping past 64 bits.

    It is taken as a wide decimal and checked once at the end, so the order of large
    addends of both signs does not matter.
    """
    return fit_int64(F.sum(col_of(c).cast("decimal(38,0)")))


def checked_total(a: str, b: str) -> Column:
    """Two BIGINT columns added, under the same check."""
    return fit_int64(F.col(a).cast("decimal(20,0)") + F.col(b).cast("decimal(20,0)"))
