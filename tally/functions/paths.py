"""Column expressions over file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.functions.text import col_of


def base_name(c: Column | str) -> Column:
    """Text after the last ``/``: the name that identifies a document."""
    return F.substring_index(col_of(c), "/", -1)


def is_hidden_name(name: Column) -> Column:
    """Hidden files: base names starting with ``_`` or ``.`` (markers, editor swaps)."""
    return name.startswith("_") | name.startswith(".")


def segment(c: Column | str, index: int) -> Column:
    """The ``index``-th segment of an absolute path, 1 being the first after the root.

    ``/corpus/plays/x.txt`` has segment 1 ``corpus`` and segment 2 ``plays``.
    """
    return F.get(F.split(col_of(c), "/"), F.lit(index))


def url_decoded_file_name(c: Column | str) -> Column:
    """Decode the URL-encoded file name Spark reports in ``_metadata.file_name``.

    Spark leaves ``+`` alone while ``url_decode`` would read it as a space, so it is
    protected first.
    """
    return F.url_decode(F.replace(col_of(c), F.lit("+"), F.lit("%2B")))
