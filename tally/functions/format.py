"""Renderers for the text formats the jobs write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.functions.text import col_of

TERM_KEY_SEPARATOR = "-->"


def term_key(word: Column | str, doc: Column | str) -> Column:
    """``word-->doc``, the packed key of a term count."""
    return F.concat(col_of(word), F.lit(TERM_KEY_SEPARATOR), col_of(doc))


def postings_text(postings: Column | str) -> Column:
    """Each posting as ``doc-->cnt`` followed by one space, so the text ends in a space."""
    return F.array_join(
        F.transform(col_of(postings),
                    lambda p: F.concat(p["doc"], F.lit(TERM_KEY_SEPARATOR),
                                       p["cnt"].cast("string"), F.lit(" "))),
        "")


def tab_joined(*cols: Column | str) -> Column:
    """Columns rendered as one tab-separated line, with no quoting."""
    return F.concat_ws("\t", *[col_of(c).cast("string") for c in cols])
