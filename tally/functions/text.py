"""Column expressions for normalizing and splitting text.

Three tokenizers disagree on purpose and must not be merged:

* ``space``: runs of anything but the space character U+0020, case and punctuation
  kept; the plain word count uses it.
* ``punct``: the line is lower-cased and split at space, tab, LF, CR, form feed and
  18 punctuation characters; the frequency ranking uses it. Vertical tabs, other
  Unicode spaces, digits, ``[``, ``/``, ``_`` and non-ASCII letters stay inside tokens.
* ``alpha``: the line is lower-cased and reduced to runs of ASCII ``a``-``z``; the
  inverted index uses it, so ``café`` gives ``caf`` and ``42nd`` gives ``nd``.

Each splits the whole line at maximal runs of separators and drops the empty pieces
that leading and trailing separators leave, so it runs inside whole-stage code
generation with no Python in the loop, and it works on multi-line text too. Splitting
is about twice as fast as extracting every match, and the space mode's one-character
separator avoids the regular-expression engine altogether.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 18 punctuation characters the frequency ranking strips:
# ! " # $ % & ' ( ) * + , - . : ; ? ]

# Java regex class of those characters: the range ! to . covers the first fourteen.
PUNCT_CLASS = r"!-.:;?\]"

# Separator patterns: a token is a maximal run of characters that are not separators.
SPACE_SEPARATOR = " "
PUNCT_SEPARATOR = r"[ \t\n\r\f" + PUNCT_CLASS + r"]+"
ALPHA_SEPARATOR = r"[^a-z]+"

SEPARATORS = {"space": SPACE_SEPARATOR, "punct": PUNCT_SEPARATOR, "alpha": ALPHA_SEPARATOR}

# Modes whose tokens come from the lower-cased line.
LOWERED_MODES = {"punct", "alpha"}


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowered(c: Column | str) -> Column:
    """Lower-case with the Unicode default mapping (locale-independent)."""
    return F.lower(col_of(c))


def depunct(c: Column | str) -> Column:
    """Replace each of the 18 punctuation characters by one space; nothing else changes."""
    return F.regexp_replace(col_of(c), "[" + PUNCT_CLASS + "]", " ")


def letters_only(c: Column | str) -> Column:
    """Keep ASCII a-z, turn every other run into one space, and trim the ends."""
    squeezed = F.regexp_replace(col_of(c), "[^a-z]+", " ")
    return F.regexp_replace(squeezed, "^ | $", "")


def token_array(c: Column | str, mode: str = "punct", separator: str | None = None) -> Column:
    """Array of the tokens of a text column under one of the tokenizer modes.

    ``separator`` overrides the separator pattern (a Java regex matching a run of
    separators); the line is still lower-cased first for the ``punct`` and ``alpha``
    modes. A NULL text gives NULL, which explodes to no rows.
    """
    if mode not in SEPARATORS:
        raise ValueError(f"unknown tokenizer mode {mode!r}; use one of {sorted(SEPARATORS)}")
    text = lowered(c) if mode in LOWERED_MODES else col_of(c)
    return F.array_remove(F.split(text, separator or SEPARATORS[mode]), "")
