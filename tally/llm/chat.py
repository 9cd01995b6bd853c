"""Formatting conversations of typed content parts into training strings.

A turn's content is a list of parts. A visitor flattens them in order: text is escaped, an
image, sound or document leaves a placeholder, its reference and the number of tokens that
the placeholder will expand to. Turns are framed as

    <|im_start|>role<|im_sep|>content<|im_end|>

Control strings inside texts and roles get a backslash behind their first character (one
more where some are there already), so a text can neither end its turn nor start another,
and ``unescape`` restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

_REST = r"(\||/?s>|/?INST\])"
"""What follows the first character of a control string: of this template's marks, and of
the widespread ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``."""

PART = "struct<type:string,text:string,ref:string,units:double>"
"""A content part. ``units`` are image tiles, seconds of sound or document pages."""

TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def text_part(text: Column) -> Column:
    """A list with one text part, for plain conversations."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units"))).cast(f"array<{PART}>")


def _visit(part: Column) -> Column:
    """The string that a part leaves in its turn."""
    kind = part["type"]
    return (F.when(kind.isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), kind, F.lit("|>")))
            .otherwise(escape(F.coalesce(part["text"], F.lit("")))))


def _expanded(part: Column) -> Column:
    """The tokens that a placeholder stands for; a part without units counts as one unit."""
    rate = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        rate = F.when(part["type"] == kind, F.lit(tokens)).otherwise(rate)
    return F.ceil(F.coalesce(part["units"], F.lit(1.0)) * rate).cast("long")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training string per conversation, with the stretches that count for the loss.

    Takes ``conv_id``, ``turn``, ``role`` and ``parts`` (array of ``PART``); other columns
    are ignored. Returns per conversation:

    * ``segments``: (``text``, ``loss``) in order; their texts joined are ``formatted``. Loss
      is set on the content of ``learned_role`` turns, without any mark.
    * ``formatted``: the whole string.
    * ``attachments``: (``type``, ``ref``, ``n_tokens``) for each placeholder, in order.
    * ``attachment_tokens``: what the placeholders expand to altogether.

    Turns are ordered by ``turn``, equal ones by role and content; repeated rows are turns of
    their own. Null roles, texts and part lists count as empty, part types other than text,
    image, audio and document as text, and turns without a conv_id as one conversation.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    turn = turns.select("conv_id", F.struct(
        F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _visit), "").alias("content"),
        F.transform(F.filter(parts, lambda p: p["type"].isin(*TOKENS_PER_UNIT)),
                    lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _expanded(p).alias("n_tokens"))
                    ).alias("attachments")).alias("turn"))

    def segments(t: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)), F.lit(False)),
                       piece(t["content"], t["role"] == learned_role), piece(F.lit(END), F.lit(False)))

    return (turn.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                    F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
            .withColumn("attachment_tokens",
                        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["n_tokens"])))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string as (``role``, ``text``), unescaped; placeholders stay."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, SEPARATOR, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, SEPARATOR, -1), END, 1)).alias("text")))


def read_loss_text(segments: Column) -> Column:
    """All text that counts for the loss, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
