"""The operators over a folder of tables (``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings``).

Each query runs one operator over all rows and reduces its output to counts and digests,
which are small to keep and easy to compare between runs. Tokenizer files are read on the
driver, from the folder in ``TOKENIZER_DIR`` unless one is given, and travel with the tasks.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (chat, decontaminate, near_dedup, packing, page_text, pii, secrets, substring_dedup, token_count, toxicity,
                       whitening)
from tally.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def held_out() -> Column:
    """Every fifth document by hash is kept from training, to measure accuracy on."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def train_on_labels(spark: SparkSession, tables: str) -> toxicity.Model:
    """The toxicity network fitted on the labelled documents that are not held out."""
    return toxicity.train_toxicity(read_table(spark, tables, "documents"),
                                   read_table(spark, tables, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score and prediction of every document, and whether it was held out of training."""
    scores = toxicity.score_toxicity(read_table(spark, tables, "documents"), train_on_labels(spark, tables))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers and names."""
    return decontaminate.benchmark_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """A count for each fixed kind, a digest of their spans, and all spans as text."""
    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(_spans_text(of(*kinds)), 256).alias("base_sha256"), _spans_text(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets of every document."""
    return _span_digests(secrets.scan_secrets(read_table(spark, tables, "documents")), secrets.KINDS[:3])


def token_counts(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The tokens of every document under a 32,000-piece vocabulary."""
    return token_count.count_tokens(read_table(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model", folder))


def packed_sequences(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_sequences(read_table(spark, tables, "documents"),
                                  tokenizer_file("word_bpe_49k.json", folder).decode())


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """The personal data of every document."""
    return _span_digests(pii.find_personal_data(read_table(spark, tables, "documents")), pii.KINDS[:4])


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations (``conv_id``, ``turn``, ``role``, ``text``) formatted and read back.

    The digests are taken from the formatted output, so they match the input only if the
    format lost nothing.
    """
    parts = turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"))
    read = chat.format_conversations(parts).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("segments")).alias("loss_text"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def repeated_passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 35 words that repeat anywhere."""
    left = substring_dedup.remove_repeated_passages(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(read_table(spark, tables, "pages"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first 32 whitened coordinates of every embedding, on a grid of 1/64 whose numbers are all positive."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", whitening.on_grid(F.col("embedding"), 64, 1_000_000).alias("vector"))
    return whitening.whiten(vectors)
