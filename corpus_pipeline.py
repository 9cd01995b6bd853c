"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before it kept. Toxic documents go, one document of each
group of near-duplicates stays, documents that hold benchmark items go, secrets are cut
out of the texts, and what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.decontaminate import benchmark_leaks
from tally.llm.near_dedup import near_duplicates
from tally.llm.packing import pack_sequences
from tally.llm.queries import tokenizer_file, train_on_labels
from tally.llm.secrets import remove_secrets
from tally.llm.tables import saved
from tally.llm.toxicity import keep_clean
from tally.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labelled ones, does not reject."""
    return keep_clean(docs, train_on_labels(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The smallest doc_id of each group; a repeated doc_id stays once. Rows without an id stay."""
    groups = saved(near_duplicates(docs).select("doc_id", "kept"), "near-duplicates")
    kept = docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(
            kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def cut_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced and ``n_chars`` counted anew."""
    return remove_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return pack_sequences(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", cut_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read back by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
