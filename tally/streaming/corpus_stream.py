"""Keeping corpus results current as new input lands.

* ``start_word_counts``: a Structured Streaming job over folders of line-dump files.
* ``merge_index_batch``: merges one delivery of whole files into a stored inverted
  index, replacing what earlier deliveries of the same paths contributed.
* ``merge_flow_days``: merges landing days of log lines into per-phone, per-day totals.

A line-dump file holds one corpus line per text line: ``path<TAB>offset<TAB>text``,
with no third field for an unreadable (NULL) line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.numbers import checked_sum, checked_total, floor_div
from tally.operators import corpus, flow, index
from tally.operators.counts import count_by
from tally.operators.stopwords import remove_stopwords
from tally.operators.tokenize import tokenize
from tally.streaming.keyed_table import KeyedTable

COUNTS_SCHEMA = "word string, cnt bigint"
INDEX_SCHEMA = "path string, word string, doc string, cnt bigint"
DAY_TOTALS_SCHEMA = "phone string, day date, up_flow bigint, down_flow bigint, total_flow bigint"


def dump_line(path: str = "path", offset: str = "offset", line: str = "line") -> F.Column:
    """Render a corpus line in the line-dump format."""
    return F.concat_ws("\t", F.col(path), F.col(offset).cast("string"), F.col(line))


def dump_stream(spark: SparkSession, dump_dir: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """``(path, offset, line)`` rows of the line-dump files landing under ``dump_dir``."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    parts = F.split(F.col("value"), "\t", 3)
    return reader.load(dump_dir).select(F.get(parts, 0).alias("path"),
                                        F.get(parts, 1).cast("bigint").alias("offset"),
                                        F.get(parts, 2).alias("line"))


def start_word_counts(spark: SparkSession, dump_dir: str, checkpoint_dir: str, counts_dir: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Space-separated word counts, merged into the keyed table at ``counts_dir`` after
    each batch.

    A ``(path, offset)`` seen before, in this batch, an earlier one or before a restart,
    is dropped by streaming de-duplication, whose seen keys are kept in the checkpoint
    with the running counts.
    """
    lines = corpus.visible(dump_stream(spark, dump_dir, max_files_per_trigger)).where(
        F.col("line").isNotNull()).dropDuplicates(["path", "offset"])
    words = tokenize(lines, mode="space", keep=[], out="word")
    counts = count_by(words, ["word"])
    table = KeyedTable(spark, counts_dir, COUNTS_SCHEMA, ["word"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.merge(batch)
        finally:
            batch.unpersist()

    writer = (counts.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_word_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    return KeyedTable(spark, counts_dir, COUNTS_SCHEMA, ["word"]).read()


def index_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, INDEX_SCHEMA, ["path"])


def merge_index_batch(spark: SparkSession, table_dir: str, delivery: DataFrame,
                      stop_words: DataFrame | None) -> None:
    """Merge one delivery of corpus lines ``(path, offset, line)`` of whole files.

    The stored rows are term counts per path; every path of the delivery loses its
    earlier rows, so re-delivering a file replaces it and merging the same delivery
    twice changes nothing.
    """
    lines = corpus.with_doc(corpus.corpus_lines(delivery))
    tokens = tokenize(lines, mode="alpha", keep=["path", "doc"], out="word")
    if stop_words is not None:
        tokens = remove_stopwords(tokens, stop_words, token_col="word")
    per_path = count_by(tokens, ["path", "word", "doc"])
    index_table(spark, table_dir).merge(per_path, replaced_keys=delivery.select("path"))


def read_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(word, postings)`` of the stored index: counts of a document's paths added up."""
    stored = index_table(spark, table_dir).read()
    per_doc = stored.groupBy("word", "doc").agg(F.sum("cnt").alias("cnt"))
    return index.collect_postings(per_doc)


def day_totals_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, DAY_TOTALS_SCHEMA, ["day"])


def merge_flow_days(spark: SparkSession, table_dir: str, raw: DataFrame) -> None:
    """Merge log rows ``(log_file, offset, arrived, line)`` of whole landing days.

    Each day (UTC date of ``arrived``) present in ``raw`` replaces that day's stored
    per-phone totals, so re-running a day never adds it twice, and a day that comes back
    without a valid line loses its totals.
    """
    day_ms = floor_div(F.unix_micros("arrived"), 86_400_000_000)
    raw = raw.withColumn("day", F.date_from_unix_date(day_ms.cast("int")))
    lines = flow.valid_lines(raw,
                             columns=["phone", "day", "up_flow", "down_flow"])
    sums = lines.groupBy("phone", "day").agg(checked_sum("up_flow").alias("up_flow"),
                                             checked_sum("down_flow").alias("down_flow"))
    day_totals_table(spark, table_dir).merge(
        sums.withColumn("total_flow", checked_total("up_flow", "down_flow")),
        replaced_keys=raw.select("day"))


def read_day_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return day_totals_table(spark, table_dir).read()
