"""Folder-to-folder jobs: read text files, compute, write tab-separated text.

Each job checks its paths before it reads anything: an output folder that overlaps an
input is refused before anything is deleted, and jobs that must not replace earlier
results fail when their output folder exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.format import tab_joined, term_key
from tally.functions.numbers import checked_sum, checked_total, floor_div
from tally.functions.paths import segment
from tally.operators import counts, flow, index
from tally.operators.corpus import distinct_places
from tally.operators.stopwords import remove_stopwords
from tally.operators.tokenize import tokenize
from tally.sources import fs
from tally.sources.tables import SCHEMAS
from tally.sources.text import (read_lines, read_lines_with_file, read_stopwords,
                                refuse_overlap, write_lines)


class InvalidInputLine(ValueError):
    """A line that a job running with ``on_error="fail"`` cannot parse."""


def _check_paths(spark: SparkSession, output: str, inputs: list[str], must_be_new: bool) -> None:
    refuse_overlap(spark, output, inputs)
    if must_be_new and fs.exists(spark, output):
        raise FileExistsError(f"output folder {output} already exists")


def _quarantine_dir(spark: SparkSession, quarantine: str | None, output: str, inputs: list[str],
                    on_error: str) -> str | None:
    """Where invalid lines go, refused if it overlaps the input or the output.

    A job that skips invalid lines always keeps them: without a folder of their own they go
    beside the output, to ``<output>-rejects``.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    if quarantine is None and on_error == "skip":
        quarantine = f"{output.rstrip('/')}-rejects"
        if fs.exists(spark, quarantine):
            raise FileExistsError(f"{quarantine} already exists; name a quarantine folder to replace")
    if quarantine is not None:
        refuse_overlap(spark, quarantine, [output, *inputs])
    return quarantine


def word_count_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Count space-separated tokens of every visible text file under ``input_dir``;
    write ``word<TAB>cnt`` lines in byte order of word. Fails if the output exists."""
    _check_paths(spark, output_dir, [input_dir], must_be_new=True)
    toks = tokenize(read_lines(spark, input_dir), mode="space", keep=[], out="word")
    result = counts.count_by(toks, ["word"])
    write_lines(result, output_dir, tab_joined("word", "cnt"), mode="error",
                order=[F.col("word").asc()])
    return result


def word_frequency_job(spark: SparkSession, input_dir: str, output_dir: str,
                       stop_files: tuple[str, ...] = (), min_count: int = 0) -> DataFrame:
    """The frequency ranking: one text file of ``cnt<TAB>word`` lines in rank order,
    replacing an earlier output. A missing stop-word file raises."""
    refuse_overlap(spark, output_dir, [input_dir, *stop_files])
    stops = read_stopwords(spark, *stop_files)
    toks = tokenize(read_lines(spark, input_dir), mode="punct", keep=[], out="token")
    kept = remove_stopwords(toks, stops) if stop_files else toks
    ranked = counts.at_least(counts.count_by(kept, ["token"]).withColumnRenamed("token", "word"),
                             min_count)
    write_lines(ranked, output_dir, tab_joined("cnt", "word"), mode="overwrite",
                order=[F.col("cnt").desc(), F.col("word").asc()], single_file=True)
    return ranked


def _term_counts_of_folder(spark: SparkSession, input_dir: str,
                           stop_files: tuple[str, ...]) -> DataFrame:
    lines = read_lines_with_file(spark, input_dir)
    stops = read_stopwords(spark, *stop_files) if stop_files else None
    return index.term_doc_counts(lines, stops)


def term_doc_counts_job(spark: SparkSession, input_dir: str, output_dir: str,
                        stop_files: tuple[str, ...] = ()) -> DataFrame:
    """Letters-only word counts per file name: ``word-->doc<TAB>cnt`` lines, replacing
    an earlier output. The whole base name is kept as the document."""
    refuse_overlap(spark, output_dir, [input_dir, *stop_files])
    result = _term_counts_of_folder(spark, input_dir, stop_files)
    write_lines(result, output_dir, F.concat(term_key("word", "doc"), F.lit("\t"),
                                             F.col("cnt").cast("string")),
                mode="overwrite", order=[F.col("word"), F.col("doc")])
    return result


def inverted_index_job(spark: SparkSession, input_dir: str, output_dir: str,
                       stop_files: tuple[str, ...] = ()) -> DataFrame:
    """The inverted index: ``word<TAB>`` then ``doc-->cnt `` per posting, lines in byte
    order of word, replacing an earlier output."""
    refuse_overlap(spark, output_dir, [input_dir, *stop_files])
    idx = index.collect_postings(_term_counts_of_folder(spark, input_dir, stop_files))
    write_lines(index.index_lines(idx), output_dir, "line", mode="overwrite",
                order=[F.col("word").asc()])
    return idx


def postings_from_counts_job(spark: SparkSession, input_dir: str, output_dir: str,
                             quarantine_dir: str | None = None,
                             on_error: str = "skip") -> DataFrame:
    """The index from saved ``word-->doc<TAB>count`` files. Invalid lines go to
    ``quarantine_dir`` (``on_error="skip"``) or fail the job before anything is written
    (``on_error="fail"``)."""
    refuse_overlap(spark, output_dir, [input_dir])
    quarantine_dir = _quarantine_dir(spark, quarantine_dir, output_dir, [input_dir], on_error)
    raw = read_lines_with_file(spark, input_dir).select(F.col("path").alias("export_file"), "line")
    parsed = index.parse_term_count_lines(raw)
    if on_error == "fail":
        bad = parsed.where("NOT valid").select("export_file", "line").limit(1).collect()
        if bad:
            raise InvalidInputLine(f"invalid term-count line in {bad[0]['export_file']}: "
                                   f"{bad[0]['line']!r}")
    idx = index.postings_from_counts(parsed)
    write_lines(index.index_lines(idx), output_dir, "line", mode="overwrite",
                order=[F.col("word").asc()])
    if quarantine_dir is not None:
        parsed.where("NOT valid").select("export_file", "line").write.mode(
            "overwrite").parquet(quarantine_dir)
    return idx


def flow_sum_job(spark: SparkSession, input_dir: str, output_dir: str,
                 quarantine_dir: str | None = None, keep_empty: bool = False,
                 on_error: str = "skip") -> DataFrame:
    """Traffic totals per phone from raw log files: ``phone<TAB>up<TAB>down<TAB>total``
    lines in byte order of phone. Fails if the output exists. Unusable lines go to
    ``quarantine_dir`` with their reason, or with ``on_error="fail"`` the first one
    fails the job before any output folder is created."""
    _check_paths(spark, output_dir, [input_dir], must_be_new=True)
    quarantine_dir = _quarantine_dir(spark, quarantine_dir, output_dir, [input_dir], on_error)
    raw = read_lines_with_file(spark, input_dir).select(F.col("path").alias("log_file"), "line")
    parsed = flow.parse_flow(raw, keep_empty=keep_empty)
    if on_error == "fail":
        bad = parsed.where("NOT valid").select("log_file", "line").limit(1).collect()
        if bad:
            raise InvalidInputLine(f"invalid log line in {bad[0]['log_file']}: {bad[0]['line']!r}")
    totals = flow.sum_traffic(parsed.where("valid"), ["phone"])
    write_lines(totals, output_dir, tab_joined("phone", "up_flow", "down_flow", "total_flow"),
                mode="error", order=[F.col("phone").asc()])
    if quarantine_dir is not None:
        rejects = parsed.select("log_file", "line", flow.reject_reason(
            F.col("n_fields"), F.col("up_flow"), F.col("down_flow")).alias("reason"))
        rejects.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_dir)
    return totals


def flow_log_parsed_job(spark: SparkSession, log_table: str, output_dir: str) -> DataFrame:
    """Read a folder of raw log rows ``(log_file, offset, arrived, line)`` with its declared
    schema and write the typed table by field position, replacing an earlier one."""
    refuse_overlap(spark, output_dir, [log_table])
    raw = spark.read.schema(SCHEMAS["flow_log"]).parquet(log_table)
    typed = flow.parsed_log(raw)
    typed.write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def flow_log_load_job(spark: SparkSession, log_table: str, output_dir: str, quarantine_dir: str) -> DataFrame:
    """Load raw log rows ``(log_file, offset, arrived, line)``, each re-sent text only once.

    Writes the loaded lines as a table of phone, upstream, downstream and total traffic with the place of
    each, and the unusable lines with place, text and reason to ``quarantine_dir``. Returns the balance of
    each UTC day of arrival: all ``lines`` are ``rejected``, ``resent`` or ``loaded``. Folders that overlap
    each other or the input are refused before anything is written; existing ones are replaced.
    """
    refuse_overlap(spark, output_dir, [log_table])
    refuse_overlap(spark, quarantine_dir, [log_table, output_dir])
    raw = spark.read.schema(SCHEMAS["flow_log"]).parquet(log_table)
    parsed = flow.parse_flow(raw)
    flow.first_deliveries(parsed).write.mode("overwrite").parquet(output_dir)
    flow.flow_rejects(raw).write.mode("overwrite").parquet(quarantine_dir)

    day = F.date_from_unix_date(floor_div(F.unix_micros("arrived"), 86_400_000_000).cast("int")).alias("day")
    places = distinct_places(parsed.select(*flow.PLACE, "arrived", "valid"), flow.PLACE)
    lines = places.groupBy(day).agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("rejected"))
    loaded = spark.read.parquet(output_dir).groupBy(day).agg(
        F.count(F.lit(1)).alias("loaded"), checked_sum("up_flow").alias("up_flow"), checked_sum("down_flow").alias("down_flow"))
    balance = lines.join(loaded, "day", "left").fillna(0)
    return balance.select("day", "lines", "rejected", (F.col("lines") - F.col("rejected") - F.col("loaded")).alias("resent"),
                          "loaded", "up_flow", "down_flow", checked_total("up_flow", "down_flow").alias("total_flow"))


def word_count_by_collection_job(spark: SparkSession, input_dir: str,
                                 output_dir: str) -> DataFrame:
    """Space-separated word counts per collection (the first folder below ``input_dir``),
    written as ``word<TAB>cnt`` lines under one folder per collection."""
    refuse_overlap(spark, output_dir, [input_dir])
    root = fs.qualified(spark, input_dir).rstrip("/")
    lines = read_lines_with_file(spark, input_dir)
    rel = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    coll = lines.withColumn("collection", segment(rel, 1))
    toks = tokenize(coll, mode="space", keep=["collection"], out="word")
    result = counts.count_by(toks, ["collection", "word"])
    write_lines(result, output_dir, tab_joined("word", "cnt"), mode="overwrite",
                partition_by=["collection"])
    return result


JOBS = {
    "word_count": word_count_job,
    "word_frequency": word_frequency_job,
    "term_doc_counts": term_doc_counts_job,
    "inverted_index": inverted_index_job,
    "postings_from_counts": postings_from_counts_job,
    "flow_sum": flow_sum_job,
    "word_count_by_collection": word_count_by_collection_job,
    "flow_log_parsed": flow_log_parsed_job,
    "flow_log_load": flow_log_load_job,
}
