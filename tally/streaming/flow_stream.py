"""Structured Streaming jobs over gateway log files as they land.

Both jobs read a folder of log files with Spark's file stream source: each file is
processed once, in order of modification time, and the checkpoint records which files
are done, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.numbers import fit_int64, floor_div
from tally.operators import flow
from tally.sources import fs
from tally.streaming.keyed_table import KeyedTable

# Sums are kept as wide decimals: one that is too large for now may fit again after later lines.
TOTALS_SCHEMA = "phone string, up_flow decimal(38), down_flow decimal(38)"
WINDOW_SCHEMA = ("phone string, window_start timestamp, up_flow bigint, down_flow bigint, "
                 "total_flow bigint, lines bigint")
OPEN_SCHEMA = "phone string, start_ms bigint, up_flow decimal(38), down_flow decimal(38), lines bigint, closed boolean"
WINDOW_STATE = "_windows.json"
SUMS_STATE = "_sums.json"
HOUR_MS = 3_600_000

MAX_FILES = 1000
"""Log files in one batch of the hourly windows."""

MAX_SUMS = 16
"""A batch that would leave the sums of more batches than this in the checkpoint adds them up."""


def log_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None,
               *more: Column) -> DataFrame:
    """``(log_file, line)`` rows of the log files landing under ``log_dir``, with ``more`` columns."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(log_dir).select(F.col("_metadata.file_path").alias("log_file"),
                                       F.col("value").alias("line"), *more)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")


def _wide_sums() -> list[Column]:
    return [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("up_flow", "down_flow")]


def _fitted_sums() -> list[Column]:
    """Both sums and their total as BIGINT; the job fails if one does not fit."""
    return [fit_int64(F.col("up_flow")).alias("up_flow"), fit_int64(F.col("down_flow")).alias("down_flow"),
            fit_int64(F.col("up_flow") + F.col("down_flow")).alias("total_flow")]


def _added_up(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The sums of several batches as one row per phone."""
    return spark.read.schema(TOTALS_SCHEMA).parquet(*folders).groupBy("phone").agg(*_wide_sums())


def start_flow_totals(spark: SparkSession, log_dir: str, checkpoint_dir: str, totals_dir: str,
                      quarantine_dir: str, keep_empty: bool = False,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Keep per-phone totals up to date as log files land.

    The running sums lie in ``checkpoint_dir``, as the sums of each batch. After each batch the
    phones that it names are merged into the keyed table at ``totals_dir`` with their sums over
    all batches, so a batch replayed after a failure leaves the table as one run would. Unusable
    lines are appended to a Parquet quarantine by a second query with its own checkpoint.
    """
    parsed = flow.parse_flow(log_stream(spark, log_dir, max_files_per_trigger),
                             keep_empty=keep_empty)
    table = KeyedTable(spark, totals_dir, TOTALS_SCHEMA, ["phone"])
    pointer = f"{checkpoint_dir}/{SUMS_STATE}"

    def add(batch: DataFrame, batch_id: int) -> None:
        text = fs.read_small_text(spark, pointer)
        state = json.loads(text) if text else {"batch": -1, "sums": []}
        if state["batch"] >= batch_id:  # stored before a stop that came ahead of Spark's own commit
            return
        current = f"{checkpoint_dir}/sums/{batch_id}-{uuid.uuid4().hex[:8]}"
        batch.groupBy("phone").agg(*_wide_sums()).write.parquet(current)
        sums = [*state["sums"], current]
        named = spark.read.schema(TOTALS_SCHEMA).parquet(current).select("phone")
        table.merge(_added_up(spark, sums).join(named, "phone", "left_semi"))
        if len(sums) > MAX_SUMS:
            combined = f"{checkpoint_dir}/sums/{batch_id}-{uuid.uuid4().hex[:8]}"
            _added_up(spark, sums).write.parquet(combined)
            sums = [combined]
        fs.replace_pointer(spark, pointer, json.dumps({"batch": batch_id, "sums": sums}))

    valid = parsed.where("valid").select("phone", "up_flow", "down_flow")
    totals_q = _trigger(valid.writeStream.foreachBatch(add)
                        .option("checkpointLocation", f"{checkpoint_dir}/running-totals"), available_now)
    rejects = parsed.select("log_file", "line", flow.reject_reason(
        F.col("n_fields"), F.col("up_flow"), F.col("down_flow")).alias("reason")).where(
        F.col("reason").isNotNull())
    quarantine_q = _trigger(rejects.writeStream.format("parquet").outputMode("append")
                            .option("path", quarantine_dir)
                            .option("checkpointLocation", f"{checkpoint_dir}/quarantine"),
                            available_now)
    return [totals_q.start(), quarantine_q.start()]


def read_flow_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """``(phone, up_flow, down_flow, total_flow)``; a sum beyond signed 64 bits fails the read."""
    return KeyedTable(spark, totals_dir, TOTALS_SCHEMA, ["phone"]).read().select("phone", *_fitted_sums())


def _delay_millis(spark: SparkSession, delay: str) -> int:
    return spark.range(1).select(F.unix_millis(F.timestamp_millis(F.lit(0)) + F.expr(f"INTERVAL {delay}"))).first()[0]


def _newest_before(events: DataFrame, newest: int | None) -> DataFrame:
    """``(log_file, before)``: the largest event time of all files that landed before each file of a batch.

    ``newest`` is that of earlier batches. The window meets one row per file, and a batch has a bounded number of files.
    """
    files = events.groupBy("log_file", "landed").agg(F.max("event_ms").alias("largest"))
    earlier = Window.orderBy("landed", "log_file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("log_file", F.greatest(F.max("largest").over(earlier), F.lit(newest).cast("bigint")).alias("before"))


def start_hourly_windows(spark: SparkSession, log_dir: str, checkpoint_dir: str, output_dir: str,
                         delay: str = "2 hours", max_files_per_trigger: int | None = MAX_FILES,
                         available_now: bool = True) -> StreamingQuery:
    """Per-phone traffic in hourly event-time windows, emitted once per window.

    The watermark of a log file trails the largest event time of all files before it by ``delay``;
    lines of windows that it has closed are dropped. The result does not depend on how many files a
    batch takes. A window is written below ``output_dir`` once the watermark passes its end. Open
    windows and the largest event time live in the checkpoint, so a restart continues with both.
    """
    lag = _delay_millis(spark, delay)
    landed = F.col("_metadata.file_modification_time")
    parsed = flow.parse_flow(log_stream(spark, log_dir, max_files_per_trigger, landed.alias("landed"))).where("used")
    events = parsed.where(flow.fits_timestamp(F.col("event_ms"))).select(
        "log_file", "landed", "phone", "event_ms", "up_flow", "down_flow",
        (floor_div("event_ms", HOUR_MS) * HOUR_MS).alias("start_ms"))

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        state = _window_state(session, checkpoint_dir)
        if state["batch"] >= batch_id:  # stored before a stop that came ahead of Spark's own commit
            return
        batch.persist()
        try:
            end = F.col("start_ms") + HOUR_MS
            kept = batch.join(F.broadcast(_newest_before(batch, state["newest"])), "log_file").where(
                F.col("before").isNull() | (end > F.col("before") - lag))
            sums = kept.groupBy("phone", "start_ms").agg(*_wide_sums(), F.count(F.lit(1)).alias("lines"))
            if state["open"]:
                sums = sums.unionByName(_open_sums(session, state)).groupBy("phone", "start_ms").agg(
                    *_wide_sums(), F.sum("lines").alias("lines"))
            times = [t for t in (state["newest"], batch.agg(F.max("event_ms")).first()[0]) if t is not None]
            newest = max(times, default=None)
            current = f"{checkpoint_dir}/windows/{batch_id}-{uuid.uuid4().hex[:8]}"
            sums.withColumn("closed", end <= newest - lag if times else F.lit(False)).write.parquet(current)
            emitted = f"{output_dir}/batch={batch_id}"
            if not fs.exists(session, emitted):
                # One rename makes the batch's windows visible, so that a repeated batch cannot emit them twice.
                unfinished = f"{output_dir}/_unfinished-{uuid.uuid4().hex[:8]}"
                _window_rows(session.read.schema(OPEN_SCHEMA).parquet(current).where("closed")).write.parquet(unfinished)
                fs.rename(session, unfinished, emitted)
            fs.replace_pointer(session, f"{checkpoint_dir}/{WINDOW_STATE}", json.dumps(
                {"batch": batch_id, "newest": newest, "open": current}))
        finally:
            batch.unpersist()

    return _trigger(events.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir), available_now).start()


def _window_state(spark: SparkSession, checkpoint_dir: str) -> dict:
    """The last batch taken in, the largest event time so far and the folder of its windows."""
    text = fs.read_small_text(spark, f"{checkpoint_dir}/{WINDOW_STATE}")
    return json.loads(text) if text else {"batch": -1, "newest": None, "open": None}


def _open_sums(spark: SparkSession, state: dict) -> DataFrame:
    return spark.read.schema(OPEN_SCHEMA).parquet(state["open"]).where("not closed").drop("closed")


def _window_rows(sums: DataFrame) -> DataFrame:
    return sums.select("phone", F.timestamp_millis("start_ms").alias("window_start"), *_fitted_sums(), "lines")


def open_windows(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Windows still open in the checkpoint, in the emitted rows' layout."""
    state = _window_state(spark, checkpoint_dir)
    return _window_rows(_open_sums(spark, state) if state["open"] else spark.createDataFrame([], OPEN_SCHEMA))


def hourly_windows_snapshot(spark: SparkSession, output_dir: str, checkpoint_dir: str,
                            include_open: bool = True) -> DataFrame:
    """Emitted windows, plus (with ``include_open``) those the watermark has not closed."""
    emitted = spark.read.schema(WINDOW_SCHEMA).parquet(output_dir).select("phone", "window_start", "up_flow", "down_flow", "total_flow", "lines")
    return emitted.unionByName(open_windows(spark, checkpoint_dir)) if include_open else emitted
