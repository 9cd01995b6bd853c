"""Splitting a phone's activity into sessions separated by silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.numbers import fit_int64, floor_div


def gap_sessions(events: DataFrame, key: str = "key", time_ms: str = "event_ms",
                 measure: str = "measure", gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """``(key, start_ms, end_ms, lines, total)``: a session ends where the next event of
    the same key is more than ``gap_ms`` later.

    Events are first bucketed into slots of ``gap_ms``. Two events in one slot are less
    than ``gap_ms`` apart, so a slot never splits and can be reduced to its first and
    last event, line count and sum by a partial aggregate. Only the slot summaries are
    ordered per key, and a key has at most one per slot of its active time however
    many lines it logs, so a phone with a large share of the lines stays cheap.
    """
    slots = events.groupBy(key, floor_div(time_ms, gap_ms).alias("_slot")).agg(
        F.min(time_ms).alias("_first"), F.max(time_ms).alias("_last"),
        F.count(F.lit(1)).alias("_lines"), F.sum(F.col(measure).cast("decimal(38,0)")).alias("_total"))
    by_key = Window.partitionBy(key).orderBy("_slot")
    starts = slots.withColumn(
        "_new", F.when(F.col("_first").cast("decimal(20,0)") - F.lag("_last").over(by_key).cast("decimal(20,0)") <= gap_ms, 0).otherwise(1))
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_session").agg(
        F.min("_first").alias("start_ms"), F.max("_last").alias("end_ms"),
        F.sum("_lines").alias("lines"), fit_int64(F.sum("_total")).alias("total")).drop("_session")


def most_open(intervals: DataFrame, day_ms: int = 86_400_000, slot_ms: int = 60_000) -> DataFrame:
    """``(day, sessions, peak, peak_ms)`` for intervals ``(start_ms, end_ms)``, both ends included.

    ``day`` counts days since 1970; an interval is cut at midnight and belongs to each day it touches.
    ``peak`` is the most intervals open at one instant of the day, ``peak_ms`` the earliest such instant.

    Starts and ends are added up per instant. Running counts are taken over slots of the day first,
    then inside each slot, so that no task has to order a whole day.
    """
    days = intervals.select("start_ms", "end_ms", F.explode(F.sequence(
        floor_div("start_ms", day_ms), floor_div("end_ms", day_ms))).alias("day"))
    cut = days.select("day", F.greatest("start_ms", F.col("day") * day_ms).alias("start"),
                      F.least("end_ms", (F.col("day") + 1) * day_ms - 1).alias("end"))
    changes = cut.select("day", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct((F.col("end") + 1).alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))))
    instants = changes.groupBy("day", "at").agg(F.sum("opened").alias("opened"), F.sum(F.col("opened") - F.col("closed")).alias("net")
                                                ).withColumn("slot", floor_div("at", slot_ms))
    slots = instants.groupBy("day", "slot").agg(F.sum("net").alias("net")).select("day", "slot", F.coalesce(F.sum("net").over(
        Window.partitionBy("day").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    running = F.sum("net").over(Window.partitionBy("day", "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    opened = instants.withColumn("running", running).join(slots, ["day", "slot"]).select(
        "day", "at", "opened", (F.col("running") + F.col("before")).alias("open"))
    return opened.groupBy("day").agg(F.sum("opened").alias("sessions"), F.max("open").alias("peak"),
                                     F.max_by("at", F.struct("open", -F.col("at"))).alias("peak_ms"))
