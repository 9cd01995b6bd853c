"""Traffic-log queries over the Parquet table ``flow_log``.

A row of ``flow_log`` is one raw line of an hourly gateway log file, with the file, the
byte offset of the line and the time the file landed. A re-ingested
``(log_file, offset)`` counts once; the same text at another place (a re-sent line)
counts again, except in the de-duplicated totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.numbers import checked_sum, fit_int64, floor_div
from tally.operators import counts, flow, sessions, sketches
from tally.operators.corpus import distinct_places
from tally.plans.jobs import flow_log_load_job
from tally.session import scratch_path
from tally.sources.tables import read_table, table_path

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def raw_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_log")


def _valid(spark: SparkSession, root: str, keep_empty: bool = False,
           columns: list[str] | None = None, min_fields: int = 9) -> DataFrame:
    return flow.valid_lines(raw_log(spark, root), keep_empty=keep_empty, columns=columns,
                            min_fields=min_fields)


def _used(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Valid lines whose event time is also a strictly written integer."""
    parsed = flow.parse_flow(raw_log(spark, root)).where("used")
    return distinct_places(parsed.select(*flow.PLACE, *columns), flow.PLACE)


def _hour_start(ms: F.Column) -> F.Column:
    """The hour of an event time; NULL if it does not fit a timestamp."""
    return F.when(flow.fits_timestamp(ms), F.timestamp_seconds(floor_div(ms, HOUR_MS) * 3600))


def _utc_day_of_millis(ms: F.Column) -> F.Column:
    """The UTC day of an event time; NULL if it does not fit a timestamp."""
    return F.when(flow.fits_timestamp(ms), F.date_from_unix_date(floor_div(ms, DAY_MS).cast("int")))


# --- totals per phone --------------------------------------------------------------------

def flow_sum(spark: SparkSession, root: str) -> DataFrame:
    """``(phone, up_flow, down_flow, total_flow)`` with empty fields dropped before
    the fields are counted; unparsable lines skipped."""
    return flow.flow_totals(raw_log(spark, root))


def flow_sum_positional(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per phone reading every field at its true position."""
    return flow.flow_totals(raw_log(spark, root), keep_empty=True)


class InvalidLogLine(ValueError):
    """A log line that the strict totals cannot parse."""


def first_invalid_line(raw: DataFrame) -> tuple[str, int] | None:
    """The place of one invalid line, or None; stops at the first one found."""
    parsed = flow.parse_flow(raw).where(~F.col("valid")).select(*flow.PLACE)
    hit = parsed.limit(1).collect()
    return (hit[0]["log_file"], hit[0]["offset"]) if hit else None


def flow_sum_fail_fast(spark: SparkSession, root: str) -> DataFrame:
    """The strict totals: every line is validated first, and any invalid line raises
    ``InvalidLogLine`` naming its file and offset, so no totals are produced."""
    raw = raw_log(spark, root)
    bad = first_invalid_line(raw)
    if bad is not None:
        raise InvalidLogLine(f"invalid log line at {bad[0]} offset {bad[1]}")
    return flow.flow_totals(raw)


def flow_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """``(log_file, offset, line, reason)`` for the lines the totals skip."""
    return flow.flow_rejects(raw_log(spark, root))


def flow_log_parsed(spark: SparkSession, root: str) -> DataFrame:
    """The log as a typed table by field position, with an ``ok`` flag per line."""
    return flow.parsed_log(raw_log(spark, root))


def flow_sum_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per phone counting each distinct line text once.

    The texts are de-duplicated before parsing; the aggregate removes copies within
    each task before the shuffle on the text.
    """
    texts = raw_log(spark, root).select("line").distinct()
    parsed = flow.parse_flow(texts).where("valid")
    return flow.sum_traffic(parsed, ["phone"])


def flow_top_talkers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``(rank, phone, up_flow, down_flow, total_flow)``: the ``k`` phones with most traffic."""
    best = counts.top_k(flow_sum(spark, root), k,
                        [F.col("total_flow").desc(), F.col("phone").asc()])
    return best.select("rank", "phone", "up_flow", "down_flow", "total_flow")


# --- other groupings -----------------------------------------------------------------------

def flow_by_host(spark: SparkSession, root: str) -> DataFrame:
    """``(host, lines, up_flow, down_flow, total_flow)`` by true field position."""
    lines_ = _valid(spark, root, keep_empty=True, columns=["host", "up_flow", "down_flow"])
    return flow.sum_traffic(lines_, ["host"],
                            [F.count(F.lit(1)).alias("lines")]).select(
        "host", "lines", "up_flow", "down_flow", "total_flow")


def flow_category_totals(spark: SparkSession, root: str) -> DataFrame:
    """``(category, lines, up_flow, down_flow, total_flow)`` by site category (field 5 at
    its true position; an empty category is a key of its own)."""
    parsed = flow.parse_flow(raw_log(spark, root), keep_empty=True).where("valid")
    slim = parsed.select(*flow.PLACE, flow.field(flow.split_fields("line", keep_empty=True),
                                                 flow.FIELD_CATEGORY).alias("category"),
                         "up_flow", "down_flow")
    lines_ = distinct_places(slim, flow.PLACE)
    return flow.sum_traffic(lines_, ["category"],
                            [F.count(F.lit(1)).alias("lines")]).select(
        "category", "lines", "up_flow", "down_flow", "total_flow")


def flow_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """``(status, lines, up_flow, down_flow, phones)`` over lines with all ten fields."""
    lines_ = _valid(spark, root, keep_empty=True,
                    columns=["status", "phone", "up_flow", "down_flow"], min_fields=10)
    return lines_.groupBy("status").agg(
        F.count(F.lit(1)).alias("lines"), checked_sum("up_flow").alias("up_flow"),
        checked_sum("down_flow").alias("down_flow"),
        F.count_distinct("phone").alias("phones"))


def flow_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """``(phone, day, lines, up_flow, down_flow, total_flow)`` by UTC day of event time."""
    used = _used(spark, root, ["phone", "event_ms", "up_flow", "down_flow"])
    daily = used.withColumn("day", _utc_day_of_millis(F.col("event_ms")))
    return flow.sum_traffic(daily, ["phone", "day"],
                            [F.count(F.lit(1)).alias("lines")]).select(
        "phone", "day", "lines", "up_flow", "down_flow", "total_flow")


def flow_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """``(window_start, lines, phones, up_flow, down_flow, total_flow)`` per UTC hour."""
    used = _used(spark, root, ["phone", "event_ms", "up_flow", "down_flow"])
    hourly = used.withColumn("window_start", _hour_start(F.col("event_ms")))
    return flow.sum_traffic(hourly, ["window_start"],
                            [F.count(F.lit(1)).alias("lines"),
                             F.count_distinct("phone").alias("phones")]).select(
        "window_start", "lines", "phones", "up_flow", "down_flow", "total_flow")


def flow_phone_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """``(phone, hour, lines, up_flow, down_flow, total_flow, share)`` per phone and UTC
    hour of the day (0-23); share is the hour's part of the phone's total traffic, NULL
    when that total is 0.

    Lines are summed per (phone, hour) with a partial aggregate first, so the phone
    totals come from a window over at most 24 rows per phone, however many lines a
    phone logs.
    """
    used = _used(spark, root, ["phone", "event_ms", "up_flow", "down_flow"])
    hour = floor_div(F.pmod(F.col("event_ms"), F.lit(DAY_MS)), HOUR_MS).cast("int")
    per_hour = flow.sum_traffic(used.withColumn("hour", hour), ["phone", "hour"],
                                [F.count(F.lit(1)).alias("lines")])
    # At most 24 BIGINT addends: exact as a decimal in any arithmetic mode.
    phone_total = F.sum(F.col("total_flow").cast("decimal(38,0)")).over(Window.partitionBy("phone"))
    share = F.when(phone_total != 0, F.col("total_flow").cast("double") / phone_total.cast("double"))
    return per_hour.select("phone", "hour", "lines", "up_flow", "down_flow", "total_flow",
                           share.alias("share"))


def late_flow_lines(spark: SparkSession, root: str, max_lag_seconds: int = 7200) -> DataFrame:
    """``(log_file, offset, phone, event_time, arrived, lag_seconds)`` for lines that
    landed more than ``max_lag_seconds`` after their event time, which is NULL where it does
    not fit a timestamp."""
    used = _used(spark, root, ["phone", "event_ms", "arrived"])
    # As decimals: the difference to an extreme event time need not fit 64 bits.
    lag_ms = (floor_div(F.unix_micros("arrived"), 1000).cast("decimal(19,0)")
              - F.col("event_ms").cast("decimal(19,0)"))
    lagged = used.withColumn("lag_seconds", floor_div(lag_ms, 1000))
    return lagged.where(F.col("lag_seconds") > max_lag_seconds).select(
        *flow.PLACE, "phone", flow.millis_to_timestamp(F.col("event_ms")).alias("event_time"),
        "arrived", "lag_seconds")


def resent_flow_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(line, copies, files)`` for texts delivered at two or more places."""
    places = distinct_places(raw_log(spark, root).select(*flow.PLACE, "line"), flow.PLACE)
    grouped = places.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_set("log_file")).alias("files"))
    return grouped.where(F.col("copies") >= 2)


def flow_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """``(log_file, arrived, lines, invalid, min_event, max_event)`` per landed file."""
    parsed = flow.parse_flow(raw_log(spark, root)).select(
        *flow.PLACE, "arrived", "valid", "used", "event_ms")
    per_line = distinct_places(parsed, flow.PLACE)
    used_ms = F.when(F.col("used"), F.col("event_ms"))
    return per_line.groupBy("log_file").agg(
        F.max("arrived").alias("arrived"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).cast("bigint").alias("invalid"),
        flow.millis_to_timestamp(F.min(used_ms)).alias("min_event"),
        flow.millis_to_timestamp(F.max(used_ms)).alias("max_event"))


def flow_phone_top_hosts(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """``(phone, rank, host, total_flow)``: each phone's ``k`` hosts with most traffic."""
    lines_ = _valid(spark, root, keep_empty=True, columns=["phone", "host", "up_flow", "down_flow"])
    per_host = flow.sum_traffic(lines_.where(F.col("host") != ""), ["phone", "host"])
    best = counts.top_k_per_group(per_host, ["phone"],
                                  [F.col("total_flow").desc(), F.col("host").asc()], k)
    return best.select("phone", "rank", "host", "total_flow")


def _sessions(spark: SparkSession, root: str, gap_minutes: int, only: F.Column | None = None) -> DataFrame:
    used = _used(spark, root, ["phone", "event_ms", "up_flow", "down_flow"]).withColumn("measure", _traffic())
    return sessions.gap_sessions(used if only is None else used.where(only), key="phone", gap_ms=gap_minutes * 60_000)


def _traffic() -> F.Column:
    """A line's traffic both ways, wide enough for any two 64-bit numbers."""
    return F.col("up_flow").cast("decimal(20,0)") + F.col("down_flow").cast("decimal(20,0)")


def _calendar_time() -> F.Column:
    """Whether an event time lies in the years 1 to 9999, which have dates."""
    return F.col("event_ms").between(-62_135_596_800_000, 253_402_300_799_999)


def flow_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """``(phone, session_start, session_end, lines, total_flow)``: sessions end where a
    phone is silent for more than ``gap_minutes``."""
    sess = _sessions(spark, root, gap_minutes)
    return sess.select("phone", flow.millis_to_timestamp(F.col("start_ms")).alias("session_start"),
                       flow.millis_to_timestamp(F.col("end_ms")).alias("session_end"),
                       "lines", F.col("total").alias("total_flow"))


def flow_peak_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """``(day, sessions, peak_sessions, peak_at)``: phone sessions open on each UTC day, and the most
    at one instant. A session running past midnight counts on both days."""
    peaks = sessions.most_open(_sessions(spark, root, gap_minutes, _calendar_time()))
    return peaks.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "sessions",
                        F.col("peak").alias("peak_sessions"), F.timestamp_millis("peak_ms").alias("peak_at"))


def flow_day_against_usual(spark: SparkSession, root: str) -> DataFrame:
    """``(phone, day, total_flow, earlier_days, usual_flow, times_usual)``: each phone's traffic on a day
    beside the median of all its days before, to find sudden jumps.

    Lines are reduced to one row per phone and day before any phone's days are ordered.
    """
    parsed = flow.parse_flow(raw_log(spark, root), keep_empty=True).where(F.col("used") & _calendar_time())
    lines_ = distinct_places(parsed.select(*flow.PLACE, "phone", "event_ms", "up_flow", "down_flow"), flow.PLACE)
    days = lines_.groupBy("phone", _utc_day_of_millis(F.col("event_ms")).alias("day")).agg(
        fit_int64(F.sum(_traffic())).alias("total_flow"))
    earlier = Window.partitionBy("phone").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("phone", "day", "total_flow", F.count("day").over(earlier).alias("earlier_days"),
                       F.percentile("total_flow", 0.5).over(earlier).alias("usual_flow")).withColumn(
        "times_usual", F.when(F.col("usual_flow") > 0, F.col("total_flow") / F.col("usual_flow")))


def flow_log_load(spark: SparkSession, root: str) -> DataFrame:
    """``(day, lines, rejected, resent, loaded, up_flow, down_flow, total_flow)``: the balance of loading the log
    into a table below ``spark.checkpoint.dir``, per UTC day of arrival."""
    return flow_log_load_job(spark, table_path(root, "flow_log"), scratch_path(spark, "flow-loaded"),
                             scratch_path(spark, "flow-quarantine"))


# --- estimates -----------------------------------------------------------------------------

def approx_distinct_hosts_per_phone(spark: SparkSession, root: str) -> DataFrame:
    """``(phone, hosts)``: estimated number of different non-empty hosts per phone."""
    lines_ = flow.valid_lines(raw_log(spark, root), keep_empty=True, dedupe=False, columns=["phone", "host"])
    return sketches.approx_distinct(lines_.where(F.col("host") != ""), ["phone"], "host", "hosts")


def approx_flow_quantiles(spark: SparkSession, root: str,
                          qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """``(q, total_flow)``: approximate quantiles of the per-phone traffic totals."""
    return sketches.approx_quantiles(flow_sum(spark, root), "total_flow", list(qs))


def phone_traffic_clusters(spark: SparkSession, root: str, k: int = 4, seed: int = 11) -> DataFrame:
    """``(phone, cluster, up_flow, down_flow)``: k-means groups of phones by the logs of
    their upstream and downstream totals."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    totals = flow_sum(spark, root).withColumn(
        "lu", F.log1p(F.greatest(F.col("up_flow"), F.lit(0)).cast("double"))).withColumn(
        "ld", F.log1p(F.greatest(F.col("down_flow"), F.lit(0)).cast("double")))
    feats = VectorAssembler(inputCols=["lu", "ld"], outputCol="features").transform(totals)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    return model.transform(feats).select("phone", F.col("cluster").cast("int").alias("cluster"),
                                         "up_flow", "down_flow")

