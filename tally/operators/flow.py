"""Parsing gateway traffic logs and totalling traffic.

A well-formed line has ten tab-separated fields (zero-based): 0 event time in epoch
milliseconds, 1 phone, 2 device MAC, 3 client IP, 4 host, 5 site category, 6 request
count, 7 upstream bytes, 8 downstream bytes, 9 HTTP status.

Two ways of splitting a line coexist on purpose:

* ``keep_empty=False`` drops empty fields, so an empty host or category shifts the
  later fields left; the classic totals job reads the log this way.
* ``keep_empty=True`` keeps every field at its true position.

Lines are parsed before they are de-duplicated: copies of a line agree in every
column, so only the few parsed columns, not the raw text, cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.numbers import checked_sum, checked_total, parse_int64
from tally.operators.corpus import distinct_places

FIELD_EVENT_TIME, FIELD_PHONE, FIELD_MAC, FIELD_IP, FIELD_HOST, FIELD_CATEGORY = 0, 1, 2, 3, 4, 5
FIELD_REQUESTS, FIELD_UP, FIELD_DOWN, FIELD_STATUS = 6, 7, 8, 9

# Milliseconds that still fit a Spark timestamp (microseconds in a signed 64-bit value).
MAX_TIMESTAMP_MILLIS = 9223372036854775

PLACE = ("log_file", "offset")


def split_fields(line: Column | str, keep_empty: bool = False) -> Column:
    """The tab-separated fields of a line, with or without the empty ones."""
    pieces = F.split(F.col(line) if isinstance(line, str) else line, "\t", -1)
    return pieces if keep_empty else F.array_remove(pieces, "")


def field(fields: Column, index: int) -> Column:
    """Zero-based field, NULL when the line is too short."""
    return F.get(fields, F.lit(index))


def fits_timestamp(ms: Column) -> Column:
    return ms.between(-MAX_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS)


def millis_to_timestamp(ms: Column) -> Column:
    return F.when(fits_timestamp(ms), F.timestamp_millis(ms))


def parse_flow(df: DataFrame, keep_empty: bool = False, line_col: str = "line",
               min_fields: int = 9) -> DataFrame:
    """Add the parsed measures of each line.

    Adds ``n_fields``, ``phone``, ``up_flow``, ``down_flow``, ``event_ms``, ``host``,
    ``status`` and two flags: ``valid`` (at least ``min_fields`` fields and both
    measures are strictly written 64-bit integers) and ``used`` (valid, and the event
    time is one too).
    """
    fields = split_fields(line_col, keep_empty)
    # A filter on the fields is not moved below an explode, where it would split the line anew.
    staged = df.select("*", F.explode(F.array(fields)).alias("_f"))
    f = F.col("_f")
    parsed = staged.select(
        *df.columns,
        F.size(f).alias("n_fields"),
        field(f, FIELD_PHONE).alias("phone"),
        parse_int64(field(f, FIELD_UP)).alias("up_flow"),
        parse_int64(field(f, FIELD_DOWN)).alias("down_flow"),
        parse_int64(field(f, FIELD_EVENT_TIME)).alias("event_ms"),
        field(f, FIELD_HOST).alias("host"),
        field(f, FIELD_STATUS).alias("status"),
    )
    valid = ((F.col("n_fields") >= min_fields) & F.col("up_flow").isNotNull()
             & F.col("down_flow").isNotNull())
    return (parsed.withColumn("valid", valid)
            .withColumn("used", F.col("valid") & F.col("event_ms").isNotNull()))


def reject_reason(n_fields: Column, up: Column, down: Column) -> Column:
    """Why the totals cannot use a line: blank, short or bad_number; NULL if usable."""
    return (F.when(n_fields == 0, F.lit("blank"))
            .when(n_fields < 9, F.lit("short"))
            .when(up.isNull() | down.isNull(), F.lit("bad_number")))


def sum_traffic(df: DataFrame, keys: list[str],
                extra: list[Column] | None = None) -> DataFrame:
    """Upstream, downstream and total traffic per key; a sum past 64 bits fails."""
    agg = df.groupBy(*keys).agg(checked_sum("up_flow").alias("up_flow"),
                                checked_sum("down_flow").alias("down_flow"),
                                *(extra or []))
    return agg.withColumn("total_flow", checked_total("up_flow", "down_flow"))


def valid_lines(raw: DataFrame, keep_empty: bool = False, dedupe: bool = True,
                columns: list[str] | None = None, min_fields: int = 9) -> DataFrame:
    """Parsed valid lines, one per ``(log_file, offset)``, with only ``columns`` kept."""
    parsed = parse_flow(raw, keep_empty=keep_empty, min_fields=min_fields).where("valid")
    cols = columns or ["phone", "up_flow", "down_flow"]
    slim = parsed.select(*PLACE, *[c for c in cols if c not in PLACE])
    return distinct_places(slim, PLACE) if dedupe else slim


def flow_totals(raw: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Traffic per phone: ``(phone, up_flow, down_flow, total_flow)``; invalid lines skipped."""
    lines = valid_lines(raw, keep_empty=keep_empty)
    return sum_traffic(lines, ["phone"])


def flow_rejects(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Lines the totals cannot use, with the reason: ``(log_file, offset, line, reason)``."""
    parsed = parse_flow(raw)
    rejected = parsed.select(*PLACE, "line",
                             reject_reason(F.col("n_fields"), F.col("up_flow"),
                                           F.col("down_flow")).alias("reason"))
    rejected = rejected.where(F.col("reason").isNotNull())
    return distinct_places(rejected, PLACE) if dedupe else rejected


def parsed_log(raw: DataFrame) -> DataFrame:
    """The log as a typed table by true field position, with an ``ok`` flag.

    A line is ok with at least ten fields whose event time, request count and both
    measures are strictly written 64-bit integers; other lines keep only their place.
    """
    fields = split_fields("line", keep_empty=True)
    staged = distinct_places(raw.select(*PLACE, "arrived", "line"), PLACE).withColumn("_f", fields)
    f = F.col("_f")
    ints = {i: parse_int64(field(f, i)) for i in (FIELD_EVENT_TIME, FIELD_REQUESTS, FIELD_UP,
                                                  FIELD_DOWN)}
    typed = staged.select(
        *PLACE, "arrived",
        ((F.size(f) >= 10) & ints[FIELD_EVENT_TIME].isNotNull() & ints[FIELD_REQUESTS].isNotNull()
         & ints[FIELD_UP].isNotNull() & ints[FIELD_DOWN].isNotNull()).alias("ok"),
        millis_to_timestamp(ints[FIELD_EVENT_TIME]).alias("event_time"),
        field(f, FIELD_PHONE).alias("phone"),
        field(f, FIELD_MAC).alias("mac"),
        field(f, FIELD_IP).alias("ip"),
        F.nullif(field(f, FIELD_HOST), F.lit("")).alias("host"),
        F.nullif(field(f, FIELD_CATEGORY), F.lit("")).alias("category"),
        ints[FIELD_REQUESTS].alias("requests"),
        ints[FIELD_UP].alias("up_bytes"),
        ints[FIELD_DOWN].alias("down_bytes"),
        field(f, FIELD_STATUS).alias("status"),
        (F.size(f) - 10).cast("int").alias("extra"),
    )
    payload = [c for c in typed.columns if c not in (*PLACE, "arrived", "ok")]
    return typed.select(*PLACE, "arrived", "ok",
                        *[F.when(F.col("ok"), F.col(c)).alias(c) for c in payload])


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """Each distinct text among valid parsed lines once, with the place it first arrived at.

    ``(arrived, log_file, offset, phone, up_flow, down_flow, total_flow)``. Places are ordered by arrival,
    file and offset. Equal texts have equal measures, and re-ingested rows one place, so a single
    aggregate with a partial step finds them without de-duplication.
    """
    first = parsed.where("valid").groupBy("line", "phone", "up_flow", "down_flow").agg(
        F.min(F.struct("arrived", *PLACE)).alias("first"))
    return first.select("first.*", "phone", "up_flow", "down_flow", checked_total("up_flow", "down_flow").alias("total_flow"))
