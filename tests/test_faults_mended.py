"""Inputs at the edges of what the jobs accept. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tally.functions.numbers import checked_sum, parse_int64
from tally.operators.sketches import approx_distinct
from tally.plans import flow_queries, jobs
from tally.streaming import corpus_stream

MAX = 9223372036854775807
LINE = "{ms}\t10000000001\tmac\t1.1.1.1\thost\tcat\t1\t{up}\t7\t200"


def test_integer_with_line_end_is_rejected(spark):
    df = spark.createDataFrame([("123\r",), ("123\n",), ("+123",)], "x string")
    assert rows(df.select(parse_int64("x"))) == [(None,), (None,), (123,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_is_checked_once_at_the_end(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        fits = spark.createDataFrame([(MAX,), (5,), (-10,)], "x long")
        assert rows(fits.agg(checked_sum("x"))) == [(MAX - 5,)]
        with pytest.raises(Exception, match="64-bit"):
            spark.createDataFrame([(MAX,), (5,)], "x long").agg(checked_sum("x")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_index_takes_files_without_words(spark, tmp_path):
    def deliver(*files):
        lines = spark.createDataFrame([(p, 0, t) for p, t in files], "path string, offset long, line string")
        corpus_stream.merge_index_batch(spark, str(tmp_path / "index"), lines, None)
        return {r.word for r in corpus_stream.read_index(spark, str(tmp_path / "index")).collect()}

    assert deliver(("/a.txt", "42")) == set()
    assert deliver(("/b.txt", "apple pie")) == {"apple", "pie"}
    assert deliver(("/b.txt", "42")) == set()
    assert deliver(("/b.txt", "plum")) == {"plum"}


def test_day_without_valid_lines_loses_its_totals(spark, tmp_path):
    def merge(line):
        raw = spark.createDataFrame([("/l.log", 0, dt.datetime(2026, 3, 1, 12), line)],
                                    "log_file string, offset long, arrived timestamp, line string")
        corpus_stream.merge_flow_days(spark, str(tmp_path / "days"), raw)
        return corpus_stream.read_day_totals(spark, str(tmp_path / "days")).count()

    assert merge(LINE.format(ms=1, up=5)) == 1
    assert merge("broken") == 0


def test_quarantine_never_overlaps_input_or_output(spark, tmp_path):
    logs, out = tmp_path / "logs", tmp_path / "out"
    logs.mkdir()
    (logs / "a.log").write_text(LINE.format(ms=1, up=5) + "\nbroken\n")
    for bad in (logs, out):
        with pytest.raises(ValueError):
            jobs.flow_sum_job(spark, str(logs), str(out), quarantine_dir=str(bad))
    assert (logs / "a.log").exists() and not out.exists()
    jobs.flow_sum_job(spark, str(logs), str(out))
    assert rows(spark.read.parquet(f"{out}-rejects"), "line") == [("broken",)]


def test_nanosecond_event_times_keep_their_row(spark, tmp_path):
    raw = spark.createDataFrame([("/l.log", 0, dt.datetime(2026, 3, 1), LINE.format(ms=-1_700_000_000_000_000_000, up=5))],
                                "log_file string, offset long, arrived timestamp, line string")
    raw.write.parquet(str(tmp_path / "flow_log.parquet"))
    for query, column in ((flow_queries.flow_hourly_totals, "window_start"), (flow_queries.flow_daily_totals, "day"),
                          (flow_queries.late_flow_lines, "event_time")):
        assert rows(query(spark, str(tmp_path)), column) == [(None,)]


def test_small_groups_are_counted_exactly(spark):
    df = spark.range(24_000).select((F.col("id") % 2000).alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    assert approx_distinct(df, ["g"], "v", "n").where("n < 11.4 or n > 12.6").count() == 0
