"""Open sessions, usual days and the loading of the log, by hand-worked and brute-force cases. All lines are made up."""

import datetime as dt
import random

import pytest

from tally.operators.sessions import gap_sessions, most_open
from tally.plans import flow_queries, jobs

DAY = 86_400_000
SCHEMA = "log_file string, offset long, arrived timestamp, line string"


def line(ms, phone, up, down):
    return "\t".join(map(str, [ms, phone, "mac", "ip", "host", "cat", 1, up, down, 200]))


def log(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/flow_log.parquet")
    return str(tmp_path)


def test_most_open_matches_brute_force(spark):
    rng = random.Random(6)
    spans = [(a := rng.randrange(-DAY, 4 * DAY, 30_000), a + rng.choice([0, 30_000, 3_600_000, 2 * DAY])) for _ in range(300)]
    wanted = set()
    for day in range(-1, 7):
        cut = [(max(a, day * DAY), min(b, day * DAY + DAY - 1)) for a, b in spans if a < (day + 1) * DAY and b >= day * DAY]
        if cut:
            peak, at = max((sum(a <= t <= b for a, b in cut), -t) for t, _ in cut)
            wanted.add((day, len(cut), peak, -at))
    assert set(map(tuple, most_open(spark.createDataFrame(spans, "start_ms long, end_ms long")).collect())) == wanted


def test_sessions_take_extreme_times_and_sums_that_fit_in_the_end(spark):
    top = 2**63 - 1
    rows = [("a", -top, 1), ("a", top, 2), ("b", 0, top), ("b", 1, 5), ("b", 2, -10)]
    found = gap_sessions(spark.createDataFrame(rows, "key string, event_ms long, measure long")).collect()
    assert sorted((r.key, r.start_ms, r.total) for r in found) == [("a", -top, 1), ("a", top, 2), ("b", 0, top - 5)]


def test_usual_day_is_the_median_of_all_days_before(spark, tmp_path):
    arrived = dt.datetime(2026, 3, 9)
    flows = {0: 10, 2: 30, 3: 0, 7: 100}
    rows = [("f", day, arrived, line(day * DAY, "p", flow, 0)) for day, flow in flows.items()] * 2
    rows += [("f", 100, arrived, line(0, "q", -4, 0)), ("f", 101, arrived, line(DAY, "q", 8, 0)), ("f", 102, arrived, line(2**62, "q", 8, 0))]
    found = flow_queries.flow_day_against_usual(spark, log(spark, tmp_path, rows)).collect()
    assert sorted(tuple(r)[:1] + (r.day.day, r.total_flow, r.earlier_days, r.usual_flow, r.times_usual) for r in found) == [
        ("p", 1, 10, 0, None, None), ("p", 3, 30, 1, 10.0, 3.0), ("p", 4, 0, 2, 20.0, 0.0), ("p", 8, 100, 3, 10.0, 10.0),
        ("q", 1, -4, 0, None, None), ("q", 2, 8, 1, -4.0, None)]


def test_each_text_is_loaded_once_and_the_days_balance(spark, tmp_path):
    one, two = dt.datetime(2026, 3, 1, 23), dt.datetime(2026, 3, 2)
    text = line(5, "p", 10, 1)
    rows = [("b", 0, one, text), ("a", 9, one, text), ("a", 9, one, text), ("a", 1, two, text), ("a", 2, two, line(5, "p", 7, 0)), ("a", 3, two, "bad")]
    root = log(spark, tmp_path, rows)
    found = jobs.flow_log_load_job(spark, f"{root}/flow_log.parquet", f"{root}/loaded", f"{root}/bad").collect()
    assert sorted(tuple(r)[1:] for r in found) == [(2, 0, 1, 1, 10, 1, 11), (3, 1, 1, 1, 7, 0, 7)]
    loaded = spark.read.parquet(f"{root}/loaded").select("log_file", "offset", "phone", "total_flow").collect()
    assert sorted(map(tuple, loaded)) == [("a", 2, "p", 7), ("a", 9, "p", 11)]
    assert [tuple(r) for r in spark.read.parquet(f"{root}/bad").collect()] == [("a", 3, "bad", "short")]


@pytest.mark.parametrize("output, quarantine", [("flow_log.parquet/x", "bad"), ("out", "flow_log.parquet"), ("out", "out/bad")])
def test_overlapping_folders_are_refused_before_anything_is_written(spark, tmp_path, output, quarantine):
    root = log(spark, tmp_path, [("a", 1, dt.datetime(2026, 3, 1), "x")])
    with pytest.raises(ValueError):
        jobs.flow_log_load_job(spark, f"{root}/flow_log.parquet", f"{root}/{output}", f"{root}/{quarantine}")
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["flow_log.parquet"]
