"""Traffic-log parsing and totals on small hand-made logs (all values are made up)."""

from __future__ import annotations

import pytest
from conftest import rows
from pyspark.sql import functions as F

from tally.operators import flow, sessions

T = "\t"


def log(spark, lines):
    data = [(f"/flow/f{i // 100}.log", i, None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "log_file string, offset bigint, arrived timestamp, line string")


SAMPLE = [
    T.join(["t", "13700000001", "a", "b", "c", "d", "e", "100", "2000", "200"]),
    T.join(["t", "13700000001", "a", "b", "c", "d", "e", "5", "7", "200"]),
    T.join(["t", "84100000", "a", "b", "c", "d", "e", "1", "2", "200"]),
    T.join(["t", "13700000002", "a", "b", "", "d", "e", "30", "40", "200"]),
]


def test_totals_drop_empty_fields_by_default(spark):
    got = rows(flow.flow_totals(log(spark, SAMPLE)).orderBy("phone"))
    assert got == [("13700000001", 105, 2007, 2112), ("13700000002", 40, 200, 240),
                   ("84100000", 1, 2, 3)]


def test_totals_at_true_positions(spark):
    got = rows(flow.flow_totals(log(spark, SAMPLE), keep_empty=True).orderBy("phone"))
    assert got == [("13700000001", 105, 2007, 2112), ("13700000002", 30, 40, 70),
                   ("84100000", 1, 2, 3)]


def _line(up, down):
    return T.join(["1", "p", "m", "i", "h", "c", "1", up, down, "200"])


@pytest.mark.parametrize("up,down,valid", [
    ("5", "7", True), ("+5", "-5", True), ("x", "1", False), ("1.0", "1", False),
    (" 123", "1", False), ("-", "1", False), ("NaN", "1", False),
    ("99999999999999999999", "1", False), ("9223372036854775807", "0", True),
])
def test_measures_must_be_strict_integers(spark, up, down, valid):
    parsed = flow.parse_flow(log(spark, [_line(up, down)]))
    assert parsed.first()["valid"] is valid


def test_reject_reasons(spark):
    lines = ["", "a\tb", _line("x", "1"), _line("1", "2")]
    got = rows(flow.flow_rejects(log(spark, lines)).orderBy("offset"), "offset", "reason")
    assert got == [(0, "blank"), (1, "short"), (2, "bad_number")]


def test_sum_beyond_64_bits_fails(spark):
    big = _line("9223372036854775807", "0")
    with pytest.raises(Exception, match="(?i)overflow"):
        flow.flow_totals(log(spark, [big, big])).collect()


def test_copies_of_a_place_count_once_but_resent_text_counts_again(spark):
    line = _line("10", "1")
    df = spark.createDataFrame([("/f", 0, None, line), ("/f", 0, None, line), ("/f", 9, None, line)],
                               "log_file string, offset bigint, arrived timestamp, line string")
    assert rows(flow.flow_totals(df)) == [("p", 20, 2, 22)]


def test_parsed_log_flags_and_types(spark):
    ok = T.join(["1772323200000", "p", "mac:net", "10.0.0.1", "", "cat", "3", "10", "20", "200", "x"])
    df = log(spark, [ok, "short\tline"])
    got = flow.parsed_log(df).orderBy("offset").collect()
    assert got[0]["ok"] and got[0]["host"] is None and got[0]["category"] == "cat"
    assert got[0]["extra"] == 1 and got[0]["requests"] == 3 and got[0]["mac"] == "mac:net"
    assert not got[1]["ok"] and got[1]["phone"] is None


def test_sessions_match_a_sequential_scan(spark):
    import random

    rnd = random.Random(11)
    gap = 30 * 60 * 1000
    events = []
    for key in ["hot", "a", "b"]:
        t = 0
        for _ in range(400 if key == "hot" else 20):
            t += rnd.choice([1000, 60_000, gap, gap + 1, 5 * gap])
            events.append((key, t, rnd.randint(0, 100)))
    df = spark.createDataFrame(events, "key string, event_ms bigint, measure bigint")
    got = sorted(rows(sessions.gap_sessions(df, gap_ms=gap), "key", "start_ms", "end_ms", "lines",
                      "total"))
    expected = []
    for key in sorted({k for k, _, _ in events}):
        evs = sorted((t, m) for k, t, m in events if k == key)
        start, last, n, tot = evs[0][0], evs[0][0], 0, 0
        for t, m in evs:
            if t - last > gap:
                expected.append((key, start, last, n, tot))
                start, n, tot = t, 0, 0
            last, n, tot = t, n + 1, tot + m
        expected.append((key, start, last, n, tot))
    assert got == sorted(expected)


def test_day_and_hour_are_utc(spark):
    # 2026-03-01 23:30 UTC
    line = T.join(["1772407800000", "p", "m", "i", "h", "c", "1", "1", "1", "200"])
    parsed = flow.parse_flow(log(spark, [line]))
    got = parsed.select(F.date_from_unix_date(F.floor(F.col("event_ms") / 86_400_000).cast("int"))
                        ).first()[0]
    assert str(got) == "2026-03-01"


def test_hourly_profile_shares(spark, tmp_path):
    from tally.plans import flow_queries

    def at(ms, phone, up, down):
        return T.join([str(ms), phone, "m", "i", "h", "c", "1", str(up), str(down), "200"])

    late = 1772407800000  # 2026-03-01 23:30 UTC
    data = [("/f1", 0, None, at(late, "p1", 10, 20)),
            ("/f1", 0, None, at(late, "p1", 10, 20)),  # the same place ingested twice
            ("/f1", 50, None, at(late + 2 * 3_600_000, "p1", 5, 5)),
            ("/f1", 99, None, at(-1_800_000, "p2", 0, 0)),  # 1969-12-31 23:30 UTC
            ("/f2", 0, None, at(-1, "p3", 3, 1)),
            ("/f2", 40, None, at(0, "p3", 1, -1))]
    spark.createDataFrame(data, "log_file string, offset bigint, arrived timestamp, line string") \
        .write.parquet(str(tmp_path / "flow_log.parquet"))
    got = rows(flow_queries.flow_phone_hourly_profile(spark, str(tmp_path)).orderBy("phone", "hour"))
    assert got == [("p1", 1, 1, 5, 5, 10, 0.25), ("p1", 23, 1, 10, 20, 30, 0.75),
                   ("p2", 23, 1, 0, 0, 0, None),
                   ("p3", 0, 1, 1, -1, 0, 0.0), ("p3", 23, 1, 3, 1, 4, 1.0)]


def test_floor_div_is_exact_over_the_whole_range(spark):
    from tally.functions.numbers import floor_div

    top, bottom = 2**63 - 1, -(2**63)
    values = [0, 1, -1, 3_599_999, 3_600_000, -3_600_000, -3_600_001, top, bottom,
              (top // 3_600_000) * 3_600_000 - 1, -(top // 1_800_000) * 1_800_000 - 1]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    for d in (1000, 1_800_000, 3_600_000, 86_400_000):
        got = [r[0] for r in df.select(floor_div("x", d)).collect()]
        assert got == [v // d for v in values], d
