"""Streaming jobs and keyed merges on small inputs built here (all values are made up)."""

from __future__ import annotations

import os
import time

import pytest
from conftest import rows
from pyspark.sql import functions as F

from tally.streaming import corpus_stream, flow_stream
from tally.streaming.keyed_table import MAX_LAYERS, KeyedTable

T = "\t"


def land(folder, name, lines, rank):
    """Write a log file whose modification time orders it after earlier ones."""
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("".join(line + "\n" for line in lines))
    stamp = time.time() - 1000 + rank
    os.utime(path, (stamp, stamp))


def event(ms, phone, up, down):
    return T.join([str(ms), phone, "m", "i", "h", "c", "1", str(up), str(down), "200"])


HOUR = 3_600_000
BASE = 1772323200000  # 2026-03-01 00:00 UTC


def test_keyed_table_merge_is_idempotent_and_atomic(spark, tmp_path):
    path = str(tmp_path / "table")
    table = KeyedTable(spark, path, "k string, v bigint", ["k"])
    table.merge(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint"))
    update = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v bigint")
    table.merge(update)
    table.merge(update)
    assert sorted(rows(table.read())) == [("a", 1), ("b", 20), ("c", 30)]

    class Stop(Exception):
        pass

    def stop_before_switch(*args, **kwargs):
        raise Stop()

    import tally.streaming.keyed_table as kt

    original = kt.fs.replace_pointer
    kt.fs.replace_pointer = stop_before_switch
    try:
        with pytest.raises(Stop):
            table.merge(spark.createDataFrame([("a", 999)], "k string, v bigint"))
    finally:
        kt.fs.replace_pointer = original
    # The new rows were written, but the table still reads as before the merge.
    assert sorted(rows(table.read())) == [("a", 1), ("b", 20), ("c", 30)]


def test_replacing_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "days"), "k string, day string, v bigint",
                       ["day"])
    table.merge(spark.createDataFrame([("a", "d1", 1), ("b", "d1", 2), ("a", "d2", 3)],
                                      "k string, day string, v bigint"))
    table.merge(spark.createDataFrame([("a", "d1", 10)], "k string, day string, v bigint"))
    assert sorted(rows(table.read())) == [("a", "d1", 10), ("a", "d2", 3)]


def test_flow_totals_stream_survives_a_restart(spark, tmp_path):
    logs, ck = str(tmp_path / "logs"), str(tmp_path / "ck")
    totals, quarantine = str(tmp_path / "totals"), str(tmp_path / "q")
    land(logs, "gw/h1.log", [event(BASE, "p1", 1, 2), "junk"], 1)
    for q in flow_stream.start_flow_totals(spark, logs, ck, totals, quarantine):
        q.awaitTermination()
    land(logs, "gw/h2.log", [event(BASE, "p1", 10, 20), event(BASE, "p2", 5, 5)], 2)
    for q in flow_stream.start_flow_totals(spark, logs, ck, totals, quarantine):
        q.awaitTermination()
    # Running again with nothing new changes nothing.
    for q in flow_stream.start_flow_totals(spark, logs, ck, totals, quarantine):
        q.awaitTermination()
    assert sorted(rows(flow_stream.read_flow_totals(spark, totals))) == [
        ("p1", 11, 22, 33), ("p2", 5, 5, 10)]
    assert rows(spark.read.parquet(quarantine), "reason") == [("short",)]


def test_flow_totals_keep_sums_without_a_state_store_and_survive_a_repeated_batch(spark, tmp_path):
    logs, ck, totals = str(tmp_path / "logs"), str(tmp_path / "ck"), str(tmp_path / "totals")

    def run():
        started = flow_stream.start_flow_totals(spark, logs, ck, totals, str(tmp_path / "q"), max_files_per_trigger=1)
        for q in started:
            q.awaitTermination()
        return [p["stateOperators"] for q in started for p in q.recentProgress]

    for n in range(18):  # more batches than the checkpoint keeps apart
        land(logs, f"{n:02d}.log", [event(BASE, "p1", 1, 2), event(BASE, f"p{n % 3}", 10, 0)], n + 1)
    # A state store would be opened and saved once for each shuffle partition in every batch.
    assert not any(run())
    expected = [("p0", 60, 0, 60), ("p1", 78, 36, 114), ("p2", 60, 0, 60)]
    assert sorted(rows(flow_stream.read_flow_totals(spark, totals))) == expected
    commits = tmp_path / "ck" / "running-totals" / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for p in (last, commits / f".{last.name}.crc"):
        p.unlink(missing_ok=True)
    run()  # as after a stop between the merge and the commit
    assert sorted(rows(flow_stream.read_flow_totals(spark, totals))) == expected


def test_stream_sums_near_64_bits(spark, tmp_path):
    logs, ck, top = str(tmp_path / "logs"), str(tmp_path / "ck"), 2**63 - 1

    def totals():
        for q in flow_stream.start_flow_totals(spark, logs, f"{ck}/t", str(tmp_path / "totals"), str(tmp_path / "q")):
            q.awaitTermination()
        return rows(flow_stream.read_flow_totals(spark, str(tmp_path / "totals")))

    land(logs, "a.log", [event(BASE, "p", top, 0), event(BASE, "p", 5, 0)], 1)
    with pytest.raises(Exception, match="overflow"):
        totals()
    land(logs, "b.log", [event(BASE, "p", -10, 0)], 2)
    assert totals() == [("p", top - 5, 0, top - 5)]
    flow_stream.start_hourly_windows(spark, logs, f"{ck}/h", str(tmp_path / "out")).awaitTermination()
    snap = flow_stream.hourly_windows_snapshot(spark, str(tmp_path / "out"), f"{ck}/h")
    assert rows(snap, "up_flow", "total_flow", "lines") == [(top - 5, top - 5, 3)]


def test_hourly_windows_follow_the_watermark(spark, tmp_path):
    logs, ck, out = str(tmp_path / "logs"), str(tmp_path / "ck"), str(tmp_path / "out")
    land(logs, "a.log", [event(BASE + 10, "p", 1, 0)], 1)                 # window 00:00
    land(logs, "b.log", [event(BASE + 5 * HOUR, "p", 2, 0)], 2)           # watermark -> 03:00 after
    land(logs, "c.log", [event(BASE + 20, "p", 4, 0),                      # 00:00 closed: dropped
                         event(BASE + 3 * HOUR + 5, "p", 8, 0)], 3)        # 03:00 window kept
    flow_stream.start_hourly_windows(spark, logs, ck, out).awaitTermination()
    land(logs, "d.log", [event(BASE + 3 * HOUR + 7, "p", 16, 0)], 4)      # after a restart
    flow_stream.start_hourly_windows(spark, logs, ck, out).awaitTermination()
    snap = flow_stream.hourly_windows_snapshot(spark, out, ck)
    got = sorted((r["window_start"].hour, r["up_flow"], r["lines"]) for r in snap.collect())
    assert got == [(0, 1, 1), (3, 24, 2), (5, 2, 1)]
    emitted = sorted(r["window_start"].hour for r in
                     flow_stream.hourly_windows_snapshot(spark, out, ck, include_open=False).collect())
    assert emitted == [0]


def test_word_count_stream_counts_redelivered_lines_once(spark, tmp_path):
    dumps, ck, out = str(tmp_path / "dumps"), str(tmp_path / "ck"), str(tmp_path / "out")
    land(dumps, "d1/part-0.txt", ["/c/a.txt\t0\tb a", "/c/a.txt\t4\ta", "/c/_h.txt\t0\tzz"], 1)
    corpus_stream.start_word_counts(spark, dumps, ck, out).awaitTermination()
    land(dumps, "d2/part-0.txt", ["/c/a.txt\t4\ta", "/c/b.txt\t0\ta  c", "/c/b.txt\t9"], 2)
    corpus_stream.start_word_counts(spark, dumps, ck, out).awaitTermination()
    assert sorted(rows(corpus_stream.read_word_counts(spark, out))) == [("a", 3), ("b", 1), ("c", 1)]


def test_index_merges_replace_redelivered_paths(spark, tmp_path):
    table = str(tmp_path / "index")
    schema = "path string, offset bigint, line string"
    first = spark.createDataFrame([("/c/x.txt", 0, "cat dog"), ("/d/x.txt", 0, "cat")], schema)
    again = spark.createDataFrame([("/c/x.txt", 0, "dog dog")], schema)
    corpus_stream.merge_index_batch(spark, table, first, None)
    corpus_stream.merge_index_batch(spark, table, again, None)
    corpus_stream.merge_index_batch(spark, table, again, None)
    got = {r["word"]: [(p["doc"], p["cnt"]) for p in r["postings"]]
           for r in corpus_stream.read_index(spark, table).collect()}
    assert got == {"cat": [("x.txt", 1)], "dog": [("x.txt", 2)]}


def test_day_merges_replace_a_day(spark, tmp_path):
    table = str(tmp_path / "days")
    schema = "log_file string, offset bigint, arrived timestamp, line string"
    day1 = spark.createDataFrame([("/f", 0, None, event(BASE, "p", 1, 1))], schema).withColumn(
        "arrived", F.to_timestamp(F.lit("2026-03-01 05:00:00")))
    corpus_stream.merge_flow_days(spark, table, day1)
    corpus_stream.merge_flow_days(spark, table, day1)
    assert rows(corpus_stream.read_day_totals(spark, table), "phone", "up_flow", "total_flow") == [
        ("p", 1, 2)]


def test_keyed_table_combines_many_layers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), "k string, v bigint", ["k"])
    schema = "k string, v bigint"
    expected = {}
    for turn in range(MAX_LAYERS + 2):
        table.merge(spark.createDataFrame([("every", turn), (f"k{turn % 5}", turn)], schema),
                    replaced_keys=spark.createDataFrame([(f"k{(turn + 1) % 5}",)], "k string"))
        expected |= {"every": turn, f"k{turn % 5}": turn}
        expected.pop(f"k{(turn + 1) % 5}", None)
    assert dict(rows(table.read())) == expected
    assert len(table._manifest()["layers"]) == 2


def test_keyed_table_merge_writes_only_its_delivery(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), "k string, v bigint", ["k"])
    table.merge(spark.range(5000).selectExpr("cast(id as string) k", "id v"))
    table.merge(spark.createDataFrame([("7", -7)], "k string, v bigint"))
    newest = table._manifest()["layers"][-1]
    assert spark.read.parquet(f"{table.path}/{newest}/rows").count() == 1
    assert table.read().count() == 5000 and rows(table.read().where("k = '7'")) == [("7", -7)]


@pytest.mark.parametrize("files_a_batch", [1, 2, 1000])
def test_hourly_windows_do_not_depend_on_the_batches(spark, tmp_path, files_a_batch):
    logs, ck, out = str(tmp_path / "logs"), str(tmp_path / "ck"), str(tmp_path / "out")
    land(logs, "z.log", [event(BASE, "p", 1, 0)], 1)
    land(logs, "y.log", [event(BASE + 5 * HOUR, "p", 2, 0), event(BASE + 1, "p", 4, 0)], 2)  # 00:00 is open for this file
    land(logs, "x.log", [event(BASE + 2, "p", 8, 0), event(BASE + 3 * HOUR, "q", 16, 0)], 3)  # closed: dropped
    batches = []
    for name, rank in (("w.log", 4), ("v.log", 5)):
        query = flow_stream.start_hourly_windows(spark, logs, ck, out, max_files_per_trigger=files_a_batch)
        query.awaitTermination()
        batches.append(len([p for p in query.recentProgress if p["numInputRows"]]))
        land(logs, name, [event(BASE + 3, "p", 32, 0), event(BASE + 9 * HOUR, "p", 64, 0)], rank)
    flow_stream.start_hourly_windows(spark, logs, ck, out, max_files_per_trigger=files_a_batch).awaitTermination()
    assert batches == [-(-3 // files_a_batch), 1]
    snap = flow_stream.hourly_windows_snapshot(spark, out, ck)
    assert sorted((r["phone"], r["window_start"].hour, r["up_flow"], r["lines"]) for r in snap.collect()) == [
        ("p", 0, 5, 2), ("p", 5, 2, 1), ("p", 9, 128, 2), ("q", 3, 16, 1)]
    closed = flow_stream.hourly_windows_snapshot(spark, out, ck, include_open=False).collect()
    assert sorted((r["phone"], r["window_start"].hour) for r in closed) == [("p", 0), ("p", 5), ("q", 3)]


def test_a_repeated_batch_emits_its_windows_once(spark, tmp_path, monkeypatch):
    logs, ck, out = str(tmp_path / "logs"), str(tmp_path / "ck"), str(tmp_path / "out")
    land(logs, "a.log", [event(BASE, "p", 1, 0), event(BASE + 5 * HOUR, "p", 2, 0)], 1)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(flow_stream.fs, "replace_pointer", stop)
        with pytest.raises(Exception, match="stopped"):
            flow_stream.start_hourly_windows(spark, logs, ck, out).awaitTermination()
    for _ in range(2):
        flow_stream.start_hourly_windows(spark, logs, ck, out).awaitTermination()
    snap = flow_stream.hourly_windows_snapshot(spark, out, ck)
    assert sorted((r["window_start"].hour, r["up_flow"]) for r in snap.collect()) == [(0, 1), (5, 2)]
