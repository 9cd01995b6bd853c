"""Folder-to-folder jobs and the text, SequenceFile and file-tree sources and sinks."""

from __future__ import annotations

import os

import pytest
from conftest import rows
from pyspark.sql import functions as F

from tally.plans import jobs
from tally.sources import sequence, text


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def read_output(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith(("part-",)):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out += f.read().split("\n")[:-1]
    return out


@pytest.fixture()
def corpus_dir(tmp_path):
    root = tmp_path / "in"
    write(str(root / "plays" / "a b.txt"), ["The cat, the Cat!", "Don't stop-me"])
    write(str(root / "plays" / "king-lear.txt"), ["[Exit] the  cat", "café 42nd"])
    write(str(root / "notes" / "c+d%.txt"), ["the end"])
    write(str(root / "notes" / "_hidden.txt"), ["never read"])
    write(str(root / "notes" / ".swap"), ["never read"])
    return str(root)


def test_word_count_job(spark, corpus_dir, tmp_path):
    out = str(tmp_path / "out")
    jobs.word_count_job(spark, corpus_dir, out)
    got = read_output(out)
    assert got == sorted(got, key=lambda s: s.split("\t")[0].encode())
    assert "the\t3" in got and "never" not in " ".join(got)
    with pytest.raises(FileExistsError):
        jobs.word_count_job(spark, corpus_dir, out)


def test_jobs_refuse_overlapping_output(spark, corpus_dir):
    before = sorted(os.listdir(corpus_dir))
    with pytest.raises(ValueError, match="overlaps"):
        jobs.word_frequency_job(spark, corpus_dir, os.path.join(corpus_dir, "plays"))
    assert sorted(os.listdir(corpus_dir)) == before


def test_word_frequency_job_writes_one_ordered_file(spark, corpus_dir, tmp_path):
    stop = str(tmp_path / "stop.txt")
    write(stop, ["the", "Cat", "don't"])
    out = str(tmp_path / "freq")
    jobs.word_frequency_job(spark, corpus_dir, out, stop_files=(stop,))
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 1
    got = read_output(out)
    assert got[0] == "3\tcat"
    keys = [(-int(s.split("\t")[0]), s.split("\t")[1].encode()) for s in got]
    assert keys == sorted(keys)
    jobs.word_frequency_job(spark, corpus_dir, out, stop_files=(stop,), min_count=3)
    assert read_output(out) == ["3\tcat"]
    with pytest.raises(Exception):
        jobs.word_frequency_job(spark, corpus_dir, out, stop_files=(str(tmp_path / "missing"),))


def test_index_jobs_keep_whole_file_names(spark, corpus_dir, tmp_path):
    out = str(tmp_path / "index")
    jobs.inverted_index_job(spark, corpus_dir, out)
    got = dict(line.split("\t", 1) for line in read_output(out))
    assert got["cat"] == "a b.txt-->2 king-lear.txt-->1 "
    assert got["end"] == "c+d%.txt-->1 "
    assert list(got) == sorted(got, key=str.encode)
    counts_out = str(tmp_path / "counts")
    jobs.term_doc_counts_job(spark, corpus_dir, counts_out)
    assert "cat-->king-lear.txt\t1" in read_output(counts_out)
    idx_out = str(tmp_path / "index2")
    jobs.postings_from_counts_job(spark, counts_out, idx_out)
    assert dict(line.split("\t", 1) for line in read_output(idx_out)) == got


def test_flow_sum_job(spark, tmp_path):
    logs = str(tmp_path / "logs")
    t = "\t"
    write(os.path.join(logs, "h1.log"), [t.join(["1", "p2", "m", "i", "h", "c", "1", "5", "6", "200"]),
                                        "broken line",
                                        t.join(["1", "p1", "m", "i", "h", "c", "1", "1", "2", "200"])])
    out, quarantine = str(tmp_path / "totals"), str(tmp_path / "quarantine")
    jobs.flow_sum_job(spark, logs, out, quarantine)
    assert read_output(out) == ["p1\t1\t2\t3", "p2\t5\t6\t11"]
    assert rows(spark.read.parquet(quarantine), "reason") == [("short",)]
    strict_out = str(tmp_path / "strict")
    with pytest.raises(jobs.InvalidInputLine):
        jobs.flow_sum_job(spark, logs, strict_out, on_error="fail")
    assert not os.path.exists(strict_out)
    with pytest.raises(FileExistsError):
        jobs.flow_sum_job(spark, logs, out)


def test_word_count_by_collection_job(spark, corpus_dir, tmp_path):
    out = str(tmp_path / "by-coll")
    jobs.word_count_by_collection_job(spark, corpus_dir, out)
    folders = sorted(n for n in os.listdir(out) if not n.startswith(("_", ".")))
    assert folders == ["collection=notes", "collection=plays"]
    assert sorted(read_output(os.path.join(out, "collection=notes"))) == ["end\t1", "the\t1"]


def test_read_lines_with_file_decodes_names(spark, corpus_dir):
    docs = {r[0] for r in rows(text.read_lines_with_file(spark, corpus_dir), "doc")}
    assert docs == {"a b.txt", "king-lear.txt", "c+d%.txt"}


def test_sequence_file_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 3), ("b", 1)], "word string, cnt bigint")
    path = str(tmp_path / "seq")
    sequence.write_counts_sequence_file(df, path)
    assert sorted(rows(sequence.read_counts_sequence_file(spark, path))) == [("a", 3), ("b", 1)]
    big = spark.createDataFrame([("a", 2**31)], "word string, cnt bigint")
    with pytest.raises(sequence.CountTooLarge):
        sequence.write_counts_sequence_file(big, str(tmp_path / "seq2"))
    assert not os.path.exists(str(tmp_path / "seq2"))


def test_single_file_numbered_round_trip(spark, tmp_path):
    df = spark.range(5000).selectExpr("id", "cast(id * 7 % 1000 as string) as s")
    out = str(tmp_path / "one")
    text.write_lines(df, out, "s", mode="overwrite", order=[df.id.desc()], single_file=True)
    back = text.read_numbered_lines(spark, out).orderBy("line_no").collect()
    assert [r["line_no"] for r in back] == list(range(1, 5001))
    assert [r["line"] for r in back] == [str(i * 7 % 1000) for i in range(4999, -1, -1)]


def test_single_file_keeps_a_total_order_over_many_ranges(spark, tmp_path):
    df = spark.range(0, 200_000, numPartitions=16).selectExpr(
        "cast(xxhash64(id) % 100000 as bigint) as k", "id")
    out = tmp_path / "ordered"
    text.write_lines(df, str(out), F.col("k").cast("string"), mode="overwrite",
                     order=[F.col("k"), F.col("id")], single_file=True)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(out / parts[0]) as fh:
        got = [int(x) for x in fh.read().splitlines()]
    assert got == sorted(r["k"] for r in df.collect())


def test_flow_log_parsed_job(spark, tmp_path):
    # Log rows made up for the test.
    t = "\t"
    good = t.join(["1772323200000", "p", "m", "10.0.0.1", "h", "", "2", "5", "6", "200"])
    df = spark.createDataFrame([("/f", 0, None, good), ("/f", 9, None, "x")],
                               "log_file string, offset bigint, arrived timestamp, line string")
    df.write.parquet(str(tmp_path / "flow_log"))
    out = jobs.flow_log_parsed_job(spark, str(tmp_path / "flow_log"), str(tmp_path / "typed"))
    got = {r["offset"]: r for r in out.collect()}
    assert got[0]["ok"] and got[0]["category"] is None and got[0]["down_bytes"] == 6
    assert not got[9]["ok"] and got[9]["event_time"] is None


def test_invalid_utf8_is_replaced(spark, tmp_path):
    # A file with a deliberately broken byte sequence, made up for the test.
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "x.txt").write_bytes(b"ok \xff\xfe line\nnext\n")
    got = [r[0] for r in text.read_lines(spark, str(folder)).collect()]
    assert sorted(got) == ["next", "ok �� line"]
