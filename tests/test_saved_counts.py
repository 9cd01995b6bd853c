"""Parsing saved term-count lines and building postings from them."""

from __future__ import annotations

import pytest
from conftest import rows

from tally.operators import index

T = "\t"


@pytest.mark.parametrize("line,expected", [
    ("cat-->a.txt\t2", ("cat", "a.txt", 2)),
    ("cat-->king-lear.txt\t1", ("cat", "king-lear.txt", 1)),
    ("a--->doc\t3", ("a-", "doc", 3)),
    ("w-->x-->y.txt\t+4", ("w", "x-->y.txt", 4)),
    ("w-->d\tx\t5", ("w", "d\tx", 5)),
    ("-->doc\t1", None),
    ("w-->\t1", None),
    ("w->doc\t1", None),
    ("w-->doc 1", None),
    ("w-->doc\tn/a", None),
    ("w-->doc\t5\tx", None),
    ("w-->doc\t99999999999999999999", None),
    ("", None),
])
def test_term_count_line(spark, line, expected):
    df = spark.createDataFrame([("/e/part-0", 0, line)], "export_file string, offset bigint, line string")
    got = index.parse_term_count_lines(df).first()
    assert (got["valid"] and (got["word"], got["doc"], got["cnt"])) == (expected or False)


def test_repeated_pairs_stay_two_postings(spark):
    df = spark.createDataFrame([("/e", 0, "w-->b\t2"), ("/e", 1, "w-->a\t5"), ("/e", 2, "w-->b\t1")],
                               "export_file string, offset bigint, line string")
    idx = index.postings_from_counts(index.parse_term_count_lines(df)).first()
    assert [(p["doc"], p["cnt"]) for p in idx["postings"]] == [("a", 5), ("b", 1), ("b", 2)]
    assert rows(index.index_lines(index.postings_from_counts(index.parse_term_count_lines(df))),
                "line") == [("w\ta-->5 b-->1 b-->2 ",)]
