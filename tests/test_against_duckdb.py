"""Every query with a DuckDB statement of its result, compared at sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest
from oracle import compare, duckdb_over

from tally.plans import (file_queries, file_sql, flow_queries, flow_sql, io_queries,
                         saved_count_queries, saved_count_sql, text_queries, text_sql)

SQL = {**text_sql.SQL, **flow_sql.SQL, **saved_count_sql.SQL, **file_sql.SQL,
       "word_frequency_via_sequence_file": text_sql.WORD_FREQUENCY_SQL}

RENAMED = {"remove_stopwords": text_queries.remove_stopwords_tokens}
MODULES = (text_queries, flow_queries, saved_count_queries, file_queries, io_queries)


def query(name):
    if name in RENAMED:
        return RENAMED[name]
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root, duckdb_over(root)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb(spark, dataset, name):
    root, con = dataset
    ok, msg = compare(query(name)(spark, root), con, SQL[name])
    assert ok, msg
