"""Shared fixtures: one local session for the run and the test-data folders."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tally.session import build_session

    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", app_name="tally-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(checkpoints),
                                   "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def rows(df, *cols):
    """Collected rows as tuples, in the DataFrame's order."""
    picked = df.select(*cols) if cols else df
    return [tuple(r) for r in picked.collect()]
