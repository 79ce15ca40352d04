"""Shared fixtures: local Spark sessions, lending datasets and a table store."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from lendcurve.session import get_session
from lendcurve.sources.store import TableStore
from tests.support.books import write_input_tables
from tests.support.messy_books import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # DST skips midnight in this zone, which exposes any use of timezone-aware timestamps.
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session with partition coalescing and auto-broadcast off, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def open_store(spark, tmp_path):
    """Return a factory that reopens the same store on each call, simulating a job restart."""
    return lambda: TableStore(spark, str(tmp_path / "store"))
