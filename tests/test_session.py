"""Tests that Spark config defaults never override user settings or leak out of their scope."""

from __future__ import annotations

import pytest

from lendcurve.session import size_shuffles, unless_set

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def session(spark):
    return spark.newSession()


def test_shuffle_partitions_scale_with_input_unless_explicitly_set(session):
    size_shuffles(session, 2**40)
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "8"
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    size_shuffles(session, 2**40)
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "32768"


def test_config_defaults_are_unset_on_context_exit(session):
    with unless_set(
        session, {SHUFFLE_PARTITIONS_KEY: "3", MAX_PARTITION_BYTES_KEY: "1"}
    ):
        assert (
            session.conf.get(SHUFFLE_PARTITIONS_KEY),
            session.conf.get(MAX_PARTITION_BYTES_KEY),
        ) == ("8", "1")
    assert (
        session.conf.get(SHUFFLE_PARTITIONS_KEY),
        session.conf.get(MAX_PARTITION_BYTES_KEY, None),
    ) == ("8", None)
