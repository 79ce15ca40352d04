"""Tests for the table store and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, floor

from lendcurve.sources import scratch
from lendcurve.sources import store as store_module


def collect_sorted_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_transaction_leaves_tables_unchanged(spark, open_store):
    store = open_store()
    with store.step() as txn:
        txn.append("log", spark.range(2))
        txn.replace("state", spark.range(1))
    with pytest.raises(InterruptedError), store.step() as txn:
        txn.append("log", spark.range(2, 4))
        txn.replace("state", spark.range(5))
        txn.notes["progress"] = 1
        raise InterruptedError
    for reader in (store, open_store()):
        assert (
            collect_sorted_ids(reader.read("log")),
            collect_sorted_ids(reader.read("state")),
        ) == ([0, 1], [0])
        assert reader.note("progress") is None


def test_concurrent_writer_is_rejected(spark, open_store):
    first_writer = open_store()
    second_writer = open_store()
    with first_writer.step() as txn:
        txn.replace("state", spark.range(1))
    with pytest.raises(FileExistsError), second_writer.step() as txn:
        txn.replace("state", spark.range(9))
    assert collect_sorted_ids(open_store().read("state")) == [0]


def test_partition_overwrite_keeps_other_partitions_and_drops_empty_ones(
    spark, open_store
):
    store = open_store()
    partition_key = floor(col("id") / 10)
    with store.step() as txn:
        txn.replace_parts("numbers", spark.range(0, 30, 5), partition_key)
    original_dirs = store.folders("numbers")
    with store.step() as txn:
        txn.replace_parts(
            "numbers", spark.range(11, 12), partition_key, replaced=["1", "2"]
        )
    assert collect_sorted_ids(store.read("numbers")) == [0, 5, 11]
    assert store.folders("numbers").keys() == {"0", "1"}
    assert store.folders("numbers")["0"] == original_dirs["0"]


def test_appends_over_threshold_are_compacted(spark, open_store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDS", 3)
    store = open_store()
    for i in range(6):
        with store.step() as txn:
            txn.append("log", spark.range(i, i + 1))
    assert collect_sorted_ids(open_store().read("log")) == list(range(6))
    assert len(store.folders("log")) == 3


def test_cleanup_removes_only_superseded_directories_from_current_run(
    spark, open_store, monkeypatch
):
    monkeypatch.setattr(store_module, "RETAINED_STEPS", 1)
    written_dirs = []
    for num_commits in (1, 4):
        store = open_store()
        for _ in range(num_commits):
            with store.step() as txn:
                txn.replace("state", spark.range(1))
            written_dirs.extend(store.folders("state").values())
    assert [Path(path).exists() for path in written_dirs] == [
        True,
        False,
        False,
        True,
        True,
    ]


def test_scratch_data_is_written_to_configured_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert scratch.work_folder(spark, "trial").startswith(checkpoint_dir)
    checkpointed_df = scratch.checkpoint_rows(spark.range(3))
    assert any(Path(checkpoint_dir).rglob("part-*"))
    assert collect_sorted_ids(checkpointed_df) == [0, 1, 2]


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(cluster_session)


def test_cluster_rejects_local_paths_unless_declared_shared(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "is_local", lambda session: False)
    session = spark.newSession()
    session.conf.set(scratch.MOUNTS_SETTING, f"/elsewhere,{tmp_path}/mount")
    for shared_path in (
        scratch.work_folder(session, "trial"),
        f"file://{tmp_path}/mount/inbox",
    ):
        assert scratch.require_shared(session, shared_path) == shared_path
    with pytest.raises(RuntimeError, match=scratch.MOUNTS_SETTING):
        scratch.require_shared(session, f"{tmp_path}/mountain")
