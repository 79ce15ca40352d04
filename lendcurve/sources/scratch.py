"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendcurve.session import is_local
from lendcurve.sources.files import HadoopFileSystem, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MOUNTS_SETTING = "spark.lendcurve.sharedMounts"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made the session's checkpoint folder.

    A local session without the setting gets a temporary folder for the life of the process. On a
    cluster that would not be shared, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="lendcurve-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        checkpoint_dir = f"file://{temp_dir}"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def require_shared(spark: SparkSession, folder: str) -> str:
    """Return ``folder``, raising on a cluster if it is a ``file:`` path not declared as shared.

    Such a path resolves to a different disk on each node. Paths count as shared if they are under
    the checkpoint directory or one of the comma-separated ``spark.lendcurve.sharedMounts``.
    """
    fs = HadoopFileSystem(spark)
    qualified_path = join_path(fs.location(folder), "")
    if is_local(spark) or not qualified_path.startswith("file:"):
        return folder
    shared_roots = [
        shared_folder(spark),
        *filter(None, spark.conf.get(MOUNTS_SETTING, "").split(",")),
    ]
    if not any(
        qualified_path.startswith(join_path(fs.location(path), ""))
        for path in shared_roots
    ):
        raise RuntimeError(
            f"{folder} is not shared; if it is, name it in {MOUNTS_SETTING}"
        )
    return folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, divided_by: str) -> Iterator[DataFrame]:
    """Stage rows as a partitioned table in the shared directory and delete it on exit."""
    spark = rows.sparkSession
    staging_dir = HadoopFileSystem(spark).new_folder(shared_folder(spark))
    try:
        rows.write.partitionBy(divided_by).parquet(staging_dir.path)
        yield spark.read.schema(rows.schema).parquet(staging_dir.path)
    finally:
        staging_dir.remove()
