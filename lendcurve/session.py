"""Spark session creation and configuration."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Uploads are many small files, and ledgers compress so well that even 1 MB is significant work.
    "spark.sql.files.openCostInBytes": "1m",
    # Jobs repeat the same stages, so let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Parsed rows are several times larger than their Parquet input.
_INPUT_BYTES_PER_PARTITION = 32 * 1024 * 1024
_MAX_SHUFFLE_PARTITIONS = 200_000

# The size of about a million ledger rows, as Parquet and as shuffle data partitioned by loan.
LEDGER_BYTES_PER_TASK = 8 * 1024 * 1024
_SHUFFLED_BYTES_PER_TASK = 16 * 1024 * 1024

_settings_lock = threading.RLock()


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master and memory are left to spark-submit."""
    options = {**_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("lendcurve").config(map=options).getOrCreate()


def size_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions but cannot split those of an aggregation.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        num_partitions = min(
            input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS
        )
        num_cores = spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.shuffle.partitions", max(num_partitions, num_cores))


def session_sized_for_ledger(spark: SparkSession, ledger_bytes: int) -> SparkSession:
    """Return a session that scales task count, rather than task size, with the ledger.

    Deduplication holds a task's distinct rows in memory at over 20x their Parquet size, so Spark's
    default splits are far too large. Settings take effect only when an action runs, so a large
    ledger gets a dedicated session that inherits all of the caller's settings. The caller's
    session is not modified.
    """
    num_tasks = min(ledger_bytes // LEDGER_BYTES_PER_TASK, _MAX_SHUFFLE_PARTITIONS)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return spark
    num_partitions = max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    defaults = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLED_BYTES_PER_TASK,
    }
    tuned_session = spark.newSession()
    inherited_conf = tuned_session.conf.getAll
    with _settings_lock:
        caller_conf = spark.conf.getAll
    for key, value in (defaults | caller_conf).items():
        if inherited_conf.get(key) != value:
            # Spark rejects changes to application-level configs, which both sessions share anyway.
            with suppress(AnalysisException):
                tuned_session.conf.set(key, value)
    return tuned_session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    with _settings_lock:
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for settings that the user has not configured."""
    with _settings_lock:
        unset = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        with overridden(spark, unset):
            yield
