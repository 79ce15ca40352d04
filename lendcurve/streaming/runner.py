"""Helpers to read the feed as a stream and write each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from lendcurve.operators.frames import with_pushdown_barrier
from lendcurve.schema import FEED_SCHEMA
from lendcurve.session import session_sized_for_ledger, is_local, overridden, unless_set
from lendcurve.sources.files import HadoopFileSystem, join_path
from lendcurve.sources.store import Transaction, TableStore

STATE_PARTITIONS_SETTING = "spark.lendcurve.statePartitions"

# Limit each micro-batch to about one default-sized Spark file split per core.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# By default, a file source ignores files at least a week older than the newest file it has seen.
NO_FILE_EXPIRY = {"maxFileAge": "36500d"}

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LAST_BATCH_KEY = "last micro-batch"


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the feed from a directory of incoming Parquet files, or from a single file.

    A large feed is read with `session_sized_for_ledger`, so a backlog produces more tasks instead
    of larger ones. Queries started from the stream are listed by its own ``sparkSession``.
    """
    # A file source accepts a single file only when its path is a glob pattern.
    parent, _, name = str(path).rstrip("/").rpartition("/")
    pattern = join_path(parent or ".", f"{{{name}}}")
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {"maxBytesPerTrigger": batch_bytes}
    reader = session_sized_for_ledger(
        spark, min(HadoopFileSystem(spark).size(pattern) or 0, batch_bytes)
    ).readStream
    return (
        reader.schema(FEED_SCHEMA)
        .options(**rate_limit, **NO_FILE_EXPIRY)
        .parquet(pattern)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    ``dropDuplicates`` would send all copies of a row to one task, while an aggregation combines
    them before the shuffle. A row is new when its earliest and latest batch timestamps are equal.
    """
    grouped = stream_df.withColumn("_batch", current_timestamp()).groupBy(
        *stream_df.columns
    )
    flagged_df = grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
    return with_pushdown_barrier(flagged_df.filter("_is_new").drop("_is_new"))


def start(
    stream_df: DataFrame,
    store: TableStore,
    apply_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch in one store transaction.

    The transaction also records the batch ID. When Spark replays a batch after a restart, it is
    skipped if its transaction was committed and reapplied otherwise.

    Args:
        stream_df: The streaming DataFrame to process.
        store: Holds the results and, under ``progress``, the stream's checkpoint.
        apply_batch: Callback that writes one micro-batch.
        every: A processing-time trigger interval, such as ``"1 minute"``. If omitted, the query
            stops after processing all currently available input.

    Raises:
        FileNotFoundError: If the store has results but the corresponding checkpoint is missing.
    """
    checkpoint = join_path(store.root, "progress")
    if store.note(_LAST_BATCH_KEY) is not None and not HadoopFileSystem(
        store.spark
    ).count(checkpoint, "*"):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so the stream cannot tell where it was"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.note(_LAST_BATCH_KEY, -1):
            # Stateful operators must still run to commit their own state for this batch.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.step() as txn:
            apply_batch(txn, batch_df)
            txn.notes[_LAST_BATCH_KEY] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    # The query captures its configuration at startup, so temporary overrides are enough.
    spark = stream_df.sparkSession
    partition_conf = {"spark.sql.shuffle.partitions": str(state_partitions(spark))}
    with unless_set(spark, _STATE_SETTINGS), overridden(spark, partition_conf):
        return writer.option("checkpointLocation", checkpoint).start()


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a new stream, which is fixed for its lifetime.

    Uses ``spark.lendcurve.statePartitions``, falling back to the shuffle partition count. The core
    count is the default only in local mode, since a cluster may have few cores at stream startup.
    """
    shuffle_key = "spark.sql.shuffle.partitions"
    default = (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else spark.conf.get(shuffle_key)
    )
    configured = spark.conf.get(STATE_PARTITIONS_SETTING, None) or spark.conf.get(
        shuffle_key, None
    )
    return int(configured or default)
