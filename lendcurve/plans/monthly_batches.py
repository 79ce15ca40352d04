"""Incremental feed ingestion with one batch per posting month."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from lendcurve.functions.dates import month_label
from lendcurve.operators.batches import Batch, deduplicate_messages
from lendcurve.policy import Policy
from lendcurve.sources.scratch import staged
from lendcurve.sources.store import Transaction, TableStore


def apply_by_month(
    store: TableStore,
    feed: DataFrame,
    apply_batch: Callable[[Transaction, Batch], None],
    policy: Policy,
) -> None:
    """Apply each ``posted_at`` month in its own transaction, skipping months already processed.

    Each month is checkpointed with a checksum of its messages and reprocessed if new ones arrive,
    so ``apply_batch`` must ignore rows it has already seen. The feed is unordered, so it is parsed
    and partitioned by month in a single pass to avoid one full scan per month.
    """
    month_col = col("posted_month")
    with_month = feed.withColumn("posted_month", month_label("posted_at"))
    checksum = F.sum(xxhash64("feed_seq").cast("decimal(20,0)")).cast("string")
    checksums = dict(with_month.groupBy(month_col).agg(checksum).collect())
    pending_months = sorted(
        name for name in checksums if store.note(f"posted in {name}") != checksums[name]
    )
    if not pending_months:
        return

    deduplicated = deduplicate_messages(
        with_month.filter(month_col.isin(pending_months)),
        policy,
        apart_by=["posted_month"],
    )
    with staged(deduplicated, divided_by="posted_month") as by_month:
        for month in pending_months:
            with store.step() as txn:
                apply_batch(
                    txn, Batch.of(by_month.filter(month_col == month).drop(month_col))
                )
                txn.notes[f"posted in {month}"] = checksums[month]
