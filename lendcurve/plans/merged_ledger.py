"""A persisted, parsed ledger that ingests and deduplicates posted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lendcurve.operators.batches import Batch
from lendcurve.operators.frames import union_all
from lendcurve.operators.probes import partition_by_day_with_digest, in_digest_order
from lendcurve.plans.book import LoanBook
from lendcurve.plans.monthly_batches import apply_by_month
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.schema import LEDGER_FIELDS
from lendcurve.sources.store import Transaction, TableStore

_COLUMNS = ("origin", "first_seq", *LEDGER_FIELDS)


class MergedLedger:
    """The distinct rows, valid or invalid, of an opening ledger and the subsequent feed.

    Merges are append-only. When a batch contains an earlier message for a row already ingested
    from the feed, the new entry references the superseded one in its ``replaces`` column.
    """

    def __init__(self, store: TableStore, policy: Policy = DEFAULT_POLICY) -> None:
        self.store = store
        self.policy = policy

    def open(self, ledger: DataFrame) -> MergedLedger:
        """Store the opening ledger if the table does not exist yet."""
        if not self.store.has("opening_rows"):
            opening_rows = (
                LoanBook(ledger, self.policy)
                .gather_loans()
                .distinct.select(
                    lit("ledger").alias("origin"),
                    col("row_seq").alias("first_seq"),
                    *LEDGER_FIELDS,
                )
            )
            with self.store.step() as txn:
                txn.replace(
                    "opening_rows",
                    partition_by_day_with_digest(opening_rows, "first_seq"),
                )
        return self

    def merge(self, feed: DataFrame) -> MergedLedger:
        """Merge the feed in monthly batches, resuming from the last checkpoint."""
        apply_by_month(self.store, feed, self.merge_batch, self.policy)
        return self

    def merge_batch(self, txn: Transaction, batch: Batch) -> None:
        """Append the batch rows that are new or precede their stored entry."""
        tables = (
            self.store.read(t)
            for t in ("opening_rows", "posted_rows")
            if self.store.has(t)
        )
        # Opening ledger rows are never replaced, so only feed sequence numbers are compared.
        min_feed_seq = F.min(when(col("origin") == "feed", col("first_seq")))
        stored = (
            batch.copies.candidates(union_all(tables))
            .groupBy("digest")
            .agg(count("*").alias("entries"), min_feed_seq.alias("replaces"))
        )
        new_entries = (
            batch.rows.join(stored, "digest", "left")
            .filter("entries IS NULL OR row_seq < replaces")
            .withColumns({"origin": lit("feed"), "first_seq": col("row_seq")})
            .select(*_COLUMNS, "replaces", "part", "digest")
        )
        txn.append("posted_rows", new_entries, layout=in_digest_order)

    def rows(self) -> DataFrame:
        """Return every distinct row with its ``origin`` and ``first_seq``.

        ``first_seq`` is the row's lowest sequence number within that origin.
        """
        tables = [self.store.read("opening_rows")]
        if self.store.has("posted_rows"):
            posted = self.store.read("posted_rows")
            superseded_keys = posted.select(col("replaces").alias("first_seq")).dropna()
            tables.append(posted.join(superseded_keys, "first_seq", "left_anti"))
        return union_all(table.select(*_COLUMNS) for table in tables)
