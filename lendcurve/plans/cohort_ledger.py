"""A persisted cleaned ledger, partitioned by cohort, that supports backfilling corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, xxhash64

from lendcurve.functions.money import total
from lendcurve.operators import cleaning, corrections
from lendcurve.operators.frames import (
    cached,
    with_pushdown_barrier,
    rebalance_by,
    union_all,
)
from lendcurve.operators.joins import broadcast_keys_if_small, filter_by_keys
from lendcurve.plans.book import LoanBook
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.sources.store import TableStore

_TABLE = "cleaned_installments"
_BACKFILL_CHECKSUM_KEY = "checksum of the backfilled log"


def _loan_dates_hash() -> Column:
    """Hash the loan ID and dates into the ``slot`` key.

    Duplicates share this key, so a correction only affects rows with the same key.
    """
    return xxhash64("asset_id", "origination_date", "payment_date").alias("slot")


class CohortLedger:
    """Cleaned rows partitioned by cohort. A backfill overwrites only the changed partitions."""

    def __init__(self, store: TableStore, policy: Policy = DEFAULT_POLICY) -> None:
        self.store = store
        self.policy = policy

    def open(self, ledger: DataFrame) -> CohortLedger:
        """Clean and store the uncorrected ledger if the table does not exist yet."""
        if not self.store.has(_TABLE):
            cleaned = rebalance_by(LoanBook(ledger, self.policy).cleaned, col("cohort"))
            with self.store.step() as txn:
                txn.replace_parts(_TABLE, cleaned, col("cohort"))
        return self

    def rows(self) -> DataFrame:
        """Return the stored cleaned rows."""
        return self.store.read(_TABLE)

    def backfill(self, ledger: DataFrame, change_log: DataFrame) -> DataFrame:
        """Update the stored rows to match the corrected ledger and return a per-cohort report.

        If the last backfill used the same change log, return its report without writing anything.

        Args:
            ledger: The raw ledger used to initialize the store.
            change_log: All corrections to date, including those applied by earlier backfills.
        """
        entry_hashes = change_log.select(
            xxhash64(*change_log.columns).cast("decimal(20,0)").alias("hash")
        )
        checksum = str(entry_hashes.distinct().agg(F.sum("hash")).first()[0])
        if self.store.note(_BACKFILL_CHECKSUM_KEY) == checksum:
            return self.store.read("last_backfill")
        with (
            cached(self._touched_slots(change_log)) as affected_keys,
            cached(self._differences(ledger, change_log, affected_keys)) as row_diff,
            self.store.step() as txn,
        ):
            report = txn.replace("last_backfill", self._report(row_diff))
            removed_counts = dict(
                report.filter("rewritten").select("cohort", "rows_removed").collect()
            )
            removed = row_diff.filter(col("change") < 0).select("row_seq")
            unchanged = self.store.read(_TABLE, removed_counts).join(
                broadcast_keys_if_small(removed, sum(removed_counts.values())),
                "row_seq",
                "left_anti",
            )
            added = row_diff.filter(col("change") > 0).drop("change")
            merged = union_all([unchanged, rebalance_by(added, col("cohort"))])
            txn.replace_parts(_TABLE, merged, col("cohort"), removed_counts)
            txn.notes[_BACKFILL_CHECKSUM_KEY] = checksum
        return report

    def _touched_slots(self, change_log: DataFrame) -> DataFrame:
        """Return the distinct ``slot`` keys of corrected rows, before and after correction."""
        old_rows = self.rows().join(
            corrections.get_corrected_positions(change_log), "row_seq", "left_semi"
        )
        upserts = corrections.get_upserted_rows(
            corrections.get_latest_entries(change_log)
        )
        new_rows = cleaning.parse_date_columns(upserts, self.policy)
        return union_all(
            df.select(_loan_dates_hash()) for df in (old_rows, new_rows)
        ).distinct()

    def _differences(
        self, ledger: DataFrame, change_log: DataFrame, affected_keys: DataFrame
    ) -> DataFrame:
        """Return the cleaned rows to remove (``change`` = -1) and to add (``change`` = 1).

        Only rows with an affected key are cleaned again.
        """
        key_count = affected_keys.count()

        def filter_affected(df: DataFrame) -> DataFrame:
            return filter_by_keys(
                df.select("*", _loan_dates_hash()), affected_keys, key_count
            ).drop("slot")

        corrected = corrections.apply_corrections(ledger, change_log).drop(
            "correction_id"
        )
        with_dates = with_pushdown_barrier(
            cleaning.parse_date_columns(corrected, self.policy)
        )
        deduplicated = cleaning.drop_copies(
            cleaning.parse_money_columns(filter_affected(with_dates), self.policy)
        )
        new_rows = cleaning.cleaned_rows(cleaning.validate(deduplicated, self.policy))
        signed_dfs = [
            filter_affected(self.rows()).withColumn("change", lit(-1)),
            new_rows.withColumn("change", lit(1)),
        ]
        net_changes = (
            union_all(signed_dfs)
            .groupBy(*new_rows.columns)
            .agg(F.sum("change").alias("change"))
        )
        return net_changes.filter(col("change") != 0)

    def _report(self, row_diff: DataFrame) -> DataFrame:
        change = col("change")
        stored = self.rows().select("cohort", "payment_amount", lit(0).alias("change"))
        signed_amount = when(change < 0, -col("payment_amount")).otherwise(
            col("payment_amount")
        )
        rows_before, rows_removed, rows_added = (
            count_if(change == sign) for sign in (0, -1, 1)
        )
        return (
            union_all([stored, row_diff])
            .groupBy("cohort")
            .agg(
                rows_before.alias("rows_before"),
                (rows_before - rows_removed + rows_added).alias("rows_after"),
                rows_removed.alias("rows_removed"),
                rows_added.alias("rows_added"),
                total(signed_amount).alias("collected_after"),
                (rows_removed + rows_added > 0).alias("rewritten"),
            )
        )
