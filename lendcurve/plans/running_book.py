"""Results that are updated incrementally as rows are posted, without reprocessing earlier rows.

The feed extends an opening ledger: feed rows follow the ledger rows, in ``feed_seq`` order.
Batches may arrive out of order and may be delivered more than once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from lendcurve.functions.money import total
from lendcurve.operators import cleaning, curves
from lendcurve.operators.batches import Batch
from lendcurve.operators.frames import cached, union_all
from lendcurve.operators.loans import loan_terms
from lendcurve.operators.probes import (
    partition_by_day_with_digest,
    in_digest_order,
    in_loan_order,
)
from lendcurve.plans.book import LoanBook
from lendcurve.plans.monthly_batches import apply_by_month
from lendcurve.plans.parallel import run_concurrently
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.schema import LEDGER_FIELDS
from lendcurve.sources.store import Transaction, TableStore

# Loan term columns. The first two form the sort key: ledger before feed, then sequence number.
_TERMS = ("from_feed", "first_row_seq", "cohort", "total_advance")


@dataclass(frozen=True)
class BatchChanges:
    """The changes that one transaction applies to the loan book.

    Attributes:
        payments: Previously unseen valid rows with a positive payment amount.
        loans: New loans and loans with updated terms, with ``asset_id``, ``cohort`` and
            ``total_advance``. The ``replaced`` struct holds their previous terms, if any.
        is_opening: Whether the transaction loads the opening ledger.
    """

    payments: DataFrame
    loans: DataFrame
    is_opening: bool


class IncrementalBook(ABC):
    """Base class that computes each batch's `BatchChanges` for subclasses to apply to their results.

    State is stored in three append-only tables: ``seen`` (digests of processed payments and invalid
    rows), ``loans`` (loan terms) and ``quarantine`` (invalid rows with their exclusion reason).
    """

    def __init__(self, store: TableStore, policy: Policy = DEFAULT_POLICY) -> None:
        self.store = store
        self.policy = policy

    @abstractmethod
    def update_results(self, txn: Transaction, changes: BatchChanges) -> None:
        """Apply the changes and write the updated results."""

    def open(self, ledger: DataFrame) -> Self:
        """Load the opening ledger and write its results if the store is not initialized yet."""
        if not self.store.has("loans"):
            book = LoanBook(
                ledger.select("row_seq", *LEDGER_FIELDS), self.policy
            ).gather_loans()
            with cached(book.validated) as validated, self.store.step() as txn:
                validated.count()
                null_terms = when(lit(False), struct(*_TERMS))
                loans = _extract_loan_terms(validated, from_feed=False).withColumn(
                    "replaced", null_terms
                )
                self._record(txn, _filter_payments_and_invalid_rows(validated), loans)
        return self

    def apply(self, feed: DataFrame) -> Self:
        """Apply the feed in monthly batches, resuming from the last checkpoint."""
        apply_by_month(self.store, feed, self.apply_batch, self.policy)
        return self

    def apply_batch(self, txn: Transaction, batch: Batch) -> None:
        """Ingest one batch of the feed."""
        # Even a duplicate can become a loan's first row if it arrives with a lower feed_seq.
        incoming_terms = _extract_loan_terms(
            cleaning.validate(batch.rows, self.policy), from_feed=True
        )
        stored_terms = _first_terms(
            batch.loans.candidates(self.store.read("loans")), "replaced"
        )
        is_new_or_earlier = col("replaced").isNull() | (
            struct(*_TERMS) < col("replaced")
        )
        unseen = cleaning.validate(batch.unseen(self.store.read("seen")), self.policy)
        with cached(_filter_payments_and_invalid_rows(unseen)) as new_rows:
            self._record(
                txn,
                new_rows,
                incoming_terms.join(stored_terms, "asset_id", "left").filter(
                    is_new_or_earlier
                ),
            )

    def _record(self, txn: Transaction, new_rows: DataFrame, loans: DataFrame) -> None:
        is_opening = not self.store.has("loans")
        ledger_rows = new_rows.select("row_seq", *LEDGER_FIELDS, "exclusion_reason")
        invalid = cleaning.filter_rejected_rows(ledger_rows).withColumn(
            "from_feed", lit(not is_opening)
        )

        def write_loans_and_results() -> None:
            new_loans = txn.append("loans", loans, layout=in_loan_order)
            self.update_results(
                txn,
                BatchChanges(
                    cleaning.accepted_rows(ledger_rows), new_loans, is_opening
                ),
            )

        def write_digests() -> None:
            if is_opening:
                parsed = new_rows.select("row_seq", *LEDGER_FIELDS)
                txn.append(
                    "seen",
                    partition_by_day_with_digest(parsed).select("part", "digest"),
                )
            else:
                txn.append(
                    "seen", new_rows.select("part", "digest"), layout=in_digest_order
                )

        run_concurrently(
            self.store.spark,
            write_loans_and_results,
            write_digests,
            lambda: txn.append("quarantine", invalid),
        )


def _filter_payments_and_invalid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that must not be double-counted. Valid unpaid rows only supply loan terms."""
    return validated.filter("payment_amount > 0 OR exclusion_reason IS NOT NULL")


def _extract_loan_terms(validated: DataFrame, from_feed: bool) -> DataFrame:
    return loan_terms(cleaning.accepted_rows(validated)).withColumn(
        "from_feed", lit(from_feed)
    )


def _first_terms(entries: DataFrame, output_col: str) -> DataFrame:
    return entries.groupBy("asset_id").agg(F.min(struct(*_TERMS)).alias(output_col))


def current_terms(entries: DataFrame) -> DataFrame:
    """Return the ``loans`` table entry derived from each loan's first row."""
    return _first_terms(entries, "first").select("asset_id", "first.*")


class IncrementalCurves(IncrementalBook):
    """Incrementally maintained vintage curves over the opening ledger and the feed."""

    def update_results(self, txn: Transaction, changes: BatchChanges) -> None:
        """Add new collections to the stored curves and reassign advances between cohorts."""
        self.write_curves(txn, changes)

    def write_curves(self, txn: Transaction, changes: BatchChanges) -> list[DataFrame]:
        """Write and return the updated ``cohorts`` and ``curves`` tables."""

        def to_cohort_deltas(loans: DataFrame, sign: int) -> DataFrame:
            advance = (col("total_advance") * sign).alias("cohort_total_advance")
            return loans.select("cohort", lit(sign).alias("asset_count"), advance)

        superseded_terms = changes.loans.select("replaced.*").dropna()
        advance_dfs = [
            to_cohort_deltas(changes.loans, 1),
            to_cohort_deltas(superseded_terms, -1),
        ]
        payment_dfs = [
            cleaning.with_cohort(cleaning.with_months_on_book(changes.payments))
        ]
        if not changes.is_opening:
            advance_dfs.append(self.store.read("cohorts"))
            payment_dfs.append(
                self.curves().withColumnRenamed("period_collections", "payment_amount")
            )

        cohorts = (
            union_all(advance_dfs)
            .groupBy("cohort")
            .agg(
                F.sum("asset_count").alias("asset_count"),
                total("cohort_total_advance").alias("cohort_total_advance"),
            )
            .filter(col("asset_count") > 0)
        )
        updated_curves = curves.vintage_curves(
            curves.period_collections(union_all(payment_dfs)), cohorts
        )
        return run_concurrently(
            self.store.spark,
            lambda: txn.replace("cohorts", cohorts),
            lambda: txn.replace("curves", updated_curves),
        )

    def curves(self) -> DataFrame:
        """Return the stored curves."""
        return self.store.read("curves")
