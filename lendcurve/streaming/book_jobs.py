"""Streaming jobs that apply the feed on top of a static ledger: cohort status and loan milestones."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from lendcurve.functions.dates import to_calendar_date
from lendcurve.functions.money import total, sum_or_zero
from lendcurve.functions.recovery import reaches_multiple, recovery_status
from lendcurve.operators import reports
from lendcurve.operators.batches import as_batch
from lendcurve.operators.cleaning import filter_rows_with_asset_id
from lendcurve.operators.frames import amounts_as_double, cached, union_all
from lendcurve.operators.probes import Probe, in_loan_order
from lendcurve.operators.series import running_total
from lendcurve.plans.running_book import (
    BatchChanges,
    IncrementalBook,
    IncrementalCurves,
    current_terms,
)
from lendcurve.sources.store import Transaction
from lendcurve.streaming import runner
from lendcurve.streaming.revisions import latest_revisions, upsert_loans


class StreamingBook(IncrementalBook):
    """An incremental loan book updated from a stream. Call `open` before `start`."""

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query or resume from the store's checkpoint. See `runner.start` for ``every``."""

        def apply_messages(txn: Transaction, messages: DataFrame) -> None:
            with as_batch(messages, self.policy) as batch:
                self.apply_batch(txn, batch)

        return runner.start(feed, self.store, apply_messages, every)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""


class CohortStatus(StreamingBook, IncrementalCurves):
    """Maintains each cohort's MOIC and recovery status."""

    def update_results(self, txn: Transaction, changes: BatchChanges) -> None:
        cohorts, curves = self.write_curves(txn, changes)
        cohort_metrics = reports.cohort_standings(
            cohorts, reports.curve_measures(curves, self.policy)
        )
        status = recovery_status("total_collected", "cohort_total_advance", self.policy)
        status_df = cohort_metrics.select(
            *cohorts.columns,
            "total_collected",
            "latest_cumulative_moic",
            status.alias("recovery_status"),
        )
        txn.replace("status", amounts_as_double(status_df))

    def result(self) -> DataFrame:
        return self.store.read("status")


class LoanMilestones(StreamingBook):
    """Reports loans that reach breakeven or the target multiple through posted payments.

    Cash is aggregated by loan and day. Each batch recomputes the affected loans: a late payment can
    move a milestone earlier, and a revised advance can retract it.
    """

    def update_results(self, txn: Transaction, changes: BatchChanges) -> None:
        new_daily_cash = txn.append(
            "loan_days",
            filter_rows_with_asset_id(changes.payments)
            .groupBy("asset_id", to_calendar_date("payment_date").alias("day"))
            .agg(total("payment_amount").alias("cash"))
            .withColumn("is_opening", lit(changes.is_opening)),
            layout=in_loan_order,
        )
        if changes.is_opening:
            empty_milestones = self._milestones(new_daily_cash, changes.loans).filter(
                lit(False)
            )
            upsert_loans(txn, "milestones", empty_milestones)
            return

        affected_ids = union_all(
            df.select("asset_id") for df in (new_daily_cash, changes.loans)
        ).distinct()
        with cached(affected_ids):
            loan_probe = Probe.for_loans(affected_ids)

            def with_history(table: str, new_df: DataFrame) -> DataFrame:
                return union_all([new_df, loan_probe.matches(self.store.read(table))])

            terms = current_terms(with_history("loans", changes.loans))
            daily_cash = with_history("loan_days", new_daily_cash)
            upsert_loans(txn, "milestones", self._milestones(daily_cash, terms))

    def _milestones(self, daily_cash: DataFrame, terms: DataFrame) -> DataFrame:
        """Compute both milestones per loan; ``reached_on`` is null unless reached via the feed."""
        thresholds = {"breakeven": self.policy.breakeven, "target": self.policy.target}
        cash_columns = ("cash", "opening_cash")
        cumulative_cash = (
            daily_cash.groupBy("asset_id", "day")
            .agg(
                total("cash").alias("cash"),
                sum_or_zero(when(col("is_opening"), col("cash"))).alias("opening_cash"),
            )
            .withColumns(
                {
                    name: running_total(name, ["asset_id"], "day")
                    for name in cash_columns
                }
            )
            .join(terms, "asset_id")
        )
        milestones = []
        for name, threshold in thresholds.items():
            qualifying_day = when(
                reaches_multiple("cash", "total_advance", threshold), col("day")
            )
            not_reached_at_opening = ~bool_or(
                reaches_multiple("opening_cash", "total_advance", threshold)
            )
            milestones.append(
                struct(
                    lit(name).alias("milestone"),
                    "cohort",
                    "total_advance",
                    when(not_reached_at_opening, F.min(qualifying_day)).alias(
                        "reached_on"
                    ),
                    min_by("cash", qualifying_day).alias("collected"),
                )
            )
        return (
            cumulative_cash.groupBy("asset_id", "cohort", "total_advance")
            .agg(array(*milestones).alias("milestones"))
            .select("asset_id", inline("milestones"))
        )

    def result(self) -> DataFrame:
        latest_milestones = latest_revisions(self.store.read("milestones")).drop(
            "revision", "part"
        )
        return latest_milestones.filter(col("reached_on").isNotNull())
