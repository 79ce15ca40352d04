"""Streaming jobs on the posting feed only: cleaning, trailing collections, quality and spells."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lendcurve.functions.dates import to_calendar_date
from lendcurve.functions.money import AMOUNT_TYPE, TOTAL_TYPE, zero_if_null, total
from lendcurve.operators import cleaning
from lendcurve.operators.frames import cached, union_all
from lendcurve.operators.probes import Probe
from lendcurve.operators.rules import rule_priority
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.schema import DATE_COLUMNS, LEDGER_FIELDS
from lendcurve.sources.store import Transaction, TableStore
from lendcurve.streaming import runner
from lendcurve.streaming.revisions import latest_revisions, upsert_loans


@dataclass
class FeedJob(ABC):
    """Base class for streaming jobs that merge deduplicated, validated feed rows into a store."""

    store: TableStore
    policy: Policy = DEFAULT_POLICY

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume from the store's checkpoint. See `runner.start` for ``every``."""
        return runner.start(self.new_rows(feed_df), self.store, self.apply_batch, every)

    def new_rows(self, feed_df: DataFrame) -> DataFrame:
        """Parse the feed, deduplicate on the parsed values and validate the result."""
        parsed_df = cleaning.parse_ledger(feed_df.select(*LEDGER_FIELDS), self.policy)
        return cleaning.validate(runner.deduplicate_stream(parsed_df), self.policy)

    @abstractmethod
    def apply_batch(self, txn: Transaction, validated_df: DataFrame) -> None:
        """Apply one micro-batch of `new_rows` to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def _with_stored(self, table: str, df: DataFrame) -> DataFrame:
        return union_all([df, self.store.read(table)]) if self.store.has(table) else df


class PaymentJob(FeedJob):
    """Base class for jobs that need only valid payments. Other rows never enter the state store."""

    def new_rows(self, feed_df: DataFrame) -> DataFrame:
        parsed_df = cleaning.parse_ledger(feed_df.select(*LEDGER_FIELDS), self.policy)
        return runner.deduplicate_stream(
            cleaning.filter_valid_payments(parsed_df, self.policy)
        )


class CleanFeed(FeedJob):
    """Appends valid rows to ``cleaned`` and invalid ones, with their reason, to ``quarantine``."""

    def apply_batch(self, txn: Transaction, validated_df: DataFrame) -> None:
        with cached(validated_df):
            txn.append("cleaned", cleaning.cleaned_rows(validated_df))
            txn.append(
                "quarantine",
                cleaning.filter_rejected_rows(validated_df).hint("rebalance"),
            )

    def result(self) -> DataFrame:
        return self.store.read_or_empty(
            "cleaned",
            f"asset_id bigint, origination_date timestamp_ntz, total_advance {AMOUNT_TYPE}, "
            f"total_emi {AMOUNT_TYPE}, payment_date timestamp_ntz, payment_amount {AMOUNT_TYPE}, "
            "remark string, months_on_book int, cohort string",
        )


@dataclass
class TrailingCollections(PaymentJob):
    """Aggregates cohort collections by payment date in ``window_days`` windows that slide daily."""

    window_days: int = 7

    def apply_batch(self, txn: Transaction, validated_df: DataFrame) -> None:
        daily_totals = (
            cleaning.with_cohort(validated_df)
            .groupBy("cohort", to_calendar_date("payment_date").alias("day"))
            .agg(
                count("*").alias("payment_count"),
                total("payment_amount").alias("collected"),
                F.max("payment_amount").alias("largest_payment"),
            )
        )
        window_ends = explode(sequence("day", date_add("day", self.window_days - 1)))
        window_totals = (
            self._with_stored(
                "windows", daily_totals.withColumn("last_day", window_ends)
            )
            .groupBy("cohort", "last_day")
            .agg(
                F.sum("payment_count").alias("payment_count"),
                total("collected").alias("collected"),
                F.max("largest_payment").alias("largest_payment"),
            )
        )
        txn.replace("windows", window_totals)

    def result(self) -> DataFrame:
        return self.store.read_or_empty(
            "windows",
            f"cohort string, last_day date, payment_count bigint, collected {TOTAL_TYPE}, "
            f"largest_payment {AMOUNT_TYPE}",
        )


@dataclass
class QualityMonitor(FeedJob):
    """Counts invalid and late messages per posting date.

    Only redeliveries are deduplicated: identical rows with different ``feed_seq`` values count
    separately. A day raises an alert when its invalid rate exceeds ``1 / alert_one_in``.
    """

    late_after_days: int = 7
    alert_one_in: int = 10

    def new_rows(self, feed_df: DataFrame) -> DataFrame:
        delay_days = datediff(
            to_calendar_date("posted_at"), to_calendar_date("payment_date")
        )
        raw_df = feed_df.select("feed_seq", "posted_at", *DATE_COLUMNS, "total_advance")
        validated_df = cleaning.validate(
            cleaning.parse_ledger(raw_df, self.policy), self.policy
        ).select(
            "feed_seq",
            to_calendar_date("posted_at").alias("posted_day"),
            "exclusion_reason",
            (delay_days > self.late_after_days).alias("late"),
        )
        return runner.deduplicate_stream(validated_df)

    def apply_batch(self, txn: Transaction, validated_df: DataFrame) -> None:
        message_counts = (
            self._with_stored("tallies", validated_df.withColumn("messages", lit(1)))
            .groupBy("posted_day", "exclusion_reason", "late")
            .agg(F.sum("messages").alias("messages"))
        )
        txn.replace("days", self._days(txn.replace("tallies", message_counts)))

    def _days(self, message_counts: DataFrame) -> DataFrame:
        is_invalid = col("exclusion_reason").isNotNull()
        messages = col("messages")
        counts_by_reason = message_counts.groupBy("posted_day", "exclusion_reason").agg(
            F.sum(messages).alias("messages"),
            F.sum(when(col("late") & ~is_invalid, messages)).alias("late"),
        )
        invalid_count = zero_if_null(F.sum(when(is_invalid, messages)))
        reason_sort_key = when(
            is_invalid, struct(-messages, rule_priority(self.policy))
        )
        return counts_by_reason.groupBy("posted_day").agg(
            F.sum(messages).alias("message_count"),
            invalid_count.alias("invalid_count"),
            min_by("exclusion_reason", reason_sort_key).alias("top_reason"),
            zero_if_null(F.sum("late")).alias("late_count"),
            (invalid_count * self.alert_one_in > F.sum(messages)).alias("alert"),
        )

    def result(self) -> DataFrame:
        return self.store.read_or_empty(
            "days",
            "posted_day date, message_count bigint, invalid_count bigint, top_reason string, "
            "late_count bigint, alert boolean",
        )


@dataclass
class PaymentSpells(PaymentJob):
    """Sessionizes each loan's payments into spells with no gap longer than ``max_gap_days``.

    A batch upserts only the loans with payments in it. Their stored spells and new payment dates
    are merged as intervals, so a late payment can join two spells without rereading past payments.
    """

    max_gap_days: int = 35

    def apply_batch(self, txn: Transaction, validated_df: DataFrame) -> None:
        daily_totals = (
            cleaning.filter_rows_with_asset_id(validated_df)
            .groupBy("asset_id", to_calendar_date("payment_date").alias("first_day"))
            .agg(
                count("*").alias("payment_count"),
                total("payment_amount").alias("collected"),
            )
            .withColumn("last_day", col("first_day"))
        )
        if not self.store.has("spells"):
            upsert_loans(txn, "spells", self._merged(daily_totals))
            return
        with cached(daily_totals):
            stored_df = Probe.for_loans(daily_totals).matches(self.store.read("spells"))
            upsert_loans(
                txn,
                "spells",
                self._merged(union_all([daily_totals, latest_revisions(stored_df)])),
            )

    def _merged(self, intervals: DataFrame) -> DataFrame:
        loan_window = Window.partitionBy("asset_id").orderBy("first_day")
        max_prev_end = F.max("last_day").over(
            loan_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_pause", datediff("first_day", max_prev_end) > self.max_gap_days
            )
            .withColumn("spell", count_if("after_pause").over(loan_window))
            .groupBy("asset_id", "spell")
            .agg(
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
                F.sum("payment_count").alias("payment_count"),
                total("collected").alias("collected"),
            )
            .drop("spell")
        )

    def result(self) -> DataFrame:
        stored_df = self.store.read_or_empty(
            "spells",
            "asset_id bigint, first_day date, last_day date, payment_count bigint, "
            f"collected {TOTAL_TYPE}, revision bigint",
        )
        return latest_revisions(stored_df).drop("revision", "part")
