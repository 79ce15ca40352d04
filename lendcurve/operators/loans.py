"""Loan-level terms, collections and recovery metrics.

A loan's terms come from its first cleaned row; conflicting terms on later rows are ignored. Rows
are always aggregated by loan or by loan and period before any window runs, so even an account with
billions of payments contributes at most one row per month or day to a window.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, when

from lendcurve.functions.money import ratio, total, sum_or_zero
from lendcurve.functions.recovery import crossing_months, recovery_status
from lendcurve.operators.cleaning import filter_rows_with_asset_id, with_cohort
from lendcurve.operators.series import fill_gaps, running_total, full_series_window
from lendcurve.policy import DEFAULT_POLICY, Policy

_TERMS = ("origination_date", "total_advance")


def first_terms_aggregates() -> list[Column]:
    """Return aggregates that select the origination date and advance from a loan's first row."""
    return [min_by(term, "row_seq").alias(term) for term in _TERMS]


@cache
def _terms_and_cash_aggregates() -> tuple[Column, ...]:
    is_payment = col("payment_amount") > 0
    return (
        F.min("row_seq").alias("first_row_seq"),
        *first_terms_aggregates(),
        count_if(is_payment).alias("payment_count"),
        sum_or_zero(when(is_payment, col("payment_amount"))).alias("collected"),
        F.max(when(is_payment, col("payment_date"))).alias("last_payment_date"),
    )


def loan_totals(cleaned: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per loan with its terms, cohort, collections, ``moic`` and ``extra_aggs``."""
    loans = (
        filter_rows_with_asset_id(cleaned)
        .groupBy("asset_id")
        .agg(*_terms_and_cash_aggregates(), *extra_aggs)
    )
    return with_cohort(loans).withColumn("moic", ratio("collected", "total_advance"))


def loan_terms(cleaned: DataFrame) -> DataFrame:
    """Return one row per loan with the cohort and advance from its first cleaned row."""
    first_row_seq = F.min("row_seq").alias("first_row_seq")
    loans = (
        filter_rows_with_asset_id(cleaned)
        .groupBy("asset_id")
        .agg(first_row_seq, *first_terms_aggregates())
    )
    return with_cohort(loans).select(
        "asset_id", "first_row_seq", "origination_date", "cohort", "total_advance"
    )


def loan_periods(cleaned: DataFrame, period: str) -> DataFrame:
    """Aggregate by loan and the ``period`` column, including periods with only unpaid rows.

    Each row has the loan's terms and cohort, the amount ``collected`` in the period, and the
    ``cumulative_collections``. The result is partitioned by loan, so downstream windows,
    aggregations and joins by loan need no shuffle.
    """
    periods = (
        filter_rows_with_asset_id(cleaned)
        .groupBy("asset_id", period)
        .agg(*_terms_and_cash_aggregates())
    )
    loan_window = full_series_window(["asset_id"], period)
    columns = {term: min_by(term, "first_row_seq").over(loan_window) for term in _TERMS}
    columns["cumulative_collections"] = running_total("collected", ["asset_id"], period)
    return with_cohort(periods.withColumns(columns).drop("first_row_seq"))


def loan_recovery(cleaned: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each loan's collections, MOIC, months to breakeven and target, and recovery status."""
    loans = (
        loan_periods(cleaned, "months_on_book")
        .groupBy("asset_id", *_TERMS)
        .agg(
            F.sum("payment_count").alias("payment_count"),
            total("collected").alias("collected"),
            F.max("last_payment_date").alias("last_payment_date"),
            *crossing_months("total_advance", policy),
        )
    )
    return with_cohort(loans).select(
        "asset_id",
        "cohort",
        "total_advance",
        "payment_count",
        "collected",
        "last_payment_date",
        ratio("collected", "total_advance").alias("moic"),
        "months_to_breakeven",
        "months_to_target_1_3x",
        recovery_status("collected", "total_advance", policy).alias("recovery_status"),
    )


def loan_curves(cleaned: DataFrame) -> DataFrame:
    """Build a gap-filled recovery curve per loan, from its first to its last month with payments."""
    paid_periods = loan_periods(cleaned, "months_on_book").filter(col("collected") > 0)
    return fill_gaps(
        paid_periods, ["asset_id"], "months_on_book", ["collected"]
    ).select(
        "asset_id",
        "months_on_book",
        "cohort",
        col("collected").alias("period_collections"),
        "cumulative_collections",
        ratio("cumulative_collections", "total_advance").alias("cumulative_moic"),
    )
