"""Missed payments and arrears against the contract schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendcurve.models.default_probability import absorption_probabilities
from lendcurve.operators import arrears, streaks
from lendcurve.queries.inputs import as_of, load_book, load_contracts


def _load_month_end_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = load_book(spark, data_dir).cleaned
    return arrears.month_end_arrears(
        cleaned, load_contracts(spark, data_dir), as_of(spark)
    )


def unpaid_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more unpaid installments per loan, and whether payments resumed."""
    return streaks.unpaid_streaks(load_book(spark, data_dir).cleaned, as_of(spark))


def installment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled installment with its settlement date and delay."""
    cleaned = load_book(spark, data_dir).cleaned
    return arrears.installment_settlement(
        cleaned, load_contracts(spark, data_dir), as_of(spark)
    )


def month_end_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's days past due and arrears bucket at each month end."""
    return _load_month_end_arrears(spark, data_dir).drop(
        "total_advance", "balance", "is_signing_month"
    )


def delinquency_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's delinquency rate by months on book."""
    return arrears.delinquency_curves(_load_month_end_arrears(spark, data_dir))


def arrears_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute roll rates between arrears buckets across consecutive month ends."""
    return arrears.roll_rates(_load_month_end_arrears(spark, data_dir))


def arrears_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual default or settlement by cohort and arrears bucket."""
    return absorption_probabilities(
        arrears.count_bucket_transitions(
            _load_month_end_arrears(spark, data_dir), by="cohort"
        )
    )


def portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outstanding balance at each month end and the portion on loans in arrears."""
    return arrears.portfolio_at_risk(_load_month_end_arrears(spark, data_dir))


def first_payment_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dealer's share of loans whose first installment was more than 30 days late."""
    cleaned = load_book(spark, data_dir).cleaned
    return arrears.first_payment_defaults(
        cleaned, load_contracts(spark, data_dir), as_of(spark)
    )


def default_recovery_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recoveries on defaulted loan balances by months since default."""
    return arrears.default_recoveries(
        _load_month_end_arrears(spark, data_dir), as_of(spark)
    )
