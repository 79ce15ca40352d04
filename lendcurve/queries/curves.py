"""Vintage curves, their intermediate results and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from lendcurve.operators import curves, vintages
from lendcurve.operators.curves import CURVE_KEY
from lendcurve.operators.frames import amounts_as_double
from lendcurve.plans.book import SharedLoanBook
from lendcurve.policy import Policy
from lendcurve.queries.inputs import load_book, load_contracts, load_ledger


def moic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MOIC (collections over advance) by monthly cohort and month on book."""
    return amounts_as_double(load_book(spark, data_dir).curves)


def asset_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's cohort and advance, taken from its first cleaned row."""
    return load_book(spark, data_dir).terms


def cohort_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count and total advance per cohort."""
    return curves.cohort_advances(asset_meta(spark, data_dir))


def period_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collections by cohort and month on book, omitting months without payments."""
    return curves.period_collections(load_book(spark, data_dir).payments)


def cohort_mob_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's first and last month on book with a payment."""
    return curves.paying_range(period_collections(spark, data_dir))


def gap_filled_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collections by cohort and month on book, zero-filling gaps between paying months."""
    return curves.fill_collection_gaps(period_collections(spark, data_dir))


def mob_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every month on book from each cohort's first paying month to its last."""
    return gap_filled_collections(spark, data_dir).select(*CURVE_KEY)


def attach_cohort_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cohort's total advance to the gap-filled collections."""
    book = load_book(spark, data_dir)
    return curves.with_cohort_advance(
        curves.fill_collection_gaps(book.collections), book.cohorts
    )


def cumulative_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled collections with a running total per cohort."""
    return curves.with_cumulative_collections(gap_filled_collections(spark, data_dir))


def payment_moic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly collections as a multiple of the cohort's advance."""
    return load_book(spark, data_dir).curves.select(*CURVE_KEY, "payment_moic")


def cumulative_moic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative collections at each month as a multiple of the cohort's advance."""
    return load_book(spark, data_dir).curves.select(*CURVE_KEY, "cumulative_moic")


def net_moic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative gain or loss on each cohort's advance by month on book."""
    return load_book(spark, data_dir).curves.select(*CURVE_KEY, "net_moic")


def curve_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number the curve points in report order: cohort, then month on book."""
    point_no = row_number().over(Window.orderBy(*CURVE_KEY))
    return (
        moic_table(spark, data_dir)
        .select(point_no.alias("point_no"), "*")
        .orderBy(*CURVE_KEY)
    )


def refund_adjusted_moic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MOIC curves net of refunds, which default parsing counts as collections."""
    book = SharedLoanBook(load_ledger(spark, data_dir), Policy(keep_sign=True))
    return vintages.refund_adjusted_curves(book.cleaned, book.cohorts)


def weekly_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vintage curves at weekly grain, for an earlier view of loans that pay weekly."""
    book = load_book(spark, data_dir)
    return vintages.weekly_curves(book.cleaned, book.loans)


def dealer_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vintage curves by dealer and cohort, to compare recovery across dealers."""
    cleaned = load_book(spark, data_dir).cleaned
    return vintages.dealer_curves(cleaned, load_contracts(spark, data_dir))


def mob_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's result under limits of 6, 12, 18, 24 and 36 months on book."""
    return amounts_as_double(
        vintages.limit_sensitivity(load_book(spark, data_dir).distinct)
    )
