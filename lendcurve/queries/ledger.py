"""The ledger at each stage of cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendcurve.operators import cleaning
from lendcurve.plans.book import SharedLoanBook
from lendcurve.queries.inputs import load_book, load_ledger
from lendcurve.queries.outputs import write_side_output
from lendcurve.schema import DATE_COLUMNS, MONEY_COLUMNS
from lendcurve.sources.scratch import checkpoint_rows


def parse_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three money columns from accounting-format strings."""
    parsed = cleaning.parse_money_columns(load_ledger(spark, data_dir))
    return parsed.select("row_seq", *MONEY_COLUMNS)


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the two date columns using month-first order."""
    parsed = cleaning.parse_date_columns(load_ledger(spark, data_dir))
    return parsed.select("row_seq", *DATE_COLUMNS)


def typed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ledger rows with amounts and dates parsed."""
    return load_book(spark, data_dir).typed


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows on their parsed values, keeping the first with an occurrence count."""
    return load_book(spark, data_dir).distinct


def _distinct_rows_failing(
    spark: SparkSession, data_dir: str, rule_name: str
) -> DataFrame:
    return cleaning.drop_copies(
        cleaning.filter_failing_rule(load_book(spark, data_dir).typed, rule_name)
    )


def rule_bad_origination_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct rows with a missing or unparseable origination date."""
    return _distinct_rows_failing(spark, data_dir, "bad_origination_date")


def rule_bad_payment_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct rows with a missing or unparseable payment date."""
    return _distinct_rows_failing(spark, data_dir, "bad_payment_date")


def rule_sentinel_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct rows whose payment date is the missing-date sentinel."""
    return _distinct_rows_failing(spark, data_dir, "sentinel_date")


def rule_paid_before_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct rows whose payment date precedes the origination date."""
    return _distinct_rows_failing(spark, data_dir, "paid_before_origination")


def rule_mob_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct rows that exceed the plausibility limit for months on book."""
    return _distinct_rows_failing(spark, data_dir, "mob_over_limit")


def rule_bad_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct rows without a positive advance."""
    return _distinct_rows_failing(spark, data_dir, "bad_advance")


def excluded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined rows, each with the first validation rule it fails."""
    return load_book(spark, data_dir).excluded


def accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct rows that pass all validation rules, leaving missing payments null."""
    return cleaning.accepted_rows(load_book(spark, data_dir).validated)


def fill_unpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted rows with null payment amounts filled with 0."""
    return cleaning.fill_unpaid(accepted_rows(spark, data_dir))


def months_on_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted row's dates and the number of calendar months between them."""
    return load_book(spark, data_dir).cleaned.select(
        "row_seq", *DATE_COLUMNS, "months_on_book"
    )


def cohort_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted row's origination date and the cohort derived from it."""
    return load_book(spark, data_dir).cleaned.select(
        "row_seq", "origination_date", "cohort"
    )


def cleaned_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed, deduplicated, valid rows with cohort and months on book.

    Also writes the rejected rows and their exclusion reasons to ``excluded_rows`` in the same pass.
    """
    book = SharedLoanBook.of_validated(
        checkpoint_rows(load_book(spark, data_dir).validated)
    )
    write_side_output(book.excluded, "excluded_rows")
    return book.cleaned


def positive_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows with a positive payment amount."""
    return load_book(spark, data_dir).payments
