"""Data quality audits for the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendcurve.operators import quality
from lendcurve.queries.inputs import as_of, load_book, load_contracts
from lendcurve.sources.tables import read_table


def cleaning_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, dropped as duplicates, excluded and retained."""
    return quality.cleaning_profile(load_book(spark, data_dir).validated)


def exclusion_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined rows by exclusion reason, most frequent first."""
    return quality.exclusion_breakdown(load_book(spark, data_dir).excluded)


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which validation rules fail together and the payment amounts affected."""
    return quality.rule_overlap(load_book(spark, data_dir).distinct)


def field_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each field is missing, unparseable, zero or loses its sign in parsing."""
    return quality.field_parse_audit(read_table(spark, data_dir, "installments"))


def loan_term_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans with conflicting terms across rows, for which the first row may be unreliable."""
    return quality.loan_term_conflicts(
        load_book(spark, data_dir).gather_loans().cleaned
    )


def cash_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and cash totals between the raw ledger and the reports."""
    return quality.cash_reconciliation(load_book(spark, data_dir).validated)


def contract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans that are missing from the ledger or do not match their contracts."""
    typed_terms = load_book(spark, data_dir).typed_terms
    return quality.contract_reconciliation(
        typed_terms, load_contracts(spark, data_dir), as_of(spark)
    )


def suspected_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that are not exact duplicates but appear to have been entered twice."""
    return quality.suspected_double_postings(load_book(spark, data_dir).payments)
