"""Loan-level metrics and their aggregates by cohort, segment and borrower."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lendcurve.operators import chains, dispersion, loans, returns, sampling, segments
from lendcurve.queries.inputs import as_of, load_book, load_contracts, load_dealers
from lendcurve.queries.outputs import write_side_output
from lendcurve.sources.scratch import checkpoint_rows


def loan_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's collections, MOIC, months to breakeven and target, and status."""
    return loans.loan_recovery(load_book(spark, data_dir).cleaned)


def loan_moic_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled MOIC curve for each loan."""
    return loans.loan_curves(load_book(spark, data_dir).cleaned)


def loan_irr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's realised IRR as a 30-day growth factor."""
    return returns.loan_returns(load_book(spark, data_dir).cleaned)


def top_shortfall_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 loans per cohort with the largest shortfall against their advance."""
    return dispersion.top_shortfalls(load_book(spark, data_dir).loans)


def loan_moic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quantiles of loan-level MOIC per cohort."""
    return dispersion.moic_distribution(load_book(spark, data_dir).loans)


def cohort_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each cohort's concentration in its largest accounts."""
    return dispersion.cohort_concentration(load_book(spark, data_dir).loans)


def segment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recovery by year, territory, sales channel and device tier, with all subtotals."""
    contracts = load_contracts(spark, data_dir)
    dealers = load_dealers(spark, data_dir)
    return segments.segment_recovery(
        load_book(spark, data_dir).loans, contracts, dealers
    )


def breakeven_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of loans that break even by each age, accounting for right-censoring."""
    return segments.breakeven_survival(loan_recovery(spark, data_dir), as_of(spark))


def repeat_borrower_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recovery on first and repeat loans, by the outcome of the borrower's previous loan."""
    contracts = load_contracts(spark, data_dir)
    return segments.repeat_borrower_recovery(
        load_book(spark, data_dir).loans, contracts
    )


def rollover_chain_moic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract with the root loan and overall MOIC of its rollover chain."""
    return chains.chain_recovery(
        load_contracts(spark, data_dir), load_book(spark, data_dir).loans
    )


def loan_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of loans per cohort reproducibly and write their raw rows to ``sample_ledger``."""
    book = load_book(spark, data_dir)
    sampled_loans = checkpoint_rows(sampling.draw_loans(book.loans))
    sample = write_side_output(
        sampling.filter_by_loans(book.raw, sampled_loans), "sample_ledger"
    )
    row_counts = sample.groupBy("asset_id").agg(count("*").alias("ledger_rows"))
    loans_with_counts = sampled_loans.join(row_counts, "asset_id")
    return loans_with_counts.select(
        "cohort", "draw_no", "asset_id", "ledger_rows", "weight"
    )
