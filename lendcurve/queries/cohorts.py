"""Cohort benchmarks, projections, calendar cash flows and rates of return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendcurve.models.effects import collection_effects
from lendcurve.operators import benchmarks, returns, segments
from lendcurve.queries.inputs import as_of, load_book


def _development_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    book = load_book(spark, data_dir)
    return benchmarks.development_grid(book.collections, book.cohorts)


def pooled_moic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled portfolio MOIC curve and the dispersion across cohorts."""
    return benchmarks.pooled_curve(_development_grid(spark, data_dir), as_of(spark))


def cohort_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each cohort against the prior six months' cohorts at the same month on book."""
    return benchmarks.peer_benchmark(_development_grid(spark, data_dir))


def moic_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project recent cohorts' curves to month 24 using the growth observed in older cohorts."""
    projected = benchmarks.projected_curves(
        _development_grid(spark, data_dir), as_of(spark)
    )
    return projected.drop("cohort_total_advance")


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the projections as of each past month end against actual collections."""
    return benchmarks.projection_errors(
        _development_grid(spark, data_dir), as_of(spark)
    )


def expected_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast collections on existing loans for each future month."""
    projected = benchmarks.projected_curves(
        _development_grid(spark, data_dir), as_of(spark)
    )
    return benchmarks.expected_collections(projected)


def age_vintage_calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly collection rates into loan age, cohort and calendar month effects."""
    return collection_effects(_development_grid(spark, data_dir), as_of(spark))


def calendar_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advances and collections by calendar month, with the cumulative funding position."""
    book = load_book(spark, data_dir)
    return segments.calendar_cash_flow(book.collections, book.cohorts)


def emi_collection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's collections relative to the amount owed, and its outstanding balance."""
    return segments.collection_rates(load_book(spark, data_dir).cleaned)


def cohort_irr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's internal rate of return as monthly and annual growth factors."""
    book = load_book(spark, data_dir)
    return returns.cohort_returns(book.collections, book.cohorts)
