"""Cohort and portfolio reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendcurve.operators import reports
from lendcurve.operators.frames import amounts_as_double
from lendcurve.operators.reports import (
    CROSSING_COLUMNS,
    KPI_COLUMNS,
    LATEST_POINT_COLUMNS,
    SUMMARY_COLUMNS,
)
from lendcurve.policy import DEFAULT_POLICY
from lendcurve.queries.inputs import load_book
from lendcurve.queries.outputs import write_side_output
from lendcurve.sources.scratch import checkpoint_rows

# Explicit pivot values keep the schema fixed. Otherwise `moic_matrix` omits months with no value.
_ALL_MONTHS = range(DEFAULT_POLICY.max_mob + 1)


def cohort_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total collections and peak MOIC values for each cohort's curve."""
    return load_book(spark, data_dir).measures.select("cohort", *KPI_COLUMNS)


def latest_curve_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest point of each cohort's curve."""
    return load_book(spark, data_dir).measures.select("cohort", *LATEST_POINT_COLUMNS)


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months on book at which each curve first reaches breakeven and target."""
    return load_book(spark, data_dir).measures.select("cohort", *CROSSING_COLUMNS)


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan count, advance, collections and peak MOIC values for each cohort with loans."""
    return amounts_as_double(load_book(spark, data_dir).summary)


def summary_with_latest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort summary with each curve's latest point."""
    return load_book(spark, data_dir).standings.select(
        *SUMMARY_COLUMNS, *LATEST_POINT_COLUMNS
    )


def cohort_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort summary with each curve's latest point and threshold crossings."""
    return load_book(spark, data_dir).standings


def _build_moic_matrix(spark: SparkSession, data_dir: str, value: str) -> DataFrame:
    curves = checkpoint_rows(load_book(spark, data_dir).curves)
    write_side_output(reports.moic_matrix(curves, value), f"{value}_matrix")
    return reports.moic_matrix(curves, value, _ALL_MONTHS)


def cumulative_moic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cumulative MOIC to a wide table with a column for every possible month on book.

    Also writes a version with only the populated months to ``cumulative_moic_matrix``.
    """
    return _build_moic_matrix(spark, data_dir, "cumulative_moic")


def payment_moic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly MOIC to a wide table with a column for every possible month on book.

    Also writes a version with only the populated months to ``payment_moic_matrix``.
    """
    return _build_moic_matrix(spark, data_dir, "payment_moic")


def cohort_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's percentage of total collections and total advances."""
    ranked = load_book(spark, data_dir).ranked
    return ranked.select("cohort", "collection_share_pct", "advance_share_pct")


def seasoned_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cohorts with collections at 12 months on book or later."""
    return load_book(spark, data_dir).ranked.select(
        "cohort", "latest_mob", "seasoned_12m"
    )


def recovery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cohort as below breakeven, recovered or beyond target."""
    ranked = load_book(spark, data_dir).ranked
    return ranked.select("cohort", "latest_cumulative_moic", "recovery_status")


def insights_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cohorts by MOIC and then by share of collections, in descending order."""
    ranked = load_book(spark, data_dir).ranked
    return ranked.select(
        "rank_no", "cohort", "latest_cumulative_moic", "collection_share_pct"
    )


def executive_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked cohorts with status, months to breakeven and target, and portfolio shares."""
    return load_book(spark, data_dir).insights


def portfolio_recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total collections divided by total advances."""
    return load_book(spark, data_dir).figures.select("recovery_rate")


def recovered_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of collections from cohorts at or above breakeven."""
    return load_book(spark, data_dir).figures.select("recovered_share_pct")


def top_cohort_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of collections from the top three cohorts by MOIC."""
    return load_book(spark, data_dir).figures.select("top_share_pct")


def cohort_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohorts that are seasoned, at breakeven and at target. The counts overlap."""
    metrics = load_book(spark, data_dir).figures
    return metrics.select(
        "seasoned_cohorts", "cohorts_at_breakeven", "cohorts_at_target"
    )


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six headline portfolio metrics."""
    return load_book(spark, data_dir).portfolio
