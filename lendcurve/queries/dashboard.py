"""Datasets for the charts and the executive dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendcurve.operators import dashboard
from lendcurve.plans.book import SharedLoanBook
from lendcurve.queries.inputs import load_book, load_ledger


def curve_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and peak values of the curves, with the cohort for each peak."""
    return dashboard.curve_profile(load_book(spark, data_dir).curves)


def vintage_curve_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cumulative MOIC series per cohort, with the breakeven and target thresholds."""
    return dashboard.vintage_series(load_book(spark, data_dir).curves)


def net_curve_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a net MOIC series per cohort."""
    return dashboard.net_series(load_book(spark, data_dir).curves)


def moic_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense grid of cohorts by months on book, with a heatmap shade for each cell."""
    return dashboard.heatmap_cells(load_book(spark, data_dir).curves)


def recovery_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cohorts by recovery in ascending order."""
    return dashboard.recovery_ranking(load_book(spark, data_dir).standings)


def recovery_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's cash surplus or shortfall against its advance."""
    return dashboard.recovery_spread(load_book(spark, data_dir).standings)


def peak_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort with the highest cumulative MOIC."""
    top_cohort = dashboard.top_cohort_by(
        load_book(spark, data_dir).summary, "max_cumulative_moic"
    )
    return top_cohort.select("cohort", "max_cumulative_moic", "max_net_moic")


def top_collected_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort with the highest total collections."""
    top_cohort = dashboard.top_cohort_by(
        load_book(spark, data_dir).summary, "total_collected"
    )
    return top_cohort.select("cohort", "total_collected")


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's headline KPIs."""
    book = load_book(spark, data_dir)
    return dashboard.headline_figures(book.cohorts, book.measures)


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 cleaned rows and the first 15 curve points."""
    book = SharedLoanBook(load_ledger(spark, data_dir))
    return dashboard.preview(book.cleaned, book.curves)
