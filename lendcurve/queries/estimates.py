"""Sketch-based estimates and statistical models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendcurve.models.anomalies import score_payments
from lendcurve.models.breakeven_risk import score_breakeven_risk
from lendcurve.models.intervals import moic_intervals
from lendcurve.models.moic_forecast import forecast_moic
from lendcurve.models.saturation import fit_saturation
from lendcurve.models.shape_clusters import cluster_shapes, repayment_shapes
from lendcurve.operators import sketches
from lendcurve.queries.curves import dealer_vintage_curves
from lendcurve.queries.inputs import as_of, load_book, load_contracts, load_dealers
from lendcurve.queries.loans import loan_recovery
from lendcurve.queries.outputs import write_figures, write_side_output


def approx_paying_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of paying loans by cohort and month on book, with subtotals."""
    return sketches.paying_loans(load_book(spark, data_dir).payments)


def approx_active_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of paying loans in each day's trailing 30-day window."""
    return sketches.active_loans(load_book(spark, data_dir).payments)


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quantiles by cohort and month on book."""
    return sketches.payment_quantiles(load_book(spark, data_dir).payments)


def cohort_moic_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% bootstrap confidence interval for each cohort's MOIC."""
    return moic_intervals(load_book(spark, data_dir).loans)


def dealer_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a saturation curve per dealer and cohort to estimate its asymptote and rate."""
    return fit_saturation(
        dealer_vintage_curves(spark, data_dir), ["dealer_id", "cohort"]
    )


def breakeven_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loan's probability, at origination, of not breaking even within 12 months.

    Also writes the test set ROC AUC to ``breakeven_risk_quality``.
    """
    contracts = load_contracts(spark, data_dir)
    dealers = load_dealers(spark, data_dir)
    scores = score_breakeven_risk(
        loan_recovery(spark, data_dir), contracts, dealers, as_of(spark)
    )
    write_figures(spark, "breakeven_risk_quality", test_auc=scores.test_auc)
    return scores.loans


def loan_moic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loan's MOIC at month 12 from its contract and early payments.

    Also writes the test set MAE of the model and a constant baseline to ``moic_forecast_quality``.
    """
    contracts = load_contracts(spark, data_dir)
    dealers = load_dealers(spark, data_dir)
    forecast = forecast_moic(
        load_book(spark, data_dir).cleaned, contracts, dealers, as_of(spark)
    )
    metrics = {
        "test_error": forecast.test_error,
        "baseline_error": forecast.baseline_error,
    }
    write_figures(spark, "moic_forecast_quality", **metrics)
    return forecast.loans


def repayment_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster loans into five repayment patterns, and write the cluster sizes and centroids."""
    patterns = cluster_shapes(
        repayment_shapes(load_book(spark, data_dir).cleaned, as_of(spark))
    )
    write_side_output(patterns.clusters, "repayment_patterns")
    return patterns.loans


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid payments by how anomalous their amount and timing are for the loan."""
    payments = load_book(spark, data_dir).payments
    return score_payments(payments, load_contracts(spark, data_dir), as_of(spark))
