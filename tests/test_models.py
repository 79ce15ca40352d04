"""Model tests using held-out loans, brute-force references and synthetic data with known effects."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, when

from lendcurve import LoanBook
from lendcurve.models import effects, shape_clusters
from lendcurve.models.anomalies import score_payments
from lendcurve.models.breakeven_risk import score_breakeven_risk
from lendcurve.models.default_probability import absorption_probabilities
from lendcurve.models.effects import collection_effects
from lendcurve.models.moic_forecast import forecast_moic
from lendcurve.models.shape_clusters import SHAPE, cluster_shapes, repayment_shapes
from lendcurve.operators.benchmarks import development_grid
from lendcurve.operators.loans import loan_recovery
from lendcurve.queries import arrears, cohorts, estimates
from lendcurve.queries.inputs import load_book, load_contracts, load_dealers
from tests.support.books import make_df, make_ledger, make_row
from tests.support.compare import assert_same_rows, sql_frame

AS_OF = date(2025, 6, 30)


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_contracts_and_dealers(spark, input_dir):
    return load_contracts(spark, input_dir), load_dealers(spark, input_dir)


def to_pandas_by_loan(df) -> pd.DataFrame:
    pdf = df if isinstance(df, pd.DataFrame) else df.toPandas()
    return pdf.set_index("asset_id").sort_index()


def expected_loan_curves(input_dir: str) -> pd.DataFrame:
    """Return each loan's cumulative MOIC for months 0 to 12."""
    terms = to_pandas_by_loan(sql_frame("asset_meta", input_dir))
    monthly_collections = sql_frame("cleaned_installments", input_dir).pivot_table(
        "payment_amount", "asset_id", "months_on_book", "sum"
    )
    cumulative = (
        monthly_collections.reindex(index=terms.index, columns=range(13))
        .fillna(0)
        .cumsum(axis=1)
    )
    return cumulative.div(terms.total_advance, axis=0)


def expected_splits(cohort: pd.Series) -> list[str]:
    return list(
        np.select([cohort <= "2023-12", cohort <= "2024-06"], ["train", "test"], "open")
    )


def test_risk_model_ranks_held_out_loans_and_is_calibrated(spark, medium_dir):
    recovery_df = loan_recovery(load_book(spark, medium_dir).cleaned)
    scores = score_breakeven_risk(
        recovery_df, *load_contracts_and_dealers(spark, medium_dir), AS_OF
    )
    splits = scores.loans.toPandas().groupby("split_name")
    train = splits.get_group("train")
    test = splits.get_group("test")
    missed = test.missed.astype(bool)
    auc = (test.risk.rank()[missed].mean() - (missed.sum() + 1) / 2) / (~missed).sum()
    assert auc > 0.66
    assert scores.test_auc == pytest.approx(auc, abs=0.005)
    assert train.risk.mean() == pytest.approx(train.missed.mean(), abs=0.01)


def test_risk_model_scores_every_loan_in_messy_data(spark, messy_dir):
    scored = to_pandas_by_loan(estimates.breakeven_risk_model(spark, messy_dir))
    expected = to_pandas_by_loan(sql_frame("loan_recovery", messy_dir))
    assert list(scored.split_name) == expected_splits(expected.cohort)
    missed = expected.months_to_breakeven.fillna(99) > 12
    assert list(scored.missed) == list(
        missed.astype(object).where(expected.cohort <= "2024-06", None)
    )
    assert scored.risk.between(0, 1).all()


def test_forecast_beats_mean_baseline_on_held_out_loans(spark, medium_dir):
    cleaned_df = load_book(spark, medium_dir).cleaned
    forecast = forecast_moic(
        cleaned_df, *load_contracts_and_dealers(spark, medium_dir), AS_OF
    )
    splits = forecast.loans.toPandas().groupby("split_name")
    train = splits.get_group("train")
    test = splits.get_group("test")
    predictions = test.predicted_moic_12, train.moic_12.mean()
    model_mae, baseline_mae = (
        (test.moic_12 - prediction).abs().mean() for prediction in predictions
    )
    assert (forecast.test_error, forecast.baseline_error) == pytest.approx(
        (model_mae, baseline_mae)
    )
    assert model_mae < 0.65 * baseline_mae


def test_forecast_covers_every_loan_with_enough_history_in_messy_data(spark, messy_dir):
    loans = to_pandas_by_loan(estimates.loan_moic_forecast(spark, messy_dir))
    curves = expected_loan_curves(messy_dir)
    assert list(loans.split_name) == expected_splits(loans.cohort)
    np.testing.assert_allclose(loans.moic_3, curves[3])
    np.testing.assert_allclose(
        loans.moic_12, curves[12].where(loans.cohort <= "2024-06")
    )
    assert list(loans.predicted_moic_12 >= loans.moic_3) == list(
        loans.cohort <= "2025-03"
    )


def test_future_payments_of_held_out_loans_do_not_leak_into_predictions(
    spark, small_dir
):
    cleaned_df = load_book(spark, small_dir).cleaned
    held_out_ids = (
        to_pandas_by_loan(sql_frame("asset_meta", small_dir))
        .query("cohort > '2023-12'")
        .index
    )
    is_masked = col("asset_id").isin(list(held_out_ids)) & (col("months_on_book") > 3)
    masked_amount = when(is_masked, 0).otherwise(col("payment_amount"))
    model_args = (*load_contracts_and_dealers(spark, small_dir), AS_OF)

    def predict(df) -> list[pd.Series]:
        risk = to_pandas_by_loan(
            score_breakeven_risk(loan_recovery(df), *model_args).loans
        ).risk
        return [
            risk,
            to_pandas_by_loan(forecast_moic(df, *model_args).loans).predicted_moic_12,
        ]

    masked_df = cleaned_df.withColumn("payment_amount", masked_amount)
    np.testing.assert_allclose(predict(masked_df), predict(cleaned_df), atol=1e-6)


def test_models_fall_back_without_training_loans_or_contracts(spark):
    cleaned_df = LoanBook(make_ledger(spark, [make_row()])).cleaned
    model_args = (
        make_df(spark, "loan_contracts", []),
        make_df(spark, "dealers", []),
        AS_OF,
    )
    assert (
        score_breakeven_risk(loan_recovery(cleaned_df), *model_args).loans.first().risk
        == 0.5
    )
    assert forecast_moic(cleaned_df, *model_args).loans.first().predicted_moic_12 == 0.1


def test_clusters_are_converged_ordered_and_tighter_than_quantile_bins(spark, data_dir):
    clustering = cluster_shapes(
        repayment_shapes(load_book(spark, data_dir).cleaned, AS_OF)
    )
    loans = to_pandas_by_loan(clustering.loans)
    curves = expected_loan_curves(data_dir)[
        to_pandas_by_loan(sql_frame("asset_meta", data_dir)).cohort <= "2024-06"
    ]
    assert list(loans.index) == list(curves.index)

    curves_by_cluster = curves.groupby(loans.cluster_no)
    centroids = curves_by_cluster.mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids[12].is_monotonic_increasing
    )
    actual_clusters = clustering.clusters.toPandas().sort_values("cluster_no")
    assert list(actual_clusters.loan_count) == list(curves_by_cluster.size())
    np.testing.assert_allclose(actual_clusters[list(SHAPE)], centroids, atol=1e-12)

    distances = np.linalg.norm(
        curves.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(loans)), loans.cluster_no - 1]
    np.testing.assert_allclose(loans.distance, assigned_distances, atol=1e-12)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    quantile_bins = np.array_split(curves.sort_values(12, kind="stable").to_numpy(), 5)
    assert (assigned_distances**2).sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quantile_bins
    )


@pytest.mark.parametrize("distinct_shapes", [1, 3, 6])
def test_clustering_handles_mostly_identical_curves(spark, distinct_shapes):
    amounts = [100] * 40 + [100 * i for i in range(2, distinct_shapes + 1)]
    book = LoanBook(
        make_ledger(
            spark, [make_row(i, amount=str(amount)) for i, amount in enumerate(amounts)]
        )
    )
    loans = cluster_shapes(repayment_shapes(book.cleaned, AS_OF)).loans.toPandas()
    assert set(loans.cluster_no) == set(range(1, min(distinct_shapes, 5) + 1))
    assert (loans.groupby("moic_12").cluster_no.nunique() == 1).all()


def test_saturation_curve_fit_is_no_worse_than_grid_search(spark, data_dir):
    curves = sql_frame("dealer_vintage_curves", data_dir).fillna({"dealer_id": -1})
    groups = {
        key: group
        for key, group in curves.groupby(["dealer_id", "cohort"])
        if len(group) >= 6
    }
    fits = (
        estimates.dealer_curve_fit(spark, data_dir).fillna(-1, ["dealer_id"]).collect()
    )
    assert sorted(fit[:2] for fit in fits) == sorted(groups)
    speed_grid = np.geomspace(0.01, 3, 4000)[:, None]
    for fit in fits:
        ages, observed = (
            groups[fit[:2]][["months_on_book", "cumulative_moic"]].to_numpy().T
        )
        basis = 1 - np.exp(-speed_grid * (ages + 0.5))
        ceilings = (basis @ observed / (basis**2).sum(axis=1)).clip(0, 3)[:, None]
        best_rmse = np.sqrt(((ceilings * basis - observed) ** 2).mean(axis=1)).min()
        fitted = fit.ceiling_moic * (1 - np.exp(-fit.speed * (ages + 0.5)))
        assert fit.rmse == pytest.approx(np.sqrt(((fitted - observed) ** 2).mean()))
        assert fit.rmse <= best_rmse + 1e-5
        assert fit.point_count == len(ages)
        assert 0 <= fit.ceiling_moic <= 3 and 0.01 <= fit.speed <= 3


def test_absorption_probabilities_match_markov_chain_limit(spark, data_dir):
    states = ["current", "1-30", "31-60", "61-90", "91+", "settled"]
    history = sql_frame("month_end_arrears", data_dir).sort_values("month_end")
    history["next"] = history.groupby("asset_id").bucket.shift(-1)
    expected = []
    for cohort, transitions in (
        history[history.bucket.isin(states[:4])].dropna().groupby("cohort")
    ):
        counts = pd.crosstab(transitions.bucket, transitions.next).reindex(
            states, columns=states, fill_value=0
        )
        totals = counts.sum(axis=1)
        transition_matrix = counts.div(totals.clip(lower=1), axis=0) + np.diag(
            [0, 0, 0, 0, 1, 1]
        )
        absorption_probs = np.linalg.matrix_power(
            transition_matrix.to_numpy(), 2**20
        )[:, 4:].tolist()
        expected += [
            (cohort, s, n, *p) for s, n, p in zip(states, totals, absorption_probs) if n
        ]
    assert_same_rows(arrears.arrears_default_probability(spark, data_dir), expected)


def test_closed_loops_and_states_without_transitions_are_never_absorbed(spark):
    transitions = [
        ("current", "current"),
        ("1-30", "current"),
        ("1-30", "61-90"),
        ("1-30", "91+"),
    ]
    transition_counts_df = spark.createDataFrame(
        [("2024-01", *transition, 2) for transition in transitions],
        ["cohort", "from_bucket", "to_bucket", "loan_count"],
    )
    assert sorted(
        map(tuple, absorption_probabilities(transition_counts_df).collect())
    ) == [
        ("2024-01", "1-30", 6, 1 / 3, 0.0),
        ("2024-01", "current", 2, 0.0, 0.0),
    ]


def test_separates_vintage_effects_from_calendar_effects(spark):
    def format_month(month_index: int) -> str:
        return f"{2024 + month_index // 12}-{month_index % 12 + 1:02d}"

    def compute_amount(cohort_month: int, payment_month: int) -> str:
        multiplier = (0.5 if cohort_month == 4 else 1) * (
            0.25 if payment_month == 10 else 1
        )
        return f"{200 * 0.8 ** (payment_month - cohort_month) * multiplier:.4f}"

    rows = [
        make_row(
            cohort_month,
            f"{format_month(payment_month)}-15",
            compute_amount(cohort_month, payment_month),
            origination_date=f"{format_month(cohort_month)}-01",
        )
        for cohort_month in range(18)
        for payment_month in range(cohort_month, 18)
    ]
    book = LoanBook(make_ledger(spark, rows))
    fitted_effects = collection_effects(
        development_grid(book.collections, book.cohorts), AS_OF
    ).toPandas()
    effect = fitted_effects.set_index(["effect_type", "level"]).effect
    vintage, calendar = (
        effect[effect_type] / effect[effect_type].median()
        for effect_type in ("vintage", "calendar")
    )
    assert vintage.pop("2024-05") == pytest.approx(0.5, abs=0.01)
    assert calendar.pop("2024-11") == pytest.approx(0.25, abs=0.01)
    np.testing.assert_allclose([*vintage, *calendar], 1, atol=0.02)
    assert effect["age", "3"] / effect["age", "2"] == pytest.approx(0.8, abs=0.01)


def test_fitted_effects_reproduce_total_collections_per_level(spark, data_dir):
    fitted_effects = cohorts.age_vintage_calendar_effects(spark, data_dir).toPandas()
    effects_by_type = {
        effect_type: group.set_index("level")
        for effect_type, group in fitted_effects.groupby("effect_type")
    }
    cells = sql_frame("cohort_development", data_dir).query("months_on_book <= age")
    calendar = pd.PeriodIndex(cells.cohort, freq="M") + cells.months_on_book.to_numpy()
    levels = {
        "age": cells.months_on_book.astype(str).to_numpy(),
        "vintage": cells.cohort.to_numpy(),
        "calendar": calendar.astype(str).to_numpy(),
    }
    factors = [
        effects_by_type[effect_type].effect[level].to_numpy()
        for effect_type, level in levels.items()
    ]
    fitted = cells.cohort_total_advance * np.prod(factors, axis=0)
    for effect_type, level in levels.items():
        observed = effects_by_type[effect_type].collected.sort_index()
        np.testing.assert_allclose(fitted.groupby(level).sum(), observed, rtol=1e-3)


def test_flags_injected_entry_errors_but_not_normal_payments(spark):
    def make_weekly_payments(asset_id: int, amounts: list[int]) -> list[dict]:
        days = (
            date(2024, 1, 17) + timedelta(weeks=week) for week in range(len(amounts))
        )
        return [
            make_row(asset_id, str(day), str(amount))
            for day, amount in zip(days, amounts)
        ]

    normal_rows = [
        *make_weekly_payments(1, [100, 100, 200, 100, 50]),
        *make_weekly_payments(2, [100, 100, 100, 1100]),
    ]
    errors = {
        "amount": [
            make_row(1, "2024-02-21", "1000"),
            make_row(1, "2024-02-28", "10"),
            make_row(None, amount="9999"),
        ],
        "timing": [make_row(1, "2025-03-06"), make_row(3, "2025-07-01")],
    }
    cleaned_df = LoanBook(
        make_ledger(spark, normal_rows + errors["amount"] + errors["timing"])
    ).cleaned
    scores_df = score_payments(
        cleaned_df, make_df(spark, "loan_contracts", []), AS_OF
    ).orderBy("row_seq")
    expected = [None] * len(normal_rows) + [
        reason for reason, rows in errors.items() for _ in rows
    ]
    assert [payment.reason for payment in scores_df.collect()] == expected


def test_flags_extra_digit_errors_in_realistic_ledger(spark, medium_dir):
    is_corrupted = pmod(F.hash("row_seq"), lit(200)) == 0
    cleaned_df = load_book(spark, medium_dir).cleaned
    corrupted_df = cleaned_df.withColumn(
        "payment_amount", col("payment_amount") * when(is_corrupted, 10).otherwise(1)
    )
    scores_df = score_payments(corrupted_df, load_contracts(spark, medium_dir), AS_OF)
    flag_rates = dict(
        scores_df.groupBy(is_corrupted).agg(avg(col("flagged").cast("int"))).collect()
    )
    assert flag_rates[True] > 0.75 and flag_rates[False] < 0.02


def test_every_payment_in_messy_data_has_finite_anomaly_score(spark, messy_dir):
    scores = estimates.payment_anomaly_scores(spark, messy_dir).toPandas()
    assert sorted(scores.row_seq) == sorted(
        sql_frame("positive_payments", messy_dir).row_seq
    )
    assert np.isfinite(scores.anomaly_score).all() and (scores.anomaly_score >= 0).all()


def test_model_fits_raise_on_non_convergence(spark, small_dir, monkeypatch):
    monkeypatch.setattr(effects, "_MAX_SWEEPS", 1)
    monkeypatch.setattr(shape_clusters, "_MAX_ITERATIONS", 0)
    for query in (
        cohorts.age_vintage_calendar_effects,
        estimates.repayment_shape_clusters,
    ):
        with pytest.raises(Exception, match="did not (converge|settle)"):
            query(spark, small_dir).collect()
