"""Tests for IRR, sketches, sampling and confidence intervals against brute-force references."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr

from lendcurve import LoanBook
from lendcurve.functions import irr
from lendcurve.models import intervals
from lendcurve.operators import chains, returns, sampling, sketches
from lendcurve.queries import cohorts, estimates, loans
from lendcurve.queries.inputs import load_book
from tests.support.books import make_df, make_ledger, make_row
from tests.support.compare import assert_same_rows, sql_frame


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def bisect_irr_factor(advance: float, periods, amounts) -> float | None:
    def npv(factor: float) -> float:
        return float(np.sum(amounts * factor ** -periods.astype(float))) - advance

    low, high = 0.1, 10.0
    if not npv(low) > 0 > npv(high):
        return None
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if npv(mid) > 0 else (low, mid)
    return low


def test_loan_irr_matches_bisection(spark, data_dir):
    payments = sql_frame("positive_payments", data_dir)
    expected = []
    for loan in sql_frame("asset_meta", data_dir).itertuples():
        loan_payments = payments[payments.asset_id == loan.asset_id]
        days = (
            loan_payments.payment_date.dt.normalize()
            - loan.origination_date.normalize()
        ).dt.days
        factor = bisect_irr_factor(
            loan.total_advance, days.clip(lower=0) / 30, loan_payments.payment_amount
        )
        expected.append((loan.asset_id, loan.cohort, factor))
    assert_same_rows(loans.loan_irr(spark, data_dir), expected)


def test_cohort_irr_matches_bisection(spark, data_dir):
    curves = sql_frame("moic_table", data_dir)
    expected = []
    for cohort in sql_frame("cohort_summary", data_dir).itertuples():
        cohort_curve = curves[curves.cohort == cohort.cohort]
        factor = bisect_irr_factor(
            cohort.cohort_total_advance,
            cohort_curve.months_on_book,
            cohort_curve.period_collections,
        )
        moic = None if cohort_curve.empty else cohort.max_cumulative_moic
        expected.append((cohort.cohort, moic, factor, factor and factor**12))
    assert_same_rows(cohorts.cohort_irr(spark, data_dir), expected)


def test_loan_returns_edge_cases(spark):
    far_future_dates = {"origination_date": "9000-01-01", "paid_on": "9000-01-02"}
    rows = [
        make_row(1, "2024-02-09", "1100"),
        make_row(2, "2024-02-09", "101"),
        make_row(3, "2024-02-09", "99"),
        make_row(4, "2024-02-09", "10001"),
        make_row(5, "2024-01-10", "1000"),
        make_row(6, "2024-01-11", "1"),
        make_row(6, amount="1", **far_future_dates),
    ]
    returns_df = returns.loan_returns(
        LoanBook(make_ledger(spark, rows)).cleaned
    ).orderBy("asset_id")
    expected = [1.1, 0.101, None, None, None, 0.99991868]
    assert [loan.return_factor for loan in returns_df.collect()] == pytest.approx(
        expected
    )


def test_chain_roots_resolve_for_long_chains_and_are_null_for_cycles(spark):
    chain = {n: n - 1 for n in range(1, 301)}
    cycle_with_tail = {401: 404, 402: 401, 403: 402, 404: 403, 405: 404, 406: 406}
    edges = (
        {"asset_id": n, "prior_asset_id": m}
        for n, m in (chain | cycle_with_tail).items()
    )
    assert_same_rows(
        chains.find_chain_roots(make_df(spark, "loan_contracts", edges)),
        [*((n, 1, n - 1) for n in chain), *((n, None, None) for n in cycle_with_tail)],
    )


def assert_counts_are_close(estimated_df, asset_ids_by_key: dict[tuple, list]) -> None:
    counts = {
        tuple(key): (payment_count, loan_count)
        for *key, payment_count, loan_count in estimated_df.collect()
    }
    assert counts.keys() == asset_ids_by_key.keys()
    for key, (payment_count, distinct_count) in counts.items():
        assert payment_count == len(asset_ids_by_key[key])
        assert distinct_count == pytest.approx(
            len(set(asset_ids_by_key[key])), rel=0.03, abs=1
        )


def test_paying_loans_with_subtotals(spark, data_dir):
    asset_ids_by_key = defaultdict(list)
    for payment in (
        sql_frame("positive_payments", data_dir).dropna(subset="asset_id").itertuples()
    ):
        for cohort in (payment.cohort, None):
            for month in (payment.months_on_book, None):
                asset_ids_by_key[cohort, month].append(payment.asset_id)
    assert_counts_are_close(
        estimates.approx_paying_loans(spark, data_dir), asset_ids_by_key
    )


def test_active_loans_in_sliding_windows(spark, data_dir):
    asset_ids_by_key = defaultdict(list)
    for payment in (
        sql_frame("positive_payments", data_dir).dropna(subset="asset_id").itertuples()
    ):
        for days in range(30):
            asset_ids_by_key[(payment.payment_date.date() + timedelta(days),)].append(
                payment.asset_id
            )
    assert_counts_are_close(
        estimates.approx_active_loans(spark, data_dir), asset_ids_by_key
    )


def assert_quantiles_are_close(estimated, amounts: pd.Series) -> None:
    assert estimated.payment_count == len(amounts)
    assert float(estimated.largest_payment) == max(amounts)
    for name, probability in sketches.PAYMENT_QUANTILES.items():
        value = float(estimated[name])
        assert (amounts == value).any()
        assert (
            (amounts < value).mean() - 0.005
            <= probability
            <= (amounts <= value).mean() + 0.005
        )


def test_payment_quantiles(spark, data_dir):
    groups = sql_frame("positive_payments", data_dir).groupby(
        ["cohort", "months_on_book"]
    )
    quantile_rows = estimates.approx_payment_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == len(groups)
    for row in quantile_rows:
        assert_quantiles_are_close(row, groups.get_group(row[:2]).payment_amount)


def test_sketches_stay_accurate_when_groups_exceed_sketch_size(spark):
    payments_df = spark.range(200_000).selectExpr(
        "'2024-01' AS cohort",
        "1 AS months_on_book",
        "id % 70000 AS asset_id",
        "CAST(id * id % 1000003 / 100 + 1 AS DECIMAL(18,4)) AS payment_amount",
    )
    amounts = payments_df.toPandas().payment_amount.astype(float)
    assert_quantiles_are_close(sketches.payment_quantiles(payments_df).first(), amounts)
    assert sketches.paying_loans(payments_df).first().paying_loans == pytest.approx(
        70_000, rel=0.03
    )


def test_quantiles_preserve_max_decimal_amount(spark):
    cleaned_df = LoanBook(
        make_ledger(spark, [make_row(amount="99999999999999.9999")])
    ).cleaned
    assert set(sketches.payment_quantiles(cleaned_df).first()[3:]) == {
        Decimal("99999999999999.9999")
    }


def test_samples_ten_percent_of_each_cohort_with_all_ledger_rows(spark, data_dir):
    sample = loans.loan_sample(spark, data_dir).toPandas().sort_values("asset_id")
    raw_row_counts = sql_frame("typed_ledger", data_dir).asset_id.value_counts()
    assert list(sample.ledger_rows) == list(raw_row_counts[sample.asset_id])
    for cohort, cohort_loans in sql_frame("asset_meta", data_dir).groupby("cohort"):
        cohort_sample = sample[sample.cohort == cohort]
        expected_size = math.ceil(len(cohort_loans) / 10)
        assert list(cohort_sample.draw_no) == list(range(1, expected_size + 1))
        assert (
            cohort_sample.asset_id.is_unique
            and cohort_sample.asset_id.isin(cohort_loans.asset_id).all()
        )
        assert (cohort_sample.weight == len(cohort_loans) / expected_size).all()


def test_sample_is_uniform_over_ids_and_varies_with_seed(spark):
    population_df = spark.range(20_000).selectExpr(
        "id AS asset_id", "'2024-01' AS cohort"
    )
    first, second = (
        sampling.draw_loans(population_df, seed=seed).toPandas() for seed in (0, 1)
    )
    assert np.bincount(first.asset_id // 2000) == pytest.approx([200] * 10, abs=55)
    assert first.asset_id.isin(second.asset_id).mean() == pytest.approx(0.1, abs=0.03)


@pytest.mark.parametrize("estimate", [sampling.draw_loans, intervals.moic_intervals])
def test_random_results_are_independent_of_partitioning_and_row_order(
    spark, scattered, small_dir, estimate
):
    reversed_df = load_book(scattered, small_dir).raw.orderBy(desc("row_seq"))
    results = (
        estimate(book.loans)
        for book in (load_book(spark, small_dir), LoanBook(reversed_df))
    )
    first, second = (sorted(result.collect()) for result in results)
    assert first == second


def assert_interval_is_close(interval, cohort_loans: pd.DataFrame) -> None:
    collected = cohort_loans.collected.to_numpy(float)
    advance = cohort_loans.total_advance.to_numpy(float)
    assert interval.loan_count == len(cohort_loans)
    assert interval.moic == pytest.approx(collected.sum() / advance.sum())
    assert (
        min(collected / advance)
        <= interval.moic_low
        <= interval.moic_high
        <= max(collected / advance)
    )
    if len(cohort_loans) >= 50:
        rng = np.random.default_rng(5)
        resamples = (
            rng.integers(len(cohort_loans), size=len(cohort_loans)) for _ in range(4000)
        )
        bootstrap_moics = np.array(
            [collected[idx].sum() / advance[idx].sum() for idx in resamples]
        )
        assert 0.01 < (bootstrap_moics < interval.moic_low).mean() < 0.045
        assert 0.01 < (bootstrap_moics > interval.moic_high).mean() < 0.045


@pytest.mark.parametrize("books", ["medium_dir", "messy_dir"])
def test_intervals_match_reference_bootstrap(request, spark, books):
    input_dir = request.getfixturevalue(books)
    loans_by_cohort = sql_frame("loan_recovery", input_dir).groupby("cohort")
    interval_rows = estimates.cohort_moic_intervals(spark, input_dir).collect()
    assert len(interval_rows) == len(loans_by_cohort)
    for interval in interval_rows:
        assert_interval_is_close(interval, loans_by_cohort.get_group(interval.cohort))


def test_interval_is_accurate_for_large_cohort(spark):
    loans_df = spark.range(50_000).selectExpr(
        "'2024-01' AS cohort",
        "id AS asset_id",
        "CAST(500 + id % 13 * 100 AS DECIMAL(18,4)) AS total_advance",
        "CAST(id * id % 1999 AS DECIMAL(28,4)) AS collected",
    )
    loans_df = loans_df.withColumn(
        "moic", expr("double(collected) / double(total_advance)")
    )
    assert_interval_is_close(
        intervals.moic_intervals(loans_df).first(), loans_df.toPandas()
    )


def test_bootstrap_resamples_loans_independently(spark):
    loans_df = LoanBook(
        make_ledger(spark, [make_row(188, amount="0"), make_row(266, amount="1400")])
    ).loans
    assert_same_rows(
        intervals.moic_intervals(loans_df), [("2024-01", 2, 0.7, 0.0, 1.4)]
    )


def test_irr_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(irr, "_MAX_STEPS", 1)
    with pytest.raises(Exception, match="did not converge"):
        returns.loan_returns(
            LoanBook(make_ledger(spark, [make_row(amount="1100")])).cleaned
        ).collect()
