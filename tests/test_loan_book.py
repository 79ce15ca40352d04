"""Tests for the core LoanBook analysis against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from lendcurve import LedgerSchemaError, LoanBook, Policy, SharedLoanBook
from lendcurve.operators import dashboard, quality, reports
from tests.support.books import make_ledger, make_row
from tests.support.compare import assert_same_rows
from tests.support.worked_example import example_ledger


@pytest.fixture(scope="module", params=[LoanBook, SharedLoanBook])
def book(request, spark):
    return request.param(example_ledger(spark))


def test_every_raw_row_is_counted_as_duplicate_excluded_or_cleaned(book):
    assert_same_rows(quality.cleaning_profile(book.validated), [(17, 1, 6, 10, 5, 4)])


def test_excluded_rows_report_first_failed_rule_and_retain_values(book):
    assert_same_rows(
        book.excluded.select("row_seq", "payment_amount", "exclusion_reason"),
        [
            (11, Decimal(100), "Unparseable Origination_Date"),
            (12, Decimal(100), "Unparseable Payment_Date"),
            (13, Decimal(100), "Sentinel / Epoch Payment_Date (1970-01-01)"),
            (9, Decimal(100), "Payment_Date before Origination_Date"),
            (8, Decimal(100), "Months on Book > 24 — likely data entry error"),
            (14, None, "Missing or non-positive Total_Advance"),
        ],
    )


def test_curve_fills_missing_months_and_ends_at_last_payment(book):
    points = (
        book.curves.filter("cohort = '2024-01'").orderBy("months_on_book").collect()
    )
    assert [point.months_on_book for point in points] == list(range(1, 13))
    assert [point.period_collections for point in points] == [
        400,
        0,
        600,
        *[0] * 8,
        300,
    ]
    assert [point.cumulative_moic for point in points] == [0.4, 0.4, *[1.0] * 9, 1.3]


def test_cohort_with_collections_but_no_loans_has_null_moic(book):
    assert_same_rows(
        book.curves.filter("cohort = '2024-05'"),
        [("2024-05", 0, Decimal(50), None, None, Decimal(50), None, None)],
    )


def test_insights_use_inclusive_thresholds_and_include_cohorts_without_payments(book):
    assert_same_rows(
        book.insights.drop(
            "collection_share_pct", "advance_share_pct", "max_cumulative_moic"
        ),
        [
            ("2024-01", "Beyond target", True, 12, 1.3, 3, 12, 1),
            ("2024-02", "Recovered", True, 24, 1.0, 24, None, 2),
            ("2024-04", "Below breakeven", False, 1, 0.75, None, None, 3),
            ("2024-03", "Below breakeven", False, None, None, None, None, 4),
        ],
    )


def test_portfolio_summary(book):
    assert [tuple(metric) for metric in book.portfolio.collect()] == [
        ("Portfolio Recovery Rate", 0.84, "x"),
        ("Recovered Cohort Share", 52.38, "% of collections"),
        ("Top-3 Cohort Share", 100.0, "% of collections"),
        ("Seasoned Cohorts (12M+)", 2.0, "cohorts"),
        ("Cohorts Above 1.0x", 2.0, "cohorts"),
        ("Cohorts Above 1.3x", 1.0, "cohorts"),
    ]


def test_policy_changes_limits_thresholds_and_labels(spark):
    policy = Policy(max_mob=25, breakeven=0.75, target=1.05, seasoned_mob=13, top_k=1)
    metrics = LoanBook(example_ledger(spark), policy).portfolio.collect()
    assert [metric[:2] for metric in metrics] == [
        ("Portfolio Recovery Rate", 0.8533),
        ("Recovered Cohort Share", 100.0),
        ("Top-1 Cohort Share", 20.31),
        ("Seasoned Cohorts (13M+)", 1.0),
        ("Cohorts Above 0.75x", 3.0),
        ("Cohorts Above 1.05x", 2.0),
    ]


@pytest.mark.parametrize(
    "settings", [{"max_mob": -1}, {"breakeven": 0}, {"target": 0.9}]
)
def test_policy_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Policy(**settings)


def test_threshold_is_reached_despite_floating_point_error(spark):
    assert 0.091 / 0.07 < 1.3
    insights_df = LoanBook(
        make_ledger(spark, [make_row(amount="0.091", total_advance="0.07")])
    ).insights
    assert insights_df.first().recovery_status == "Beyond target"


@pytest.mark.parametrize(
    ("cash", "rate"), [("123.45", 0.1234), ("1000.15", 1.0002), ("1000.0501", 1.0001)]
)
def test_recovery_rate_is_rounded_half_to_even(spark, cash, rate):
    assert (
        LoanBook(make_ledger(spark, [make_row(amount=cash)])).portfolio.first().value
        == rate
    )


def test_tied_cohorts_rank_by_share_then_age(spark):
    originations = [("2024-03-01", "200"), ("2024-02-01", "100"), ("2024-01-01", "100")]
    rows = [
        make_row(
            i,
            "2024-04-01",
            amount,
            origination_date=origination_date,
            total_advance=amount,
        )
        for i, (origination_date, amount) in enumerate(originations)
    ]
    book = LoanBook(make_ledger(spark, rows))
    ranking = [row.cohort for row in book.insights.orderBy("rank_no").collect()]
    assert ranking == ["2024-03", "2024-01", "2024-02"]
    assert (
        dashboard.curve_profile(book.curves).first().max_cumulative_cohort == "2024-01"
    )


def test_moic_matrix_has_only_populated_months_in_numeric_order(spark):
    rows = [
        make_row(1, "2024-11-10"),
        make_row(2, "2024-04-10", origination_date="2024-02-10"),
    ]
    matrix_df = reports.moic_matrix(
        LoanBook(make_ledger(spark, rows)).curves, "cumulative_moic"
    )
    assert matrix_df.columns == ["cohort", "mob_2", "mob_10"]
    assert_same_rows(matrix_df, [("2024-01", None, 0.1), ("2024-02", 0.1, None)])


def test_deduplication_distinguishes_null_and_zero_payments(spark):
    book = LoanBook(
        make_ledger(
            spark, [make_row(amount=text) for text in (None, "junk", "0", " - ")]
        )
    )
    assert_same_rows(book.distinct.select("row_seq", "copies"), [(1, 2), (3, 2)])


def test_extra_columns_are_preserved_and_used_in_deduplication(spark):
    raw_df = make_ledger(spark, [make_row()] * 3).withColumn(
        " till.`no` ", col("row_seq") > 1
    )
    book = LoanBook(raw_df)
    assert "till.`no`" in book.cleaned.columns
    assert_same_rows(book.cleaned.select("row_seq"), [(1,), (2,)])
    assert book.collections.first().period_collections == 200


def test_spreadsheet_headers_and_typed_columns_are_accepted(spark):
    raw_df = spark.createDataFrame(
        [
            (
                1,
                "L-1",
                date(2024, 1, 31),
                1000.0,
                1400,
                datetime(2024, 2, 1, 9),
                Decimal("-0.5"),
            )
        ],
        "row_seq int, ` Asset ID` string, Origination_Date date, ` Total Advance ` double, "
        "`Total EMI` int, `Payment Date` timestamp_ntz, `Payment Amount` decimal(5,1)",
    )
    point = LoanBook(raw_df).curves.first()
    assert (point.cohort, point.months_on_book, point.payment_moic) == (
        "2024-01",
        1,
        0.0005,
    )


def test_schema_error_lists_all_missing_columns(spark):
    with pytest.raises(LedgerSchemaError, match="total_emi, payment_date"):
        LoanBook(make_ledger(spark, []).drop("total_emi", "payment_date"))


def test_rejects_extra_column_that_collides_with_derived_column(spark):
    with pytest.raises(LedgerSchemaError, match="Cohort"):
        LoanBook(make_ledger(spark, []).withColumn("Cohort", lit("x")))
