"""Test one loan's settlement and arrears against hand-calculated results at several as-of dates."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from lendcurve import LoanBook
from lendcurve.operators import arrears
from tests.support.books import make_df, make_ledger, make_row
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def loan(spark):
    """A loan with three installments of 100, due on 31 January, 1 March and 31 March 2024."""
    contract = {
        "asset_id": 1,
        "signed_on": date(2024, 1, 1),
        "installment_amount": Decimal(100),
        "installment_count": 3,
        "interval_days": 30,
    }
    payments = [
        make_row(1, "2024-02-05", "150"),
        make_row(1, "2024-06-10 18:00", "400"),
    ]
    return LoanBook(make_ledger(spark, payments)).cleaned, make_df(
        spark, "loan_contracts", [contract]
    )


def test_settles_oldest_installment_first_and_ignores_payments_after_as_of(loan):
    assert_same_rows(
        arrears.installment_settlement(*loan, date(2024, 3, 15)).drop("asset_id"),
        [
            (1, date(2024, 1, 31), Decimal(100), date(2024, 2, 5), 5),
            (2, date(2024, 3, 1), Decimal(50), None, 14),
            (3, date(2024, 3, 31), Decimal(0), None, 0),
        ],
    )


@pytest.mark.parametrize(
    ("as_of", "month_ends"),
    [
        (date(2024, 1, 30), 0),
        (date(2024, 6, 29), 5),
        (date(2024, 6, 30), 6),
        (date(2025, 1, 1), 6),
    ],
)
def test_history_ends_at_last_closed_month_or_settlement(loan, as_of, month_ends):
    history = [
        (date(2024, 1, 31), 0, 0, "current", Decimal(300)),
        (date(2024, 2, 29), 0, 0, "current", Decimal(150)),
        (date(2024, 3, 31), 1, 30, "1-30", Decimal(150)),
        (date(2024, 4, 30), 2, 60, "31-60", Decimal(150)),
        (date(2024, 5, 31), 2, 91, "91+", Decimal(150)),
        (date(2024, 6, 30), 0, 0, "settled", Decimal(0)),
    ]
    columns = [
        "month_end",
        "overdue_installments",
        "days_past_due",
        "bucket",
        "balance",
    ]
    assert_same_rows(
        arrears.month_end_arrears(*loan, as_of).select(columns), history[:month_ends]
    )
