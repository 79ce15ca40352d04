"""Check queries against hand-calculated results on two small synthetic datasets.

Each case maps a query name to a filter on its result and the expected rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from lendcurve.queries.catalog import all_queries
from tests.support.books import with_row_seq, make_row, write_input_tables
from tests.support.compare import assert_same_rows
from tests.support.worked_example import example_rows

JAN, FEB, MAR, APR, MAY = (f"2024-0{month}" for month in range(1, 6))
YES, NO = True, False
BAD_DATE = "Unparseable Payment_Date"
FIXED_AT = datetime(2025, 7, 2)

# Cases for the ledger built from `example_rows`.
LEDGER_CASES = {
    "vintage_curve_series": (
        "months_on_book = 0",
        [
            (FEB, 0, 2, 0.25, 1, 1.3),
            (APR, 0, 3, 0.625, 1, 1.3),
            (MAY, 0, 4, None, 1, 1.3),
        ],
    ),
    "net_curve_series": (
        "months_on_book = 3",
        [(JAN, 3, 1, 0, 0), (FEB, 3, 2, -0.75, 0)],
    ),
    "moic_heatmap_cells": (
        "months_on_book = 12",
        [
            (JAN, 12, 1.3, 1),
            (FEB, 12, 0.25, 5 / 26),
            (APR, 12, None, None),
            (MAY, 12, None, None),
        ],
    ),
    "recovery_ranking": (
        "true",
        [(APR, 0.75, NO, 1), (FEB, 1, YES, 2), (JAN, 1.3, YES, 3), (MAR, None, NO, 4)],
    ),
    "recovery_spread": (
        "cohort > '2024-02'",
        [(MAR, 500, *[None] * 5), (APR, 4000, 3000, -1000, 1, 0.75, 0.125)],
    ),
    "peak_cohort": ("true", [(JAN, 1.3, 0.3)]),
    "top_collected_cohort": ("true", [(APR, 3000)]),
    "dashboard_kpis": ("true", [(4, 0.84, JAN, 1.3, APR, 3.05 / 3, 24)]),
    "ordered_preview": (
        "row_no IN (10, 15)",
        [
            ("cleaned_installments", 10, 17, 1, MAY, 0, 50, None),
            ("moic_table", 10, None, None, JAN, 10, 0, 1),
            ("moic_table", 15, None, None, FEB, 2, 0, 0.25),
        ],
    ),
    "exclusion_breakdown": (
        "rank_no IN (1, 6)",
        [("Missing or non-positive Total_Advance", 1, 1), (BAD_DATE, 1, 6)],
    ),
    "rule_overlap": (
        "bad_advance OR sentinel_date OR row_count > 1",
        [
            (NO, NO, NO, NO, NO, NO, 10, 4, 6350),
            (YES, YES, NO, NO, NO, YES, 1, 1, 100),
            (NO, NO, YES, YES, NO, NO, 1, 1, 100),
            (NO, NO, NO, NO, NO, YES, 1, 1, 0),
        ],
    ),
    "field_parse_audit": (
        "field_name = 'payment_amount'",
        [
            ("payment_amount", "parsed", 13, 8, "100"),
            ("payment_amount", "dash dropped", 1, 1, "-600"),
            ("payment_amount", "zero", 1, 1, " - "),
            ("payment_amount", "unreadable", 1, 1, "abc"),
            ("payment_amount", "missing", 1, 1, ""),
        ],
    ),
    "loan_term_conflicts": ("true", [(1, 2, 2, 1, 2, 1000, 1000, 50)]),
    "cash_reconciliation": (
        "true",
        [
            ("duplicate", 1, 400),
            ("excluded", 6, 500),
            ("unpaid", 2, 0),
            ("cohort without advance", 1, 50),
            ("no loan id", 1, 500),
            ("other cohort", 0, 0),
            ("matched", 6, 5800),
        ],
    ),
    "refund_adjusted_moic": (
        "cohort = '2024-01' AND months_on_book IN (3, 12)",
        [(JAN, 3, 0, 600, -200, -0.2), (JAN, 12, 300, 0, 100, 0.1)],
    ),
    "weekly_vintage_curves": (
        "cohort_week = '2024-04-01' AND weeks_on_book NOT BETWEEN 3 AND 6",
        [
            (date(2024, 4, 1), 2, 2500, 4000, 0.625),
            (date(2024, 4, 1), 7, 500, 4000, 0.75),
        ],
    ),
    "mob_limit_sensitivity": (
        "cohort = '2024-02' AND max_mob >= 18",
        [
            (18, FEB, 1, 2000, 500, 0, 0.25),
            (24, FEB, 1, 2000, 2000, 24, 1),
            (36, FEB, 1, 2000, 2100, 25, 1.05),
        ],
    ),
    "calendar_cash_flow": (
        "calendar_month IN ('2024-02', '2024-04', '2024-06')",
        [
            (FEB, 1, 2000, 900, -2100, 0.3),
            (APR, 1, 4000, 3100, -3500, 4000 / 7500),
            ("2024-06", 0, 0, 0, -2950, 4550 / 7500),
        ],
    ),
    "emi_collection_rate": (
        "cohort IN ('2024-01', '2024-03')",
        [(JAN, 1, 0, 1400, 50, 0, 1.4, 1350 / 1400), (MAR, 1, 0, 700, 700, 0, 1.4, 0)],
    ),
    "pooled_moic_curve": (
        "months_on_book = 1 OR months_on_book >= 17",
        [(1, 4, 0.52, 0, 0.325, 0.75), (17, 1, 1.3, 1.3, 1.3, 1.3)],
    ),
    "cohort_benchmark": (
        "months_on_book = 1",
        [
            (JAN, 1, 0.4, 0, None, None, NO),
            (FEB, 1, 0.25, 1, 0.4, 0.625, YES),
            (APR, 1, 0.75, 3, 900 / 3500, 0.75 * 3500 / 900, NO),
        ],
    ),
    "projection_backtest": (
        "cutoff_month = '2024-04' AND horizon = 1",
        [
            (
                APR,
                1,
                4,
                (1000 + 500 * 2.5 + 2500 * 1.8) / 7500,
                4500 / 7500,
                (750 + 1500) / 7500,
            )
        ],
    ),
    "loan_recovery": (
        "asset_id IN (1, 3)",
        [
            (1, JAN, 1000, 4, 1350, datetime(2025, 1, 1), 1.35, 3, 12, "Beyond target"),
            (3, MAR, 500, 0, 0, None, 0, None, None, "Below breakeven"),
        ],
    ),
    "loan_moic_curves": (
        "asset_id IN (1, 3) AND months_on_book IN (0, 2, 13)",
        [(1, 0, JAN, 50, 50, 0.05), (1, 2, JAN, 0, 450, 0.45)],
    ),
    "top_shortfall_loans": (
        "true",
        [(MAR, 1, 3, 500, 1, None), (APR, 1, 8, 1500, 1, datetime(2024, 4, 20))],
    ),
    "breakeven_survival": (
        "months_on_book IN (3, 14) OR months_on_book >= 16",
        [
            (2024, 3, 4, 1, 0, 0.25),
            (2024, 14, 3, 0, 1, 0.25),
            (2024, 16, 1, 0, 1, 0.25),
        ],
    ),
}

# Cases for the tables built by `make_three_loan_dataset`.
LOAN_CASES = {
    "dealer_vintage_curves": (
        "months_on_book IN (0, 5)",
        [
            (1, "2025-01", 0, 2, 400, 100, 0.25),
            (1, "2025-01", 5, 2, 400, 100, 1),
            (None, "2025-05", 0, 1, 200, 200, 1),
        ],
    ),
    "peak_cohort": ("true", [("2025-01", 1, 0)]),
    "moic_projection": (
        "cohort = '2025-05' AND months_on_book IN (1, 2, 24)",
        [("2025-05", 1, 1, NO), ("2025-05", 2, 2, YES), ("2025-05", 24, 4, YES)],
    ),
    "expected_collections": (
        "expected_cash > 0.01",
        [("2025-07", 2, 200), ("2025-08", 2, 200), ("2025-10", 2, 200)],
    ),
    "segment_recovery": (
        "rolled_up IN (0, 15)",
        [
            (0, 2025, "north", "online", "plus", 2, 1, 400, 400, 1),
            (0, 2025, "unknown", "unknown", "unknown", 1, 1, 200, 200, 1),
            (15, None, None, None, None, 3, 2, 600, 600, 1),
        ],
    ),
    "repeat_borrower_recovery": (
        "true",
        [
            (2025, 1, "none", 1, 200, 300, 1.5),
            (2025, 2, "Beyond target", 1, 200, 100, 0.5),
        ],
    ),
    "loan_moic_distribution": (
        "loan_count = 2",
        [("2025-01", 2, 0, 0.6, 0.75, 1, 1.25, 1.4, 1)],
    ),
    "cohort_concentration": (
        "true",
        [("2025-01", 2, 1, 0.75, 0.75, 0.5), ("2025-05", 1, 3, 1, 1, None)],
    ),
    "contract_reconciliation": (
        "true",
        [(3, "no contract", 200, None, "2025-05", None, 3)],
    ),
    "suspected_double_postings": (
        "true",
        [(9, 8, 3, datetime(2025, 5, 21), 100, 86_400)],
    ),
    "unpaid_streaks": (
        "true",
        [(2, 1, date(2025, 1, 31), date(2025, 4, 1), 3, date(2025, 6, 10))],
    ),
    "delinquency_vintage_curves": (
        "months_on_book IN (1, 2, 4)",
        [
            ("2025-01", 1, 2, 0, 0, 0),
            ("2025-01", 2, 2, 1, 0, 0.5),
            ("2025-01", 4, 2, 1, 1, 0.5),
        ],
    ),
    "arrears_roll_rates": (
        "month(month_end) IN (2, 5)",
        [
            (date(2025, 2, 28), "current", "current", 1, 0.5),
            (date(2025, 2, 28), "current", "1-30", 1, 0.5),
            (date(2025, 5, 31), "61-90", "91+", 1, 1),
        ],
    ),
    "portfolio_at_risk": (
        "month(month_end) IN (3, 6)",
        [(date(2025, 3, 31), 2, 400, 0.75, 0), (date(2025, 6, 30), 1, 200, 1, 1)],
    ),
    "first_payment_defaults": ("true", [(1, "2025-01", 2, 1, 0.5)]),
    "default_recovery_curves": (
        "true",
        [("2025-05", 0, 1, 300, 0, 0, 0), ("2025-05", 1, 1, 300, 100, 0, 1 / 3)],
    ),
    "moic_restatement": (
        "true",
        [("2025-05", 1, "added", None, 30, None, 200, None, 1.15)],
    ),
    "quarantine_release": (
        "true",
        [(10, BAD_DATE, "released", None, "2025-05", 1, 30)],
    ),
    "ledger_row_history": (
        "version_no = 0",
        [
            (
                10,
                0,
                None,
                None,
                FIXED_AT,
                NO,
                3,
                "2025-05-01",
                "200",
                "300",
                "?",
                "30",
                None,
            )
        ],
    ),
    "period_close_run": (
        "true",
        [
            ("2025-01", 400, 0, 0, 400, 400, 0, 100, 500, 1, 1.25),
            ("2025-05", 200, 0, 0, 200, 200, 30, 0, 230, 1, 1.15),
        ],
    ),
    "stream_trailing_collections": (
        "day(last_day) NOT BETWEEN 1 AND 5",
        [
            ("2025-01", date(2025, 6, 30), 1, 40, 40),
            ("2025-01", date(2025, 7, 6), 2, 100, 60),
            ("2025-01", date(2025, 7, 7), 1, 60, 60),
        ],
    ),
    "stream_quality_monitor": ("true", [(date(2025, 7, 8), 10, 1, BAD_DATE, 1, NO)]),
    "stream_cohort_status": (
        "true",
        [
            ("2025-01", 2, 400, 500, 1.25, "Recovered"),
            ("2025-05", 1, 200, 200, 1, "Recovered"),
        ],
    ),
}
CASES = {"ledger": LEDGER_CASES, "loans": LOAN_CASES}


def make_three_loan_dataset() -> dict[str, list[dict]]:
    """Build the input tables for a three-loan portfolio.

    Loan 1 pays on time, loan 2 defaults in May, and loan 3 has no contract and an unparseable date.
    Exactly 10% of the feed rows are invalid; the rest are posted 7 or 8 days after payment.
    """

    def make_payment(asset_id: int, payment_date: str, amount: str) -> dict:
        originated_on = "2025-05-01" if asset_id == 3 else "2025-01-01"
        return make_row(
            asset_id,
            payment_date,
            amount,
            origination_date=originated_on,
            total_advance="200",
            total_emi="300",
        )

    due_dates = ["2025-01-31", "2025-03-02", "2025-04-01"]
    rows = [
        *(make_payment(1, day, "100") for day in due_dates),
        *(make_payment(2, day, "-") for day in due_dates),
    ]
    rows += [
        make_payment(2, "2025-06-10", "100"),
        *(make_payment(3, f"2025-05-2{n}", "100") for n in (0, 1)),
    ]
    feed_rows = [
        *[make_payment(2, "2025-07-01", "60")] * 8,
        make_payment(2, "2025-06-30", "40"),
        make_payment(2, "?", "1"),
    ]
    contract = {
        "borrower_id": 1,
        "dealer_id": 1,
        "signed_on": date(2025, 1, 1),
        "device_tier": " Plus",
        "advance_amount": Decimal(200),
        "installment_amount": Decimal(100),
        "installment_count": 3,
        "interval_days": 30,
    }
    correction = {"correction_id": 1, "change_type": "upsert", "corrected_at": FIXED_AT}
    return {
        "installments": with_row_seq([*rows, make_payment(3, "?", "30")]),
        "loan_contracts": [{"asset_id": asset_id, **contract} for asset_id in (1, 2)],
        "dealers": [{"dealer_id": 1, "territory": "north", "channel": "online"}],
        "ledger_corrections": [
            {"row_seq": 10, **correction, **make_payment(3, "2025-06-05", "30")}
        ],
        "installment_feed": [
            {"feed_seq": feed_seq, "posted_at": datetime(2025, 7, 8), **row}
            for feed_seq, row in enumerate(feed_rows)
        ],
    }


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    datasets = {
        "ledger": {"installments": with_row_seq(example_rows())},
        "loans": make_three_loan_dataset(),
    }
    input_dirs = {
        name: write_input_tables(tmp_path_factory.mktemp(name), **datasets[name])
        for name in datasets
    }

    def run_query(dataset: str, name: str) -> list:
        return (
            all_queries()[name](spark, input_dirs[dataset])
            .filter(CASES[dataset][name][0])
            .collect()
        )

    pool = ThreadPoolExecutor(6)
    yield {
        (dataset, name): pool.submit(run_query, dataset, name)
        for dataset in CASES
        for name in CASES[dataset]
    }
    pool.shutdown(cancel_futures=True)


def convert_numbers_to_floats(rows) -> list[list]:
    return [[float(v) if type(v) in (int, Decimal) else v for v in row] for row in rows]


@pytest.mark.parametrize(
    ("books", "name"), [(dataset, name) for dataset in CASES for name in CASES[dataset]]
)
def test_query_matches_hand_calculated_result(results, books, name):
    assert_same_rows(
        convert_numbers_to_floats(results[books, name].result()),
        convert_numbers_to_floats(CASES[books][name][1]),
    )
