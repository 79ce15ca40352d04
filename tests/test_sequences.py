"""Tests comparing order-dependent operators (streaks, double postings) with pure Python results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import groupby
from random import Random

import pytest

from lendcurve import LoanBook
from lendcurve.operators.quality import suspected_double_postings
from lendcurve.operators.streaks import unpaid_streaks
from tests.support.books import make_ledger, make_row
from tests.support.compare import assert_same_rows

START = datetime(2024, 2, 1)


@pytest.mark.parametrize("min_rows", [1, 3])
def test_unpaid_streaks_within_and_across_days_with_skewed_data(scattered, min_rows):
    rng, installments = Random(min_rows), []
    for seq in range(1200):
        timestamp = START + timedelta(hours=rng.randrange(24 * 30))
        loan_id = rng.choice([0, rng.randint(1, 20)])
        installments.append((loan_id, timestamp, seq, rng.random() < 0.3))
    expected = []
    for loan_id, rows in groupby(sorted(installments), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(rows, lambda row: row[3])]
        resume_dates = [run[0][1].date() for run in runs[1:]] + [None]
        streaks = [
            (r, resumed_on)
            for r, resumed_on in zip(runs, resume_dates)
            if not r[0][3] and len(r) >= min_rows
        ]
        for seq, (run, resumed_on) in enumerate(streaks, start=1):
            expected.append(
                (
                    loan_id,
                    seq,
                    run[0][1].date(),
                    run[-1][1].date(),
                    len(run),
                    resumed_on,
                )
            )
    raw_rows = [
        make_row(loan_id, str(ts), "5" if is_paid else "-", remark=str(n))
        for loan_id, ts, n, is_paid in installments
    ]
    cleaned_df = LoanBook(make_ledger(scattered, raw_rows)).cleaned
    assert_same_rows(unpaid_streaks(cleaned_df, date(2025, 1, 1), min_rows), expected)


def test_gap_of_exactly_one_day_is_flagged_regardless_of_start_time(scattered):
    rows, expected = [], []
    for loan_id in range(400):
        first_paid_at = START + timedelta(minutes=31 * loan_id)
        gap_seconds = 86_400 + loan_id % 2
        rows += [
            make_row(loan_id, str(first_paid_at)),
            make_row(loan_id, str(first_paid_at + timedelta(seconds=gap_seconds))),
        ]
        expected += [(len(rows), len(rows) - 1, gap_seconds)] * (gap_seconds == 86_400)
    flagged_df = suspected_double_postings(
        LoanBook(make_ledger(scattered, rows)).payments
    )
    assert_same_rows(
        flagged_df.select("row_seq", "earlier_row_seq", "gap_seconds"), expected
    )
