"""Tests for the shuffle and memory behavior that determines how jobs scale with ledger size."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from lendcurve import LoanBook
from lendcurve.operators import joins
from lendcurve.plans.merged_ledger import MergedLedger
from lendcurve.plans.period_close import close_period
from lendcurve.plans.report_run import publish_report
from lendcurve.plans.running_book import IncrementalCurves
from lendcurve.queries.catalog import all_queries
from lendcurve.sources.store import Transaction, TableStore
from lendcurve.sources.tables import read_table
from lendcurve.streaming.book_jobs import LoanMilestones
from tests.support import books
from tests.support.compare import assert_matches_sql, assert_same_rows

LOANS = 40
ROWS_PER_LOAN = 50
CROWDED_LOAN = 0
CROWDED_ROWS = 300


@pytest.fixture
def crowded_dir(tmp_path, monkeypatch) -> str:
    """Write a ledger of interleaved loans with two conflicting advances each, plus one hot-key loan."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2 * ROWS_PER_LOAN)
    rows = [
        books.make_row(
            asset_id, amount=str(1 + i), total_advance="1000" if i else "900"
        )
        for i in range(ROWS_PER_LOAN)
        for asset_id in range(1, LOANS + 1)
    ]
    rows += [
        books.make_row(CROWDED_LOAN, amount=str(1 + i // 2))
        for i in range(CROWDED_ROWS)
    ]
    return books.write_input_tables(
        tmp_path / "books", installments=books.with_row_seq(rows)
    )


def find_split_loans(df, location_col) -> list[int]:
    """Return the IDs of loans whose rows span multiple locations, such as partitions or files."""
    location_counts_df = (
        df.select("asset_id", location_col).distinct().groupBy("asset_id").count()
    )
    return [loan.asset_id for loan in location_counts_df.filter("count > 1").collect()]


def count_aggregation_shuffle_rows(df) -> int:
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    shuffled_rows = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange" and "ENSURE_REQUIREMENTS" in node.simpleString(
            100
        ):
            shuffled_rows += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        is_stage = node.nodeName().endswith("QueryStage")
        stack += (
            [node.plan()] if is_stage else map(children.apply, range(children.size()))
        )
    return shuffled_rows


@pytest.mark.parametrize("crowded_from", [0, 12, 50_000])
def test_repartitioning_by_loan_preserves_rows(
    scattered, messy_dir, monkeypatch, crowded_from
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", crowded_from)
    book = LoanBook(read_table(scattered, messy_dir, "installments")).gather_loans()
    assert_matches_sql(book.distinct, "dedup_exact", messy_dir)


def test_skewed_null_asset_id_is_distributed_as_hot_key(scattered, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    rows = [
        books.make_row(1 if i < 20 else None, amount=str(i // 2)) for i in range(100)
    ]
    ledger_df = books.make_ledger(scattered, rows)
    repartitioned_df = LoanBook(ledger_df).gather_loans().distinct
    assert_same_rows(repartitioned_df, LoanBook(ledger_df).distinct)
    assert find_split_loans(repartitioned_df, spark_partition_id()) == [None]


def test_term_conflict_aggregation_shuffles_few_rows_per_loan(scattered, crowded_dir):
    conflicts_df = all_queries()["loan_term_conflicts"](scattered, crowded_dir)
    assert count_aggregation_shuffle_rows(conflicts_df) <= 15 * LOANS + CROWDED_ROWS
    assert_matches_sql(conflicts_df, "loan_term_conflicts", crowded_dir)


def run_period_close(spark, data_dir: str, output_dir):
    tables = ("installments", "ledger_corrections", "installment_feed")
    return close_period(
        *(read_table(spark, data_dir, name) for name in tables), str(output_dir)
    )


def test_period_close_colocates_loan_rows_except_hot_keys(
    scattered, crowded_dir, tmp_path
):
    run_period_close(scattered, crowded_dir, tmp_path / "out")
    cleaned_df = scattered.read.parquet(str(tmp_path / "out" / "cleaned_installments"))
    assert find_split_loans(cleaned_df, input_file_name()) == [CROWDED_LOAN]


def test_period_close_applies_corrections_and_feed_to_hot_keys(
    scattered, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    assert_matches_sql(
        run_period_close(scattered, messy_dir, tmp_path), "period_close_run", messy_dir
    )


def test_report_colocates_loan_rows_except_hot_keys(scattered, crowded_dir, tmp_path):
    ledger_df = read_table(scattered, crowded_dir, "installments")
    cleaned_df = publish_report(ledger_df, str(tmp_path / "out")).tables[
        "cleaned_installments"
    ]
    assert find_split_loans(cleaned_df, input_file_name()) == [CROWDED_LOAN]
    assert_matches_sql(cleaned_df, "cleaned_installments", crowded_dir)


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each table written to a store during the test."""
    plans, original_add = {}, Transaction._add

    def capture_plan_and_add(txn, table, part, df):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        return original_add(txn, table, part, df)

    monkeypatch.setattr(Transaction, "_add", capture_plan_and_add)
    return plans


def test_merged_ledger_initial_load_does_not_shuffle_row_hashes(
    spark, open_store, written_plans
):
    MergedLedger(open_store()).open(
        books.make_ledger(spark, [books.make_row(1), books.make_row(2)])
    )
    post_shuffle, pre_shuffle = written_plans["opening_rows"].split(
        "Exchange rangepartitioning"
    )
    assert "sha2" in post_shuffle and "sha2" not in pre_shuffle


def test_milestones_initial_load_colocates_loan_rows_except_hot_keys(
    scattered, crowded_dir, tmp_path
):
    split_loan_ids = []

    class LoanMilestonesSpy(LoanMilestones):
        def update_results(self, txn, changes):
            split_loan_ids.extend(
                find_split_loans(changes.payments, spark_partition_id())
            )
            super().update_results(txn, changes)

    store = TableStore(scattered, str(tmp_path / "store"))
    LoanMilestonesSpy(store).open(read_table(scattered, crowded_dir, "installments"))
    assert split_loan_ids == [CROWDED_LOAN]


def test_incremental_curves_initial_load_hashes_rows_once(
    spark, open_store, written_plans
):
    IncrementalCurves(open_store()).open(
        books.make_ledger(spark, [books.make_row(1), books.make_row(2)])
    )
    post_shuffle, pre_shuffle = written_plans["seen"].split(
        "Exchange rangepartitioning"
    )
    assert "sha2" in post_shuffle and "sha2" not in pre_shuffle
