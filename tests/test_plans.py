"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from lendcurve.queries.catalog import all_queries

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


def get_explain_output(
    capsys, session, query_name: str, data_dir: str, mode: str = "simple"
) -> str:
    result_df = all_queries()[query_name](session, data_dir)
    result_df.collect()
    capsys.readouterr()
    result_df.explain(mode)
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    [
        "moic_table",
        "portfolio_summary",
        "dashboard_kpis",
        "ordered_preview",
        "cash_reconciliation",
        "mob_limit_sensitivity",
        "moic_restatement",
        "loan_irr",
        "delinquency_vintage_curves",
    ],
)
def test_ledger_is_scanned_once_without_python_udfs_or_cross_joins(
    capsys, scattered, small_dir, name
):
    plan = get_explain_output(capsys, scattered, name, small_dir)
    assert len(re.findall(r"FileScan parquet \[row_seq#\d+L,asset_id", plan)) == 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["moic_table", "executive_insights", "calendar_cash_flow"]
)
def test_cohort_reports_read_shuffled_ledger_once(capsys, scattered, small_dir, name):
    assert (
        get_explain_output(capsys, scattered, name, small_dir).count(
            "functions=[min(row_seq"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "moic_table",
        "refund_adjusted_moic",
        "excluded_rows",
        "asset_meta",
        "period_collections",
        "loan_recovery",
        "month_end_arrears",
        "portfolio_at_risk",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(capsys, spark, small_dir, name):
    code = get_explain_output(capsys, spark, name, small_dir, "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_top_loans_apply_window_group_limit_before_shuffle(
    capsys, scattered, small_dir
):
    plan = get_explain_output(capsys, scattered, "top_shortfall_loans", small_dir)
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_invalid_schedule_filter_is_pushed_down(capsys, spark, small_dir):
    plan = get_explain_output(capsys, spark, "installment_settlement", small_dir)
    (scan,) = re.findall(r"FileScan parquet \[asset_id#\d+L,signed_on.*", plan)
    assert "PushedFilters: [IsNotNull(" in scan and "applicant" not in scan


@pytest.mark.parametrize(
    "name", ["asset_meta", "cohort_meta", "contract_reconciliation"]
)
def test_loan_terms_queries_prune_unused_columns(capsys, spark, small_dir, name):
    plan = get_explain_output(capsys, spark, name, small_dir)
    assert not re.search("remark|total_emi|payment_amount", plan)


@pytest.mark.parametrize(
    "name",
    [
        "positive_payments",
        "mob_grid",
        "approx_active_loans",
        "suspected_double_postings",
    ],
)
def test_payment_filter_runs_before_deduplication_shuffle(
    capsys, scattered, small_dir, name
):
    _, pre_shuffle_plan = get_explain_output(capsys, scattered, name, small_dir).split(
        "functions=[partial_min(row_seq"
    )
    assert re.search(r"Filter .*payment_amount#\d+ > 0", pre_shuffle_plan)


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("unpaid_streaks", r"day#\d+"),
        ("suspected_double_postings", r"payment_amount#\d+, period"),
    ],
)
def test_sequence_queries_partition_by_time_bucket_without_checkpoint(
    capsys, scattered, messy_dir, name, keys
):
    plan = get_explain_output(capsys, scattered, name, messy_dir)
    assert re.search(rf"hashpartitioning\(asset_id#\d+L, {keys}", plan)
    assert plan.count("functions=[min(row_seq") == 1
    assert not re.search("ExistingRDD|rangepartitioning", plan)


def test_first_payment_defaults_scans_contracts_once_without_exploding_schedule(
    capsys, scattered, small_dir
):
    plan = get_explain_output(capsys, scattered, "first_payment_defaults", small_dir)
    assert plan.count("FileScan parquet [asset_id") == 1 and "explode" not in plan
