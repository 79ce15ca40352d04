"""Stored tables converge to the same state after out-of-order, replayed or interrupted updates."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendcurve import LoanBook
from lendcurve.operators import joins, probes
from lendcurve.operators.batches import as_batch
from lendcurve.operators.frames import amounts_as_double
from lendcurve.plans.cohort_ledger import CohortLedger
from lendcurve.plans.corrected_ledger import CorrectedLedger
from lendcurve.plans.merged_ledger import MergedLedger
from lendcurve.plans.period_close import close_period
from lendcurve.plans.quarantine import release_quarantine
from lendcurve.plans.running_book import IncrementalCurves
from lendcurve.schema import LEDGER_FIELDS
from lendcurve.sources.store import TableStore
from lendcurve.sources.tables import read_table
from tests.support import books
from tests.support.compare import assert_matches_sql, assert_same_rows, sql_result
from tests.support.stops import stopped_at_step


@pytest.fixture
def ledger(spark, messy_dir):
    return read_table(spark, messy_dir, "installments")


@pytest.fixture
def feed(spark, messy_dir):
    return read_table(spark, messy_dir, "installment_feed")


@pytest.fixture
def log(spark, messy_dir):
    return read_table(spark, messy_dir, "ledger_corrections")


@pytest.fixture
def too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)


def make_out_of_order_batches_with_replay(feed_df):
    late_df = feed_df.filter("feed_seq >= 150")
    early_df = feed_df.filter("feed_seq < 200")
    return late_df, early_df, late_df


def test_merge_is_order_independent_and_idempotent(
    open_store, ledger, feed, messy_dir, too_large_to_broadcast
):
    merged_ledger = MergedLedger(open_store()).open(ledger)
    for batch_df in make_out_of_order_batches_with_replay(feed):
        with as_batch(batch_df) as batch, merged_ledger.store.step() as step:
            merged_ledger.merge_batch(step, batch)
    assert_matches_sql(merged_ledger.rows(), "feed_merge", messy_dir)


def test_merge_resumes_and_reprocesses_months_with_new_rows(
    open_store, ledger, feed, messy_dir
):
    with stopped_at_step(3, published=False):
        MergedLedger(open_store()).open(ledger).merge(feed.filter("feed_seq > 50"))
    merged_ledger = MergedLedger(open_store()).open(ledger).merge(feed)
    assert_matches_sql(merged_ledger.rows(), "feed_merge", messy_dir)
    dirs_before = merged_ledger.store.folders("posted_rows")
    assert merged_ledger.merge(feed).store.folders("posted_rows") == dirs_before


def test_curves_and_quarantine_are_order_independent_and_idempotent(
    open_store, ledger, feed, messy_dir, too_large_to_broadcast
):
    incremental = IncrementalCurves(open_store()).open(ledger)
    for batch_df in make_out_of_order_batches_with_replay(feed):
        with as_batch(batch_df) as batch, incremental.store.step() as step:
            incremental.apply_batch(step, batch)
    assert_matches_sql(
        amounts_as_double(incremental.curves()), "incremental_moic_refresh", messy_dir
    )
    columns = [*LEDGER_FIELDS, "exclusion_reason"]
    expected = sql_result("excluded_rows_of_combined_ledger", messy_dir).select(
        *columns
    )
    assert_same_rows(
        incremental.store.read("quarantine").select(*columns), expected.fetchall()
    )


def test_incremental_curves_resume_after_interruption(
    open_store, ledger, feed, messy_dir
):
    with stopped_at_step(3, published=False):
        IncrementalCurves(open_store()).open(ledger).apply(feed)
    curves_df = IncrementalCurves(open_store()).open(ledger).apply(feed).curves()
    assert_matches_sql(
        amounts_as_double(curves_df), "incremental_moic_refresh", messy_dir
    )


def get_operator_row_counts(df, operator_prefix: str) -> list[int]:
    """Execute `df` and return the output row count of each plan operator matching the prefix."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        if node.nodeName().startswith(operator_prefix):
            counts.append(node.metrics().apply("numOutputRows").value())
        children = node.children()
        is_stage = node.nodeName().endswith("QueryStage")
        stack += (
            [node.plan()] if is_stage else map(children.apply, range(children.size()))
        )
    return counts


@pytest.mark.parametrize("bitmap_words", [4_000_000, 1])
def test_batch_deduplication_prunes_digests_by_date_and_shuffles_only_candidates(
    scattered, tmp_path, monkeypatch, too_large_to_broadcast, bitmap_words
):
    monkeypatch.setattr(probes, "BITMAP_WORDS", bitmap_words)
    history = [
        books.make_row(n, f"2024-{month:02d}-15")
        for month in range(2, 7)
        for n in range(200)
    ]
    merged_ledger = MergedLedger(TableStore(scattered, str(tmp_path)))
    stored_df = merged_ledger.open(books.make_ledger(scattered, history)).store.read(
        "opening_rows"
    )
    late_duplicate = history[0]
    late_payment = books.make_row(999, "2024-02-15")
    incoming_rows = enumerate(
        [late_duplicate, late_payment, books.make_row(1, "2024-12-15")]
    )
    messages = [{"feed_seq": feed_seq, **row} for feed_seq, row in incoming_rows]
    with as_batch(books.make_df(scattered, "installment_feed", messages)) as batch:
        assert (
            sum(get_operator_row_counts(batch.unseen(stored_df), "Scan parquet")) <= 400
        )
        assert (
            1
            <= batch.copies.candidates(stored_df).count()
            <= (1 if bitmap_words > 1 else 20)
        )
        assert_same_rows(batch.unseen(stored_df).select("row_seq"), [(1,), (2,)])
        plan = batch.unseen(stored_df)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<part:int,digest:binary>" in plan


def test_loan_probe_scans_only_matching_id_ranges(scattered, tmp_path):
    store = TableStore(scattered, str(tmp_path))
    with store.step() as step:
        loans_df = scattered.range(-500, 4500).toDF("asset_id")
        stored_df = step.append("loans", loans_df, layout=probes.in_loan_order)
    matched_df = probes.Probe.for_loans(
        loans_df.filter("asset_id IN (-7, 0, 4400)")
    ).matches(stored_df)
    assert sum(get_operator_row_counts(matched_df, "Scan parquet")) < 2500
    assert_same_rows(matched_df.select("asset_id"), [(-7,), (0,), (4400,)])


def test_row_digest_distinguishes_same_value_in_different_columns(spark):
    variants = [
        {},
        {"remark": ""},
        {"total_emi": None},
        {"amount": None, "total_emi": "100"},
    ]
    typed_df = LoanBook(
        books.make_ledger(spark, [books.make_row(**fields) for fields in variants])
    ).typed
    assert probes.with_row_digest(typed_df).select("digest").distinct().count() == len(
        variants
    )


def test_outlier_row_seq_does_not_skew_range_partitions(spark, open_store):
    rows = [
        *books.with_row_seq([books.make_row()] * 399),
        {"row_seq": 10**12, **books.make_row()},
    ]
    corrected = CorrectedLedger(open_store()).open(
        books.make_df(spark, "installments", rows), ranges=4
    )
    row_counts = [
        corrected.store.read("ledger", [part]).count()
        for part in corrected.store.folders("ledger")
    ]
    assert row_counts == pytest.approx([100] * 4, abs=2)


def test_late_arriving_corrections_do_not_overwrite_newer_ones(
    open_store, ledger, log, messy_dir
):
    corrected = CorrectedLedger(open_store()).open(ledger)
    is_recent = F.month("corrected_at") > 9
    for corrections_df in (log.filter(is_recent), log.filter(~is_recent), log):
        corrected.merge(corrections_df)
    assert_matches_sql(corrected.rows(), "corrections_upsert", messy_dir)
    unknown_type_df = log.filter("change_type is null or change_type = 'UPSERT'")
    assert_same_rows(corrected.store.read("set_aside"), unknown_type_df.distinct())


def test_interrupted_corrections_merge_leaves_ledger_unchanged(
    open_store, ledger, log, messy_dir
):
    with stopped_at_step(2, published=False):
        CorrectedLedger(open_store()).open(ledger).merge(log)
    corrected = CorrectedLedger(open_store())
    assert_same_rows(corrected.rows().drop("correction_id"), ledger)
    assert_matches_sql(corrected.merge(log).rows(), "corrections_upsert", messy_dir)


def test_correction_rewrites_only_affected_partition(open_store, ledger, log):
    corrected = CorrectedLedger(open_store()).open(ledger, ranges=4)
    dirs_before = corrected.store.folders("ledger")
    dirs_after = corrected.merge(
        log.filter("change_type = 'upsert'").limit(1)
    ).store.folders("ledger")
    assert sorted(dirs_before[part] == dirs_after[part] for part in dirs_before) == [
        False,
        True,
        True,
        True,
    ]


def test_incremental_backfill_resumes_after_interruption(
    open_store, ledger, log, messy_dir, too_large_to_broadcast
):
    CohortLedger(open_store()).open(ledger).backfill(
        ledger, log.filter("correction_id < 250")
    )
    with stopped_at_step(1, published=False):
        CohortLedger(open_store()).backfill(ledger, log)
    cohort_ledger = CohortLedger(open_store()).open(ledger)
    cohort_ledger.backfill(ledger, log)
    assert_matches_sql(
        cohort_ledger.rows(), "cleaned_installments_of_corrected_ledger", messy_dir
    )


def test_backfill_retried_after_commit_returns_same_report(
    open_store, ledger, log, messy_dir
):
    with stopped_at_step(2, published=True):
        CohortLedger(open_store()).open(ledger).backfill(ledger, log)
    cohort_ledger = CohortLedger(open_store()).open(ledger)
    dirs_before = cohort_ledger.store.folders("cleaned_installments")
    assert_matches_sql(
        cohort_ledger.backfill(ledger, log.union(log)), "cohort_backfill", messy_dir
    )
    assert cohort_ledger.store.folders("cleaned_installments") == dirs_before


def test_backfill_keeps_unchanged_cohorts_and_removes_emptied_ones(spark, open_store):
    jan_row = books.make_row(1, amount=None)
    feb_row = books.make_row(2, origination_date="2024-02-01")
    dec_row = books.make_row(3, origination_date="2023-12-01")
    ledger_df = books.make_ledger(spark, [jan_row, feb_row, dec_row, dec_row])
    changes = [
        ("upsert", {**jan_row, "payment_amount": "0"}),
        ("delete", {}),
        ("delete", {}),
    ]
    corrections = books.with_row_seq(
        {
            "correction_id": n,
            "corrected_at": datetime(2025, 7, 1),
            "change_type": change_type,
            **fields,
        }
        for n, (change_type, fields) in enumerate(changes)
    )
    cohort_ledger = CohortLedger(open_store()).open(ledger_df)
    dirs_before = cohort_ledger.store.folders("cleaned_installments")
    assert_same_rows(
        cohort_ledger.backfill(
            ledger_df, books.make_df(spark, "ledger_corrections", corrections)
        ),
        [
            ("2023-12", 1, 1, 1, 1, Decimal(100), True),
            ("2024-01", 1, 1, 0, 0, Decimal(0), False),
            ("2024-02", 1, 0, 1, 0, Decimal(0), True),
        ],
    )
    dirs_after = cohort_ledger.store.folders("cleaned_installments")
    unchanged_by_cohort = {
        cohort: path == dirs_before[cohort] for cohort, path in dirs_after.items()
    }
    assert unchanged_by_cohort == {"2023-12": False, "2024-01": True}


def test_release_quarantine_writes_released_and_still_excluded_rows(
    open_store, ledger, log, messy_dir
):
    outcomes = release_quarantine(open_store(), ledger, log).collect()
    for table, outcome, query_name in [
        ("released", "released", "cleaned_installments_of_corrected_ledger"),
        ("quarantine", "still excluded", "excluded_rows_of_corrected_ledger"),
    ]:
        row_seqs = {row.row_seq for row in outcomes if row.outcome == outcome}
        reference_rows = sql_result(query_name, messy_dir).fetchall()
        expected = [row for row in reference_rows if row[0] in row_seqs]
        assert expected
        assert_same_rows(open_store().read(table), expected)


def test_period_close_rerun_overwrites_all_tables(
    spark, ledger, log, feed, messy_dir, tmp_path
):
    close_period(ledger, log.limit(0), feed.limit(9), str(tmp_path))
    movements_df = close_period(ledger, log, feed.union(feed), str(tmp_path))
    assert_matches_sql(movements_df, "period_close_run", messy_dir)
    assert len(list(tmp_path.iterdir())) == 10

    def read_output(table: str):
        return spark.read.parquet(str(tmp_path / table))

    query_suffix = "_of_combined_ledger_of_corrected_ledger"
    assert_matches_sql(
        read_output("moic_table"), f"moic_table{query_suffix}", messy_dir
    )
    excluded = sql_result(f"excluded_rows{query_suffix}", messy_dir).project(
        "* EXCLUDE (row_seq)"
    )
    assert_same_rows(read_output("excluded_rows").drop("row_seq"), excluded.fetchall())
    unknown_type_df = log.filter("change_type is null or change_type = 'UPSERT'")
    assert_same_rows(read_output("set_aside"), unknown_type_df.distinct())
