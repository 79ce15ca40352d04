"""Tests that the cleaning task count scales with ledger size while task size stays bounded."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from lendcurve import session as sessions
from lendcurve.operators import batches, cleaning
from lendcurve.queries.catalog import all_queries
from lendcurve.sources import tables
from tests.support import books
from tests.support.compare import assert_matches_sql

ROWS_PER_FILE = 10
ROWS_PER_SLICE = 200
MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
INITIAL_SHUFFLE_PARTITIONS_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

QUERIES = [
    "approx_active_loans",
    "approx_paying_loans",
    "approx_payment_quantiles",
    "cohort_mob_range",
    "mob_grid",
    "positive_payments",
    "suspected_double_postings",
    "accepted_rows",
    "cleaned_installments",
    "cohort_month",
    "months_on_book",
    "dedup_exact",
    "fill_unpaid",
    "stream_cohort_status",
]


@pytest.fixture
def large_dir(spark, tmp_path, monkeypatch) -> str:
    """Write a ledger with four task-sized files per core, plus a single-row feed."""
    ledger_dir = tmp_path / "installments.parquet"
    ledger_dir.mkdir()
    for file_index in range(4 * spark.sparkContext.defaultParallelism):
        row_seqs = range(file_index * ROWS_PER_FILE, (file_index + 1) * ROWS_PER_FILE)
        rows = [
            {"row_seq": n, **books.make_row(n % 7, f"2024-02-1{n % 2}", str(n % 3))}
            for n in row_seqs
        ]
        table = pa.Table.from_pylist(rows, books.SCHEMAS["installments"])
        pq.write_table(table, ledger_dir / f"{file_index}.parquet")
    feed = pa.Table.from_pylist(
        [{"feed_seq": 1, **books.make_row()}], books.SCHEMAS["installment_feed"]
    )
    pq.write_table(feed, tmp_path / "installment_feed.parquet")
    file_bytes = min(path.stat().st_size for path in ledger_dir.iterdir())
    monkeypatch.setattr(sessions, "LEDGER_BYTES_PER_TASK", file_bytes, raising=False)
    return str(tmp_path)


@pytest.mark.parametrize("name", QUERIES)
def test_parse_tasks_do_not_exceed_target_size(spark, large_dir, monkeypatch, name):
    captured_dfs = []
    original_parse = cleaning.parse_ledger

    def capture_and_parse(ledger_df, policy):
        captured_dfs.append(ledger_df)
        return original_parse(ledger_df, policy)

    monkeypatch.setattr(cleaning, "parse_ledger", capture_and_parse)
    assert all_queries()[name](spark, large_dir).collect()
    partition_sizes_df = (
        captured_dfs[0]
        .select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] == ROWS_PER_FILE


@pytest.mark.parametrize("name", ["dedup_exact", "stream_cohort_status"])
def test_removes_duplicates_across_partitions(spark, large_dir, name):
    assert_matches_sql(all_queries()[name](spark, large_dir), name, large_dir)


def test_large_ledger_increases_partition_count_and_preserves_caller_config(spark):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.lendcurve.asOf", "2024-12-31")
    caller_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = caller_session.conf.getAll
    sized_session = sessions.session_sized_for_ledger(
        caller_session, 5000 * sessions.LEDGER_BYTES_PER_TASK
    )
    assert (
        sized_session.conf.get(MIN_SCAN_PARTITIONS_KEY),
        sized_session.conf.get(INITIAL_SHUFFLE_PARTITIONS_KEY),
    ) == ("5000", "5000")
    assert original_conf.items() <= sized_session.conf.getAll.items()
    assert caller_session.conf.getAll == original_conf


def test_sizing_respects_explicit_partition_count_and_skips_small_ledgers(spark):
    caller_session = spark.newSession()
    caller_session.conf.set(MIN_SCAN_PARTITIONS_KEY, "3")
    assert (
        sessions.session_sized_for_ledger(caller_session, 2**40).conf.get(
            MIN_SCAN_PARTITIONS_KEY
        )
        == "3"
    )
    assert (
        sessions.session_sized_for_ledger(
            caller_session, sessions.LEDGER_BYTES_PER_TASK
        )
        is caller_session
    )


@pytest.fixture
def coarse_dir(large_dir, monkeypatch) -> str:
    """Extend the large ledger with a file whose single row group has enough rows for three tasks."""
    ledger_dir = Path(large_dir, "installments.parquet")
    file_sizes = [path.stat().st_size for path in ledger_dir.iterdir()]
    first_row_seq = len(file_sizes) * ROWS_PER_FILE
    row_seqs = range(first_row_seq, first_row_seq + 3 * ROWS_PER_SLICE - 1)
    rows = [
        {"row_seq": n, **books.make_row(n % 47, f"2024-02-1{n % 2}", str(n % 3))}
        for n in row_seqs
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, books.SCHEMAS["installments"]),
        ledger_dir / "x.parquet",
    )
    monkeypatch.setattr(tables, "LEDGER_BYTES_PER_TASK", max(file_sizes), raising=False)
    monkeypatch.setattr(tables, "MAX_ROWS_PER_SLICE", ROWS_PER_SLICE, raising=False)
    return large_dir


@pytest.mark.parametrize(
    "name",
    [
        "approx_paying_loans",
        "approx_payment_quantiles",
        "cohort_mob_range",
        "mob_grid",
        "positive_payments",
        "suspected_double_postings",
        "accepted_rows",
        "cleaned_installments",
        "cohort_month",
        "months_on_book",
        "dedup_exact",
        "fill_unpaid",
        "stream_cohort_status",
    ],
)
def test_large_row_group_is_split_across_tasks(spark, coarse_dir, monkeypatch, name):
    captured_dfs = []
    original_parse = cleaning.parse_ledger

    def capture_and_parse(ledger_df, policy):
        captured_dfs.append(ledger_df)
        return original_parse(ledger_df, policy)

    monkeypatch.setattr(cleaning, "parse_ledger", capture_and_parse)
    result_df = all_queries()[name](spark, coarse_dir)
    if name.startswith("approx_"):
        assert result_df.collect()
    else:
        assert_matches_sql(result_df, name, coarse_dir)
    partition_sizes_df = (
        captured_dfs[0]
        .select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] == ROWS_PER_SLICE


@pytest.mark.parametrize("further", ["note", "_metadata", "rate.`a`"])
def test_sliced_read_returns_each_row_once_with_all_columns(
    spark, tmp_path, monkeypatch, further
):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    rows = [(None if n % 5 == 0 else n // 2, str(n // 2)) for n in range(3001)]
    table = pa.table(list(zip(*rows)), names=["row_seq", further])
    pq.write_table(table[:2990], tmp_path / "large.parquet", row_group_size=701)
    pq.write_table(table[2990:], tmp_path / "small.parquet")
    small_file_bytes = (tmp_path / "small.parquet").stat().st_size
    monkeypatch.setattr(
        tables, "LEDGER_BYTES_PER_TASK", small_file_bytes, raising=False
    )
    monkeypatch.setattr(tables, "MAX_ROWS_PER_SLICE", ROWS_PER_SLICE, raising=False)
    ledger_df = tables.read_ledger(caller_session, str(tmp_path))
    assert ledger_df.columns == table.column_names
    assert sorted(map(tuple, ledger_df.collect()), key=repr) == sorted(rows, key=repr)
    partition_sizes_df = (
        ledger_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= ROWS_PER_SLICE


@pytest.fixture
def backlog_dir(spark, tmp_path, monkeypatch) -> str:
    """Write a feed with four task-sized files per core, plus a single-row ledger."""
    feed_dir = tmp_path / "installment_feed.parquet"
    feed_dir.mkdir()
    posted_at = datetime(2025, 7, 1)
    for file_index in range(4 * spark.sparkContext.defaultParallelism):
        feed_seqs = range(file_index * ROWS_PER_FILE, (file_index + 1) * ROWS_PER_FILE)
        rows = [
            books.make_row(n % 7, amount=str(n % 3), feed_seq=n, posted_at=posted_at)
            for n in feed_seqs
        ]
        table = pa.Table.from_pylist(rows, books.SCHEMAS["installment_feed"])
        pq.write_table(table, feed_dir / f"{file_index}.parquet")
    ledger = pa.Table.from_pylist(
        books.with_row_seq([books.make_row()]), books.SCHEMAS["installments"]
    )
    pq.write_table(ledger, tmp_path / "installments.parquet")
    file_bytes = min(path.stat().st_size for path in feed_dir.iterdir())
    monkeypatch.setattr(sessions, "LEDGER_BYTES_PER_TASK", file_bytes)
    return str(tmp_path)


def test_feed_backlog_is_cleaned_in_target_sized_tasks(spark, backlog_dir, monkeypatch):
    batch_stats = []
    original_parse = batches.parse_ledger

    def capture_and_parse(batch_df, policy):
        partition_sizes_df = (
            batch_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        (max_partition_rows,) = partition_sizes_df.agg(F.max("count")).first()
        batch_stats.append(
            (
                max_partition_rows,
                batch_df.sparkSession.conf.get(INITIAL_SHUFFLE_PARTITIONS_KEY),
            )
        )
        return original_parse(batch_df, policy)

    monkeypatch.setattr(batches, "parse_ledger", capture_and_parse)
    status_df = all_queries()["stream_cohort_status"](spark, backlog_dir)
    assert batch_stats == [
        (ROWS_PER_FILE, str(4 * spark.sparkContext.defaultParallelism))
    ]
    assert_matches_sql(status_df, "stream_cohort_status", backlog_dir)


def test_feed_backlog_does_not_change_state_partition_count(
    spark, backlog_dir, tmp_path
):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.lendcurve.home", str(tmp_path / "home"))
    caller_session.conf.set("spark.lendcurve.statePartitions", "3")
    cleaned_df = all_queries()["stream_clean_feed"](caller_session, backlog_dir)
    assert len(list(tmp_path.glob("home/clean_feed/progress/state/0/[0-9]*"))) == 3
    assert_matches_sql(cleaned_df, "stream_clean_feed", backlog_dir)
