"""Tests that streaming jobs match batch results across multiple micro-batches and two restarts."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendcurve.queries.outputs import HOME_SETTING
from lendcurve.queries.streams import stream_clean_feed, stream_export_intake
from lendcurve.schema import LEDGER_FIELDS
from lendcurve.sources import csv_records
from lendcurve.sources.store import TableStore
from lendcurve.sources.tables import read_table
from lendcurve.sources.uploads import unpack_uploads
from lendcurve.streaming import runner
from lendcurve.streaming.book_jobs import CohortStatus, LoanMilestones, StreamingBook
from lendcurve.streaming.export_intake import ExportIntake
from lendcurve.streaming.feed_jobs import (
    CleanFeed,
    PaymentSpells,
    QualityMonitor,
    TrailingCollections,
)
from lendcurve.streaming.runner import read_feed
from tests.support.books import SCHEMAS, make_ledger, make_row
from tests.support.compare import assert_matches_sql, assert_same_rows, sql_result
from tests.support.stops import stopped_at_step

FEED_JOBS = {
    "stream_clean_feed": CleanFeed,
    "stream_trailing_collections": TrailingCollections,
    "stream_quality_monitor": QualityMonitor,
    "stream_payment_spells": PaymentSpells,
}
JOBS = {
    **FEED_JOBS,
    "stream_cohort_status": CohortStatus,
    "stream_loan_milestones": LoanMilestones,
}


class FeedSourceDirectory:
    """A streaming source directory where each new file's mtime is 30 days before the previous one's."""

    def __init__(self, spark, source_dir: Path) -> None:
        source_dir.mkdir()
        self.folder = source_dir
        self.stream = read_feed(spark, str(source_dir), files_per_batch=1)

    def deliver(self, messages: pa.Table) -> None:
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(messages, path)
        os.utime(path, (0, path.stat().st_mtime - file_index * 30 * 86_400))

    def post(self, rows_by_feed_seq: dict[int, dict]) -> None:
        messages = [
            {"feed_seq": feed_seq, "posted_at": datetime(2025, 7, 1), **fields}
            for feed_seq, fields in rows_by_feed_seq.items()
        ]
        self.deliver(pa.Table.from_pylist(messages, SCHEMAS["installment_feed"]))

    def drain(self, job):
        job.start(self.stream).awaitTermination()
        return job.result()


@pytest.fixture
def inbox(spark, tmp_path):
    return FeedSourceDirectory(spark, tmp_path / "feed")


def run_with_two_restarts(run_job) -> None:
    with stopped_at_step(2, published=False):
        run_job()
    with stopped_at_step(1, published=True):
        run_job()
    run_job()


def assert_quarantine(store, statement_name: str, data_dir: str) -> None:
    expected = sql_result(statement_name, data_dir).select(
        *LEDGER_FIELDS, "exclusion_reason"
    )
    assert_same_rows(store.read("quarantine"), expected.fetchall())


@pytest.mark.parametrize("name", JOBS)
def test_feed_job_recovers_after_restarts(spark, open_store, inbox, messy_dir, name):
    feed = pq.read_table(Path(messy_dir, "installment_feed.parquet"))
    for offset in range(0, len(feed), 160):
        inbox.deliver(feed.slice(offset, 160))
    job_cls = JOBS[name]
    if issubclass(job_cls, StreamingBook):
        job_cls(open_store()).open(read_table(spark, messy_dir, "installments"))

    run_with_two_restarts(lambda: inbox.drain(job_cls(open_store())))

    assert_matches_sql(job_cls(open_store()).result(), name, messy_dir)
    if job_cls is CleanFeed:
        assert_quarantine(open_store(), "excluded_rows_of_feed_messages", messy_dir)


@pytest.mark.parametrize("name", FEED_JOBS)
def test_result_is_empty_before_first_batch(open_store, empty_dir, name):
    assert_matches_sql(JOBS[name](open_store()).result(), name, empty_dir)


def test_ingestion_of_small_and_large_files_recovers_after_restarts(
    spark, open_store, messy_dir, tmp_path, monkeypatch
):
    upload_dir = tmp_path / "uploads"
    unpack_uploads(read_table(spark, messy_dir, "ledger_exports"), str(upload_dir))
    *_, second_largest, largest = sorted(upload_dir.iterdir(), key=os.path.getsize)
    largest.rename(upload_dir / "branch [7] 100%.csv")
    monkeypatch.setattr(
        csv_records, "WHOLE_FILE_BYTES", os.path.getsize(second_largest) - 1
    )

    def run_ingestion() -> None:
        ExportIntake(open_store(), files_per_batch=10).start(
            str(upload_dir)
        ).awaitTermination()

    run_with_two_restarts(run_ingestion)

    assert_matches_sql(
        ExportIntake(open_store()).result(), "stream_export_intake", messy_dir
    )
    assert_quarantine(open_store(), "excluded_rows_of_csv_scan", messy_dir)
    header_checks = sql_result("export_header_check", messy_dir)
    [(rejected_count,)] = header_checks.aggregate(
        "count(missing_columns) + sum(overlong_count)"
    ).fetchall()
    assert open_store().read("set_aside").count() == rejected_count


def test_running_query_processes_new_files(open_store, inbox):
    job = CleanFeed(open_store())
    query = job.start(inbox.stream, every="1 second")
    try:
        for expected_count, messages in enumerate(
            [{1: make_row()}, {2: make_row(), 3: make_row(amount="7")}], start=1
        ):
            inbox.post(messages)
            query.processAllAvailable()
            assert job.result().count() == expected_count
    finally:
        query.stop()


def test_stream_fails_to_restart_when_checkpoint_is_missing(
    open_store, inbox, tmp_path
):
    inbox.post({1: make_row()})
    inbox.drain(CleanFeed(open_store()))
    ignore_checkpoint = shutil.ignore_patterns("progress")
    copied_root = shutil.copytree(
        open_store().root, tmp_path / "copy", ignore=ignore_checkpoint
    )
    with pytest.raises(FileNotFoundError):
        inbox.drain(CleanFeed(TableStore(open_store().spark, str(copied_root))))


def test_query_resumes_from_checkpoint_when_home_is_configured(
    spark, messy_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set(HOME_SETTING, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            stream_clean_feed(session, messy_dir), "stream_clean_feed", messy_dir
        )
    assert len(list((tmp_path / "clean_feed" / "cleaned").iterdir())) == 1


def test_late_arriving_payment_merges_two_sessions(open_store, inbox):
    job = PaymentSpells(open_store())
    inbox.post({1: make_row(paid_on="2024-02-01"), 2: make_row(paid_on="2024-04-11")})
    assert inbox.drain(job).count() == 2
    inbox.post({3: make_row(paid_on="2024-03-07 23:59")})
    assert_same_rows(
        inbox.drain(job), [(1, date(2024, 2, 1), date(2024, 4, 11), 3, Decimal(300))]
    )


def test_late_data_backdates_and_retracts_milestones(spark, open_store, inbox):
    job = LoanMilestones(open_store()).open(
        make_ledger(spark, [make_row(1, amount="900")])
    )

    def collect_milestone_dates() -> dict[int, date]:
        return dict(inbox.drain(job).select("asset_id", "reached_on").collect())

    inbox.post({5: make_row(1, "2024-06-01"), 6: make_row(2, "2024-06-01", "1000")})
    assert collect_milestone_dates() == {1: date(2024, 6, 1), 2: date(2024, 6, 1)}
    inbox.post(
        {7: make_row(1, "2024-03-01"), 1: make_row(2, amount="0", total_advance="5000")}
    )
    assert collect_milestone_dates() == {1: date(2024, 3, 1)}


def test_ingestion_is_idempotent_on_remote_file_system(spark, messy_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.intake.link./home", tmp_path.as_uri())
    session.conf.set(HOME_SETTING, "viewfs://intake/home/state")
    snapshots = []
    for _ in range(2):
        totals_df = stream_export_intake(session, messy_dir)
        assert_matches_sql(totals_df, "stream_export_intake", messy_dir)
        rejected_df = TableStore(spark, str(tmp_path / "state/export_intake")).read(
            "set_aside"
        )
        snapshots.append(
            (sorted(tmp_path.glob("state/inbox/*/part-*")), rejected_df.count())
        )
    assert snapshots[0] == snapshots[1]


@pytest.mark.parametrize("job", [TrailingCollections, PaymentSpells])
def test_state_store_holds_only_valid_payments_and_uses_configured_partitions(
    spark, tmp_path, job
):
    session = spark.newSession()
    session.conf.set(runner.STATE_PARTITIONS_SETTING, "3")
    inbox = FeedSourceDirectory(session, tmp_path / "feed")
    inbox.post({1: make_row(), 2: make_row(amount="0"), 3: make_row(paid_on="pending")})
    query = job(TableStore(session, str(tmp_path / "store"))).start(inbox.stream)
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numShufflePartitions) == (1, 3)
