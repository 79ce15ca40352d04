"""Streaming jobs that process all currently available input and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendcurve.queries.inputs import load_ledger
from lendcurve.queries.outputs import open_store, output_folder
from lendcurve.sources.tables import read_table, table_path
from lendcurve.sources.uploads import unpack_uploads
from lendcurve.streaming.book_jobs import CohortStatus, LoanMilestones, StreamingBook
from lendcurve.streaming.export_intake import ExportIntake
from lendcurve.streaming.feed_jobs import (
    CleanFeed,
    FeedJob,
    PaymentSpells,
    QualityMonitor,
    TrailingCollections,
)
from lendcurve.streaming.runner import read_feed


def _run_feed_job(job: FeedJob | StreamingBook, data_dir: str) -> DataFrame:
    feed = read_feed(job.store.spark, table_path(data_dir, "installment_feed"))
    job.start(feed).awaitTermination()
    return job.result()


def stream_export_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collections by cohort and month on book as CSV files land in a directory."""
    landing_dir = output_folder(spark, "inbox")
    unpack_uploads(read_table(spark, data_dir, "ledger_exports"), landing_dir)
    job = ExportIntake(open_store(spark, "export_intake"))
    job.start(landing_dir).awaitTermination()
    return job.result()


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, deduplicate and validate feed rows as they arrive."""
    return _run_feed_job(CleanFeed(open_store(spark, "clean_feed")), data_dir)


def stream_trailing_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum posted collections per cohort over each day's trailing seven-day window."""
    return _run_feed_job(
        TrailingCollections(open_store(spark, "trailing_cash")), data_dir
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late feed messages per day, flagging days with poor data quality."""
    return _run_feed_job(QualityMonitor(open_store(spark, "feed_quality")), data_dir)


def stream_payment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each loan's payments to identify lapses and reactivations."""
    return _run_feed_job(PaymentSpells(open_store(spark, "payment_spells")), data_dir)


def stream_cohort_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's MOIC and status, updated with posted payments and new loans."""
    job = CohortStatus(open_store(spark, "cohort_status")).open(
        load_ledger(spark, data_dir)
    )
    return _run_feed_job(job, data_dir)


def stream_loan_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans that crossed breakeven or target as a result of posted payments."""
    job = LoanMilestones(open_store(spark, "loan_milestones")).open(
        load_ledger(spark, data_dir)
    )
    return _run_feed_job(job, data_dir)
