"""Incremental updates to stored tables from feed rows and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendcurve.operators import corrections
from lendcurve.operators.frames import amounts_as_double
from lendcurve.plans.cohort_ledger import CohortLedger
from lendcurve.plans.corrected_ledger import CorrectedLedger
from lendcurve.plans.merged_ledger import MergedLedger
from lendcurve.plans.period_close import close_period
from lendcurve.plans.quarantine import release_quarantine
from lendcurve.plans.running_book import IncrementalCurves
from lendcurve.queries.inputs import load_corrections, load_ledger
from lendcurve.queries.outputs import open_store, output_folder, write_side_output
from lendcurve.sources.tables import read_table


def feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the parsed ledger in monthly batches and return the result."""
    merged = MergedLedger(open_store(spark, "merged_ledger")).open(
        load_ledger(spark, data_dir)
    )
    return merged.merge(read_table(spark, data_dir, "installment_feed")).rows()


def incremental_moic_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the stored vintage curves in monthly batches and return the result."""
    state = IncrementalCurves(open_store(spark, "running_curves")).open(
        load_ledger(spark, data_dir)
    )
    state.apply(read_table(spark, data_dir, "installment_feed"))
    return amounts_as_double(state.curves())


def corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge back-office updates, inserts and deletes into the stored raw ledger and return it."""
    ledger = read_table(spark, data_dir, "installments")
    stored_ledger = CorrectedLedger(open_store(spark, "corrected_ledger")).open(ledger)
    return stored_ledger.merge(load_corrections(spark, data_dir)).rows()


def cohort_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill corrected cohorts in the stored cleaned ledger and return the changes per cohort."""
    ledger = load_ledger(spark, data_dir)
    stored_ledger = CohortLedger(open_store(spark, "cohort_ledger")).open(ledger)
    return stored_ledger.backfill(ledger, load_corrections(spark, data_dir))


def moic_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published curve points restated by corrections, with old and new values."""
    ledger = load_ledger(spark, data_dir)
    change_log = load_corrections(spark, data_dir)
    return amounts_as_double(
        corrections.restated_points(
            corrections.validate_before_and_after(ledger, change_log)
        )
    )


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to the quarantined rows and return the outcome for each."""
    ledger = load_ledger(spark, data_dir)
    change_log = load_corrections(spark, data_dir)
    return release_quarantine(
        open_store(spark, "quarantine_release"), ledger, change_log
    )


def ledger_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all versions of each corrected row with validity periods (SCD Type 2)."""
    ledger = read_table(spark, data_dir, "installments")
    change_log = load_corrections(spark, data_dir)
    return write_side_output(corrections.row_history(ledger, change_log), "row_history")


def period_close_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger with corrections and feed applied, and return a cohort roll-forward."""
    ledger = load_ledger(spark, data_dir)
    change_log = load_corrections(spark, data_dir)
    feed = read_table(spark, data_dir, "installment_feed")
    return close_period(ledger, change_log, feed, output_folder(spark, "period_close"))
