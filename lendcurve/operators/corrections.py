"""Apply the back-office change log and report its impact on published results.

Each entry upserts or deletes a whole ledger row, keyed by ``row_seq``. The latest entry per row
takes precedence, so out-of-order and duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    equal_null,
    lit,
    max_by,
    struct,
    when,
)

from lendcurve.operators import cleaning, curves
from lendcurve.operators.frames import with_pushdown_barrier, union_all
from lendcurve.operators.joins import broadcast_keys_if_small
from lendcurve.operators.ordering import OrderedGroups
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.schema import LEDGER_FIELDS

UPSERT = "upsert"
DELETE = "delete"
PRECEDENCE_COLUMNS = ("corrected_at", "correction_id")


def filter_valid_entries(log: DataFrame) -> DataFrame:
    """Return the entries whose change type is exactly `UPSERT` or `DELETE`."""
    return log.filter(col("change_type").isin(UPSERT, DELETE))


def get_ignored_entries(log: DataFrame) -> DataFrame:
    """Return the distinct entries with a null or unsupported change type."""
    change_type = col("change_type")
    return log.filter(
        change_type.isNull() | ~change_type.isin(UPSERT, DELETE)
    ).distinct()


def get_latest_entries(log: DataFrame) -> DataFrame:
    """Return the latest valid entry per row, breaking ties by highest ``correction_id``."""
    entry = struct(*PRECEDENCE_COLUMNS, "change_type", *LEDGER_FIELDS)
    latest = max_by(entry, struct(*PRECEDENCE_COLUMNS)).alias("latest")
    return (
        filter_valid_entries(log)
        .groupBy("row_seq")
        .agg(latest)
        .select("row_seq", "latest.*")
    )


def get_upserted_rows(latest_entries: DataFrame) -> DataFrame:
    """Return the ledger rows upserted by the latest entries, with their ``correction_id``."""
    upserts = latest_entries.filter(col("change_type") == UPSERT)
    return upserts.select("row_seq", *LEDGER_FIELDS, "correction_id")


def get_corrected_positions(log: DataFrame) -> DataFrame:
    """Return distinct corrected ``row_seq`` values, with a broadcast hint if the log is small."""
    return broadcast_keys_if_small(
        filter_valid_entries(log).select("row_seq").distinct(), log.count()
    )


def apply_corrections(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Apply the change log to the raw ledger. ``correction_id`` is null for uncorrected rows."""
    unchanged = ledger.join(get_corrected_positions(log), "row_seq", "left_anti")
    return union_all([unchanged, get_upserted_rows(get_latest_entries(log))])


def validate_before_and_after(
    ledger: DataFrame, log: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Deduplicate and validate the ledger both before and after corrections.

    ``old_seq`` and ``new_seq`` hold a row's first position in each version, or null if absent.
    Nearly all rows appear in both versions, so combining them avoids parsing and shuffling twice.
    """
    typed = cleaning.parse_ledger(build_row_versions(ledger, log), policy)
    return deduplicate_and_validate(typed, ["old_seq", "new_seq"], policy)


def build_row_versions(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Union original and upserted raw rows, with positions in ``old_seq``, ``new_seq`` or both."""
    row_seq = col("row_seq")
    corrected_keys = get_corrected_positions(log).withColumn("touched", lit(True))
    originals = ledger.join(corrected_keys, "row_seq", "left").withColumns(
        {"old_seq": row_seq, "new_seq": when(col("touched").isNull(), row_seq)}
    )
    upserts = get_upserted_rows(get_latest_entries(log)).withColumn("new_seq", row_seq)
    return union_all([originals, upserts]).select("old_seq", "new_seq", *LEDGER_FIELDS)


def deduplicate_and_validate(
    typed: DataFrame, seq_columns: Sequence[str], policy: Policy
) -> DataFrame:
    """Deduplicate and validate parsed rows, keeping their first position in each ledger version."""
    deduplicated = typed.groupBy(*LEDGER_FIELDS).agg(
        *(F.min(name).alias(name) for name in seq_columns)
    )
    return cleaning.validate(with_pushdown_barrier(deduplicated), policy)


def select_ledger_version(row_versions: DataFrame, seq_column: str) -> DataFrame:
    """Select one ledger version from the output of `deduplicate_and_validate`."""
    selected = row_versions.filter(col(seq_column).isNotNull())
    return selected.select(
        col(seq_column).alias("row_seq"), *LEDGER_FIELDS, "exclusion_reason"
    )


def restated_points(row_versions: DataFrame) -> DataFrame:
    """Return added, removed and changed curve points from `validate_before_and_after` output."""

    def build_curve(version: str) -> DataFrame:
        entries = curves.curve_entries(
            select_ledger_version(row_versions, f"{version}_seq")
        )
        curve = curves.vintage_curves(
            *curves.split_totals(curves.cohort_totals(entries))
        )
        amounts = struct(
            "period_collections", "cumulative_collections", "cohort_total_advance"
        )
        moic = col("cumulative_moic").alias(f"{version}_cumulative_moic")
        return curve.select(*curves.CURVE_KEY, amounts.alias(version), moic)

    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        build_curve("old")
        .join(build_curve("new"), list(curves.CURVE_KEY), "full")
        .filter(~equal_null("old", "new"))
        .select(
            *curves.CURVE_KEY,
            change_kind.alias("change_kind"),
            *(
                col(version)[amount].alias(f"{version}_{amount}")
                for amount in ("period_collections", "cohort_total_advance")
                for version in ("old", "new")
            ),
            "old_cumulative_moic",
            "new_cumulative_moic",
        )
    )


def revalidate_quarantine(row_versions: DataFrame, log: DataFrame) -> DataFrame:
    """Return each quarantined row's ``old_reason``, ``outcome`` and current validated fields.

    The current fields are null for rows that were deleted or are now duplicates.
    """
    reason = col("exclusion_reason")
    quarantined = cleaning.filter_rejected_rows(
        select_ledger_version(row_versions, "old_seq")
    ).select("row_seq", reason.alias("old_reason"))
    # Valid rows with an unchanged position were never quarantined, so drop them before the shuffle.
    candidates = row_versions.filter(
        reason.isNotNull() | ~equal_null("old_seq", "new_seq")
    )
    current = select_ledger_version(candidates, "new_seq").withColumn(
        "present", lit(True)
    )
    outcome = (
        when(col("change_type") == DELETE, "deleted")
        .when(col("present").isNull(), "duplicate")
        .when(reason.isNotNull(), "still excluded")
        .otherwise("released")
    )
    return (
        quarantined.join(current, "row_seq", "left")
        .join(
            get_latest_entries(log).select("row_seq", "change_type"), "row_seq", "left"
        )
        .withColumn("outcome", outcome)
        .drop("present", "change_type")
    )


def row_history(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Return every version of each corrected row with its validity period (SCD Type 2).

    Version 0 is the original ledger row, if one exists. Deletes are also recorded as versions.
    """
    is_deleted = col("change_type") == DELETE
    originals = ledger.join(
        get_corrected_positions(log), "row_seq", "left_semi"
    ).select("row_seq", lit(False).alias("is_deleted"), *LEDGER_FIELDS)
    changes = filter_valid_entries(log).select(
        "row_seq",
        "correction_id",
        col("corrected_at").alias("valid_from"),
        is_deleted.alias("is_deleted"),
        *(when(~is_deleted, col(name)).alias(name) for name in LEDGER_FIELDS),
    )
    versions = OrderedGroups(
        union_all([originals, changes]).distinct(),
        keys=["row_seq"],
        order=[asc_nulls_first("valid_from"), "correction_id"],
    )
    return (
        versions.count_so_far("version_no", col("correction_id").isNotNull())
        .following("successor", "valid_from")
        .rows.select(
            "row_seq",
            col("version_no").cast("int"),
            "correction_id",
            "valid_from",
            col("successor.valid_from").alias("valid_to"),
            "is_deleted",
            *LEDGER_FIELDS,
        )
    )
