"""A persisted raw ledger that is updated by merging back-office corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    expr,
    lit,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)

from lendcurve.operators import corrections
from lendcurve.operators.frames import cached, rebalance_by, union_all
from lendcurve.operators.joins import broadcast_keys_if_small
from lendcurve.plans.parallel import run_concurrently
from lendcurve.schema import LEDGER_FIELDS
from lendcurve.sources.store import Transaction, TableStore

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 4096
# Shuffle the ledger before writing if its tasks span more ranges than this on average.
MAX_RANGES_PER_TASK = 16


class CorrectedLedger:
    """The raw ledger, range-partitioned by ``row_seq``.

    A merge rewrites only the affected partitions, in a single transaction. Merged entries are
    tracked in the ``applied`` table so that a late-arriving entry cannot overwrite a newer one.
    """

    def __init__(self, store: TableStore) -> None:
        self.store = store

    def open(self, ledger: DataFrame, ranges: int | None = None) -> CorrectedLedger:
        """Store the uncorrected ledger if the table does not exist yet."""
        if self.store.has("ledger"):
            return self
        bounds = _range_bounds(ledger, ranges)
        range_id = _range_index(bounds)
        null_correction_id = lit(None).cast("bigint").alias("correction_id")
        initial_rows = ledger.select("row_seq", *LEDGER_FIELDS, null_correction_id)
        if _is_poorly_clustered(ledger, bounds):
            initial_rows = rebalance_by(initial_rows, range_id)
        with self.store.step() as txn:
            txn.notes["range bounds"] = bounds
            txn.replace_parts("ledger", initial_rows, range_id)
        return self

    def merge(self, change_log: DataFrame) -> CorrectedLedger:
        """Apply a change log. Entries of an unknown type go to the ``set_aside`` table."""
        with cached(self._effective(change_log)) as entries, self.store.step() as txn:
            range_id = _range_index(self.store.note("range bounds"))
            counts_by_range = dict(
                entries.groupBy(range_id.cast("string")).count().collect()
            )
            run_concurrently(
                self.store.spark,
                lambda: self._rewrite(txn, entries, counts_by_range),
                lambda: txn.append(
                    "applied",
                    entries.select("row_seq", *corrections.PRECEDENCE_COLUMNS),
                ),
                lambda: txn.append("set_aside", self._newly_ignored(change_log)),
            )
        return self

    def rows(self) -> DataFrame:
        """Return the current ledger. ``correction_id`` is null for uncorrected rows."""
        return self.store.read("ledger")

    def _effective(self, change_log: DataFrame) -> DataFrame:
        """Return each row's latest log entry if it is newer than all those already applied."""
        latest_entries = corrections.get_latest_entries(change_log)
        if not self.store.has("applied"):
            return latest_entries
        precedence = struct(*corrections.PRECEDENCE_COLUMNS)
        applied = self.store.read("applied").select(
            col("row_seq").alias("applied_to"), precedence.alias("applied")
        )
        is_stale = (col("row_seq") == col("applied_to")) & (
            precedence <= col("applied")
        )
        return latest_entries.join(applied, is_stale, "left_anti")

    def _rewrite(
        self, txn: Transaction, entries: DataFrame, counts_by_range: dict[str, int]
    ) -> None:
        changed_keys = broadcast_keys_if_small(
            entries.select("row_seq"), sum(counts_by_range.values())
        )
        unchanged = self.store.read("ledger", counts_by_range).join(
            changed_keys, "row_seq", "left_anti"
        )
        range_id = _range_index(txn.notes["range bounds"])
        upserts = rebalance_by(corrections.get_upserted_rows(entries), range_id)
        txn.replace_parts(
            "ledger", union_all([unchanged, upserts]), range_id, counts_by_range
        )

    def _newly_ignored(self, change_log: DataFrame) -> DataFrame:
        ignored = corrections.get_ignored_entries(change_log)
        if not self.store.has("set_aside"):
            return ignored
        return ignored.join(self.store.read("set_aside"), "correction_id", "left_anti")


def _range_bounds(ledger: DataFrame, ranges: int | None) -> list[int]:
    """Compute inclusive ``row_seq`` upper bounds for roughly equal ranges; the last is unbounded."""
    parallelism = ledger.sparkSession.sparkContext.defaultParallelism
    num_ranges = ranges or min(
        max(ledger.count() // ROWS_PER_RANGE, parallelism), MAX_RANGES
    )
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    quantiles = ledger.approxQuantile("row_seq", probabilities, 0.01 / num_ranges)
    return sorted({min(int(bound), 2**63 - 1) for bound in quantiles[:-1]})


def _is_poorly_clustered(ledger: DataFrame, bounds: list[int]) -> bool:
    """Return whether the input partitions span too many ``row_seq`` ranges on average."""
    if len(bounds) <= MAX_RANGES_PER_TASK:
        return False
    partition_stats = ledger.groupBy(spark_partition_id()).agg(
        F.min("row_seq").alias("low"), F.max("row_seq").alias("high")
    )
    (avg_span,) = partition_stats.agg(
        avg(_range_index(bounds, "high") - _range_index(bounds, "low"))
    ).first()
    return avg_span > MAX_RANGES_PER_TASK


def _range_index(bounds: list[int], seq_col: str = "row_seq") -> Column:
    """Count the bounds below ``seq_col`` using binary search.

    Rows inserted beyond the highest bound fall into the last range.
    """
    bounds_array = expr(f"CAST(array({', '.join(map(str, bounds))}) AS ARRAY<BIGINT>)")
    strides = lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance_index(index: Column, stride: Column) -> Column:
        exceeds_bound = try_element_at(bounds_array, index + stride) < col(seq_col)
        return when(exceeds_bound, index + stride).otherwise(index)

    return aggregate(strides, lit(0), advance_index)
