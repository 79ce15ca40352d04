"""Skew-resistant window functions for groups of any size.

A standard window sorts a whole group in one task, which fails when one loan, borrower or cohort
holds a large share of all rows. This module splits the rows into evenly sized range partitions
(slices) instead. Windows run within each partition, and the state carried across partition
boundaries, at most one row per partition, is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from lendcurve.sources.scratch import checkpoint_rows

_SLICE = "_slice"
_POSITION = "_place"


class OrderedGroups:
    """Builder that adds row numbers, running sums and lag/lead values to sorted groups.

    Example:
        ``OrderedGroups(loans, ["borrower_id"], ["signed_on", "asset_id"]).number("loan_no").rows``
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> None:
        """Eagerly sort and checkpoint ``df``. ``order`` must be unique within each group.

        Sampling the range boundaries reads ``df`` an extra time from its last shuffle.
        """
        self._keys = list(keys)
        positions = {
            _SLICE: spark_partition_id(),
            _POSITION: monotonically_increasing_id(),
        }
        # Spark resamples range boundaries on every sort, so checkpoint to keep partitions stable.
        self._sorted = checkpoint_rows(df.orderBy(*keys, *order).withColumns(positions))
        self._extended = self._sorted
        self._in_slice = Window.partitionBy(*keys, _SLICE).orderBy(_POSITION)

    @property
    def source(self) -> DataFrame:
        """The checkpointed input, which is cheaper to aggregate than the plan that produced it."""
        return self._sorted.drop(_SLICE, _POSITION)

    @property
    def rows(self) -> DataFrame:
        """The input with the columns added so far."""
        return self._extended.drop(_SLICE, _POSITION)

    def number(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.sum_so_far(name, lit(1))

    def count_so_far(self, name: str, condition: Column) -> OrderedGroups:
        """Add a per-group running count of rows matching ``condition``, including the current row."""
        return self.sum_so_far(name, when(condition, 1).otherwise(0))

    def sum_so_far(self, name: str, value: Column) -> OrderedGroups:
        """Add a per-group running sum of a non-null ``value``, including the current row."""
        preceding_window = (
            Window.partitionBy(*self._keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover = (
            self._sorted.groupBy(*self._keys, _SLICE)
            .agg(F.sum(value).alias("_sum"))
            .withColumn("_carried", F.sum("_sum").over(preceding_window))
            .filter(col("_carried").isNotNull())
        )
        running_window = self._in_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        merge_expr = col(name) + coalesce("_carried", lit(0))
        return self._extend(
            name, F.sum(value).over(running_window), carryover, merge_expr
        )

    def previous(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of ``columns`` from the previous row (lag); null on a group's first row."""
        return self._neighbour(name, columns, offset=-1)

    def following(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of ``columns`` from the next row (lead); null on a group's last row."""
        return self._neighbour(name, columns, offset=1)

    def _neighbour(
        self, name: str, columns: Sequence[str], offset: int
    ) -> OrderedGroups:
        boundary_agg = max_by if offset < 0 else min_by
        carryover = (
            self._sorted.groupBy(_SLICE)
            .agg(
                *(
                    boundary_agg(column, _POSITION).alias(column)
                    for column in [*self._keys, *columns]
                )
            )
            .withColumn("_carried", struct(*columns))
            .withColumn(_SLICE, lag(_SLICE, offset).over(Window.orderBy(_SLICE)))
        )
        local_expr = lead(struct(*columns), offset).over(self._in_slice)
        return self._extend(name, local_expr, carryover, coalesce(name, "_carried"))

    def _extend(
        self, name: str, local_expr: Column, carryover: DataFrame, merge_expr: Column
    ) -> OrderedGroups:
        join_keys = [*self._keys, _SLICE]
        carryover = carryover.select(
            "_carried", *(col(key).alias(f"_for_{key}") for key in join_keys)
        )
        join_condition = [col(key).eqNullSafe(col(f"_for_{key}")) for key in join_keys]
        self._extended = (
            self._extended.withColumn(name, local_expr)
            .join(broadcast(carryover), join_condition, "left")
            .withColumn(name, merge_expr)
            .drop(*carryover.columns)
        )
        return self
