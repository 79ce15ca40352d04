"""Gap filling and running totals for series already aggregated by age or date.

Each series has at most one row per period, so window partitions are bounded by the date range
and stay small regardless of ledger size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit, sequence, when

from lendcurve.functions.money import TOTAL_TYPE


def cumulative_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    """Return a window from the start of a series through the current row."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_series_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    """Return a window over all rows of a series. Shares its sort with `cumulative_window`."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_total(amount: Column | str, keys: Sequence[str], order_col: str) -> Column:
    """Return the exact cumulative sum of ``amount`` within each series."""
    return F.sum(amount).over(cumulative_window(keys, order_col)).cast(TOTAL_TYPE)


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    zero_fill_cols: Sequence[str],
    through: Column | None = None,
) -> DataFrame:
    """Add a row for each missing integer period between the first and last rows of a series.

    Added rows have ``zero_fill_cols`` set to 0 and all other columns forward-filled. Each row is
    exploded into the periods up to the next row, which avoids joining to a date spine. If
    ``through`` is given, each series is extended past its last row through that period.
    """
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    spans = df.withColumn(
        "_until", coalesce(next_period - 1, lit(through), col(period_col))
    )
    exploded = spans.withColumn("_step", explode(sequence(period_col, "_until")))
    is_observed = col("_step") == col(period_col)
    fill_exprs = {
        name: when(is_observed, col(name)).otherwise(0) for name in zero_fill_cols
    }
    return exploded.withColumns({**fill_exprs, period_col: col("_step")}).drop(
        "_until", "_step"
    )
