"""Compare cohorts at the same age using pooled curves, peer benchmarks and projections.

All of them are built on `development_grid`, which has only one row per cohort and month on book.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    median,
    product,
    sequence,
    when,
)

from lendcurve.functions.dates import (
    cohort_age,
    cohort_index,
    month_index,
    month_label,
    month_start,
)
from lendcurve.functions.money import zero_if_null, ratio, total
from lendcurve.operators.curves import CURVE_KEY, with_cumulative_collections
from lendcurve.operators.series import cumulative_window, full_series_window
from lendcurve.policy import DEFAULT_POLICY, Policy


def development_grid(
    collections: DataFrame, cohorts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build a dense grid of period and cumulative collections by cohort and months on book.

    Unlike a vintage curve, the grid includes cohorts and months with no collections.
    """
    ages = explode(sequence(lit(0), lit(policy.max_mob)))
    cells = (
        cohorts.select("cohort", "cohort_total_advance", ages.alias("months_on_book"))
        .join(collections, list(CURVE_KEY), "left")
        .withColumn("period_collections", zero_if_null("period_collections"))
    )
    return with_cumulative_collections(cells).withColumn(
        "cumulative_moic", ratio("cumulative_collections", "cohort_total_advance")
    )


def pooled_curve(grid: DataFrame, as_of: date) -> DataFrame:
    """Compute pooled, min, median and max MOIC at each age, over cohorts that have reached it."""
    return (
        grid.filter(col("months_on_book") <= cohort_age(as_of))
        .groupBy("months_on_book")
        .agg(
            count("*").alias("cohort_count"),
            ratio(total("cumulative_collections"), total("cohort_total_advance")).alias(
                "pooled_moic"
            ),
            F.min("cumulative_moic").alias("lowest_moic"),
            median("cumulative_moic").alias("median_moic"),
            F.max("cumulative_moic").alias("highest_moic"),
        )
    )


def peer_benchmark(
    grid: DataFrame, peer_months: int = 6, lag_threshold: float = 0.9
) -> DataFrame:
    """Compare each curve point with the pooled MOIC of the preceding cohorts at the same age."""
    month = col("months_on_book")
    payment_month = when(col("period_collections") > 0, month)
    cohort_window = full_series_window(["cohort"], "months_on_book")
    on_curve = month.between(
        F.min(payment_month).over(cohort_window),
        F.max(payment_month).over(cohort_window),
    )
    peer_window = (
        Window.partitionBy(month).orderBy("cohort_no").rangeBetween(-peer_months, -1)
    )
    benchmarked = grid.withColumn("cohort_no", cohort_index()).select(
        *CURVE_KEY,
        "cumulative_moic",
        count("*").over(peer_window).cast("int").alias("peer_count"),
        ratio(
            F.sum("cumulative_collections").over(peer_window),
            F.sum("cohort_total_advance").over(peer_window),
        ).alias("benchmark_moic"),
        on_curve.alias("on_curve"),
    )
    return (
        benchmarked.filter("on_curve")
        .drop("on_curve")
        .withColumn("relative_moic", ratio("cumulative_moic", "benchmark_moic"))
        .withColumn(
            "lagging", coalesce(col("relative_moic") < lag_threshold, lit(False))
        )
    )


def projected_curves(grid: DataFrame, as_of: date) -> DataFrame:
    """Project each cohort beyond its current age using chain-ladder development factors.

    A month's factor is the growth in cumulative collections during that month, pooled over the
    cohorts that have reached that age. It defaults to 1 when it cannot be estimated.
    """
    return _with_projections(grid.withColumn("cutoff", month_index(as_of))).select(
        *CURVE_KEY,
        col("estimate").alias("cumulative_moic"),
        "projected",
        "cohort_total_advance",
    )


def projection_errors(grid: DataFrame, as_of: date) -> DataFrame:
    """Backtest `projected_curves` from each earlier month against actuals through ``as_of``.

    Returns one row per cutoff month and forecast horizon, with means weighted by advance.
    """
    as_of_month = month_index(as_of)
    calendar_month = cohort_index() + col("months_on_book")
    cutoffs = explode(sequence(cohort_index(), as_of_month - 1))
    observed = grid.filter(
        (cohort_index() < as_of_month) & (calendar_month <= as_of_month)
    )
    advance = col("cohort_total_advance").cast("double")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * advance) / F.sum(advance)

    estimate = col("estimate")
    actual = col("cumulative_moic")
    return (
        _with_projections(observed.withColumn("cutoff", cutoffs))
        .filter("projected")
        .groupBy(
            month_label(month_start(col("cutoff"))).alias("cutoff_month"),
            (calendar_month - col("cutoff")).alias("horizon"),
        )
        .agg(
            count("*").alias("cohort_count"),
            weighted_mean(estimate).alias("projected_moic"),
            weighted_mean(actual).alias("actual_moic"),
            weighted_mean(F.abs(estimate - actual)).alias("mean_abs_error"),
        )
    )


def _with_projections(grid: DataFrame) -> DataFrame:
    """Add each cell's ``estimate`` as of the month index in its ``cutoff`` column."""
    month = col("months_on_book")
    age = col("cutoff") - cohort_index()
    collected = when(month <= age, col("cumulative_collections"))
    age_window = Window.partitionBy("cutoff", month)
    growth = ratio(
        F.sum(collected).over(age_window),
        F.sum(collected - col("period_collections")).over(age_window),
    )
    cells = grid.filter(age >= 0).withColumn("factor", coalesce(growth, lit(1.0)))
    multiplier = when(month == age, col("cumulative_moic")).when(
        month > age, col("factor")
    )
    projected_moic = product(multiplier).over(
        cumulative_window(["cutoff", "cohort"], "months_on_book")
    )
    return cells.withColumns(
        {
            "estimate": coalesce(projected_moic, "cumulative_moic"),
            "projected": month > age,
        }
    )


def expected_collections(projections: DataFrame) -> DataFrame:
    """Forecast collections for each future calendar month from the projected curves."""
    moic = col("cumulative_moic")
    moic_delta = moic - lag(moic).over(
        Window.partitionBy("cohort").orderBy("months_on_book")
    )
    month = month_label(month_start(cohort_index() + col("months_on_book")))
    return (
        projections.withColumn("cash", moic_delta * col("cohort_total_advance"))
        .filter("projected")
        .groupBy(month.alias("calendar_month"))
        .agg(count("*").alias("cohort_count"), F.sum("cash").alias("expected_cash"))
    )
