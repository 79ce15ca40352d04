"""The cohort and portfolio tables that are read off the vintage curves.

All inputs have one row per cohort or curve point. Their size is bounded by the calendar, so the
windows over whole tables here are small at any size of ledger.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from lendcurve.functions.money import (
    zero_if_null,
    ratio,
    rounded_ratio,
    total,
    sum_or_zero,
)
from lendcurve.functions.recovery import (
    crossing_months,
    reaches_multiple,
    recovery_status,
)
from lendcurve.policy import DEFAULT_POLICY, Policy

KPI_COLUMNS = (
    "total_collected",
    "max_months_on_book",
    "max_cumulative_moic",
    "max_net_moic",
    "avg_payment_moic",
)
SUMMARY_COLUMNS = ("cohort", "asset_count", "cohort_total_advance", *KPI_COLUMNS)
LATEST_POINT_COLUMNS = ("latest_mob", "latest_cumulative_moic", "latest_payment_moic")
CROSSING_COLUMNS = ("months_to_breakeven", "months_to_target_1_3x")

_CASH_AND_ADVANCE = ("total_collected", "cohort_total_advance")


def curve_measures(curves: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per curve: its key figures, its latest point and when it crossed each threshold."""
    return curves.groupBy("cohort").agg(
        total("period_collections").alias("total_collected"),
        F.max("months_on_book").alias("max_months_on_book"),
        F.max("cumulative_moic").alias("max_cumulative_moic"),
        F.max("net_moic").alias("max_net_moic"),
        avg("payment_moic").alias("avg_payment_moic"),
        F.max("months_on_book").alias("latest_mob"),
        max_by("cumulative_moic", "months_on_book").alias("latest_cumulative_moic"),
        max_by("payment_moic", "months_on_book").alias("latest_payment_moic"),
        *crossing_months("cohort_total_advance", policy),
    )


def cohort_standings(cohorts: DataFrame, measures: DataFrame) -> DataFrame:
    """Every cohort with loans and its curve's measures, which are null if it never paid."""
    return cohorts.join(broadcast(measures), "cohort", "left")


def with_portfolio_shares(standings: DataFrame) -> DataFrame:
    """Add each cohort's percentage of all collections and of all advances."""
    portfolio = Window.partitionBy()
    names = ("collection_share_pct", "advance_share_pct")
    return standings.withColumns(
        {
            name: ratio(amount, F.sum(amount).over(portfolio)) * 100
            for name, amount in zip(names, _CASH_AND_ADVANCE)
        }
    )


def ranked_cohorts(standings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add shares, status, seasoning and ``rank_no``, which puts the best multiple first.

    Seasoning follows the last payment, not the calendar: a cohort that finished paying early is
    not seasoned however old it is.
    """
    best_first = Window.orderBy(
        desc_nulls_last("latest_cumulative_moic"),
        desc_nulls_last("collection_share_pct"),
        "cohort",
    )
    return with_portfolio_shares(standings).withColumns(
        {
            "recovery_status": recovery_status(*_CASH_AND_ADVANCE, policy),
            "seasoned_12m": coalesce(
                col("latest_mob") >= policy.seasoned_mob, lit(False)
            ),
            "rank_no": row_number().over(best_first),
        }
    )


def executive_insights(ranked: DataFrame) -> DataFrame:
    """The management view of `ranked_cohorts`."""
    return ranked.select(
        "cohort",
        "recovery_status",
        "seasoned_12m",
        "latest_mob",
        "latest_cumulative_moic",
        *CROSSING_COLUMNS,
        "collection_share_pct",
        "advance_share_pct",
        "max_cumulative_moic",
        "rank_no",
    )


def portfolio_recovery_rate() -> Column:
    """Aggregate over cohorts: all cash divided by all advances, not a mean of multiples."""
    return ratio(sum_or_zero("total_collected"), total("cohort_total_advance"))


def portfolio_figures(ranked: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row with the six portfolio figures, unrounded, and the exact amounts behind them.

    The top cohorts are the best by multiple, not the largest.
    """
    recovered = reaches_multiple(*_CASH_AND_ADVANCE, policy.breakeven)
    cash = col("total_collected")
    figures = ranked.agg(
        portfolio_recovery_rate().alias("recovery_rate"),
        count_if("seasoned_12m").alias("seasoned_cohorts"),
        count_if(recovered).alias("cohorts_at_breakeven"),
        count_if(reaches_multiple(*_CASH_AND_ADVANCE, policy.target)).alias(
            "cohorts_at_target"
        ),
        total("cohort_total_advance").alias("advanced"),
        sum_or_zero(cash).alias("collected"),
        total(when(recovered, cash)).alias("recovered_cash"),
        total(when(col("rank_no") <= policy.top_k, cash)).alias("top_cash"),
    )
    return figures.withColumns(
        {
            f"{group}_share_pct": zero_if_null(
                ratio(col(f"{group}_cash") * 100, "collected")
            )
            for group in ("recovered", "top")
        }
    )


def portfolio_summary(figures: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The portfolio figures as six labelled rows, rounded half to even."""

    def share(cash: str) -> Column:
        return zero_if_null(rounded_ratio(col(cash) * 100, col("collected"), 2))

    # Published label, value and unit of each metric.
    metrics = [
        (
            "Portfolio Recovery Rate",
            rounded_ratio(col("collected"), col("advanced"), 4),
            "x",
        ),
        ("Recovered Cohort Share", share("recovered_cash"), "% of collections"),
        (f"Top-{policy.top_k} Cohort Share", share("top_cash"), "% of collections"),
        (
            f"Seasoned Cohorts ({policy.seasoned_mob}M+)",
            col("seasoned_cohorts"),
            "cohorts",
        ),
        (f"Cohorts Above {policy.breakeven}x", col("cohorts_at_breakeven"), "cohorts"),
        (f"Cohorts Above {policy.target}x", col("cohorts_at_target"), "cohorts"),
    ]
    rows = [
        struct(
            lit(label).alias("metric"),
            value.cast("double").alias("value"),
            lit(unit).alias("unit"),
        )
        for label, value, unit in metrics
    ]
    return figures.select(inline(array(*rows)))


def moic_matrix(
    curves: DataFrame, value: str, months: Iterable[int] | None = None
) -> DataFrame:
    """One multiple as a wide table: a row per cohort and a ``mob_N`` column per month on book.

    Without ``months`` a job runs first to find the months that hold a value, and only those get
    a column.
    """
    cells = curves.filter(col(value).isNotNull())
    if months is None:
        months = cells.agg(collect_set("months_on_book")).first()[0]
    columns = [
        F.max(when(col("months_on_book") == month, col(value))).alias(f"mob_{month}")
        for month in sorted(months)
    ]
    return (
        cells.groupBy("cohort").agg(*columns)
        if columns
        else cells.select("cohort").distinct()
    )
