"""Datasets for the dashboard charts and console summary, usable with any plotting tool.

Except for the cleaned rows in the preview, input sizes are bounded by the number of calendar months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    lit,
    map_from_entries,
    min_by,
    row_number,
    struct,
    try_element_at,
    when,
)

from lendcurve.functions.money import TOTAL_TYPE, ratio
from lendcurve.functions.recovery import reaches_multiple
from lendcurve.operators.curves import CURVE_KEY
from lendcurve.operators.frames import union_all
from lendcurve.operators.reports import LATEST_POINT_COLUMNS, portfolio_recovery_rate
from lendcurve.policy import DEFAULT_POLICY, Policy


def _series_no() -> Column:
    return dense_rank().over(Window.orderBy("cohort")).alias("series_no")


def _cohort_with_max(column: str) -> Column:
    """Return an aggregate for the earliest cohort with the maximum ``column``, ignoring nulls."""
    return min_by(
        "cohort", when(col(column).isNotNull(), struct(-col(column), "cohort"))
    )


def vintage_series(curves: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return a numbered cumulative MOIC series per cohort, with breakeven and target levels."""
    return curves.select(
        *CURVE_KEY,
        _series_no(),
        "cumulative_moic",
        lit(float(policy.breakeven)).alias("breakeven_level"),
        lit(float(policy.target)).alias("target_level"),
    )


def net_series(curves: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return a numbered net MOIC series per cohort, with the breakeven level."""
    level = lit(float(policy.breakeven - 1))
    return curves.select(
        *CURVE_KEY, _series_no(), "net_moic", level.alias("breakeven_level")
    )


def heatmap_cells(curves: DataFrame) -> DataFrame:
    """Return a cell per cohort for every month with any MOIC, normalized by the overall maximum."""
    global_window = Window.partitionBy()
    month_with_moic = when(col("cumulative_moic").isNotNull(), col("months_on_book"))
    axes = {
        "months": collect_set(month_with_moic).over(global_window),
        "highest": F.max("cumulative_moic").over(global_window),
    }
    points = collect_list(struct("months_on_book", "cumulative_moic"))
    cells = (
        curves.withColumns(axes)
        .groupBy("cohort", *axes)
        .agg(map_from_entries(points).alias("points"))
        .withColumn("months_on_book", explode("months"))
        .withColumn("cumulative_moic", try_element_at("points", "months_on_book"))
    )
    intensity = ratio("cumulative_moic", "highest")
    return cells.select(*CURVE_KEY, "cumulative_moic", intensity.alias("intensity"))


def recovery_ranking(
    cohort_metrics: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank cohorts by ascending MOIC; cohorts with no payments come last."""
    rank_window = Window.orderBy(asc_nulls_last("max_cumulative_moic"), "cohort")
    return cohort_metrics.select(
        "cohort",
        "max_cumulative_moic",
        reaches_multiple(
            "total_collected", "cohort_total_advance", policy.breakeven
        ).alias("recovered"),
        row_number().over(rank_window).alias("rank_no"),
    )


def recovery_spread(cohort_metrics: DataFrame) -> DataFrame:
    """Return each cohort's collections minus its advance, with its latest curve point."""
    spread = col("total_collected") - col("cohort_total_advance")
    return cohort_metrics.select(
        "cohort",
        "cohort_total_advance",
        "total_collected",
        spread.cast(TOTAL_TYPE).alias("recovery_spread"),
        *LATEST_POINT_COLUMNS,
    )


def top_cohort_by(cohort_metrics: DataFrame, metric: str) -> DataFrame:
    """Return the cohort row with the highest ``metric``, breaking ties by earliest cohort."""
    return (
        cohort_metrics.filter(col(metric).isNotNull())
        .orderBy(desc(metric), "cohort")
        .limit(1)
    )


def curve_profile(curves: DataFrame) -> DataFrame:
    """Summarize all curves in one row: cohort count, maximum months on book and MOIC extremes."""
    return curves.agg(
        count_distinct("cohort").alias("cohort_count"),
        F.max("months_on_book").alias("max_months_on_book"),
        F.max("cumulative_moic").alias("max_cumulative_moic"),
        _cohort_with_max("cumulative_moic").alias("max_cumulative_cohort"),
        F.max("net_moic").alias("max_net_moic"),
        _cohort_with_max("net_moic").alias("max_net_cohort"),
        F.min("net_moic").alias("min_net_moic"),
    )


def headline_figures(cohorts: DataFrame, curve_metrics: DataFrame) -> DataFrame:
    """Return the dashboard KPIs as a single row.

    A cohort with collections but no loans counts only toward ``cohorts_analyzed``.
    """
    has_curve = col("latest_mob").isNotNull()
    funded_metrics = {
        name: when(col("asset_count").isNotNull(), col(name))
        for name in ("total_collected", "max_months_on_book")
    }
    all_cohorts = cohorts.join(curve_metrics, "cohort", "full").withColumns(
        funded_metrics
    )
    return all_cohorts.agg(
        count_if(has_curve).alias("cohorts_analyzed"),
        portfolio_recovery_rate().alias("recovery_rate"),
        _cohort_with_max("max_cumulative_moic").alias("best_cohort"),
        F.max("max_cumulative_moic").alias("best_moic"),
        _cohort_with_max("total_collected").alias("top_collected_cohort"),
        avg("max_cumulative_moic").alias("avg_max_moic"),
        F.max("max_months_on_book").alias("peak_months_on_book"),
    )


def preview(
    cleaned: DataFrame,
    curves: DataFrame,
    cleaned_rows: int = 10,
    curve_points: int = 15,
) -> DataFrame:
    """Return the first cleaned rows and the first curve points, each numbered in table order."""

    def head(
        table_name: str, df: DataFrame, order: tuple[str, ...], limit: int
    ) -> DataFrame:
        row_no = row_number().over(Window.orderBy(*order))
        first_rows = df.orderBy(*order).limit(limit)
        return first_rows.select(
            lit(table_name).alias("table_name"), row_no.alias("row_no"), "*"
        )

    def cast_amount(column: str) -> Column:
        return col(column).cast("double").alias("amount")

    installments = cleaned.select(
        "row_seq", "asset_id", *CURVE_KEY, cast_amount("payment_amount")
    )
    points = curves.select(
        *CURVE_KEY, cast_amount("period_collections"), "cumulative_moic"
    )
    return union_all(
        [
            head("cleaned_installments", installments, ("row_seq",), cleaned_rows),
            head("moic_table", points, CURVE_KEY, curve_points),
        ]
    )
