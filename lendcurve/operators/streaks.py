"""Detection of consecutive unpaid installments (gaps and islands).

Rows are sorted only within each loan and day. Each day is then reduced to its leading and trailing
unpaid row counts. Only these summaries, bounded by the date range, are sorted per loan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, stack, when

from lendcurve.functions.dates import to_calendar_date
from lendcurve.functions.money import zero_if_null
from lendcurve.operators.cleaning import filter_rows_with_asset_id
from lendcurve.operators.frames import with_pushdown_barrier
from lendcurve.operators.series import cumulative_window

_LOAN_DAY_KEY = ["asset_id", "day"]


def unpaid_streaks(cleaned: DataFrame, as_of: date, min_rows: int = 3) -> DataFrame:
    """Find runs of at least ``min_rows`` unpaid installments due by ``as_of``, with end dates."""
    runs = with_pushdown_barrier(_runs_within_days(cleaned, as_of))
    is_streak = col("unpaid_rows") >= min_rows
    is_inner_streak = (col("run") > 0) & col("is_ended") & is_streak
    daily_summaries = runs.groupBy(_LOAN_DAY_KEY).agg(
        _count_unpaid_if(col("run") == 0).alias("head"),
        bool_or("is_ended").alias("pays"),
        count_if(is_inner_streak).alias("inner_streaks"),
        _count_unpaid_if((col("run") > 0) & ~col("is_ended")).alias("tail"),
    )
    streak_count = F.sum(is_streak.cast("int") + col("inner_streaks")).over(
        cumulative_window(["asset_id"], "run")
    )
    merged_runs = _merge_runs_across_days(with_pushdown_barrier(daily_summaries))
    merged_runs = merged_runs.withColumn(
        "streak_no", streak_count - col("inner_streaks")
    )

    # Streaks between same-day payments are numbered after the run ended by the day's first payment.
    streak_offsets = merged_runs.filter("inner_streaks > 0").select(
        "asset_id", col("resumed_on").alias("day"), "streak_no"
    )
    inner_streaks = (
        runs.filter(is_inner_streak)
        .withColumn("place", count("*").over(cumulative_window(_LOAN_DAY_KEY, "run")))
        .join(streak_offsets, _LOAN_DAY_KEY)
        .withColumn("streak_no", col("streak_no") + col("place"))
        .withColumns(
            dict.fromkeys(("first_date", "last_date", "resumed_on"), col("day"))
        )
    )
    streak_no = col("streak_no").cast("int")
    columns = [
        "asset_id",
        streak_no,
        "first_date",
        "last_date",
        "unpaid_rows",
        "resumed_on",
    ]
    return (
        merged_runs.filter(is_streak)
        .select(columns)
        .unionByName(inner_streaks.select(columns))
    )


def _count_unpaid_if(condition: Column) -> Column:
    return zero_if_null(F.sum(when(condition, col("unpaid_rows"))))


def _runs_within_days(cleaned: DataFrame, as_of: date) -> DataFrame:
    """Count the unpaid rows in each ``run`` per loan and day, and flag runs ended by a payment."""
    is_paid = col("payment_amount") > 0
    day = to_calendar_date("payment_date")
    due_rows = filter_rows_with_asset_id(cleaned).filter(day <= as_of)
    installments = due_rows.select(
        "asset_id", day.alias("day"), "payment_date", "row_seq", is_paid.alias("paid")
    )
    day_window = Window.partitionBy(_LOAN_DAY_KEY).orderBy("payment_date", "row_seq")
    prior_payment_count = count_if("paid").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        installments.withColumn("run", prior_payment_count)
        .groupBy(*_LOAN_DAY_KEY, "run")
        .agg(
            count_if(~col("paid")).alias("unpaid_rows"),
            bool_or("paid").alias("is_ended"),
        )
    )


def _merge_runs_across_days(daily_summaries: DataFrame) -> DataFrame:
    """Merge each payment day's trailing run with the leading runs through the next payment day."""
    paying_days = col("paying_days")
    leading_run = paying_days - col("pays").cast("int"), "head", "pays"
    trailing_run = paying_days, "tail", lit(False)
    numbered = daily_summaries.withColumn(
        "paying_days", count_if("pays").over(cumulative_window(["asset_id"], "day"))
    )
    stacked = stack(lit(2), *leading_run, *trailing_run).alias(
        "run", "unpaid_rows", "is_ended"
    )
    unpaid_day = when(col("unpaid_rows") > 0, col("day"))
    return (
        numbered.select(*_LOAN_DAY_KEY, "inner_streaks", stacked)
        .filter("unpaid_rows > 0 OR is_ended")
        .groupBy("asset_id", "run")
        .agg(
            F.min(unpaid_day).alias("first_date"),
            F.max(unpaid_day).alias("last_date"),
            F.sum("unpaid_rows").alias("unpaid_rows"),
            F.max(when(col("is_ended"), col("day"))).alias("resumed_on"),
            F.sum(col("inner_streaks") * col("is_ended").cast("int")).alias(
                "inner_streaks"
            ),
        )
    )
