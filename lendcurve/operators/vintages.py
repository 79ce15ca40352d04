"""Vintage curve variants: net of refunds, weekly, per dealer and by months-on-book limit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    datediff,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from lendcurve.functions.dates import month_label, week_start
from lendcurve.functions.money import TOTAL_TYPE, ratio, total, sum_or_zero
from lendcurve.operators.cleaning import (
    cleaned_rows,
    filter_rows_with_asset_id,
    positive_payments,
    validate,
)
from lendcurve.operators.curves import CURVE_KEY, period_collections
from lendcurve.operators.loans import loan_periods
from lendcurve.operators.series import fill_gaps, running_total, full_series_window
from lendcurve.policy import DEFAULT_POLICY, Policy


def refund_adjusted_curves(signed_ledger: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Build vintage curves net of refunds. Cumulative values may decrease.

    Both inputs must come from a ledger parsed with ``Policy(keep_sign=True)``.
    """
    amount = col("payment_amount")
    amount_cols = ["gross_collections", "refunds"]
    monthly_totals = (
        signed_ledger.filter(amount != 0)
        .groupBy(*CURVE_KEY)
        .agg(
            sum_or_zero(when(amount > 0, amount)).alias("gross_collections"),
            sum_or_zero(when(amount < 0, -amount)).alias("refunds"),
        )
    )
    cumulative_net = running_total(
        col("gross_collections") - col("refunds"), ["cohort"], "months_on_book"
    )
    return (
        fill_gaps(monthly_totals, ["cohort"], "months_on_book", amount_cols)
        .withColumn("cumulative_net_collections", cumulative_net)
        .join(broadcast(cohorts), "cohort", "left")
        .select(
            *CURVE_KEY,
            *amount_cols,
            "cumulative_net_collections",
            ratio("cumulative_net_collections", "cohort_total_advance").alias(
                "cumulative_moic"
            ),
        )
    )


def weekly_curves(cleaned: DataFrame, loans: DataFrame) -> DataFrame:
    """Build vintage curves by origination week and weeks on book. Weeks start on Monday."""
    cohort_week = week_start("origination_date")
    weeks_on_book = (datediff(week_start("payment_date"), cohort_week) / 7).cast("int")
    weekly_totals = (
        positive_payments(cleaned)
        .groupBy(cohort_week.alias("cohort_week"), weeks_on_book.alias("weeks_on_book"))
        .agg(total("payment_amount").alias("period_collections"))
    )
    advances = loans.groupBy(cohort_week.alias("cohort_week")).agg(
        total("total_advance").alias("cohort_total_advance")
    )
    collected = running_total("period_collections", ["cohort_week"], "weeks_on_book")
    return (
        fill_gaps(
            weekly_totals, ["cohort_week"], "weeks_on_book", ["period_collections"]
        )
        .join(broadcast(advances), "cohort_week", "left")
        .withColumn("cumulative_moic", ratio(collected, "cohort_total_advance"))
    )


def dealer_curves(cleaned: DataFrame, contracts: DataFrame) -> DataFrame:
    """Build a curve per dealer and cohort. Loans with no known dealer are grouped under null."""
    keys = ["dealer_id", "cohort"]
    month_col = "months_on_book"
    # Each loan has one row per month, so count its advance only in the first month.
    first_month = F.min(month_col).over(full_series_window(["asset_id"], month_col))
    monthly_totals = (
        loan_periods(cleaned, month_col)
        .withColumn(
            "advance", when(col(month_col) == first_month, col("total_advance"))
        )
        .join(contracts.select("asset_id", "dealer_id"), "asset_id", "left")
        .groupBy(*keys, month_col)
        .agg(
            count("advance").alias("loan_count"),
            total("advance").alias("total_advance"),
            total("collected").alias("period_collections"),
        )
    )
    curve_window = full_series_window(keys, month_col)
    payment_months = monthly_totals.withColumns(
        {
            "loan_count": F.sum("loan_count").over(curve_window),
            "total_advance": F.sum("total_advance").over(curve_window).cast(TOTAL_TYPE),
            "collected": running_total("period_collections", keys, month_col),
        }
    ).filter(col("period_collections") > 0)
    return (
        fill_gaps(payment_months, keys, month_col, ["period_collections"])
        .withColumn("cumulative_moic", ratio("collected", "total_advance"))
        .drop("collected")
    )


def limit_sensitivity(
    deduplicated: DataFrame,
    limits: Sequence[int] = (6, 12, 18, 24, 36),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute cohort KPIs for each months-on-book limit.

    A loan's first valid row can differ by limit. The ledger is cleaned once using the highest
    limit, and a single aggregation finds each loan's first row for every limit.
    """
    cleaned = cleaned_rows(validate(deduplicated, replace(policy, max_mob=max(limits))))
    month = col("months_on_book")
    terms_by_limit = []
    for limit in limits:
        eligible_row_seq = when(month <= limit, col("row_seq"))
        terms_by_limit.append(
            struct(
                lit(limit).alias("max_mob"),
                min_by("origination_date", eligible_row_seq).alias("origination_date"),
                min_by("total_advance", eligible_row_seq).alias("total_advance"),
            )
        )
    cohorts = (
        filter_rows_with_asset_id(cleaned)
        .groupBy("asset_id")
        .agg(array(*terms_by_limit).alias("terms"))
        .select(inline("terms"))
        .filter(col("total_advance").isNotNull())
        .groupBy("max_mob", month_label("origination_date").alias("cohort"))
        .agg(
            count("*").alias("asset_count"),
            total("total_advance").alias("cohort_total_advance"),
        )
    )
    collections = (
        period_collections(cleaned)
        .withColumn("max_mob", explode(lit(list(limits))))
        .filter(month <= col("max_mob"))
        .groupBy("max_mob", "cohort")
        .agg(
            total("period_collections").alias("total_collected"),
            F.max(month).alias("max_months_on_book"),
        )
    )
    return cohorts.join(
        broadcast(collections), ["max_mob", "cohort"], "left"
    ).withColumn(
        "max_cumulative_moic", ratio("total_collected", "cohort_total_advance")
    )
