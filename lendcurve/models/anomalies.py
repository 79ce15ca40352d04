"""Anomaly scores for payments that pass validation but are unusual for their loan.

A score is the number of typical deviations between a payment and its expected value, on a log
scale. Baselines use medians over the loan's payment days, so that outliers cannot mask themselves,
and the contract terms where available.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    hypot,
    lag,
    least,
    lit,
    log,
    log1p,
    min_by,
    percentile_approx,
    pmod,
    sequence,
    sqrt,
    var_pop,
    when,
)

from lendcurve.functions.dates import to_calendar_date
from lendcurve.functions.money import zero_if_null, ratio, total
from lendcurve.operators.cleaning import filter_rows_with_asset_id, positive_payments
from lendcurve.operators.series import running_total, full_series_window

ANOMALY_THRESHOLD = 4.0

# Floor on the standard deviation of log amounts. At this floor a double installment scores 1.4,
# and an extra or missing digit scores 4.6.
_AMOUNT_SPREAD = 0.5
# Skipping one installment scores 0.9; a one-year gap on a weekly loan scores 5.3.
_GAP_SPREAD = 0.75
# Minimum number of payment days before a loan's own history is used as a baseline.
_MIN_DAYS = 3
# One salt per bit of the 64-bit mask that records the salts in use for each loan and day.
_NUM_SALTS = 64


def score_payments(cleaned: DataFrame, contracts: DataFrame, as_of: date) -> DataFrame:
    """Return each payment with ``amount_score``, ``timing_score`` and combined ``anomaly_score``.

    An amount is anomalous if it is far from both the loan's usual payment and its installment,
    unless it settles the debt. Timing is anomalous after a gap far longer than the loan's usual
    interval, and always for payments dated after ``as_of``. A payment with no asset id is only
    checked for a future date and for exceeding the total debt.
    """
    payments = positive_payments(cleaned).withColumns(
        {
            "day": to_calendar_date("payment_date"),
            "salt": pmod(F.hash("row_seq"), lit(_NUM_SALTS)),
        }
    )
    joined = payments.join(
        _compute_baselines(payments, contracts), ["asset_id", "day", "salt"], "left"
    )

    def log_distance(baseline_col: str) -> Column:
        return F.abs(log(ratio("payment_amount", baseline_col)))

    deviation = least(log_distance("usual_amount"), log_distance("installment_amount"))
    debt = when(col("total_emi") >= col("total_advance"), col("total_emi"))
    amount_score = greatest(
        when(~col("clears_debt"), deviation / col("amount_spread")),
        when(
            col("payment_amount") > debt,
            ANOMALY_THRESHOLD + log(ratio("payment_amount", debt)),
        ),
        lit(0.0),
    )
    days_ahead = datediff("day", lit(as_of))
    timing_score = greatest(
        log(ratio("gap_days", "usual_gap_days")) / _GAP_SPREAD,
        when(days_ahead > 0, ANOMALY_THRESHOLD + log1p(days_ahead / 30)),
        lit(0.0),
    )
    score = hypot("amount_score", "timing_score")
    reason = when(col("amount_score") >= col("timing_score"), "amount").otherwise(
        "timing"
    )
    return joined.select(
        "row_seq",
        "asset_id",
        "payment_date",
        "payment_amount",
        coalesce("usual_amount", "installment_amount").alias("usual_amount"),
        "gap_days",
        "usual_gap_days",
        amount_score.alias("amount_score"),
        timing_score.alias("timing_score"),
    ).withColumns(
        {
            "anomaly_score": score,
            "flagged": score >= ANOMALY_THRESHOLD,
            "reason": when(score >= ANOMALY_THRESHOLD, reason),
        }
    )


def _compute_baselines(payments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute scoring baselines for each loan, payment day and salt in use on that day.

    Windows run over daily aggregates, not payments. Salting spreads skewed join keys (busy days, or
    days with many null asset ids) across tasks without replicating rows for an ordinary loan.
    """
    log_amount = log(col("payment_amount").cast("double"))
    daily = (
        filter_rows_with_asset_id(payments)
        .groupBy("asset_id", "day")
        .agg(
            avg(log_amount).alias("level"),
            var_pop(log_amount).alias("variance"),
            total("payment_amount").alias("cash"),
            min_by("total_emi", "row_seq").alias("debt"),
            min_by(to_calendar_date("origination_date"), "row_seq").alias("lent_on"),
            bit_or(expr("shiftleft(1L, salt)")).alias("salts"),
        )
    )
    loan_window = full_series_window(["asset_id"], "day")
    has_history = count("*").over(loan_window) >= _MIN_DAYS

    def median(column: str) -> Column:
        # The lower median. It is exact, as a loan has fewer payment days than the default accuracy.
        return when(has_history, percentile_approx(column, 0.5).over(loan_window))

    previous_day = lag("day").over(Window.partitionBy("asset_id").orderBy("day"))
    balance = col("debt") - running_total("cash", ["asset_id"], "day")
    schedules = contracts.select("asset_id", "installment_amount", "interval_days")
    interval = when(col("interval_days") > 0, col("interval_days"))
    return (
        daily.withColumn("gap_days", datediff("day", coalesce(previous_day, "lent_on")))
        .select(
            "asset_id",
            "day",
            "salts",
            "gap_days",
            median("gap_days").alias("median_gap"),
            F.round(exp(median("level")), 4).alias("usual_amount"),
            sqrt(zero_if_null(median("variance")) + _AMOUNT_SPREAD**2).alias(
                "amount_spread"
            ),
            coalesce(F.abs(balance) * 100 <= col("debt"), lit(False)).alias(
                "clears_debt"
            ),
        )
        .join(schedules, "asset_id", "left")
        .withColumn("usual_gap_days", greatest("median_gap", interval))
        .withColumn("salt", explode(_set_bit_positions(col("salts"))))
    )


def _set_bit_positions(mask: Column) -> Column:
    positions = sequence(lit(0), lit(_NUM_SALTS - 1))
    set_bits = F.filter(positions, lambda bit: bit_get(mask, bit) == 1)
    is_single_bit = (mask > 0) & (bit_count(mask) == 1)
    return when(is_single_bit, array(bit_count(mask - 1))).otherwise(set_bits)
