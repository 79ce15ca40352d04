"""Compute installment settlement and delinquency from payments and contract schedules.

Payments are applied to the oldest open installment first (FIFO). All installments of a loan are
equal, so the number settled is cumulative collections divided by the installment amount. This
avoids joining payments to individual installments.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    last_day,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from lendcurve.functions.dates import (
    cohort_index,
    to_calendar_date,
    month_index,
    month_label,
    month_start,
)
from lendcurve.functions.money import AMOUNT_TYPE, TOTAL_TYPE, ratio, total, sum_or_zero
from lendcurve.operators.curves import CURVE_KEY
from lendcurve.operators.loans import loan_periods
from lendcurve.operators.series import fill_gaps, running_total, cumulative_window
from lendcurve.policy import DEFAULT_POLICY, Policy

# Delinquency buckets for active loans, mapped to their maximum days past due (inclusive).
ACTIVE_BUCKETS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}
DEFAULTED = "91+"
SETTLED = "settled"

# Installment counts or intervals (in days) above this limit are treated as data entry errors.
SCHEDULE_LIMIT = 1000

_SCHEDULE_COLUMNS = (
    "signed_on",
    "installment_amount",
    "installment_count",
    "interval_days",
)


def filter_valid_schedules(contracts: DataFrame) -> DataFrame:
    """Return the contracts that have a complete, valid installment schedule."""
    return contracts.filter(
        col("signed_on").isNotNull()
        & (col("installment_amount") > 0)
        & col("installment_count").between(1, SCHEDULE_LIMIT)
        & col("interval_days").between(1, SCHEDULE_LIMIT)
    ).select("asset_id", "dealer_id", *_SCHEDULE_COLUMNS)


def _due_date(installment_no: Column) -> Column:
    return date_add("signed_on", installment_no * col("interval_days"))


def _installments_covered(paid_amount: Column) -> Column:
    full_installments = call_function("div", paid_amount, col("installment_amount"))
    return least(full_installments, "installment_count").cast("int")


def _repayment_progress(
    cleaned: DataFrame, contracts: DataFrame, as_of: date, period: Column
) -> DataFrame:
    """Count installments settled before and after each payment ``period`` per scheduled loan.

    Rows without a positive payment by ``as_of`` are aggregated into one row with a null period,
    which retains loans with no payments. ``next_period`` is null on a loan's last row.
    """
    is_received = (col("payment_amount") > 0) & (
        to_calendar_date("payment_date") <= as_of
    )
    payments = cleaned.withColumns(
        {
            "period": when(is_received, period),
            "payment_amount": when(is_received, col("payment_amount")),
        }
    )
    loan_window = Window.partitionBy("asset_id").orderBy("period")
    paid = col("cumulative_collections")
    return (
        loan_periods(payments, "period")
        .withColumns(
            {
                "is_first": row_number().over(loan_window) == 1,
                "next_period": lead("period").over(loan_window),
            }
        )
        .join(filter_valid_schedules(contracts), "asset_id")
        .withColumns(
            {
                "settled_before": _installments_covered(paid - col("collected")),
                "settled_after": _installments_covered(paid),
            }
        )
    )


def _last_closed_month(as_of: date) -> Column:
    return month_index(as_of + timedelta(days=1)) - 1


def _explode_range(start: Column, end: Column) -> Column:
    return explode(when(start <= end, sequence(start, end)))


def installment_settlement(
    cleaned: DataFrame, contracts: DataFrame, as_of: date
) -> DataFrame:
    """Return each scheduled installment with its paid amount, settlement date and days late."""
    installment_no = col("installment_no")
    amount = col("installment_amount")
    settled = col("settled_after")
    # Expand each payment date into the installments it settles. The last also emits the open ones.
    last_no = when(col("next_period").isNull(), col("installment_count")).otherwise(
        settled
    )
    installments = _repayment_progress(
        cleaned, contracts, as_of, to_calendar_date("payment_date")
    ).select(
        "*", _explode_range(col("settled_before") + 1, last_no).alias("installment_no")
    )
    paid_amount = (
        when(installment_no <= settled, amount)
        .when(
            installment_no == settled + 1,
            col("cumulative_collections") - amount * settled,
        )
        .otherwise(0)
    )
    settled_on = when(installment_no <= settled, col("period"))
    days_late = datediff(coalesce(settled_on, lit(as_of)), _due_date(installment_no))
    return installments.select(
        "asset_id",
        "installment_no",
        _due_date(installment_no).alias("due_date"),
        paid_amount.cast(AMOUNT_TYPE).alias("paid_amount"),
        settled_on.alias("settled_on"),
        greatest(days_late, lit(0)).alias("days_late"),
    )


def month_end_arrears(
    cleaned: DataFrame, contracts: DataFrame, as_of: date
) -> DataFrame:
    """Return month-end arrears snapshots for each scheduled loan, from signing to settlement."""
    month = col("month")
    period = col("period")
    installment_count = col("installment_count")
    settled_before = col("settled_before")
    settled_after = col("settled_after")
    signing_month = month_index("signed_on")

    # Forward-fill each payment month until the next one. The first row also covers earlier months.
    effective_month = greatest(period, signing_month)
    first_month = when(col("is_first"), signing_month).otherwise(effective_month)
    payoff_month = when(settled_before == installment_count, signing_month).when(
        settled_after == installment_count, effective_month
    )
    last_month = least(col("next_period") - 1, payoff_month, _last_closed_month(as_of))
    month_ends = (
        _repayment_progress(cleaned, contracts, as_of, month_index("payment_date"))
        .select("*", _explode_range(first_month, last_month).alias("month"))
        .withColumns(
            {
                "month_end": last_day(month_start(month)),
                "settled": when(month < period, settled_before).otherwise(
                    settled_after
                ),
            }
        )
    )

    settled = col("settled")
    days_elapsed = datediff("month_end", "signed_on")
    due_count = least(
        floor((days_elapsed - 1) / col("interval_days")), installment_count
    )
    overdue_count = greatest(due_count - settled, lit(0)).cast("int")
    days_past_due = when(
        overdue_count > 0, datediff("month_end", _due_date(settled + 1))
    )
    scheduled_total = col("installment_amount") * installment_count
    paid = col("cumulative_collections") - when(
        month < period, col("collected")
    ).otherwise(0)
    bucket = when(settled == installment_count, SETTLED)
    for name, max_days in ACTIVE_BUCKETS.items():
        bucket = bucket.when(col("days_past_due") <= max_days, name)
    return month_ends.withColumn("days_past_due", days_past_due.otherwise(0)).select(
        "asset_id",
        "month_end",
        "cohort",
        overdue_count.alias("overdue_installments"),
        "days_past_due",
        bucket.otherwise(DEFAULTED).alias("bucket"),
        "total_advance",
        greatest(scheduled_total - paid, lit(0)).cast(TOTAL_TYPE).alias("balance"),
        (month == signing_month).alias("is_signing_month"),
    )


def delinquency_curves(
    arrears: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count loans over 30 and over 90 days past due by cohort and months on book.

    The denominator is all scheduled loans in the cohort, so loans settled early count as current.
    """
    days_past_due = col("days_past_due")
    advance = col("total_advance")
    signing_flag = "is_signing_month"
    age = month_index("month_end") - cohort_index()
    monthly_totals = arrears.groupBy("cohort", age.alias("months_on_book")).agg(
        count_if(signing_flag).alias("new_loans"),
        total(when(col(signing_flag), advance)).alias("new_advance"),
        count_if(days_past_due > 30).alias("over_30_loans"),
        count_if(days_past_due > 90).alias("over_90_loans"),
        sum_or_zero(when(days_past_due > 30, advance)).alias("over_30_advance"),
    )
    cohort_window = Window.partitionBy("cohort")
    return monthly_totals.select(
        *CURVE_KEY,
        F.sum("new_loans").over(cohort_window).alias("loan_count"),
        "over_30_loans",
        "over_90_loans",
        ratio("over_30_advance", F.sum("new_advance").over(cohort_window)).alias(
            "over_30_advance_share"
        ),
    ).filter(col("months_on_book").between(0, policy.max_mob))


def portfolio_at_risk(arrears: DataFrame) -> DataFrame:
    """Return month-end outstanding balances and the shares over 30 and 90 days past due."""
    balance = col("balance")

    def at_risk_share(days: int) -> Column:
        at_risk = sum_or_zero(when(col("days_past_due") > days, balance))
        return ratio(at_risk, total(balance)).alias(f"over_{days}_share")

    return (
        arrears.filter(balance > 0)
        .groupBy("month_end")
        .agg(
            count("*").alias("open_loans"),
            total(balance).alias("outstanding"),
            at_risk_share(30),
            at_risk_share(90),
        )
    )


def first_payment_defaults(
    cleaned: DataFrame, contracts: DataFrame, as_of: date, grace_days: int = 30
) -> DataFrame:
    """Compute first payment default rates by dealer and signing month.

    A first installment not settled within the grace period signals fraud or poor sales practices
    months before a curve does. Loans are included once their grace period ends, paid or not.
    """
    deadline = date_add(_due_date(lit(1)), grace_days)
    paid_by_deadline = (col("settled_after") >= 1) & (col("period") <= deadline)
    default_count = count_if(col("days_in_time") == 0)
    return (
        _repayment_progress(cleaned, contracts, as_of, to_calendar_date("payment_date"))
        .groupBy(
            "asset_id", "dealer_id", month_label("signed_on").alias("signing_month")
        )
        .agg(
            count_if(paid_by_deadline).alias("days_in_time"),
            F.max(deadline).alias("deadline"),
        )
        .filter(col("deadline") < as_of)
        .groupBy("dealer_id", "signing_month")
        .agg(
            count("*").alias("loan_count"),
            default_count.alias("defaulted_loans"),
            ratio(default_count, count("*")).alias("default_rate"),
        )
    )


def default_recoveries(arrears: DataFrame, as_of: date) -> DataFrame:
    """Compute cumulative recovery of exposure at default by default month and months since default.

    A loan defaults at its first month end in the `DEFAULTED` bucket and stays in that default
    cohort even if it cures. Each cohort's curve extends through the last closed month.
    """
    month = month_index("month_end")
    balance = col("balance")
    age_column = "months_since_default"
    loan_window = Window.partitionBy("asset_id").orderBy("month_end")
    post_default = arrears.select(
        month.alias("month"),
        F.min(when(col("bucket") == DEFAULTED, month)).over(loan_window).alias("group"),
        (lag(balance).over(loan_window) - balance).alias("repaid"),
        balance,
    ).dropna(subset="group")
    is_default_month = col("month") == col("group")
    metrics = {
        "defaulted_loans": count_if(is_default_month),
        "exposure": sum_or_zero(when(is_default_month, balance)),
        "recovered": sum_or_zero(when(~is_default_month, col("repaid"))),
        # A loan has no snapshots after its settlement month, so it is counted only once.
        "settled_loans": count_if(balance == 0),
    }
    monthly_totals = post_default.groupBy(
        "group", (col("month") - col("group")).alias(age_column)
    ).agg(*(metric.alias(name) for name, metric in metrics.items()))
    max_age = _last_closed_month(as_of) - col("group")
    curves = fill_gaps(
        monthly_totals, ["group"], age_column, list(metrics), through=max_age
    ).select(
        month_label(month_start(col("group"))).alias("default_month"),
        age_column,
        F.sum("defaulted_loans")
        .over(cumulative_window(["group"], age_column))
        .alias("defaulted_loans"),
        *(
            running_total(name, ["group"], age_column).alias(name)
            for name in ("exposure", "recovered")
        ),
        F.sum("settled_loans")
        .over(cumulative_window(["group"], age_column))
        .alias("settled_loans"),
    )
    return curves.withColumn("recovery_rate", ratio("recovered", "exposure"))


def count_bucket_transitions(arrears: DataFrame, by: str) -> DataFrame:
    """Count bucket transitions between consecutive month ends, including self-transitions."""
    previous_bucket = lag("bucket").over(
        Window.partitionBy("asset_id").orderBy("month_end")
    )
    return (
        arrears.withColumn("from_bucket", previous_bucket)
        .filter(col("from_bucket").isNotNull())
        .groupBy(by, "from_bucket", col("bucket").alias("to_bucket"))
        .agg(count("*").alias("loan_count"))
    )


def roll_rates(arrears: DataFrame) -> DataFrame:
    """Compute the share of each bucket's loans that rolled into each bucket, per month end."""
    from_bucket_total = F.sum("loan_count").over(
        Window.partitionBy("month_end", "from_bucket")
    )
    return count_bucket_transitions(arrears, "month_end").withColumn(
        "roll_rate", ratio("loan_count", from_bucket_total)
    )
