"""Internal rates of return (IRR), which unlike MOIC account for cash flow timing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from lendcurve.functions.dates import to_calendar_date
from lendcurve.functions.irr import return_factor
from lendcurve.functions.money import ratio, total
from lendcurve.operators.cleaning import with_cohort
from lendcurve.operators.loans import loan_periods

DAYS_PER_PERIOD = 30


def cohort_returns(collections: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute each cohort's MOIC and its monthly and annual return factors (1 + IRR)."""
    advance = col("cohort_total_advance")
    collected = col("period_collections")
    return (
        cohorts.join(collections, "cohort", "left")
        .groupBy("cohort", advance)
        .agg(
            ratio(total(collected), advance).alias("max_cumulative_moic"),
            return_factor(advance, col("months_on_book"), collected).alias(
                "monthly_factor"
            ),
        )
        .withColumn("annual_factor", F.pow("monthly_factor", 12))
        .drop("cohort_total_advance")
    )


def loan_returns(cleaned: DataFrame) -> DataFrame:
    """Compute each loan's realised 30-day return factor (1 + IRR) from its daily collections."""
    payment_day = when(col("payment_amount") > 0, to_calendar_date("payment_date"))
    periods = datediff("day", to_calendar_date("origination_date")) / DAYS_PER_PERIOD
    factor = return_factor(col("total_advance"), periods, col("collected"))
    loans = (
        loan_periods(cleaned.withColumn("day", payment_day), "day")
        .groupBy("asset_id", "origination_date", "total_advance")
        .agg(factor.alias("return_factor"))
    )
    return with_cohort(loans).select("asset_id", "cohort", "return_factor")
