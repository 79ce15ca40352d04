"""Approximate aggregates using mergeable sketches, whose size is fixed regardless of row count.

Each payment is added to one sketch. Subtotals and overlapping windows merge those sketches
instead of rescanning the payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
)

from lendcurve.functions.dates import to_calendar_date
from lendcurve.functions.money import AMOUNT_TYPE
from lendcurve.operators.cleaning import filter_rows_with_asset_id, positive_payments
from lendcurve.operators.curves import CURVE_KEY

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
DISTINCT_SKETCH_BITS = 14
# Size parameter of the KLL quantile sketch: a rank error below 0.15% with 99% confidence.
QUANTILE_SKETCH_SIZE = 2048

PAYMENT_QUANTILES = {
    "p10_payment": 0.1,
    "median_payment": 0.5,
    "p90_payment": 0.9,
    "p99_payment": 0.99,
}

_UNITS_PER_AMOUNT = 10_000


def _payer_sketches(cleaned: DataFrame, *keys: Column | str) -> DataFrame:
    return (
        filter_rows_with_asset_id(positive_payments(cleaned))
        .groupBy(*keys)
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg("asset_id", DISTINCT_SKETCH_BITS).alias("payers"),
        )
    )


def _merged(loan_count_alias: str) -> list[Column]:
    loan_count = hll_sketch_estimate(hll_union_agg("payers"))
    return [
        F.sum("payments").alias("payment_count"),
        loan_count.alias(loan_count_alias),
    ]


def paying_loans(cleaned: DataFrame) -> DataFrame:
    """Estimate distinct paying loans by cohort and month on book. Null keys mark subtotals."""
    return (
        _payer_sketches(cleaned, *CURVE_KEY)
        .cube(*CURVE_KEY)
        .agg(*_merged("paying_loans"))
    )


def active_loans(cleaned: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct paying loans over the trailing window ending on each day."""
    window_end = explode(sequence("day", date_add("day", window_days - 1)))
    return (
        _payer_sketches(cleaned, to_calendar_date("payment_date").alias("day"))
        .withColumn("last_day", window_end)
        .groupBy("last_day")
        .agg(*_merged("active_loans"))
    )


def payment_quantiles(cleaned: DataFrame) -> DataFrame:
    """Estimate payment amount quantiles by cohort and month on book.

    Amounts are sketched as integer ten-thousandths, so every estimate is an actual payment amount.
    """
    scaled_amount = (col("payment_amount") * _UNITS_PER_AMOUNT).cast("bigint")
    monthly_sketches = (
        positive_payments(cleaned)
        .select(*CURVE_KEY, scaled_amount.alias("units"))
        .groupBy(*CURVE_KEY)
        .agg(
            count("*").alias("payment_count"),
            kll_sketch_agg_bigint("units", QUANTILE_SKETCH_SIZE).alias("sizes"),
            F.max("units").alias("largest"),
        )
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("sizes", lit(quantile))
        for name, quantile in PAYMENT_QUANTILES.items()
    }
    estimates["largest_payment"] = col("largest")
    return monthly_sketches.select(
        *CURVE_KEY,
        "payment_count",
        *(
            (value.cast("decimal(18,0)") / _UNITS_PER_AMOUNT)
            .cast(AMOUNT_TYPE)
            .alias(name)
            for name, value in estimates.items()
        ),
    )
