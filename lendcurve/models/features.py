"""Loan features available at origination, and the train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log, lower, trim, when

from lendcurve.functions.dates import cohort_age
from lendcurve.functions.money import zero_if_null, ratio

TRAIN, TEST, OPEN = "train", "test", "open"

# Loan age in months at which the outcome is measured.
HORIZON = 12
# The most recent cohorts that have reached the horizon are held out for testing.
TEST_MONTHS = 6

_HASHED_FEATURES = 4096


def split_name(as_of: date) -> Column:
    """Assign an out-of-time split, mirroring real use: train on older cohorts, test on newer."""
    age = cohort_age(as_of)
    return (
        when(age >= HORIZON + TEST_MONTHS, TRAIN)
        .when(age >= HORIZON, TEST)
        .otherwise(OPEN)
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip to a range so that one data entry error cannot distort a fit. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def build_origination_features(contracts: DataFrame, dealers: DataFrame) -> DataFrame:
    """Build roughly unit-scale numeric and categorical contract and dealer features per loan."""
    advance = col("advance_amount")
    installment = col("installment_amount").cast("double")
    count = col("installment_count").cast("double")
    interval = col("interval_days")
    payment_to_income = ratio(
        ratio(installment * 30, interval), "applicant.monthly_income"
    )
    numeric_features = {
        "down_payment_share": 5 * ratio("down_payment", col("down_payment") + advance),
        "contract_multiple": ratio(installment * count, advance),
        "term_half_years": count * interval / 180,
        "log_burden": log(payment_to_income),
        "log_advance_to_income": log(ratio(advance, "applicant.monthly_income")),
        "age_score": (col("applicant.age").cast("double") - 35) / 15,
    }
    categorical_features = {
        "device_tier": lower(trim("device_tier")),
        "occupation": col("applicant.occupation"),
        "interval": interval,
        "rolled_over": col("prior_asset_id").isNotNull(),
        "dealer": col("dealer_id"),
        "territory": col("territory"),
        "channel": col("channel"),
    }
    return contracts.join(dealers, "dealer_id", "left").select(
        "asset_id",
        *(
            clip(value, -5.0, 5.0).alias(name)
            for name, value in numeric_features.items()
        ),
        *(
            value.cast("string").alias(name)
            for name, value in categorical_features.items()
        ),
    )


def with_feature_vector(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the numeric and string ``columns`` with a single ``features`` vector.

    Feature hashing needs no pass over the data and handles categories unseen in training. Null
    numeric values are imputed with 0 and get a missing-value indicator.
    """
    numeric_cols = [
        name for name, dtype in loans.select(*columns).dtypes if dtype != "string"
    ]
    flags = {f"{name}_missing": when(col(name).isNull(), 1.0) for name in numeric_cols}
    imputed = loans.withColumns(
        {**flags, **{name: zero_if_null(name) for name in numeric_cols}}
    )
    input_cols = [*columns, *flags]
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=input_cols, outputCol="features"
    )
    return hasher.transform(imputed).drop(*input_cols)
