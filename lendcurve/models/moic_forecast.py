"""Forecast each loan's 12-month MOIC from its contract and early repayment history."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expm1, lit, log1p, when

from lendcurve.functions.dates import cohort_age
from lendcurve.functions.money import zero_if_null, ratio, sum_or_zero
from lendcurve.models.features import (
    HORIZON,
    OPEN,
    TEST,
    TRAIN,
    build_origination_features,
    split_name,
)
from lendcurve.operators.loans import loan_totals
from lendcurve.sources.scratch import checkpoint_rows

# The last month on book whose payments may be used as features.
OBSERVED_MONTHS = 3

# Sentinel for missing features. It is below every real value, so a tree can split it off.
_MISSING_SENTINEL = -10.0
_LOANS_PER_TASK = 250_000


@dataclass(frozen=True)
class Forecast:
    """Per-loan forecasts, and mean absolute errors on the test set if it is not empty.

    ``baseline_error`` is the error from always predicting the training set's mean MOIC.
    """

    loans: DataFrame
    test_error: float | None
    baseline_error: float | None


def forecast_moic(
    cleaned: DataFrame, contracts: DataFrame, dealers: DataFrame, as_of: date
) -> Forecast:
    """Forecast month-12 MOIC from the training loans' collections between months 3 and 12.

    A random forest predicts this non-negative gain, which is added to the month-3 MOIC. The target
    is log-transformed to limit the influence of mistyped payments. Loans that have not yet reached
    month 3 get a null forecast.
    """
    features = build_origination_features(contracts, dealers)
    numeric_cols = [name for name, dtype in features.dtypes if dtype == "double"]
    input_cols = [
        "moic_1",
        "moic_2",
        "moic_3",
        "last_month_moic",
        "unpaid_share",
        "owed",
        *numeric_cols,
    ]
    loans = (
        _early_repayment_features(cleaned, as_of)
        .join(features.select("asset_id", *numeric_cols), "asset_id", "left")
        .withColumn("owed", col("contract_multiple") - col("moic_3"))
        .fillna(_MISSING_SENTINEL, input_cols)
    )
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    examples = assembler.transform(checkpoint_rows(loans))

    training = examples.filter(col("split_name") == TRAIN)
    train_count, train_mean = training.agg(count("*"), avg("moic_12")).first()
    if train_mean is None:
        scored = examples.withColumn("prediction", lit(0.0))
    else:
        log_gain = log1p(col("moic_12") - col("moic_3"))
        forest = RandomForestRegressor(
            numTrees=16,
            maxDepth=6,
            minInstancesPerNode=5,
            featureSubsetStrategy="0.6",
            seed=1,
        )
        # The forest samples by row position, so fix the partitioning and order for reproducibility.
        partitioned = training.repartition(
            train_count // _LOANS_PER_TASK + 1, "asset_id"
        )
        partitioned = partitioned.sortWithinPartitions("asset_id").withColumn(
            "label", log_gain
        )
        scored = forest.fit(partitioned).transform(examples)

    predicted = col("moic_3") + expm1("prediction")
    forecasts = scored.select(
        "asset_id",
        "cohort",
        "split_name",
        "moic_3",
        "moic_12",
        when(cohort_age(as_of) >= OBSERVED_MONTHS, predicted).alias(
            "predicted_moic_12"
        ),
    )
    errors = (
        avg(F.abs(col("moic_12") - prediction))
        for prediction in (col("predicted_moic_12"), lit(train_mean))
    )
    return Forecast(
        forecasts, *forecasts.filter(col("split_name") == TEST).agg(*errors).first()
    )


def _early_repayment_features(cleaned: DataFrame, as_of: date) -> DataFrame:
    """Compute each loan's MOIC in the observed months and, unless it is open, at the horizon."""
    month = col("months_on_book")
    observed = month <= OBSERVED_MONTHS

    def sum_payments_through(cutoff: int) -> Column:
        return sum_or_zero(when(month <= cutoff, col("payment_amount"))).alias(
            f"moic_{cutoff}"
        )

    ages = (*range(1, OBSERVED_MONTHS + 1), HORIZON)
    unpaid = ratio(
        count_if(observed & (col("payment_amount") == 0)), count_if(observed)
    )
    loans = loan_totals(
        cleaned,
        *map(sum_payments_through, ages),
        zero_if_null(unpaid).alias("unpaid_share"),
    )
    multiples = loans.select(
        "asset_id",
        "cohort",
        split_name(as_of).alias("split_name"),
        "unpaid_share",
        *(ratio(f"moic_{age}", "total_advance").alias(f"moic_{age}") for age in ages),
    )
    return multiples.withColumns(
        {
            "last_month_moic": col("moic_3") - col("moic_2"),
            "moic_12": when(col("split_name") != OPEN, col("moic_12")),
        }
    )
