"""Loan-level dispersion within cohorts: largest shortfalls, MOIC quantiles and concentration.

Cohort sizes can be heavily skewed, so these operators avoid sorting a whole cohort in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    min_by,
    row_number,
    when,
)

from lendcurve.functions.money import TOTAL_TYPE, ratio, total
from lendcurve.operators.frames import with_pushdown_barrier
from lendcurve.operators.ordering import OrderedGroups

QUANTILES = {
    "p10_moic": 0.1,
    "p25_moic": 0.25,
    "median_moic": 0.5,
    "p75_moic": 0.75,
    "p90_moic": 0.9,
}


def with_cohort_rank(loans: DataFrame, *order: Column | str) -> DataFrame:
    """Add the 1-based in-cohort rank (``place``) and ``loan_count``, breaking ties by ``asset_id``."""
    ordered = OrderedGroups(loans, ["cohort"], [*order, "asset_id"]).number("place")
    cohort_sizes = ordered.source.groupBy("cohort").agg(count("*").alias("loan_count"))
    return ordered.rows.join(broadcast(cohort_sizes), "cohort")


def is_in_top_fraction(num_buckets: int) -> Column:
    """Check whether a ranked loan is in the top ``ceil(loan_count / num_buckets)`` of its cohort."""
    return (col("place") - 1) * num_buckets < col("loan_count")


def top_shortfalls(loans: DataFrame, per_cohort: int = 20) -> DataFrame:
    """Return the loans with the largest unrecovered advance in each cohort.

    Spark applies the rank filter within each input partition before the shuffle, so the final
    window processes only each partition's top candidates.
    """
    shortfall = (
        (col("total_advance") - col("collected")).cast(TOTAL_TYPE).alias("shortfall")
    )
    shortfalls = with_pushdown_barrier(
        loans.select("cohort", "asset_id", shortfall, "last_payment_date")
    )
    shortfalls = shortfalls.filter(col("shortfall") > 0)
    totals = shortfalls.groupBy("cohort").agg(
        total("shortfall").alias("cohort_shortfall")
    )
    rank_window = Window.partitionBy("cohort").orderBy(desc("shortfall"), "asset_id")
    return (
        shortfalls.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= per_cohort)
        .join(broadcast(totals), "cohort")
        .select(
            "cohort",
            "rank_no",
            "asset_id",
            "shortfall",
            ratio("shortfall", "cohort_shortfall").alias("shortfall_share"),
            "last_payment_date",
        )
    )


def moic_distribution(loans: DataFrame) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of loan-level MOIC per cohort."""

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (col("loan_count") - 1)
        lower, upper = (
            F.max(when(col("place") - 1 == round_fn(position), col("moic")))
            for round_fn in (floor, ceil)
        )
        return lower + (position - floor(position)) * (upper - lower)

    ranked = with_cohort_rank(
        loans.select("cohort", "asset_id", "moic", "payment_count"), "moic"
    )
    return ranked.groupBy("cohort", "loan_count").agg(
        count_if(col("payment_count") == 0).alias("never_paid_loans"),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in QUANTILES.items()
        ),
        avg("moic").alias("mean_moic"),
    )


def cohort_concentration(loans: DataFrame) -> DataFrame:
    """Compute the share of each cohort's collections from its top loan and top decile of loans."""
    is_top = col("place") == 1

    def sum_if(column: str, condition: Column) -> Column:
        return total(when(condition, col(column)))

    amounts = loans.select("cohort", "asset_id", "collected", "total_advance")
    return (
        with_cohort_rank(amounts, desc("collected"))
        .groupBy("cohort", "loan_count")
        .agg(
            min_by("asset_id", "place").alias("top_asset_id"),
            ratio(sum_if("collected", is_top), total("collected")).alias(
                "top_loan_share"
            ),
            ratio(
                sum_if("collected", is_in_top_fraction(10)), total("collected")
            ).alias("top_tenth_share"),
            ratio(sum_if("collected", ~is_top), sum_if("total_advance", ~is_top)).alias(
                "moic_without_top"
            ),
        )
    )
