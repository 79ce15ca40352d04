"""Deterministic loan sampling, stratified by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from lendcurve.functions.money import ratio
from lendcurve.operators.dispersion import is_in_top_fraction, with_cohort_rank
from lendcurve.operators.joins import filter_by_keys


def draw_loans(loans: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Sample one in ``one_in`` of each cohort's loans, rounded up, without replacement.

    Loans are ordered by a seeded hash of their ID, so the sample is independent of the ledger's
    storage layout. ``draw_no`` follows ID order, and ``weight`` is the cohort size divided by its
    sample size.
    """
    sort_key = xxhash64(lit(seed), "asset_id").alias("ticket")
    sampled = (
        with_cohort_rank(loans.select("cohort", "asset_id", sort_key), "ticket")
        .filter(is_in_top_fraction(one_in))
        .select("cohort", "asset_id", col("loan_count").alias("population"))
    )
    return with_cohort_rank(sampled).select(
        "cohort",
        col("place").alias("draw_no"),
        "asset_id",
        ratio("population", "loan_count").alias("weight"),
    )


def filter_by_loans(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Return all raw rows for the given loans, including duplicate and invalid rows."""
    asset_ids = loans.select("asset_id")
    return filter_by_keys(ledger, asset_ids, asset_ids.count())
