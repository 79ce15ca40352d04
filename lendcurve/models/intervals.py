"""Bootstrap confidence intervals for each cohort's MOIC.

Sampling with replacement would need all of a cohort's loans in one partition. The Poisson bootstrap
instead gives each loan a Poisson(1) weight in each resample, derived independently from a hash of
its id (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012). Each task
computes partial sums for all resamples at once, and only those sums are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    percentile,
    xxhash64,
)

from lendcurve.functions.money import ratio, total

# Amounts are split into four digits in this base, so sums are exact and order-independent.
_BASE = 10**7
_DIGIT_COLUMNS = [
    f"{amount}_{place}"
    for amount in ("collected", "total_advance")
    for place in range(4)
]
_LOAN_BATCH_SIZE = 256

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
# Inverse CDF table mapping each 16-bit random number to a Poisson(1) weight.
_POISSON_WEIGHT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def moic_intervals(
    loans: DataFrame, confidence: float = 0.95, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Return each cohort's MOIC and percentile interval, regardless of partitioning or order."""
    encoded = loans.select(
        "cohort",
        xxhash64(lit(seed), "asset_id").alias("key"),
        *map(_extract_digit, _DIGIT_COLUMNS),
    )
    partial_sums = encoded.sortWithinPartitions("cohort").mapInArrow(
        partial(_resampled_sums, resamples=resamples),
        "cohort string, resample long, "
        + ", ".join(f"{name} long" for name in _DIGIT_COLUMNS),
    )
    # An empty resample has a null MOIC, which the percentile ignores.
    moic = ratio(
        _combine_digit_sums("collected"), _combine_digit_sums("total_advance")
    ).alias("multiple")
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    bounds = (
        partial_sums.groupBy("cohort", "resample")
        .agg(moic)
        .groupBy("cohort")
        .agg(percentile("multiple", quantiles).alias("bounds"))
    )
    cohorts = loans.groupBy("cohort").agg(
        count("*").alias("loan_count"),
        ratio(total("collected"), total("total_advance")).alias("moic"),
        F.min("moic").alias("lowest"),
        F.max("moic").alias("highest"),
    )

    def clip_bound(index: int) -> Column:
        return least(
            greatest(coalesce(col("bounds")[index], "moic"), "lowest"), "highest"
        )

    return cohorts.join(broadcast(bounds), "cohort").select(
        "cohort",
        "loan_count",
        "moic",
        clip_bound(0).alias("moic_low"),
        clip_bound(1).alias("moic_high"),
    )


def _extract_digit(name: str) -> Column:
    amount_col, _, place = name.rpartition("_")
    units_sql = (
        f"CAST({amount_col} * 10000 AS DECIMAL(28, 0)) % {_BASE ** (int(place) + 1)}"
    )
    return expr(f"({units_sql}) div {_BASE ** int(place)}").alias(name)


def _combine_digit_sums(amount_col: str) -> Column:
    return sum(
        F.sum(f"{amount_col}_{place}") * float(_BASE**place) for place in range(4)
    )


def _resampled_sums(
    batches: Iterator[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield weighted digit sums per cohort and resample. The input must be sorted by cohort."""
    for cohort, group in groupby(
        _iter_cohort_batches(batches), lambda batch: batch["cohort"][0].as_py()
    ):
        sums = np.zeros((len(_DIGIT_COLUMNS), resamples), np.int64)
        for batch in group:
            digits = np.array([batch[name] for name in _DIGIT_COLUMNS], float)
            sums += (
                digits @ _poisson_weights(batch["key"].to_numpy(), resamples)
            ).astype(np.int64)
        columns = [pa.repeat(cohort, resamples), np.arange(resamples), *sums]
        yield pa.record_batch(columns, names=["cohort", "resample", *_DIGIT_COLUMNS])


def _iter_cohort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["cohort"]).run_ends.to_pylist()
        for start, end in pairwise(
            sorted({*run_ends, *range(0, len(batch), _LOAN_BATCH_SIZE)})
        ):
            yield batch[start:end]


def _poisson_weights(keys: np.ndarray, resamples: int) -> np.ndarray:
    """Generate Poisson weights by loan and resample, four per output of the loan's SplitMix64."""
    steps = np.arange(1, resamples // 4 + 2, dtype=np.uint64)
    state = keys.view(np.uint64)[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return _POISSON_WEIGHT_LOOKUP[(state ^ state >> 31).view(np.uint16)[:, :resamples]]
