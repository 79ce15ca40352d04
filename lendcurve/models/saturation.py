"""Saturation curves that estimate the ceiling and speed of each group's recovery.

The model is ``ceiling * (1 - exp(-speed * (months_on_book + 0.5)))``. For a given speed the best
ceiling has a closed form, so the least-squares fit is a grid search over speed alone.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, pandas_udf, struct

CEILING_RANGE = (0.0, 3.0)
SPEED_RANGE = (0.01, 3.0)

# A grid search in 2% steps locates the minimum; each refinement then shrinks the step eightfold.
_SWEEP_POINTS = 288
_REFINEMENTS = 3


def fit_saturation(
    curves: DataFrame, keys: Sequence[str], min_points: int = 6
) -> DataFrame:
    """Fit ``cumulative_moic`` for every curve with at least ``min_points`` months on book."""
    fit_udf = pandas_udf(_fit_batch, "ceiling_moic double, speed double, rmse double")
    points = collect_list(struct("months_on_book", "cumulative_moic"))
    return (
        curves.groupBy(*keys)
        .agg(count("*").cast("int").alias("point_count"), points.alias("points"))
        .where(col("point_count") >= min_points)
        .withColumn("fit", fit_udf("points.months_on_book", "points.cumulative_moic"))
        .select(*keys, "point_count", "fit.*")
    )


def _fit_batch(months: pd.Series, multiples: pd.Series) -> pd.DataFrame:
    """Fit a batch of curves, vectorized over matrices of shape (curves, months)."""
    indices = np.repeat(np.arange(len(months)), months.map(len)), np.concatenate(
        months.tolist()
    )
    observed = np.zeros((len(months), indices[1].max() + 1))
    values = np.zeros_like(observed)
    observed[indices], values[indices] = 1, np.concatenate(multiples.tolist())
    ages = np.arange(observed.shape[1]) + 0.5

    def unit_curve(speeds: np.ndarray) -> np.ndarray:
        return -np.expm1(-speeds[..., None] * ages)

    def select_best(
        speeds: np.ndarray, sum_xy: np.ndarray, sum_xx: np.ndarray
    ) -> list[np.ndarray]:
        ceilings = (sum_xy / sum_xx).clip(*CEILING_RANGE)
        best = np.argmin(
            ceilings * (ceilings * sum_xx - 2 * sum_xy), axis=1, keepdims=True
        )
        return [
            np.take_along_axis(candidates, best, axis=1)
            for candidates in (ceilings, speeds)
        ]

    grid = np.geomspace(*SPEED_RANGE, _SWEEP_POINTS)
    ceiling, speed = select_best(
        grid[None], values @ unit_curve(grid).T, observed @ unit_curve(grid).T ** 2
    )
    for refinement in range(_REFINEMENTS):
        steps = (grid[1] / grid[0]) ** (np.linspace(-1, 1, 17) / 8**refinement)
        fine_grid = (speed * steps).clip(*SPEED_RANGE)
        basis = unit_curve(fine_grid) * observed[:, None]
        ceiling, speed = select_best(
            fine_grid, (basis * values[:, None]).sum(2), (basis**2).sum(2)
        )

    residuals = ceiling * unit_curve(speed[:, 0]) * observed - values
    rmse = np.sqrt((residuals**2).sum(axis=1) / observed.sum(axis=1))
    return pd.DataFrame(
        {"ceiling_moic": ceiling[:, 0], "speed": speed[:, 0], "rmse": rmse}
    )
