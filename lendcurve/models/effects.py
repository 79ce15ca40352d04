"""Age-period-cohort model of collections, to separate weak underwriting from economic downturns.

A cohort's monthly collections are modelled as its advance multiplied by three effects:

* ``age``: the share of the advance that a typical cohort collects at that month on book;
* ``vintage``: the cohort's performance relative to a typical cohort (baseline 1);
* ``calendar``: the calendar month's performance relative to a typical month (baseline 1).

Because calendar month equals cohort plus age, a linear trend is not identifiable. The calendar
effects are therefore detrended, so they capture shocks and seasonality, while gradual change is
attributed to the vintages. A cohort or month with no collections has an effect of 0.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lendcurve.functions.dates import cohort_age, cohort_index, month_label, month_start

EFFECT_TYPES = ("age", "vintage", "calendar")

# Convergence is slow if an effect tends to 0 or infinity: the change at sweep n decays as 1/n^2.
_MAX_SWEEPS = 500_000
_TOLERANCE = 1e-10
_OUTPUT_SCHEMA = (
    "effect_type string, step int, effect double, cell_count bigint, collected double"
)


def collection_effects(grid: DataFrame, as_of: date) -> DataFrame:
    """Return one row per effect type and ``level``, fitted on the development grid up to ``as_of``.

    The ledger is already aggregated by cohort and age, so the size of the fit's input is bounded
    by the number of months covered.
    """
    age = col("months_on_book")
    cells = grid.where(age <= cohort_age(as_of)).select(
        age.alias("age"),
        cohort_index().alias("vintage"),
        (cohort_index() + age).alias("calendar"),
        col("cohort_total_advance").cast("double").alias("advance"),
        col("period_collections").cast("double").alias("cash"),
    )
    step = col("step")
    level = when(col("effect_type") == "age", step.cast("string")).otherwise(
        month_label(month_start(step))
    )
    effects = cells.groupBy().applyInPandas(_fit_effects, _OUTPUT_SCHEMA)
    return effects.select(
        "effect_type", level.alias("level"), "effect", "cell_count", "collected"
    )


def _fit_effects(cells: pd.DataFrame) -> pd.DataFrame:
    """Run iterative proportional fitting until each level's fitted and observed totals match."""
    cells = cells.sort_values(["vintage", "age"])
    levels, level_indices = {}, {}
    for factor in EFFECT_TYPES:
        totals = cells.groupby(factor)["cash"].agg(cell_count="size", collected="sum")
        levels[factor] = (
            totals.rename_axis("step").reset_index().assign(effect_type=factor)
        )
        level_indices[factor] = totals.index.get_indexer(cells[factor])

    effects = {factor: np.ones(len(levels[factor])) for factor in EFFECT_TYPES}
    fitted = cells["advance"].to_numpy()
    for _ in range(_MAX_SWEEPS):
        previous = fitted
        for factor in EFFECT_TYPES:
            expected = np.bincount(level_indices[factor], fitted)
            scale = levels[factor]["collected"].to_numpy() / np.where(
                expected > 0, expected, 1
            )
            effects[factor] *= scale
            fitted = fitted * scale[level_indices[factor]]
        if np.abs(fitted - previous).sum() <= _TOLERANCE * fitted.sum():
            break
    else:
        raise ArithmeticError(f"the effects did not converge in {_MAX_SWEEPS} sweeps")

    tables = {
        factor: levels[factor].assign(effect=effects[factor]) for factor in EFFECT_TYPES
    }
    if fitted.any():
        _normalize_effects(**tables)
    return pd.concat(tables.values())


def _normalize_effects(
    age: pd.DataFrame, vintage: pd.DataFrame, calendar: pd.DataFrame
) -> None:
    """Detrend ``calendar`` and centre it and ``vintage`` on 1, leaving fitted values unchanged."""
    positive = calendar[calendar["effect"] > 0]
    origin = np.average(positive["step"], weights=positive["collected"])
    if len(positive) > 1:
        trend = np.polyfit(
            positive["step"] - origin,
            np.log(positive["effect"]),
            1,
            w=np.sqrt(positive["collected"]),
        )[0]
        for table, steps in (
            (calendar, origin - calendar["step"]),
            (vintage, vintage["step"] - origin),
            (age, age["step"]),
        ):
            table["effect"] *= np.exp((trend * steps).clip(-300, 300))
    for table in (vintage, calendar):
        positive = table[table["effect"] > 0]
        geo_mean = np.exp(
            np.average(np.log(positive["effect"]), weights=positive["collected"])
        )
        table["effect"] /= geo_mean
        age["effect"] *= geo_mean
