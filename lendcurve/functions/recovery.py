"""Column expressions for recovery status and months to breakeven and target."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lendcurve.policy import Policy

# Recovery statuses, from best to worst.
BEYOND_TARGET = "Beyond target"
RECOVERED = "Recovered"
BELOW_BREAKEVEN = "Below breakeven"


def reaches_multiple(collected: str, advance: str, multiple: Decimal) -> Column:
    """Check whether collections reach ``multiple`` times the advance; false if either is null.

    Compares amounts rather than their ratio, so a loan exactly at the threshold always qualifies.
    """
    return coalesce(col(collected) >= col(advance) * lit(multiple), lit(False))


def recovery_status(collected: str, advance: str, policy: Policy) -> Column:
    """Label collections by the highest threshold that they reach."""
    return (
        when(reaches_multiple(collected, advance, policy.target), BEYOND_TARGET)
        .when(reaches_multiple(collected, advance, policy.breakeven), RECOVERED)
        .otherwise(BELOW_BREAKEVEN)
    )


def crossing_months(advance: str, policy: Policy) -> list[Column]:
    """Build aggregates for the first months on book in which a curve hits breakeven and target."""
    thresholds = {
        "months_to_breakeven": policy.breakeven,
        "months_to_target_1_3x": policy.target,
    }
    month = col("months_on_book")
    return [
        F.min(
            when(reaches_multiple("cumulative_collections", advance, level), month)
        ).alias(name)
        for name, level in thresholds.items()
    ]
