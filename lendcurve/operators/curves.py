"""Vintage curves: the share of each monthly cohort's advance recovered by each month on book.

Payments are attributed to the cohort of their own row, and advances to the cohort of the loan's
first row. A cohort can therefore have collections but no advance, in which case its MOIC is null.

Years have four digits, so there are at most 120,000 cohorts regardless of ledger size.
That bound is why cohort-level tables are broadcast throughout the library.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, explode, lit, when

from lendcurve.functions.dates import month_index, month_label, months_on_book
from lendcurve.functions.money import ratio, total
from lendcurve.functions.text import quoted
from lendcurve.operators.cleaning import positive_payments
from lendcurve.operators.frames import with_pushdown_barrier
from lendcurve.operators.loans import first_terms_aggregates
from lendcurve.operators.series import fill_gaps, running_total

CURVE_KEY = ("cohort", "months_on_book")

_LOAN_COLUMNS = ("row_seq", "asset_id", "origination_date", "total_advance")


class CurveInputs(NamedTuple):
    """Vintage curve inputs: period collections (numerator) and cohort advances (denominator)."""

    collections: DataFrame
    cohorts: DataFrame


def cohort_advances(loans: DataFrame) -> DataFrame:
    """Return the loan count and total advance per cohort, including loans with no payments."""
    return loans.groupBy("cohort").agg(
        count("*").alias("asset_count"),
        total("total_advance").alias("cohort_total_advance"),
    )


def period_collections(cleaned: DataFrame) -> DataFrame:
    """Sum positive payments by cohort and month on book, omitting months with none."""
    by_month = positive_payments(cleaned).groupBy(*CURVE_KEY)
    return by_month.agg(total("payment_amount").alias("period_collections"))


def curve_entries(validated: DataFrame) -> DataFrame:
    """Explode each valid row into a loan terms entry and, if its amount is positive, a payment entry.

    A loan's terms entries are mostly duplicates. Deduplicating after this step collapses them
    map-side, so only the payments are shuffled in full.
    """
    payment_flags = when(col("payment_amount") > 0, lit([False, True])).otherwise(
        lit([False])
    )
    payment_columns = {
        name: when(col("_is_payment"), col(quoted(name)))
        for name in validated.columns
        if name not in _LOAN_COLUMNS
    }
    is_payment = explode(when(col("exclusion_reason").isNull(), payment_flags))
    entries = validated.withColumn("_is_payment", is_payment).withColumns(
        payment_columns
    )
    return entries.drop("_is_payment", "exclusion_reason")


def cohort_totals(entries: DataFrame) -> DataFrame:
    """Compute `cohort_advances` and `period_collections` as one small table in a single pass.

    ``entries`` must be `curve_entries` output with payments deduplicated. Use `split_totals` to
    separate the result.
    """
    # Group terms entries by loan, and payment entries by origination month and months on book.
    is_payment = col("payment_date").isNotNull()
    groups = entries.groupBy(
        when(~is_payment, col("asset_id")).alias("asset_id"),
        when(is_payment, month_index("origination_date")),
        months_on_book("origination_date", "payment_date").alias("months_on_book"),
    ).agg(*first_terms_aggregates(), total("payment_amount").alias("cash"))
    cohort = month_label("origination_date")
    is_loan = col("asset_id").isNotNull()
    totals = groups.groupBy(cohort.alias("cohort"), "months_on_book").agg(
        count_if(is_loan).alias("asset_count"),
        total(when(is_loan, col("total_advance"))).alias("cohort_total_advance"),
        total("cash").alias("period_collections"),
    )
    return with_pushdown_barrier(totals)


def split_totals(totals: DataFrame) -> CurveInputs:
    """Split `cohort_totals` output into period collections and cohort advances."""
    return CurveInputs(
        totals.select(*CURVE_KEY, "period_collections").dropna(),
        totals.select("cohort", "asset_count", "cohort_total_advance").dropna(),
    )


def paying_range(collections: DataFrame) -> DataFrame:
    """Return each cohort's first and last month on book with collections."""
    return collections.groupBy("cohort").agg(
        F.min("months_on_book").alias("first_mob"),
        F.max("months_on_book").alias("last_mob"),
    )


def fill_collection_gaps(collections: DataFrame) -> DataFrame:
    """Fill missing months in each cohort's paying range so its curve stays flat across gaps."""
    return fill_gaps(collections, ["cohort"], "months_on_book", ["period_collections"])


def with_cumulative_collections(points: DataFrame) -> DataFrame:
    """Add a running total of collections per cohort."""
    cumulative = running_total("period_collections", ["cohort"], "months_on_book")
    return points.withColumn("cumulative_collections", cumulative)


def with_cohort_advance(points: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Add the cohort's advance to each point; null for a cohort without loans."""
    advances = cohorts.select("cohort", "cohort_total_advance")
    return points.join(broadcast(advances), "cohort", "left")


def vintage_curves(collections: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Build gap-filled curves with exact amounts and payment, cumulative and net MOIC."""
    points = with_cumulative_collections(fill_collection_gaps(collections))
    cumulative_moic = ratio("cumulative_collections", "cohort_total_advance")
    return with_cohort_advance(points, cohorts).select(
        *CURVE_KEY,
        "period_collections",
        "cohort_total_advance",
        ratio("period_collections", "cohort_total_advance").alias("payment_moic"),
        "cumulative_collections",
        cumulative_moic.alias("cumulative_moic"),
        (cumulative_moic - 1).alias("net_moic"),
    )
