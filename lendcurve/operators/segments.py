"""Portfolio recovery by calendar month, sales segment, borrower history and loan age."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    grouping_id,
    least,
    lit,
    lower,
    min_by,
    product,
    sequence,
    trim,
    when,
    year,
)

from lendcurve.functions.dates import (
    cohort_age,
    cohort_index,
    cohort_year,
    month_label,
    month_start,
)
from lendcurve.functions.money import (
    TOTAL_TYPE,
    zero_if_null,
    ratio,
    total,
    sum_or_zero,
)
from lendcurve.functions.recovery import reaches_multiple, recovery_status
from lendcurve.operators.frames import union_all
from lendcurve.operators.loans import loan_totals
from lendcurve.operators.ordering import OrderedGroups
from lendcurve.operators.series import fill_gaps, running_total, cumulative_window
from lendcurve.policy import DEFAULT_POLICY, Policy


def _recovery_aggregates() -> list[Column]:
    advance = total("total_advance")
    collected = total("collected")
    return [
        advance.alias("total_advance"),
        collected.alias("collected"),
        ratio(collected, advance).alias("moic"),
    ]


def _or_unknown(text: Column) -> Column:
    return when(text != "", text).otherwise("unknown")


def calendar_cash_flow(collections: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute advances, collections and the cumulative net position for each calendar month."""
    outflows = cohorts.withColumn("month", cohort_index())
    inflows = collections.withColumn("month", cohort_index() + col("months_on_book"))
    aggregates = {
        "new_loans": zero_if_null(F.sum("asset_count")),
        "advanced": sum_or_zero("cohort_total_advance"),
        "collected": sum_or_zero("period_collections"),
    }
    monthly_totals = (
        union_all([outflows, inflows])
        .groupBy("month")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    advanced, collected = (
        running_total(name, [], "month") for name in ("advanced", "collected")
    )
    return fill_gaps(monthly_totals, [], "month", list(aggregates)).select(
        month_label(month_start(col("month"))).alias("calendar_month"),
        *aggregates,
        (collected - advanced).cast(TOTAL_TYPE).alias("net_position"),
        ratio(collected, advanced).alias("recovery_rate"),
    )


def collection_rates(cleaned: DataFrame) -> DataFrame:
    """Compare each cohort's collections with the amount owed, for loans where it is known.

    The amount owed is the first positive ``total_emi`` in a loan's rows. Overpayment on one loan
    does not offset the outstanding balance of other loans.
    """
    first_positive_emi = min_by("total_emi", when(col("total_emi") > 0, col("row_seq")))
    owed = col("owed")

    def sum_for_priced_loans(column: str) -> Column:
        return total(when(owed.isNotNull(), col(column)))

    balance = owed - col("collected")
    return (
        loan_totals(cleaned, first_positive_emi.alias("owed"))
        .groupBy("cohort")
        .agg(
            F.count(owed).alias("priced_loans"),
            count_if(owed.isNull()).alias("unpriced_loans"),
            sum_or_zero(owed).alias("total_owed"),
            sum_or_zero(when(balance > 0, balance)).alias("outstanding"),
            count_if(balance <= 0).alias("paid_off_loans"),
            ratio(total(owed), sum_for_priced_loans("total_advance")).alias(
                "contract_moic"
            ),
            ratio(sum_for_priced_loans("collected"), total(owed)).alias(
                "collection_rate"
            ),
        )
    )


def segment_recovery(
    loans: DataFrame,
    contracts: DataFrame,
    dealers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute recovery by vintage year, territory, channel and device tier, with all subtotals.

    Loans are pre-aggregated by dealer before the dealer join and the cube. This avoids join skew
    from large dealers and expanding loan-level rows into sixteen grouping sets.
    """
    dimensions = ["vintage_year", "territory", "channel", "device_tier"]
    is_recovered = reaches_multiple("collected", "total_advance", policy.breakeven)
    dealer_totals = (
        loans.join(
            contracts.select("asset_id", "dealer_id", "device_tier"), "asset_id", "left"
        )
        .groupBy(
            cohort_year().alias("vintage_year"),
            "dealer_id",
            _or_unknown(lower(trim("device_tier"))).alias("device_tier"),
        )
        .agg(
            F.count("*").alias("loan_count"),
            count_if(is_recovered).alias("recovered_loans"),
            *_recovery_aggregates(),
        )
    )
    segments = (
        dealer_totals.join(dealers, "dealer_id", "left")
        .withColumns(
            {name: _or_unknown(col(name)) for name in ("territory", "channel")}
        )
        .cube(*dimensions)
        .agg(
            F.sum("loan_count").alias("loan_count"),
            F.sum("recovered_loans").alias("recovered_loans"),
            *_recovery_aggregates(),
            grouping_id().cast("int").alias("rolled_up"),
        )
    )
    return segments.select("rolled_up", *segments.columns[:-1])


def repeat_borrower_recovery(
    loans: DataFrame,
    contracts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    max_loan_no: int = 4,
) -> DataFrame:
    """Compute recovery by the borrower's loan sequence number and previous loan status.

    Sequence numbers are capped at ``max_loan_no``, so that bucket includes all later loans.
    """
    borrowers = contracts.select("asset_id", "borrower_id").filter(
        col("borrower_id").isNotNull()
    )
    borrower_loans = loans.join(borrowers, "asset_id").select(
        "borrower_id",
        "origination_date",
        "asset_id",
        "total_advance",
        "collected",
        recovery_status("collected", "total_advance", policy).alias("status"),
    )
    history = OrderedGroups(
        borrower_loans, ["borrower_id"], ["origination_date", "asset_id"]
    )
    return (
        history.number("place")
        .previous("before", "status")
        .rows.groupBy(
            year("origination_date").alias("vintage_year"),
            least("place", lit(max_loan_no)).cast("int").alias("loan_no"),
            coalesce("before.status", lit("none")).alias("previous_status"),
        )
        .agg(F.count("*").alias("loan_count"), *_recovery_aggregates())
    )


def breakeven_survival(
    recovery: DataFrame, as_of: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the cumulative breakeven share by vintage year and loan age using Kaplan-Meier.

    Loans that have not broken even by ``as_of`` are right-censored at their age on that date, so
    recent loans do not bias later months downward.
    """
    age = least(cohort_age(as_of), lit(policy.max_mob))
    exits = (
        recovery.filter(age >= 0)
        .groupBy(
            cohort_year().alias("vintage_year"),
            least("months_to_breakeven", age).alias("exit_month"),
        )
        .agg(
            F.count("*").alias("loans"),
            count_if(col("months_to_breakeven") <= age).alias("recovered"),
        )
    )

    def sum_exits(count: Column) -> Column:
        return F.sum(
            when(col("months_on_book") == col("exit_month"), count).otherwise(0)
        )

    life_table = (
        exits.withColumn("months_on_book", explode(sequence(lit(0), "exit_month")))
        .groupBy("vintage_year", "months_on_book")
        .agg(
            F.sum("loans").alias("at_risk"),
            sum_exits(col("recovered")).alias("broke_even"),
            sum_exits(col("loans") - col("recovered")).alias("censored"),
        )
    )
    survival_prob = product(1 - ratio("broke_even", "at_risk"))
    return life_table.withColumn(
        "breakeven_share",
        1 - survival_prob.over(cumulative_window(["vintage_year"], "months_on_book")),
    )
