"""Ledger data quality audits: cleaning results and anomalies in rows that passed validation."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    explode,
    floor,
    greatest,
    lag,
    lit,
    min_by,
    row_number,
    sequence,
    stack,
    struct,
    when,
)

from lendcurve.functions.dates import (
    timestamp_ntz_literal,
    month_label,
    parse_date,
    seconds_between,
)
from lendcurve.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    has_dash,
    zero_if_null,
    parse_money,
    total,
    sum_or_zero,
)
from lendcurve.operators.cleaning import (
    filter_rows_with_asset_id,
    positive_payments,
    with_cohort,
)
from lendcurve.operators.frames import union_all
from lendcurve.operators.rules import exclusion_reason, validation_rules
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.schema import DATE_COLUMNS, MONEY_COLUMNS

# Reconciliation buckets for a ledger row's payment amount, in order of precedence.
CASH_BUCKETS = (
    "duplicate",
    "excluded",
    "unpaid",
    "cohort without advance",
    "no loan id",
    "other cohort",
    "matched",
)


def cleaning_profile(validated: DataFrame) -> DataFrame:
    """Return a one-row breakdown of raw rows into duplicate, excluded and cleaned counts."""
    is_valid = col("exclusion_reason").isNull()
    loan_cohorts = (
        with_cohort(validated)
        .groupBy("asset_id", "cohort")
        .agg(
            F.sum("copies").alias("raw"),
            count_if(~is_valid).alias("excluded"),
            count_if(is_valid).alias("cleaned"),
        )
    )
    raw, excluded, cleaned = (
        zero_if_null(F.sum(name)) for name in ("raw", "excluded", "cleaned")
    )
    has_cleaned_rows = col("cleaned") > 0
    return loan_cohorts.agg(
        raw.alias("raw_rows"),
        (raw - excluded - cleaned).alias("duplicate_rows"),
        excluded.alias("excluded_rows"),
        cleaned.alias("cleaned_rows"),
        count_distinct(when(has_cleaned_rows, col("cohort"))).alias("cohort_count"),
        count_distinct(when(has_cleaned_rows, col("asset_id"))).alias("asset_count"),
    )


def exclusion_breakdown(excluded: DataFrame) -> DataFrame:
    """Count quarantined rows by exclusion reason (at most six), ranked by descending frequency."""
    counts = excluded.groupBy("exclusion_reason").agg(count("*").alias("row_count"))
    rank_window = Window.orderBy(desc("row_count"), "exclusion_reason")
    return counts.withColumn("rank_no", row_number().over(rank_window))


def rule_overlap(deduplicated: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count rows and loans and sum payments per combination of failed rules, ignoring priority."""
    failure_flags = {rule.name: rule.fails for rule in validation_rules(policy)}
    return (
        deduplicated.withColumns(failure_flags)
        .groupBy(*failure_flags)
        .agg(
            count("*").alias("row_count"),
            count_distinct("asset_id").alias("loan_count"),
            sum_or_zero("payment_amount").alias("payment_total"),
        )
    )


def field_parse_audit(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Summarize parse outcomes for each date and money field of a raw ledger.

    Raw values are counted first, so each distinct value of a field is parsed only once.
    """
    text = col("text")
    value_counts = (
        ledger.unpivot([], [*DATE_COLUMNS, *MONEY_COLUMNS], "field_name", "text")
        .groupBy("field_name", "text")
        .agg(count("*").alias("uses"))
    )
    is_money = col("field_name").isin(*MONEY_COLUMNS)
    parsed = value_counts.withColumns(
        {
            "amount": when(is_money, parse_money(text)),
            "date": when(~is_money, parse_date(text, policy.extra_date_formats)),
        }
    )
    outcome = (
        when(text.isNull() | (text == ""), "missing")
        .when(col("amount").isNull() & col("date").isNull(), "unreadable")
        .when(col("amount") == 0, "zero")
        .when(is_money & has_dash(text), "dash dropped")
        .otherwise("parsed")
    )
    frequency_order = when(text.isNotNull(), struct(-col("uses"), text))
    return parsed.groupBy("field_name", outcome.alias("outcome")).agg(
        F.sum("uses").alias("row_count"),
        count(text).alias("distinct_texts"),
        min_by(text, frequency_order).alias("commonest_text"),
    )


def loan_term_conflicts(cleaned: DataFrame) -> DataFrame:
    """Find loans with conflicting origination dates, advances or amounts owed.

    Each loan's rows are first aggregated to its few distinct combinations of terms. Grouping sets
    then count these per value of each term, so one final aggregation yields the distinct counts,
    the most common advance and the collections outside the loan's cohort.
    """
    terms = ["origination_date", "total_advance", "total_emi", "cohort"]
    term_versions = (
        filter_rows_with_asset_id(cleaned)
        .groupBy("asset_id", *terms)
        .agg(
            count("*").alias("uses"),
            F.min("row_seq").alias("first_use"),
            total("payment_amount").alias("cash"),
        )
    )
    by_value = term_versions.groupingSets(
        [["asset_id", term] for term in terms], "asset_id", *terms
    )
    value_stats = by_value.agg(
        F.sum("uses").alias("uses"),
        F.min("first_use").alias("first_use"),
        total("cash").alias("cash"),
    )

    def when_not_null(term: str, value: Column) -> Column:
        return when(col(term).isNotNull(), value)

    first_row_seq = col("first_use")
    frequency_order = struct(-col("uses"), "total_advance")
    loan_cohort_cash = min_by("cash", when_not_null("cohort", first_row_seq))
    loans = value_stats.groupBy("asset_id").agg(
        count("origination_date").alias("origination_dates"),
        count("total_advance").alias("advances"),
        count("total_emi").alias("emis"),
        count("cohort").alias("cohorts"),
        min_by("total_advance", when_not_null("total_advance", first_row_seq)).alias(
            "used_advance"
        ),
        F.min(when_not_null("total_advance", frequency_order))["total_advance"].alias(
            "commonest_advance"
        ),
        (total(when_not_null("cohort", col("cash"))) - loan_cohort_cash)
        .cast(TOTAL_TYPE)
        .alias("stray_collections"),
    )
    return loans.filter(greatest("origination_dates", "advances", "emis") > 1)


def cash_reconciliation(validated: DataFrame) -> DataFrame:
    """Count each raw row and its payment in exactly one of `CASH_BUCKETS`, keeping empty buckets."""
    is_valid = col("exclusion_reason").isNull()
    duplicate_count = col("copies") - 1
    # This yields at most two rows per loan and cohort, so the per-loan window stays small.
    groups = validated.groupBy(
        "asset_id",
        when(is_valid, month_label("origination_date")).alias("cohort"),
        (zero_if_null("payment_amount") == 0).alias("unpaid"),
    ).agg(
        F.min(when(is_valid, col("row_seq"))).alias("first_row_seq"),
        count("*").alias("rows"),
        total("payment_amount").alias("cash"),
        F.sum(duplicate_count).alias("repeated_rows"),
        total(when(duplicate_count > 0, col("payment_amount") * duplicate_count)).alias(
            "repeated_cash"
        ),
    )
    loan_cohort = min_by("cohort", "first_row_seq").over(Window.partitionBy("asset_id"))
    in_loan_cohort = when(col("asset_id").isNotNull(), col("cohort") == loan_cohort)
    sums = [
        F.sum(name).alias(name)
        for name in ("rows", "cash", "repeated_rows", "repeated_cash")
    ]
    subtotals = (
        groups.withColumn("at_home", in_loan_cohort)
        .groupBy("cohort", "unpaid", "at_home")
        .agg(*sums)
    )

    duplicate, excluded, unpaid, no_advance, no_loan_id, other_cohort, matched = (
        CASH_BUCKETS
    )
    bucket = (
        when(col("cohort").isNull(), excluded)
        .when(col("unpaid"), unpaid)
        .when(count_if("at_home").over(Window.partitionBy("cohort")) == 0, no_advance)
        .when(col("at_home").isNull(), no_loan_id)
        .when(~col("at_home"), other_cohort)
        .otherwise(matched)
    )
    entries = subtotals.withColumn("bucket", bucket).select(
        stack(
            lit(2),
            "bucket",
            "rows",
            "cash",
            lit(duplicate),
            "repeated_rows",
            "repeated_cash",
        ).alias("bucket", "rows", "cash")
    )
    bucket_names = explode(lit(list(CASH_BUCKETS))).alias("bucket")
    return (
        union_all(
            [
                entries,
                validated.sparkSession.range(1, numPartitions=1).select(bucket_names),
            ]
        )
        .groupBy("bucket")
        .agg(
            zero_if_null(F.sum("rows")).alias("row_count"),
            sum_or_zero("cash").alias("payment_total"),
        )
    )


def contract_reconciliation(
    parsed: DataFrame,
    contracts: DataFrame,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find loans with discrepancies between the ledger and the signed contracts.

    Duplicates cannot change a loan's first valid row, so the ledger is aggregated by loan without
    deduplicating first. A contract signed after ``as_of`` is not expected in the ledger.
    """
    ledger_terms = (
        filter_rows_with_asset_id(parsed)
        .withColumn(
            "valid_seq", when(exclusion_reason(policy).isNull(), col("row_seq"))
        )
        .groupBy("asset_id")
        .agg(
            count("*").alias("ledger_rows"),
            min_by("total_advance", "valid_seq").alias("ledger_advance"),
            month_label(min_by("origination_date", "valid_seq")).alias("ledger_cohort"),
        )
    )
    contract_terms = contracts.select(
        "asset_id",
        coalesce(col("signed_on") <= as_of, lit(True)).alias("expected"),
        col("advance_amount").cast(AMOUNT_TYPE).alias("contract_advance"),
        month_label("signed_on").alias("contract_cohort"),
    )
    finding = (
        when(col("expected").isNull(), "no contract")
        .when(col("ledger_rows").isNull(), when(col("expected"), "not in ledger"))
        .when(col("ledger_advance").isNull(), "all rows excluded")
        .when(~equal_null("ledger_advance", "contract_advance"), "advance differs")
        .when(~equal_null("ledger_cohort", "contract_cohort"), "cohort differs")
    )
    compared = ledger_terms.join(contract_terms, "asset_id", "full").select(
        "asset_id",
        finding.alias("finding"),
        "ledger_advance",
        "contract_advance",
        "ledger_cohort",
        "contract_cohort",
        zero_if_null("ledger_rows").alias("ledger_rows"),
    )
    return compared.filter(col("finding").isNotNull())


def suspected_double_postings(
    cleaned: DataFrame, within_seconds: int = 86_400
) -> DataFrame:
    """Find payments at most ``within_seconds`` after another with the same loan and amount.

    The window is partitioned into short time buckets to spread a skewed account across tasks. A
    payment near the end of a bucket is replicated into the next to catch pairs across the boundary.
    """
    keys = ["asset_id", "payment_amount"]
    order = ["payment_date", "row_seq"]
    epoch_seconds = (
        col("payment_date") - timestamp_ntz_literal(datetime(1970, 1, 1))
    ).cast("bigint")
    bucket_width = 4 * (within_seconds + 1)
    bucket, end_bucket = (
        floor((epoch_seconds + offset) / bucket_width)
        for offset in (0, within_seconds + 1)
    )
    payments = filter_rows_with_asset_id(positive_payments(cleaned)).select(
        *keys, *order, explode(sequence(bucket, end_bucket)).alias("period")
    )
    previous_payment = lag(struct(*order)).over(
        Window.partitionBy(*keys, "period").orderBy(*order)
    )
    pairs = payments.withColumn("earlier", previous_payment).filter(
        col("period") == bucket
    )
    return pairs.select(
        "row_seq",
        col("earlier.row_seq").alias("earlier_row_seq"),
        "asset_id",
        "payment_date",
        "payment_amount",
        seconds_between("earlier.payment_date", "payment_date").alias("gap_seconds"),
    ).filter(col("gap_seconds") <= within_seconds)
