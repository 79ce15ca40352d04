"""Clean a raw ledger for analysis: parse, deduplicate, validate and add derived columns.

The order matters. Deduplication runs after parsing, so ``1,000`` matches ``1000``, and before null
payments are filled with 0, so a null payment and a zero payment remain separate rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from lendcurve.functions.dates import month_label, months_on_book, parse_date
from lendcurve.functions.money import AMOUNT_TYPE, zero_if_null, parse_money
from lendcurve.functions.text import quoted
from lendcurve.operators.frames import with_pushdown_barrier
from lendcurve.operators.rules import exclusion_reason, validation_rules
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.schema import (
    DATE_COLUMNS,
    DERIVED_COLUMNS,
    MONEY_COLUMNS,
    REQUIRED_HEADERS,
)


class LedgerSchemaError(ValueError):
    """Raised when a table does not match the ledger schema."""


def normalize_headers(raw: DataFrame) -> DataFrame:
    """Trim all column names, and turn ``Asset ID`` or ``Asset_ID`` into ``asset_id``."""
    header_map = {header: name for name, header in REQUIRED_HEADERS.items()}
    trimmed = [name.strip() for name in raw.columns]
    return raw.toDF(*(header_map.get(name.replace("_", " "), name) for name in trimmed))


def require_ledger_columns(ledger: DataFrame) -> DataFrame:
    """Fail fast on missing or reserved columns, listing the offending names.

    Besides the six required fields, a ledger needs ``row_seq``, a unique sequence number that
    determines each loan's first row. Extra columns are allowed.
    """
    missing = [
        name for name in ("row_seq", *REQUIRED_HEADERS) if name not in ledger.columns
    ]
    if missing:
        raise LedgerSchemaError(f"the ledger lacks these columns: {', '.join(missing)}")
    reserved = [name for name in ledger.columns if name.lower() in DERIVED_COLUMNS]
    if reserved:
        raise LedgerSchemaError(
            f"these column names are reserved: {', '.join(reserved)}"
        )
    return ledger


@cache
def _parse_amount_column(name: str, kind: DataType, policy: Policy) -> Column:
    if isinstance(kind, NumericType):
        amount = col(name).try_cast(AMOUNT_TYPE)
        return amount if policy.keep_sign else F.abs(amount)
    return parse_money(col(name), policy.keep_sign)


@cache
def _parse_date_column(name: str, kind: DataType, policy: Policy) -> Column:
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        return col(name).cast("timestamp_ntz")
    return parse_date(col(name), policy.extra_date_formats)


def parse_money_columns(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Convert any money columns present from strings or numbers to decimals."""
    money_fields = [field for field in ledger.schema if field.name in MONEY_COLUMNS]
    return ledger.withColumns(
        {f.name: _parse_amount_column(f.name, f.dataType, policy) for f in money_fields}
    )


def parse_date_columns(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Convert both date columns from strings, dates or timestamps to ``timestamp_ntz``."""
    return ledger.withColumns(
        {
            name: _parse_date_column(name, ledger.schema[name].dataType, policy)
            for name in DATE_COLUMNS
        }
    )


def parse_ledger(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Parse all amounts and dates, passing other columns through. Supports streaming DataFrames.

    Every column of ``ledger`` is read, so select the required columns first.
    """
    # Without the barrier, the five parsers generate a method too large for the JVM to compile.
    return parse_money_columns(
        with_pushdown_barrier(parse_date_columns(ledger, policy)), policy
    )


def parse_by_loan(
    ledger: DataFrame, is_skewed: Column | None, policy: Policy = DEFAULT_POLICY
) -> list[DataFrame]:
    """Parse the ledger into DataFrames with disjoint loans that can be deduplicated independently.

    Shuffling on all fields scatters a loan's rows, so every later aggregation by loan would
    reshuffle nearly all of them. Non-skewed loans are therefore repartitioned by ``asset_id``, and
    deduplication reuses that shuffle. Skewed loans, if any, form a second DataFrame that is not
    repartitioned: its duplicates are combined map-side and its rows are spread across all tasks.
    """
    if is_skewed is None:
        return [parse_ledger(ledger, policy).repartition("asset_id")]
    non_skewed = parse_ledger(ledger.filter(~is_skewed), policy)
    return [
        non_skewed.repartition("asset_id"),
        parse_ledger(ledger.filter(is_skewed), policy),
    ]


def drop_copies(typed: DataFrame, places: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows, keeping the lowest ``row_seq`` and counting occurrences in ``copies``.

    The key is every column except ``row_seq`` and the position columns in ``places``, which take
    their values from the first occurrence. Duplicates are combined map-side, so heavily repeated
    rows do not skew the shuffle. All downstream DataFrames share this one scan and shuffle.
    """
    key_columns = [
        quoted(name) for name in typed.columns if name not in ("row_seq", *places)
    ]
    deduplicated = typed.groupBy(*key_columns).agg(
        F.min("row_seq").alias("row_seq"),
        *(min_by(name, "row_seq").alias(name) for name in places),
        count("*").alias("copies"),
    )
    return with_pushdown_barrier(
        deduplicated.select("row_seq", *places, *key_columns, "copies")
    )


def validate(typed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``exclusion_reason``: the first rule that a row fails, or null."""
    return typed.withColumn("exclusion_reason", exclusion_reason(policy))


def filter_failing_rule(
    typed: DataFrame, rule_name: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the rows that fail the given rule, even if they also fail an earlier one."""
    rules = {rule.name: rule for rule in validation_rules(policy)}
    return typed.filter(rules[rule_name].fails)


def filter_invalid_rows(typed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the rows that fail any validation rule."""
    return typed.filter(exclusion_reason(policy).isNotNull())


def filter_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the quarantined rows, unchanged, with their exclusion reason."""
    return validated.filter(col("exclusion_reason").isNotNull()).drop("copies")


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that pass every validation rule, unchanged."""
    return validated.filter(col("exclusion_reason").isNull()).drop(
        "copies", "exclusion_reason"
    )


def fill_unpaid(df: DataFrame) -> DataFrame:
    """Fill missing or unparseable payments with 0, treating them as unpaid installments."""
    return df.withColumn("payment_amount", zero_if_null("payment_amount"))


def with_months_on_book(df: DataFrame) -> DataFrame:
    """Add the loan's age, in calendar months, on the payment date."""
    return df.withColumn(
        "months_on_book", months_on_book("origination_date", "payment_date")
    )


def with_cohort(df: DataFrame) -> DataFrame:
    """Add ``cohort``: the month of each row's own origination date."""
    return df.withColumn("cohort", month_label("origination_date"))


def cleaned_rows(validated: DataFrame) -> DataFrame:
    """Prepare accepted rows for analysis by filling null payments and adding derived columns."""
    return with_cohort(with_months_on_book(fill_unpaid(accepted_rows(validated))))


def positive_payments(df: DataFrame) -> DataFrame:
    """Return the rows with a positive payment. Unpaid installments must not extend a curve."""
    return df.filter(col("payment_amount") > 0)


def filter_valid_payments(
    typed: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the parsed rows that pass every validation rule and have a positive payment."""
    return positive_payments(with_pushdown_barrier(typed)).filter(
        exclusion_reason(policy).isNull()
    )


def filter_rows_with_asset_id(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``asset_id``."""
    return df.filter(col("asset_id").isNotNull())
