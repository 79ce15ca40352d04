"""Period close: apply corrections, append posted rows, publish reports and reconcile movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from lendcurve.functions.money import TOTAL_TYPE, zero_if_null, ratio, total
from lendcurve.operators import cleaning, corrections, curves
from lendcurve.operators.frames import cached, union_all
from lendcurve.operators.joins import build_hot_key_predicate
from lendcurve.plans.book import SharedLoanBook
from lendcurve.plans.parallel import run_concurrently
from lendcurve.plans.report_run import publish_tables, write_tables
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.schema import LEDGER_FIELDS

# The sequence number column for each of the three ledger versions.
_LEDGER_SEQ_COLUMNS = {
    "opening": "old_seq",
    "corrected": "new_seq",
    "closing": "closing_seq",
}


def close_period(
    ledger: DataFrame,
    change_log: DataFrame,
    feed: DataFrame,
    output: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the closing ledger's eight tables and ``cohort_movements``, and return the latter.

    The closing ledger is the corrected ledger followed by the feed. Corrections of an unknown type
    go to ``set_aside``. Every table is overwritten, so an interrupted job is safe to rerun.
    The three ledger versions share nearly all rows, so these are parsed and shuffled only once.
    That shuffle co-locates each loan's rows, so each summary shuffles only about one row per loan.
    """
    versions = corrections.build_row_versions(ledger, change_log).withColumn(
        "closing_seq", col("new_seq")
    )
    posted = feed.select(
        _closing_feed_position(ledger, change_log, feed).alias("closing_seq"),
        *LEDGER_FIELDS,
    )
    combined = union_all([versions, posted])
    loan_ids = union_all(df.select("asset_id") for df in (ledger, change_log, feed))
    parsed_dfs = cleaning.parse_by_loan(
        combined, build_hot_key_predicate(loan_ids, "asset_id"), policy
    )
    validated_dfs = (
        corrections.deduplicate_and_validate(
            df, list(_LEDGER_SEQ_COLUMNS.values()), policy
        )
        for df in parsed_dfs
    )
    with cached(union_all(validated_dfs)) as validated:
        validated.count()
        book = SharedLoanBook.of_validated(
            corrections.select_ledger_version(validated, "closing_seq"), policy
        )
        ignored = corrections.get_ignored_entries(change_log)
        extra_tables = {
            "cohort_movements": _cohort_movements(validated),
            "set_aside": ignored,
        }
        _, written_tables = run_concurrently(
            ledger.sparkSession,
            lambda: publish_tables(book, output, "parquet"),
            lambda: write_tables(extra_tables, output, "parquet"),
        )
    return written_tables["cohort_movements"]


def _closing_feed_position(
    ledger: DataFrame, change_log: DataFrame, feed: DataFrame
) -> Column:
    """Map ``feed_seq`` to a closing ledger sequence number, as a decimal if bigint would overflow."""
    seq_dfs = [
        ledger.select("row_seq"),
        change_log.select("row_seq"),
        feed.select("feed_seq"),
    ]
    seq_bounds = union_all(seq_dfs).agg(
        F.max("row_seq"), F.min("feed_seq"), F.max("feed_seq")
    )
    max_row_seq, min_feed_seq, max_feed_seq = (
        value or 0 for value in seq_bounds.first()
    )
    offset = max_row_seq - min_feed_seq + 1
    closing_seq = expr(f"CAST(feed_seq AS DECIMAL(20, 0)) + {offset}")
    return closing_seq.cast("bigint") if max_feed_seq + offset < 2**63 else closing_seq


def _cohort_movements(validated: DataFrame) -> DataFrame:
    """Reconcile each cohort's advance and collections between the opening and closing ledgers."""

    def summarize_version(version: str) -> DataFrame:
        entries = curves.curve_entries(
            corrections.select_ledger_version(validated, _LEDGER_SEQ_COLUMNS[version])
        )
        return curves.cohort_totals(entries).withColumn("ledger", lit(version))

    def get_amount(version: str, amount_col: str) -> Column:
        return F.max(when(col("ledger") == version, col(amount_col)))

    def build_roll_forward(amount_col: str) -> list[Column]:
        opening, corrected, closing = (
            zero_if_null(get_amount(version, amount_col))
            for version in _LEDGER_SEQ_COLUMNS
        )
        components = {
            "opening": opening,
            "corrections": corrected - opening,
            "feed": closing - corrected,
            "closing": closing,
        }
        return [
            value.cast(TOTAL_TYPE).alias(f"{name}_{amount_col}")
            for name, value in components.items()
        ]

    moic_columns = [
        ratio(get_amount(version, "collected"), get_amount(version, "advance")).alias(
            f"{version}_moic"
        )
        for version in ("opening", "closing")
    ]
    return (
        union_all(map(summarize_version, _LEDGER_SEQ_COLUMNS))
        .groupBy("cohort", "ledger")
        .agg(
            total("cohort_total_advance").alias("advance"),
            total("period_collections").alias("collected"),
        )
        .dropna(subset="advance")
        .groupBy("cohort")
        .agg(
            *build_roll_forward("advance"),
            *build_roll_forward("collected"),
            *moic_columns,
        )
    )
