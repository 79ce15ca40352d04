"""Batch job that cleans a ledger and publishes the eight result tables.

Every table is fully overwritten, so an interrupted job is safe to rerun. The ledger is parsed and
deduplicated once for all eight tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, size

from lendcurve.functions.money import zero_if_null
from lendcurve.operators.curves import CURVE_KEY
from lendcurve.operators.frames import amounts_as_double, cached, union_all
from lendcurve.operators.reports import moic_matrix
from lendcurve.operators.rules import rule_priority
from lendcurve.plans.book import SharedLoanBook
from lendcurve.plans.parallel import run_concurrently
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.sources.csv_ledger import CsvLedger, with_extra_columns
from lendcurve.sources.csv_records import read_records
from lendcurve.sources.files import join_path
from lendcurve.sources.report_files import write_table

# The column summed for each table's control total. Matrix tables sum all their month columns.
CONTROL_COLUMNS = {
    "cleaned_installments": "payment_amount",
    "excluded_rows": "payment_amount",
    "moic_table": "period_collections",
    "cohort_summary": "cohort_total_advance",
    "executive_insights": "latest_cumulative_moic",
    "portfolio_summary": "value",
}


@dataclass(frozen=True)
class Report:
    """The published tables by name, read back from their files, with raw and duplicate row counts."""

    tables: dict[str, DataFrame]
    raw_rows: int
    duplicate_rows: int

    def manifest(self) -> DataFrame:
        """Return one row per table with ``row_count``, ``cohort_count`` and ``control_total``."""
        return union_all(
            df.agg(*_control_aggregates(name, df)) for name, df in self.tables.items()
        )


def _control_aggregates(table: str, df: DataFrame) -> list[Column]:
    control_cols = (
        [CONTROL_COLUMNS[table]] if table in CONTROL_COLUMNS else df.columns[1:]
    )
    control_total = reduce(
        add, (zero_if_null(F.sum(name)) for name in control_cols), lit(0)
    )
    cohort_count = size(collect_set("cohort")) if "cohort" in df.columns else lit(None)
    return [
        lit(table).alias("table_name"),
        F.count("*").alias("row_count"),
        cohort_count.cast("bigint").alias("cohort_count"),
        control_total.cast("double").alias("control_total"),
    ]


def publish_report(
    ledger: DataFrame,
    output: str,
    file_format: str = "parquet",
    policy: Policy = DEFAULT_POLICY,
) -> Report:
    """Write the eight result tables for a raw ledger, each to ``output/<table name>``.

    CSV output is meant to be human-readable, so its two row-level tables are sorted: cleaned rows
    in input order and excluded rows by rule. Parquet output skips the sort to avoid a shuffle.

    Raises:
        LedgerSchemaError: If the ledger is missing a required column. No output is written.
    """
    return _publish(SharedLoanBook(ledger, policy).gather_loans(), output, file_format)


def _publish(
    book: SharedLoanBook,
    output: str,
    file_format: str,
    extra_columns: Sequence[str] | None = None,
) -> Report:
    with cached(book.validated):
        raw_count, distinct_count = book.validated.agg(
            zero_if_null(F.sum("copies")), F.count("*")
        ).first()
        tables = publish_tables(book, output, file_format, extra_columns)
    return Report(tables, raw_rows=raw_count, duplicate_rows=raw_count - distinct_count)


def publish_tables(
    book: SharedLoanBook,
    output: str,
    file_format: str,
    extra_columns: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Write the eight result tables for a book whose validated rows are already materialized."""
    row_tables, cohort_tables = run_concurrently(
        book.raw.sparkSession,
        lambda: publish_rows(book, output, file_format, extra_columns),
        lambda: write_tables(
            _cohort_tables(book.compute_curves()), output, file_format
        ),
    )
    return row_tables | cohort_tables


def publish_rows(
    book: SharedLoanBook,
    output: str,
    file_format: str,
    extra_columns: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Write the cleaned and the excluded rows.

    ``extra_columns`` names the pass-through CSV columns, which are written to the output but
    dropped from the returned DataFrames.
    """
    tables = {"cleaned_installments": book.cleaned, "excluded_rows": book.excluded}
    if file_format == "csv":
        tables["cleaned_installments"] = book.cleaned.orderBy("row_seq")
        tables["excluded_rows"] = book.excluded.orderBy(
            rule_priority(book.policy), "row_seq"
        )
    if extra_columns is None:
        return write_tables(tables, output, file_format)
    wide_tables = {
        name: with_extra_columns(df, extra_columns) for name, df in tables.items()
    }
    written_tables = write_tables(wide_tables, output, file_format)
    return {
        name: _drop_last_columns(df, len(extra_columns))
        for name, df in written_tables.items()
    }


def write_tables(
    tables: dict[str, DataFrame], output: str, file_format: str
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``output/<table name>``, and read them back."""
    write_actions = [
        partial(write_table, df, join_path(output, name), file_format)
        for name, df in tables.items()
    ]
    return dict(
        zip(
            tables,
            run_concurrently(next(iter(tables.values())).sparkSession, *write_actions),
        )
    )


def _drop_last_columns(df: DataFrame, count: int) -> DataFrame:
    """Drop the last ``count`` columns by position, since column names may be duplicated."""
    temp_names = [f"_{i}" for i in range(len(df.columns))]
    keep_count = len(temp_names) - count
    return (
        df.toDF(*temp_names)
        .select(temp_names[:keep_count])
        .toDF(*df.columns[:keep_count])
    )


def _cohort_tables(book: SharedLoanBook) -> dict[str, DataFrame]:
    """Build the aggregate tables, each as one sorted partition.

    Their size is bounded by the number of months, so each fits in a single file.
    """

    def coalesce_and_sort(df: DataFrame, *sort_cols: str) -> DataFrame:
        return amounts_as_double(df).coalesce(1).sortWithinPartitions(*sort_cols)

    return {
        "moic_table": coalesce_and_sort(book.curves, *CURVE_KEY),
        "cohort_summary": coalesce_and_sort(book.summary, "cohort"),
        "executive_insights": coalesce_and_sort(book.insights, "rank_no"),
        "portfolio_summary": book.portfolio,
        "cumulative_moic_matrix": coalesce_and_sort(
            moic_matrix(book.curves, "cumulative_moic"), "cohort"
        ),
        "payment_moic_matrix": coalesce_and_sort(
            moic_matrix(book.curves, "payment_moic"), "cohort"
        ),
    }


def load_csv_files(
    spark: SparkSession,
    source: str,
    output: str,
    keep_columns: bool = False,
    require_ledger: bool = False,
) -> CsvLedger:
    """Read a CSV file or directory, and write rejected input to ``output/set_aside``.

    With ``require_ledger``, raise `LedgerSchemaError` if no file is accepted. This prevents an
    empty ledger from overwriting a valid report.
    """
    csv_ledger = CsvLedger(read_records(spark, source), keep_columns)
    if require_ledger:
        csv_ledger.require_a_ledger_file()
    write_table(csv_ledger.set_aside, join_path(output, "set_aside"), "csv")
    return csv_ledger


def publish_csv_report(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    keep_columns: bool = False,
    require_ledger: bool = False,
) -> Report:
    """Run the whole job from CSV to CSV; see `load_csv_files` and `CsvLedger` for the options."""
    csv_ledger = load_csv_files(spark, source, output, keep_columns, require_ledger)
    book = SharedLoanBook(csv_ledger.as_one_ledger(), policy)
    return _publish(
        book, output, "csv", csv_ledger.further_names() if keep_columns else None
    )
