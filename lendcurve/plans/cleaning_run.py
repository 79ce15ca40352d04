"""Cleaning job for CSV files with differing schemas. Column names are preserved."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendcurve.operators import cleaning, quality
from lendcurve.plans.book import SharedLoanBook
from lendcurve.plans.parallel import run_concurrently
from lendcurve.plans.report_run import load_csv_files, publish_rows, write_tables
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.sources.scratch import checkpoint_rows
from lendcurve.sources.uploads import extract_export_id


@dataclass(frozen=True)
class CleaningResult:
    """Cleaned rows and the ``cleaning_profile`` and ``exclusion_breakdown`` tables."""

    cleaned: DataFrame
    counts: dict[str, DataFrame]


def clean_csv_files(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    require_ledger: bool = False,
) -> CleaningResult:
    """Write cleaned rows, excluded rows, rejected input and summary counts as CSV.

    Rows are duplicates only if all extra columns, matched by name, are also equal. The files are
    split, parsed and shuffled once for all outputs.
    """
    files = load_csv_files(
        spark, source, output, keep_columns=True, require_ledger=require_ledger
    )
    raw = files.as_one_ledger(
        extract_export_id(col("source")).alias("export_id"), col("record_no")
    )
    deduplicated = cleaning.drop_copies(
        cleaning.parse_ledger(raw, policy), ["export_id", "record_no"]
    )
    book = SharedLoanBook.of_validated(
        checkpoint_rows(cleaning.validate(deduplicated, policy)), policy
    )
    counts = {
        "cleaning_profile": quality.cleaning_profile(book.validated),
        "exclusion_breakdown": quality.exclusion_breakdown(book.excluded),
    }
    _, written_tables = run_concurrently(
        spark,
        lambda: publish_rows(book, output, "csv", files.further_names()),
        lambda: write_tables(counts, output, "csv"),
    )
    return CleaningResult(book.cleaned, written_tables)
