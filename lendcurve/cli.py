"""The command line: run the report or the cleaning job, run one ready-made query, or list them."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from lendcurve.operators.cleaning import LedgerSchemaError
from lendcurve.operators.dashboard import curve_profile
from lendcurve.operators.quality import exclusion_breakdown
from lendcurve.plans.cleaning_run import clean_csv_files
from lendcurve.plans.report_run import Report, publish_csv_report, publish_report
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.queries.catalog import all_queries
from lendcurve.queries.inputs import AS_OF_SETTING
from lendcurve.queries.outputs import HOME_SETTING
from lendcurve.session import get_session, size_shuffles
from lendcurve.sources.files import HadoopFileSystem, join_path
from lendcurve.sources.report_files import FORMATS, write_table
from lendcurve.sources.tables import read_ledger

INPUT_VARIABLE = "LENDCURVE_INPUT"
DEFAULT_INPUT = "ledger.csv"
OUTPUT_VARIABLE = "LENDCURVE_OUTPUT"
DEFAULT_OUTPUT = "outputs"

_PRINTED_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if its input or output directory is unusable."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger("lendcurve").setLevel(logging.INFO)
    spark = get_session()
    input_bytes = HadoopFileSystem(spark).size(options.input)
    if input_bytes is None:
        print(f"error: there is no input at {options.input}", file=sys.stderr)
        return 1
    size_shuffles(spark, input_bytes)
    try:
        options.run(spark, options)
    except (LedgerSchemaError, FileExistsError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendcurve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    report = subparsers.add_parser(
        "report", help="clean a ledger and write the eight result tables"
    )
    report.set_defaults(run=_run_report)
    _add_ledger_arguments(report)
    report.add_argument(
        "--format", choices=FORMATS, default="csv", help="of input and output"
    )
    report.add_argument(
        "--keep-columns",
        action="store_true",
        help="keep further CSV columns under their own names",
    )
    report.add_argument(
        "--quiet", action="store_true", help="print only the row counts"
    )

    clean = subparsers.add_parser(
        "clean", help="only clean CSV files, keeping all their columns"
    )
    clean.set_defaults(run=_run_cleaning)
    _add_ledger_arguments(clean)

    query = subparsers.add_parser("query", help="run one ready-made query")
    query.set_defaults(run=_run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="as shown by 'list'"
    )
    query.add_argument("input", help="folder that holds the lender's Parquet tables")
    query.add_argument(
        "--output", help="folder to write the result to, instead of printing it"
    )
    query.add_argument(
        "--as-of", type=date.fromisoformat, help="day the ledger was closed"
    )
    query.add_argument(
        "--home", help="folder for stores and side outputs; reruns resume from it"
    )
    query.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the output"
    )

    subparsers.add_parser("list", help="name the ready-made queries")
    return parser


def _add_ledger_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "input",
        nargs="?",
        default=os.environ.get(INPUT_VARIABLE, DEFAULT_INPUT),
        help=f"ledger file or folder; else ${INPUT_VARIABLE}, else {DEFAULT_INPUT}",
    )
    parser.add_argument(
        "output",
        nargs="?",
        default=os.environ.get(OUTPUT_VARIABLE, DEFAULT_OUTPUT),
        help=f"folder for the tables; else ${OUTPUT_VARIABLE}, else {DEFAULT_OUTPUT}",
    )
    parser.add_argument(
        "--max-mob",
        type=int,
        default=DEFAULT_POLICY.max_mob,
        help="limit for months on book",
    )
    parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a further Spark datetime pattern to try",
    )


def _build_policy(options: argparse.Namespace) -> Policy:
    return Policy(max_mob=options.max_mob, extra_date_formats=options.date_format)


def _run_cleaning(spark: SparkSession, options: argparse.Namespace) -> None:
    policy = _build_policy(options)
    result = clean_csv_files(
        spark, options.input, options.output, policy, require_ledger=True
    )
    for name, counts_df in result.counts.items():
        _print_table(name, counts_df)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    policy = _build_policy(options)
    if options.format == "csv":
        report = publish_csv_report(
            spark,
            options.input,
            options.output,
            policy,
            options.keep_columns,
            require_ledger=True,
        )
    else:
        ledger_df = read_ledger(spark, options.input)
        report = publish_report(ledger_df, options.output, options.format, policy)
    if not options.quiet:
        _print_report_summary(report)
    _print_table(f"Written to {options.output}", report.manifest())


def _print_report_summary(report: Report) -> None:
    print(
        f"Read {report.raw_rows:,} rows, of which {report.duplicate_rows:,} repeat another"
    )
    cleaned_df = report.tables["cleaned_installments"]
    n_cohorts, n_loans = cleaned_df.agg(
        *map(count_distinct, ("cohort", "asset_id"))
    ).first()
    print(f"The cleaned rows hold {n_cohorts:,} cohorts and {n_loans:,} loans")
    _print_table("Exclusions", exclusion_breakdown(report.tables["excluded_rows"]))
    _print_table("Curves", curve_profile(report.tables["moic_table"]))
    for name in ("cohort_summary", "cumulative_moic_matrix", "executive_insights"):
        sort_column = "rank_no" if name == "executive_insights" else "cohort"
        _print_table(name, report.tables[name].orderBy(sort_column))
    _print_table("portfolio_summary", report.tables["portfolio_summary"])


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    for conf_key, value in {
        AS_OF_SETTING: options.as_of,
        HOME_SETTING: options.home,
    }.items():
        if value:
            spark.conf.set(conf_key, str(value))
    result_df = all_queries()[options.name](spark, options.input)
    if options.output:
        path = join_path(options.output, options.name)
        print(
            f"Wrote {write_table(result_df, path, options.format).count():,} rows to {path}"
        )
    else:
        _print_table(options.name, result_df)


def _print_table(title: str, df: DataFrame) -> None:
    print(title)
    df.show(_PRINTED_ROWS, truncate=False)
