"""CSV upload ingestion and end-to-end report runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    size,
    struct,
    transform,
    when,
)

from lendcurve.plans.cleaning_run import clean_csv_files
from lendcurve.plans.report_run import (
    load_csv_files,
    publish_csv_report,
    publish_report,
)
from lendcurve.queries.inputs import load_ledger, upload_folder
from lendcurve.queries.outputs import output_folder
from lendcurve.schema import LEDGER_FIELDS
from lendcurve.sources import csv_ledger, csv_records
from lendcurve.sources.csv_ledger import EXTRA_FIELDS_COLUMN
from lendcurve.sources.tables import read_table, ensure_parallelism
from lendcurve.sources.uploads import extract_export_id


def _archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = ensure_parallelism(
        read_table(spark, data_dir, "ledger_exports"), "export_id"
    )
    texts = archive.select(struct("export_id", "file_name"), "csv_text").toDF(
        "source", "text"
    )
    return csv_records.parse_records_from_texts(texts)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized header names of each upload."""
    columns = csv_ledger.header_columns(_archived_records(spark, data_dir))
    return columns.select("source.export_id", *columns.columns[1:])


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload for the six required columns and count its records."""
    checks = csv_ledger.check_files(_archived_records(spark, data_dir))
    return checks.select("source.*", *checks.columns[1:])


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the upload directory as a single raw ledger, preserving input order in ``row_seq``."""
    input_dir = upload_folder(spark, data_dir)
    output_dir = output_folder(spark, "csv_scan")
    return load_csv_files(spark, input_dir, output_dir).as_one_ledger()


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest records from the upload directory, writing out rejected input with a reason."""
    input_dir = upload_folder(spark, data_dir)
    output_dir = output_folder(spark, "export_ingest")
    export_id = extract_export_id(col("source")).alias("export_id")
    return load_csv_files(spark, input_dir, output_dir).rows.select(
        export_id, "record_no", *LEDGER_FIELDS
    )


def export_cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned uploads as CSV, preserving extra columns by name, and return the rows."""
    input_dir = upload_folder(spark, data_dir)
    output_dir = output_folder(spark, "export_cleaning")
    pairs = transform(
        EXTRA_FIELDS_COLUMN, lambda field: concat_ws("=", field["name"], field["value"])
    )
    serialized_fields = when(size(EXTRA_FIELDS_COLUMN) > 0, array_join(pairs, "|"))
    cleaned = clean_csv_files(spark, input_dir, output_dir).cleaned
    return cleaned.withColumn(EXTRA_FIELDS_COLUMN, serialized_fields).drop("row_seq")


def csv_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a CSV report from the uploads and return row and cohort counts per table."""
    input_dir = upload_folder(spark, data_dir)
    output_dir = output_folder(spark, "csv_report")
    manifest = publish_csv_report(spark, input_dir, output_dir).manifest()
    return manifest.select("table_name", "row_count", "cohort_count")


def ledger_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger's eight result tables as Parquet, with a control total for each."""
    report = publish_report(
        load_ledger(spark, data_dir), output_folder(spark, "ledger_report")
    )
    return report.manifest().select("table_name", "row_count", "control_total")


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger's eight result tables as CSV and return their row counts."""
    output_dir = output_folder(spark, "report_sink")
    report = publish_report(load_ledger(spark, data_dir), output_dir, "csv")
    return report.manifest().select("table_name", "row_count")
