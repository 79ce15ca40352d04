"""Input loaders shared by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendcurve.plans.book import LoanBook
from lendcurve.sources.scratch import work_folder
from lendcurve.sources.tables import read_ledger, read_table, table_path
from lendcurve.sources.uploads import unpack_uploads

AS_OF_SETTING = "spark.lendcurve.asOf"
DEFAULT_AS_OF = "2025-06-30"


def as_of(spark: SparkSession) -> date:
    """The day on which the ledger was closed, from the setting ``spark.lendcurve.asOf``."""
    return date.fromisoformat(spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF))


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw ledger, partitioned for parsing."""
    return read_ledger(spark, table_path(data_dir, "installments"))


def load_book(spark: SparkSession, data_dir: str) -> LoanBook:
    """Build a `LoanBook` from the raw ledger."""
    return LoanBook(load_ledger(spark, data_dir))


def load_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the signed contracts, one row per loan."""
    return read_table(spark, data_dir, "loan_contracts")


def load_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dealers with their territory and sales channel."""
    return read_table(spark, data_dir, "dealers")


def load_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change log of back-office ledger corrections."""
    return read_table(spark, data_dir, "ledger_corrections")


def upload_folder(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived uploads as CSV files to a scratch directory and return its path."""
    upload_dir = work_folder(spark, "uploads")
    unpack_uploads(read_table(spark, data_dir, "ledger_exports"), upload_dir)
    return upload_dir
