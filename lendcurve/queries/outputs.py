"""Output directories, table stores and side outputs for the queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendcurve.sources.files import join_path
from lendcurve.sources.report_files import write_table
from lendcurve.sources.scratch import require_shared, work_folder
from lendcurve.sources.store import TableStore

HOME_SETTING = "spark.lendcurve.home"

logger = logging.getLogger(__name__)


def output_folder(spark: SparkSession, name: str) -> str:
    """The folder of that name under ``spark.lendcurve.home``, or else a new working folder.

    With a home, a query that keeps a store goes on from its last run instead of starting afresh.
    """
    home = spark.conf.get(HOME_SETTING, None)
    output_dir = (
        join_path(require_shared(spark, home), name)
        if home
        else work_folder(spark, name)
    )
    logger.info("Keeping %s in %s", name, output_dir)
    return output_dir


def open_store(spark: SparkSession, name: str) -> TableStore:
    """Open the table store in the named `output_folder`."""
    return TableStore(spark, output_folder(spark, name))


def write_side_output(df: DataFrame, name: str) -> DataFrame:
    """Write a Parquet table to the named `output_folder` and read it back."""
    return write_table(df, output_folder(df.sparkSession, name))


def write_figures(spark: SparkSession, name: str, **metrics: float | None) -> None:
    """Log the metrics and write them as a single-row table with `write_side_output`."""
    logger.info("%s: %s", name, metrics)
    columns = (lit(value).cast("double").alias(key) for key, value in metrics.items())
    write_side_output(spark.range(1, numPartitions=1).select(*columns), name)
