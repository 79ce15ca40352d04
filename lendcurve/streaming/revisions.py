"""Merge-on-read upserts for loan-level tables.

Rewriting the full table for every micro-batch would cost far more than the batch itself. Instead,
a batch appends a complete new revision of each affected loan, and readers select the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lendcurve.operators.probes import in_loan_order
from lendcurve.sources.store import Transaction


def upsert_loans(txn: Transaction, table: str, updates_df: DataFrame) -> None:
    """Upsert the loans in ``updates_df``, superseding all of their existing rows."""
    revision = lit(txn.number).cast("bigint")
    txn.append(
        table,
        updates_df.withColumn("revision", revision),
        latest_revisions,
        in_loan_order,
    )


def latest_revisions(stored: DataFrame) -> DataFrame:
    """Return the rows of each loan's latest ``revision``."""
    max_revision = F.max("revision").over(Window.partitionBy("asset_id"))
    return (
        stored.withColumn("_latest", max_revision)
        .filter("revision = _latest")
        .drop("_latest")
    )
