"""Batches of newly arrived rows, and finding which of them a stored table already holds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from lendcurve.operators.cleaning import drop_copies, parse_ledger
from lendcurve.operators.frames import cached
from lendcurve.operators.probes import Probe, loan_partition, with_row_digest
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.schema import LEDGER_FIELDS


@dataclass(frozen=True)
class Batch:
    """Distinct parsed rows with their digests, and probes for their copies and for their loans."""

    rows: DataFrame
    copies: Probe
    loans: Probe

    @classmethod
    def of(cls, rows: DataFrame) -> Batch:
        """Describe rows from `with_row_digest` that are cached or stored, in one job."""
        days, loan_parts = rows.agg(
            collect_set("part"), collect_set(loan_partition())
        ).first()
        by_loan = rows.withColumn("part", loan_partition())
        return cls(
            rows, Probe(rows, "digest", days), Probe(by_loan, "asset_id", loan_parts)
        )

    def unseen(self, seen: DataFrame) -> DataFrame:
        """The rows whose ``part`` and ``digest`` are not in a stored table."""
        return self.rows.join(self.copies.candidates(seen), "digest", "left_anti")


def deduplicate_messages(
    messages: DataFrame, policy: Policy = DEFAULT_POLICY, apart_by: Sequence[str] = ()
) -> DataFrame:
    """The distinct parsed rows, each with its lowest ``feed_seq`` as ``row_seq`` and its digest.

    When a message was posted is no part of what it says. Rows that differ in the ``apart_by``
    columns stay apart.
    """
    rows = messages.select(col("feed_seq").alias("row_seq"), *LEDGER_FIELDS, *apart_by)
    return with_row_digest(drop_copies(parse_ledger(rows, policy)).drop("copies"))


@contextmanager
def as_batch(messages: DataFrame, policy: Policy = DEFAULT_POLICY) -> Iterator[Batch]:
    """Raw messages as a batch that is cached for the length of a block."""
    with cached(deduplicate_messages(messages, policy)) as rows:
        yield Batch.of(rows)
