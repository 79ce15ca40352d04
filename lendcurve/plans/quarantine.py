"""Revalidation of quarantined rows after corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendcurve.operators import cleaning, corrections
from lendcurve.operators.frames import union_all
from lendcurve.plans.parallel import run_concurrently
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.sources.store import TableStore


def release_quarantine(
    store: TableStore,
    ledger: DataFrame,
    change_log: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the outcome for each quarantined row of ``ledger`` after applying ``change_log``.

    Writes three tables to the store: the ``released`` rows in cleaned form, the remaining
    ``quarantine`` with updated exclusion reasons, and all ``revisited`` rows with their outcome.
    """
    before_and_after = corrections.validate_before_and_after(ledger, change_log, policy)
    outcome_cols = ("old_reason", "outcome")
    is_released = col("outcome") == "released"
    with store.step() as txn:
        revalidated = txn.replace(
            "revisited", corrections.revalidate_quarantine(before_and_after, change_log)
        )
        released = cleaning.cleaned_rows(revalidated.filter(is_released))
        run_concurrently(
            store.spark,
            lambda: txn.replace("released", released.drop(*outcome_cols)),
            lambda: txn.replace(
                "quarantine",
                cleaning.filter_rejected_rows(revalidated).drop(*outcome_cols),
            ),
        )
    new_reason = col("exclusion_reason").alias("new_reason")
    return union_all(
        [
            revalidated.filter(~is_released).select(
                "row_seq", *outcome_cols, new_reason
            ),
            released.select(
                "row_seq", *outcome_cols, "cohort", "months_on_book", "payment_amount"
            ),
        ]
    )
