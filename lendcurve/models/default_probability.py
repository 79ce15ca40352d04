"""Default and settlement probabilities by arrears bucket, from a Markov chain per cohort."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendcurve.operators.arrears import DEFAULTED, ACTIVE_BUCKETS, SETTLED

_OUTPUT_SCHEMA = (
    "cohort string, bucket string, move_count bigint, "
    "default_probability double, settle_probability double"
)


def absorption_probabilities(moves: DataFrame) -> DataFrame:
    """Return the probabilities of eventual default and settlement per cohort and active bucket.

    ``moves`` holds transition counts by ``from_bucket`` and ``to_bucket``, so a cohort has at most
    30 rows. Default and settlement are absorbing states; a bucket with no observed outgoing
    transitions reaches neither.
    """
    active = moves.where(col("from_bucket").isin(*ACTIVE_BUCKETS))
    return active.groupBy("cohort").applyInPandas(_solve_markov_chain, _OUTPUT_SCHEMA)


def _solve_markov_chain(key: tuple[str], moves: pd.DataFrame) -> pd.DataFrame:
    counts = moves.pivot(index="from_bucket", columns="to_bucket", values="loan_count")
    buckets = list(counts.index)
    move_count = counts.sum(axis=1).to_numpy(dtype="int64")
    probs = (
        counts.reindex(columns=[*buckets, DEFAULTED, SETTLED]).fillna(0).to_numpy(float)
    )
    probs = probs / move_count[:, None]
    transient_matrix = probs[:, :-2]
    to_default = probs[:, -2]
    to_settled = probs[:, -1]
    return pd.DataFrame(
        {
            "cohort": key[0],
            "bucket": buckets,
            "move_count": move_count,
            "default_probability": _solve_absorption(transient_matrix, to_default),
            "settle_probability": _solve_absorption(transient_matrix, to_settled),
        }
    )


def _solve_absorption(
    transient_matrix: np.ndarray, to_absorbing: np.ndarray
) -> np.ndarray:
    """Solve p = Qp + r over the buckets that can reach the absorbing state, where p is unique."""
    can_reach = to_absorbing > 0
    for _ in to_absorbing:
        can_reach |= transient_matrix @ can_reach > 0
    submatrix = transient_matrix[np.ix_(can_reach, can_reach)]
    probs = np.zeros_like(to_absorbing)
    probs[can_reach] = np.linalg.solve(
        np.eye(len(submatrix)) - submatrix, to_absorbing[can_reach]
    )
    return probs.clip(0, 1)
