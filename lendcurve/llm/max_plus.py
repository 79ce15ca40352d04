"""Find best paths through long chains of transfer matrices with a parallel max-plus scan.

Entry (i, j) of a link's matrix is the best score for entering in state i and exiting in state j.
The max-plus product combines adjacent links into one matrix. Because it is associative, links are
multiplied in groups as a tree reduction, and the best states are then propagated back down the
same tree. Each group is processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
)

from lendcurve.llm.texts import make_vectorized_udf
from lendcurve.sources.scratch import checkpoint_rows

FAN_IN = 256


def find_best_states(links: DataFrame, levels: int = 2) -> DataFrame:
    """Return the ``entry`` and ``exit`` state of every link on the best path through its chain.

    ``links`` has ``chain``, ``position`` (consecutive from 0) and ``matrix``. A chain starts and
    ends in state 0. Its root group has one matrix for every ``FAN_IN ** (levels - 1)`` links.
    """
    group_id = floor(col("position") / FAN_IN) if levels > 1 else lit(0).cast("long")
    sorted_matrices = sort_array(collect_list(struct("position", "matrix")))["matrix"]
    groups_df = (
        links.withColumn("group", group_id)
        .groupBy("chain", "group")
        .agg(sorted_matrices.alias("all"))
    )
    groups_df = groups_df.withColumnRenamed("group", "position")
    if levels > 1:
        groups_df = checkpoint_rows(groups_df)
        product = make_vectorized_udf(_multiply_groups, "array<array<double>>")(
            "all"
        ).alias("matrix")
        states_df = find_best_states(
            groups_df.select("chain", "position", product), levels - 1
        )
        groups_df = groups_df.join(states_df, ["chain", "position"])
    else:
        groups_df = groups_df.withColumns({"entry": lit(0), "exit": lit(0)})
    best_path = make_vectorized_udf(
        _trace_groups, "array<struct<entry int, exit int>>"
    )("all", "entry", "exit")
    steps_df = groups_df.select(
        "chain", "position", posexplode(best_path).alias("place", "step")
    )
    position = col("position") * FAN_IN + col("place")
    return steps_df.select("chain", position.alias("position"), "step.*")


def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of two matrices."""
    return (left[:, :, None] + right).max(axis=1)


def trace_best_path(
    matrices: Sequence[np.ndarray], start_state: int, end_state: int
) -> list[tuple[int, int]]:
    """Return each matrix's entry and exit state on the best path; ties go to the lowest state."""
    scores = matrices[0][start_state]
    backpointers = []
    for matrix in matrices[1:]:
        candidate_scores = scores[:, None] + matrix
        backpointers.append(candidate_scores.argmax(axis=0))
        scores = candidate_scores.max(axis=0)
    if not np.isfinite(scores[end_state]):
        raise ValueError("no path leads through the chain")
    states = [end_state]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    states = [start_state, *reversed(states)]
    return list(zip(states, states[1:]))


def _to_matrices(group: pa.ListScalar) -> list[np.ndarray]:
    return [
        rows.values.flatten().to_numpy().reshape(len(rows), -1) for rows in group.values
    ]


def _multiply_groups(groups: pa.Array) -> list:
    return [list(reduce(multiply, _to_matrices(group))) for group in groups]


def _trace_groups(groups: pa.Array, entries: pa.Array, exits: pa.Array) -> list:
    endpoints = zip(entries.to_pylist(), exits.to_pylist())
    return [
        trace_best_path(_to_matrices(group), start, end)
        for group, (start, end) in zip(groups, endpoints)
    ]
