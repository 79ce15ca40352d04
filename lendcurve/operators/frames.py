"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.types import DecimalType

from lendcurve.session import unless_set


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown by passing rows unchanged through a single-row generator.

    A pushed-down filter inlines the expressions it references. For parsed columns, that would
    parse each field once per validation rule and give every downstream consumer its own scan
    and shuffle instead of a shared one.
    """
    return rows.select(inline(array(struct("*"))))


def unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def rebalance_by(rows: DataFrame, partition_expr: Column) -> DataFrame:
    """Rebalance rows by ``partition_expr`` for writing. Spark splits skewed partitions."""
    temp_column = unused_column_name(rows, "_value")
    return (
        rows.withColumn(temp_column, partition_expr)
        .hint("rebalance", temp_column)
        .drop(temp_column)
    )


def amounts_as_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double for published reports."""
    decimal_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns(
        {name: col(name).cast("double") for name in decimal_columns}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    # Without this, a small batch retains every shuffle partition and writes one file for each.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with unless_set(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
