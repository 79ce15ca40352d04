"""Join per-key values onto DataFrames whose keys may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from lendcurve.operators.frames import unused_column_name
from lendcurve.operators.joins import salted_lookup
from lendcurve.sources.scratch import checkpoint_rows

# Measured as JSON text, which is about half of the table's in-memory size.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def with_lookup(
    df: DataFrame, name: str, table: DataFrame, key: Column, spread_by: str
) -> DataFrame:
    """Left join a lookup table on its unique ``key``, adding its ``value`` as column ``name``.

    The table is checkpointed and measured. A small table is broadcast to avoid a shuffle.
    Otherwise a shuffle join is used, with hot keys salted by the ``spread_by`` column.
    """
    join_key = unused_column_name(df, f"{name}_key")
    table = checkpoint_rows(
        table.select(col("key").alias(join_key), col("value").alias(name))
    )
    (size_bytes,) = table.agg(
        F.sum(octet_length(to_json(struct(join_key, name))))
    ).first()
    keyed_df = df.withColumn(join_key, key)
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        return keyed_df.join(broadcast(table), join_key, "left").drop(join_key)
    return salted_lookup(keyed_df, table, join_key, spread_by).drop(join_key)


def with_group_min(df: DataFrame, name: str, key: str, value: str) -> DataFrame:
    """Add column ``name`` with the minimum ``value`` for each non-null ``key``.

    Rows are salted by value to spread each key across the shuffle partitions, so only the partial
    minima are combined per key.
    """
    salt_col = unused_column_name(df, "salt")
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(salt_col, pmod(xxhash64(value), lit(num_salts)))
    partial_min_df = salted_df.groupBy(key, salt_col).agg(F.min(value).alias(name))
    group_min_df = partial_min_df.withColumn(
        name, F.min(name).over(Window.partitionBy(key))
    )
    return salted_df.join(group_min_df, [key, salt_col]).drop(salt_col)
