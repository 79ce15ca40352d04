"""Join helpers that handle inputs of unknown size and skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lendcurve.functions.text import quoted
from lendcurve.operators.frames import unused_column_name

# Four million 64-bit keys make a broadcast table of roughly 200 MB.
MAX_BROADCAST_KEYS = 4_000_000
# The equivalent limit (roughly 200 MB) for rows that contain a file path.
MAX_BROADCAST_PATHS = 500_000
# A key is hot, and is salted across tasks, if it exceeds both this row count and this share of
# all rows. The share also bounds the number of hot keys.
HOT_KEY_ROWS = 50_000
HOT_KEY_SHARE = 0.0001


def broadcast_keys_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a table of one or two numeric columns if ``row_count`` allows it.

    A larger table is returned unchanged, and the join then shuffles both sides.
    """
    return broadcast(keys) if row_count <= MAX_BROADCAST_KEYS else keys


def broadcast_paths_if_small(files: DataFrame, row_count: int) -> DataFrame:
    """Like `broadcast_keys_if_small`, for a table with a file path and a few numeric columns."""
    return broadcast(files) if row_count <= MAX_BROADCAST_PATHS else files


def build_hot_key_predicate(df: DataFrame, key: str) -> Column | None:
    """Eagerly count rows per key and return a predicate for hot keys, or None if there are none.

    Null is treated as a key, and the predicate never evaluates to null.
    """
    key_hash = xxhash64(key)
    key_counts = df.groupBy(key_hash).count()
    total_rows, max_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    threshold = max(HOT_KEY_ROWS, HOT_KEY_SHARE * (total_rows or 0))
    if (max_count or 0) <= threshold:
        return None
    return key_hash.isin(
        [value for value, _ in key_counts.filter(col("count") > threshold).collect()]
    )


def salted_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a lookup table with one row per ``key``, salting hot keys to reduce skew.

    Runs a job first to find the hot keys in ``facts``. Only their lookup rows are replicated,
    once per salt. The salt is a hash of the ``spread_by`` column, which should vary within a key.
    """
    is_hot = build_hot_key_predicate(facts, key)
    if is_hot is None:
        return facts.join(lookup, key, how)
    num_salts = when(
        is_hot, 4 * facts.sparkSession.sparkContext.defaultParallelism
    ).otherwise(1)
    salt_column = unused_column_name(facts.join(lookup, key), "_salt")
    salted_facts = facts.withColumn(salt_column, pmod(F.hash(spread_by), num_salts))
    salted_lookup = lookup.withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_lookup, [key, salt_column], how).drop(salt_column)


def filter_by_keys(ledger: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return the ledger rows whose key is in ``keys``, a single-column table of distinct values."""
    (key,) = keys.columns
    if key_count <= MAX_BROADCAST_KEYS:
        matching = ledger.join(broadcast(keys), key, "left_semi")
    else:
        matching = salted_lookup(
            ledger, keys, key, spread_by="row_seq", how="left_semi"
        )
    return matching.select(*map(quoted, ledger.columns))
