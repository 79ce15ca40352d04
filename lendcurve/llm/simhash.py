"""Near-duplicate document detection using SimHash fingerprints."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from lendcurve.llm.components import find_connected_components
from lendcurve.llm.lookups import with_group_min
from lendcurve.llm.pigeonhole import BITS, find_spanning_edges
from lendcurve.llm.texts import row_key, text_or_empty, make_vectorized_udf
from lendcurve.operators.frames import unused_column_name
from lendcurve.operators.joins import salted_lookup
from lendcurve.sources.scratch import checkpoint_rows

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# The per-bit counts of a batch must fit in uint16.
_SHINGLE_BATCH_SIZE = 50_000


def compute_simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text, as a long.

    Words are split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words``
    words is hashed with XXH64, and an output bit is set if more than half of the hashes have it
    set. A shorter text is a single shingle, and a text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return make_vectorized_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    lowest id in the connected component. Null and empty texts have fingerprint 0 and are clustered
    normally. Duplicate rows and rows with a null id are included; a cluster with only null ids has
    a null ``component_id``. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(docs, col("doc_id"), shingle_words, max_distance).select(
        col("member").alias("doc_id"), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from `cluster_near_duplicates`.

    The row with the lowest id is kept, with nulls last and ties broken by text hash. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), row_key().alias("row"))
    key_col = unused_column_name(docs, "rank")
    clusters = _assign_components(docs, sort_key, shingle_words, max_distance)
    canonical_keys = (
        clusters.filter("member = first")
        .select(col("member").alias(key_col))
        .distinct()
    )
    return (
        docs.withColumn(key_col, sort_key)
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _assign_components(
    docs: DataFrame, member_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``member`` key, ``fingerprint`` and its cluster's lowest key (``first``).

    Fingerprints are deduplicated first, so each is one graph node however many documents share it.
    """
    simhash = compute_simhash(text_or_empty(), shingle_words)
    members = checkpoint_rows(
        docs.select(member_key.alias("member"), simhash.alias("fingerprint"))
    )
    fingerprints = checkpoint_rows(
        members.groupBy("fingerprint").agg(F.min("member").alias("lowest"))
    )
    roots = find_connected_components(
        find_spanning_edges(fingerprints.select("fingerprint"), max_distance)
    )
    components = fingerprints.join(
        roots, col("fingerprint") == col("node"), "left"
    ).select("fingerprint", "lowest", coalesce("root", "fingerprint").alias("root"))
    canonical_keys = with_group_min(components, "first", key="root", value="lowest")
    return salted_lookup(
        members, canonical_keys.select("fingerprint", "first"), "fingerprint", "member"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = [
        _majority_bits(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pa.array(np.packbits(bits, axis=1).view(np.int64).ravel())


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    """Return a mask of the bits set in more than half of the shingle hashes, in memory order."""
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return np.zeros(BITS, bool)
    boundaries = np.flatnonzero(
        np.frombuffer(b" %b " % normalized, np.uint8) == ord(" ")
    )
    width = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-width]
    ends = boundaries[width:] - 1
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = np.array(
            [xxh64_intdigest(normalized[a:b], HASH_SEED) for a, b in spans], np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return 2 * bit_counts > len(starts)
