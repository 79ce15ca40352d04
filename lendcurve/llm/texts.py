"""Apply vectorised functions to full texts in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    md5,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lendcurve.functions.text import quoted

# Intermediate arrays use tens of times as much memory as the input texts.
SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col(quoted(column)).cast("string")), lit(""))


def row_key() -> Column:
    """Build a key of ``doc_id`` and text hash to distinguish documents with duplicate or null ids."""
    return struct(col("doc_id"), md5(text_or_empty()).alias("digest"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, however many filters and projections read the fields.
    """
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(c) for c in df.columns if c.lower() not in field_names), fields
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``; an oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
        yield slice(start, start := max(int(stop), start + 1))


def make_vectorized_udf(
    function: Callable[..., pa.Array | Sequence], result_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an array or list of equal length.

    The first argument must contain texts or lists. It is passed to the function in slices of about
    `SLICE_BYTES` bytes or elements. A larger value is passed on its own and is never split.

    The JVM and the worker each hold a full Arrow batch and its result in memory, so unless the user
    has set `BATCH_BYTES_CONFIG_KEY`, it is lowered to a few slices for the rest of the session.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, 2 * SLICE_BYTES)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(columns[0].type)
            else pc.binary_length
        )
        chunks = [pa.array([], arrow_type)]
        for row_slice in slice_by_size(
            length_fn(columns[0]).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            chunk = function(*(column[row_slice] for column in columns))
            is_arrow = isinstance(chunk, pa.Array)
            chunks.append(
                chunk.cast(arrow_type) if is_arrow else pa.array(chunk, arrow_type)
            )
        return pa.concat_arrays(chunks)

    return arrow_udf(apply, result_type)


class Terms(NamedTuple):
    """Dictionary-encoded words or lines of a batch of texts, in order.

    For each term, ``owner`` is the index of its text and ``code`` is its index in ``distinct``.
    """

    owner: np.ndarray
    code: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, term_lists: pa.ListArray) -> Terms:
        """Dictionary-encode one list of strings per text, skipping empty strings."""
        strings = term_lists.flatten()
        text_indices = np.repeat(
            np.arange(len(term_lists)), pc.list_value_length(term_lists).to_numpy()
        )
        encoded = pc.dictionary_encode(strings)
        is_nonempty = pc.binary_length(strings).to_numpy() > 0
        codes = encoded.indices.to_numpy()[is_nonempty].astype(np.int64)
        return cls(text_indices[is_nonempty], codes, encoded.dictionary)
