"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with an end-of-document id after each document.
Files are scanned in blocks, in parallel. A document may span many blocks, so a prefix scan computes
how many documents precede each block and the offset at which the block's first document starts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    zeroifnull,
)

from lendcurve.sources.scratch import checkpoint_rows

BLOCK_TOKENS = 4 * 1024 * 1024
BLOCKS_PER_TASK = 32
# The prefix scan runs within sections of this many blocks, and then across a file's sections.
SECTION_BLOCKS = 4096

_DOCUMENT_ENDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "block": pa.int64(),
        "tokens": pa.int64(),
        "ends": pa.list_(pa.int64()),
    }
)


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and byte ``length`` of the matching files under ``folder``."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    return (
        reader.option("pathGlobFilter", pattern).load(folder).select("path", "length")
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``path``, ``doc_no``, ``first_token``, ``n_tokens`` and ``terminated`` per document.

    ``files`` has ``path`` and ``length``, and ``token_type`` is the NumPy dtype of a token id.
    Document numbers and offsets start at 0 in each file, and the separator is not counted.
    Consecutive separators delimit an empty document, and tokens after the last separator form an
    unterminated document.

    A trailing partial token is ignored, as are empty files, rows with nulls and other columns.
    Duplicate file entries are counted once. Empty input gives empty output.
    """
    token_count = expr(f"length div {np.dtype(token_type).itemsize}").alias("tokens")
    file_sizes = (
        files.select("path", token_count).dropna().filter("tokens > 0").distinct()
    )
    block_ids = sequence(lit(0), expr(f"(tokens - 1) div {block_tokens}"))
    blocks = file_sizes.withColumn("block", explode(block_ids))
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = blocks.repartition(
        max(blocks.count() // BLOCKS_PER_TASK, parallelism), "path", "block"
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            start = block["block"] * block_tokens
            end = min(start + block_tokens, block["tokens"])
            token_ids = _read_tokens(block["path"], np.dtype(token_type), start, end)
            ends = start + np.flatnonzero(token_ids == separator)
            if end == block["tokens"] and token_ids[-1] != separator:
                ends = np.append(ends, end)
            yield pa.RecordBatch.from_pylist(
                [block | {"ends": ends}], _DOCUMENT_ENDS_SCHEMA
            )

    doc_ends = repartitioned_df.mapInArrow(
        find_document_ends, "path string, block long, tokens long, ends array<long>"
    )
    doc_ends = checkpoint_rows(doc_ends.filter(size("ends") > 0))
    starts = array_prepend(transform("ends", lambda end: end + 1), col("open_since"))
    spans = arrays_zip(F.slice(starts, 1, size("ends")).alias("start"), "ends")
    documents = doc_ends.join(
        _compute_block_offsets(doc_ends), ["path", "block"]
    ).select(
        "path", "tokens", "documents_before", posexplode(spans).alias("place", "span")
    )
    return documents.select(
        "path",
        (col("documents_before") + col("place")).alias("doc_no"),
        col("span.start").alias("first_token"),
        (col("span.ends") - col("span.start")).alias("n_tokens"),
        (col("span.ends") < col("tokens")).alias("terminated"),
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path, which is not URL-encoded, to an Arrow filesystem and a path within it."""
    if uri := re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL):
        scheme = {"s3a": "s3", "s3n": "s3"}.get(uri[1], uri[1])
        path = f"{scheme}://{uri[2] or ''}{quote(uri[3])}"
    return FileSystem.from_uri(path)


def _read_tokens(path: str, token_type: np.dtype, start: int, end: int) -> np.ndarray:
    fs, fs_path = resolve_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        data = file.read_at(
            (end - start) * token_type.itemsize, start * token_type.itemsize
        )
    return np.frombuffer(data, token_type, count=end - start)


def _compute_block_offsets(doc_ends: DataFrame) -> DataFrame:
    """Compute each block's ``documents_before`` and its first document's offset (``open_since``)."""
    blocks = doc_ends.select(
        "path",
        "block",
        expr(f"block div {SECTION_BLOCKS}").alias("section"),
        size("ends").alias("documents"),
        (element_at("ends", -1) + 1).alias("next_start"),
    )

    def compute_prefix_scan(
        df: DataFrame, partition_cols: list[str], order: str
    ) -> DataFrame:
        preceding = (
            Window.partitionBy(partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.select(
            *partition_cols,
            order,
            zeroifnull(F.sum("documents").over(preceding)).alias(f"before_{order}"),
            zeroifnull(F.max("next_start").over(preceding)).alias(f"open_at_{order}"),
        )

    sections = blocks.groupBy("path", "section").agg(
        F.sum("documents").alias("documents"), F.max("next_start").alias("next_start")
    )
    local_offsets = compute_prefix_scan(blocks, ["path", "section"], "block")
    return local_offsets.join(
        compute_prefix_scan(sections, ["path"], "section"), ["path", "section"]
    ).select(
        "path",
        "block",
        (col("before_section") + col("before_block")).alias("documents_before"),
        greatest("open_at_section", "open_at_block").alias("open_since"),
    )
