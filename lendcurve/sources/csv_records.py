"""Read CSV files as numbered records, each with the layout parsed from its file's header.

Records have the columns ``source`` (file path), ``layout``, ``record_no`` (0 for the header) and
``record`` (raw text).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode_outer

from lendcurve.functions.csv_text import (
    parse_header_layout,
    split_records,
    strip_byte_order_mark,
)
from lendcurve.functions.text import escape_glob_path
from lendcurve.sources.csv_chunks import parse_records_from_lines

# Files up to this size are read whole; larger files are split across tasks.
WHOLE_FILE_BYTES = 8 * 1024 * 1024

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"


def read_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read records from a file, a directory (recursively), or a list of either."""
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    return parse_records_from_files(
        read_whole_text_files(files), files.filter(~is_small_uncompressed_file())
    )


def parse_records_from_files(
    small_files: DataFrame, large_files: DataFrame
) -> DataFrame:
    """Parse records from small files (``source`` and ``text``) and large files (``path``)."""
    records = parse_records_from_texts(small_files)
    # Deduplicate paths: Spark can list a file twice when another file's name looks like a glob.
    paths = sorted(
        {path for (path,) in large_files.select(escape_glob_path("path")).collect()}
    )
    if not paths:
        return records
    block_start = col("_metadata.file_block_start").alias("block")
    lines = small_files.sparkSession.read.text(paths, lineSep="\n")
    lines_with_metadata = lines.select(
        _source_path(), block_start, col("value").alias("line")
    )
    return records.unionByName(parse_records_from_lines(lines_with_metadata))


def is_small_uncompressed_file() -> Column:
    """Match small, uncompressed files. Filtering on this prunes files without opening them."""
    is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
    return (col("_metadata.file_size") <= WHOLE_FILE_BYTES) & ~is_compressed


def read_whole_text_files(files: DataFrame) -> DataFrame:
    """Return ``source`` and ``text`` for the small, uncompressed files in a ``binaryFile`` scan."""
    text = col("content").cast("string").alias("text")
    return files.filter(is_small_uncompressed_file()).select(_source_path(), text)


def parse_records_from_texts(files: DataFrame) -> DataFrame:
    """Split whole files (``source`` and ``text``) into records without a shuffle.

    A file with no records yields one row with a null ``record_no``.
    """
    records = split_records(strip_byte_order_mark(col("text")))
    return (
        files.select("source", records.alias("records"))
        .withColumn("header", get("records", 0))
        .select("source", parse_header_layout("header"), "records")
        .select(
            "source", "layout", posexplode_outer("records").alias("record_no", "record")
        )
    )


def _source_path() -> Column:
    return col("_metadata.file_path").alias("source")
