"""Read the lender's Parquet tables, stored in one directory as ``<name>.parquet``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, spark_partition_id

from lendcurve.operators.frames import union_all
from lendcurve.session import LEDGER_BYTES_PER_TASK, session_sized_for_ledger
from lendcurve.sources.files import HadoopFileSystem, join_path

# About twice a typical task's row count, so that only much larger row groups are sliced.
MAX_ROWS_PER_SLICE = 2_500_000


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw Parquet ledger with bounded task sizes and enough tasks to keep the cores busy."""
    ledger_bytes = HadoopFileSystem(spark).size(path) or 0
    scan = session_sized_for_ledger(spark, ledger_bytes).read.parquet(path)
    if ledger_bytes > LEDGER_BYTES_PER_TASK:
        scan = _split_large_row_groups(scan)
    return ensure_parallelism(scan)


def _split_large_row_groups(scan: DataFrame) -> DataFrame:
    """Distribute each large row group across several tasks without changing the rows.

    Spark assigns a whole row group to one split regardless of split size. Large files are therefore
    scanned once per slice, each scan keeping a disjoint set of rows. Every row is still parsed once,
    and unlike a shuffle this needs neither disk nor a buffer that grows with the row group.
    """
    metadata = scan.metadataColumn("_metadata")
    in_large_file = metadata["file_size"] > LEDGER_BYTES_PER_TASK
    large_file_scan = scan.filter(in_large_file)
    # The count reads only the Parquet footers of the large files, not column data.
    (max_partition_rows,) = (
        large_file_scan.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()
    )
    num_slices = math.ceil((max_partition_rows or 0) / MAX_ROWS_PER_SLICE)
    if num_slices <= 1:
        return scan
    slice_id = (
        floor(metadata["row_index"] / math.ceil(max_partition_rows / num_slices))
        % num_slices
    )
    slice_dfs = [large_file_scan.filter(slice_id == i) for i in range(num_slices)]
    return union_all([*slice_dfs, scan.filter(~in_large_file)])


def ensure_parallelism(scan: DataFrame, key: str = "row_seq") -> DataFrame:
    """Repartition a file scan that has too few splits to keep most cores busy.

    Parsing a ledger row costs several times more than shuffling it, so this is worthwhile for small
    or unsplittable input. A large table has more splits than cores and is returned unchanged.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if key not in scan.columns or scan.rdd.getNumPartitions() > 0.75 * num_cores:
        return scan
    return scan.repartition(num_cores, key)
