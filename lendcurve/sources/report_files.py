"""Write result tables as CSV or Parquet, one directory per table, and read them back."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from lendcurve.sources.files import HadoopFileSystem

FORMATS = ("csv", "parquet")

# Files that Spark leaves in the output directory after a completed or interrupted write.
_TABLE_FILES_GLOB = "{part-*,_SUCCESS,_temporary,.*.crc}"
_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    },
    "parquet": {},
}


def write_table(
    rows: DataFrame, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite a table's previous output and return a DataFrame backed by the written files.

    CSV files have a header and empty fields for nulls. Row order is preserved across part files.

    Raises:
        FileExistsError: If the directory contains anything other than previous table output.
    """
    fs = HadoopFileSystem(rows.sparkSession)
    if fs.count(folder, "*") > fs.count(folder, _TABLE_FILES_GLOB):
        raise FileExistsError(
            f"{folder} holds other files than earlier output, and is left alone"
        )
    options = _OPTIONS[file_format]
    rows.write.format(file_format).options(**options).mode("overwrite").save(folder)
    reader = rows.sparkSession.read.format(file_format).options(**options)
    return (
        reader.schema(_with_distinct_names(rows.schema))
        .load(folder)
        .toDF(*rows.columns)
    )


def _with_distinct_names(schema: StructType) -> StructType:
    """Rename case-insensitive duplicates, which a CSV header allows but a read schema does not."""
    name_counts = Counter(name.lower() for name in schema.names)
    return StructType(
        [
            (
                field
                if name_counts[field.name.lower()] == 1
                else StructField(f"_c{index}", field.dataType)
            )
            for index, field in enumerate(schema)
        ]
    )
