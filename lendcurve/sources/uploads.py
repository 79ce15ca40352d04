"""Unpack the CSV upload archive, a table that stores each file's text in one row."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_extract

from lendcurve.sources.files import HadoopFileSystem
from lendcurve.sources.scratch import require_shared


def extract_export_id(path: Column) -> Column:
    """Extract the export id from an unpacked upload's path; return null for any other file."""
    return regexp_extract(path, r"/export_id=(-?\d+)(\.csv|/[^/]*)\z", 1).try_cast(
        "bigint"
    )


def unpack_uploads(archive: DataFrame, output_dir: str) -> None:
    """Write each upload's ``csv_text`` to a separate file under ``output_dir``.

    Files are named by export id because senders reuse file names. Spark's writer only controls
    directory names, so it creates one directory per upload. On a mounted file system, tasks write
    the files directly, which is much faster. Both approaches are idempotent.
    """
    uploads = archive.select(
        "export_id", coalesce("csv_text", lit("")).alias("csv_text")
    )
    spark = archive.sparkSession
    scheme, _, path = (
        HadoopFileSystem(spark)
        .make_folder(require_shared(spark, output_dir))
        .partition(":")
    )
    if scheme != "file":
        existing_files = spark.read.format("binaryFile").load(
            output_dir, recursiveFileLookup=True
        )
        new_uploads = uploads.join(
            existing_files,
            uploads.export_id == extract_export_id(existing_files.path),
            "left_anti",
        )
        new_uploads.write.partitionBy("export_id").mode("append").text(output_dir)
        return

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rename a hidden temp file so that readers never see partial writes and retries are safe.
        temp_path = Path(path, f"_draft-{uuid.uuid4().hex}")
        for batch in batches:
            for export_id, text in zip(*batch.columns):
                temp_path.write_bytes(text.as_buffer())
                temp_path.replace(Path(path, f"export_id={export_id}.csv"))
            yield batch.select([0])

    uploads.mapInArrow(write_files, "export_id bigint").write.format("noop").mode(
        "append"
    ).save()
