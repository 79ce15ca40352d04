"""Streaming ingestion of CSV ledger files from an upload directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from lendcurve.functions.money import TOTAL_TYPE, total
from lendcurve.operators import cleaning
from lendcurve.operators.batches import Batch
from lendcurve.operators.curves import CURVE_KEY
from lendcurve.operators.frames import cached, union_all
from lendcurve.operators.probes import in_digest_order, with_row_digest
from lendcurve.plans.parallel import run_concurrently
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.schema import LEDGER_FIELDS
from lendcurve.sources import csv_records
from lendcurve.sources.csv_ledger import CsvLedger
from lendcurve.sources.store import Transaction, TableStore
from lendcurve.sources.uploads import extract_export_id
from lendcurve.streaming import runner

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_TOTALS_SCHEMA = (
    "cohort string, months_on_book int, installment_rows bigint, paid_rows bigint, "
    f"period_collections {TOTAL_TYPE}"
)


@dataclass
class ExportIntake:
    """Incrementally aggregates collections by cohort and months on book as files arrive.

    The store holds the aggregates in ``totals``, row digests for deduplication across files in
    ``seen``, invalid rows in ``quarantine``, and records excluded by the reader in ``set_aside``.
    """

    store: TableStore
    policy: Policy = DEFAULT_POLICY
    files_per_batch: int = 100_000

    def start(self, input_dir: str, every: str | None = None) -> StreamingQuery:
        """Start or resume from the store's checkpoint. See `runner.start` for ``every``."""
        files = (
            _session_for_many_files(self.store.spark)
            .readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .options(maxFilesPerTrigger=self.files_per_batch, **runner.NO_FILE_EXPIRY)
            .load(str(input_dir), recursiveFileLookup=True)
        )
        # Pass only the paths of large files so the batch can read each in multiple splits.
        large_files = files.filter(~csv_records.is_small_uncompressed_file()).select(
            "path"
        )
        stream_df = union_all([csv_records.read_whole_text_files(files), large_files])
        return runner.start(stream_df, self.store, self.apply_batch, every)

    def apply_batch(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Ingest the files in one micro-batch."""
        with cached(batch_df):
            has_text = col("text").isNotNull()
            ledger = CsvLedger(
                csv_records.parse_records_from_files(
                    batch_df.filter(has_text), batch_df.filter(~has_text)
                )
            )
        parsed_df = cleaning.parse_ledger(
            ledger.rows.select(*LEDGER_FIELDS), self.policy
        )
        with cached(with_row_digest(parsed_df.distinct())) as df, cached(
            self._unseen(df)
        ) as new_df:
            validated_df = cleaning.validate(new_df.select(*LEDGER_FIELDS), self.policy)
            txn.append("seen", new_df.select("part", "digest"), layout=in_digest_order)
            run_concurrently(
                self.store.spark,
                lambda: txn.append(
                    "set_aside", self._newly_set_aside(ledger.set_aside)
                ),
                lambda: txn.append(
                    "quarantine", cleaning.filter_rejected_rows(validated_df)
                ),
                lambda: txn.replace(
                    "totals", self._totals(cleaning.cleaned_rows(validated_df))
                ),
            )

    def result(self) -> DataFrame:
        """Return the totals as of the last committed batch."""
        return self.store.read_or_empty("totals", _TOTALS_SCHEMA)

    def _unseen(self, df: DataFrame) -> DataFrame:
        return (
            Batch.of(df).unseen(self.store.read("seen"))
            if self.store.has("seen")
            else df
        )

    def _newly_set_aside(self, excluded_df: DataFrame) -> DataFrame:
        """Return new excluded records, deduplicated per upload even if resent under another path."""

        def with_upload_key(df: DataFrame) -> DataFrame:
            upload_key = coalesce(
                extract_export_id(col("source")).cast("string"), "source"
            )
            return df.withColumn("upload", upload_key)

        keys = ["upload", "record_no"]
        stored_df = self.store.read_or_empty("set_aside", excluded_df.schema)
        new_df = (
            with_upload_key(excluded_df)
            .dropDuplicates(keys)
            .join(with_upload_key(stored_df), keys, "left_anti")
        )
        return new_df.select(excluded_df.columns)

    def _totals(self, cleaned_df: DataFrame) -> DataFrame:
        batch_totals = cleaned_df.groupBy(*CURVE_KEY).agg(
            count("*").alias("installment_rows"),
            count_if(col("payment_amount") > 0).alias("paid_rows"),
            total("payment_amount").alias("period_collections"),
        )
        return (
            union_all([batch_totals, self.result()])
            .groupBy(*CURVE_KEY)
            .agg(
                F.sum("installment_rows").alias("installment_rows"),
                F.sum("paid_rows").alias("paid_rows"),
                total("period_collections").alias("period_collections"),
            )
        )


def _session_for_many_files(spark: SparkSession) -> SparkSession:
    """Return a copy of the session tuned to list and read many small files per task."""
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    default_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.files.openCostInBytes": "64k",
    }
    inherited_conf = session.conf.getAll
    for key, value in (default_conf | spark.conf.getAll).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session
