"""From raw documents to token ids for training: filter, deduplicate, decontaminate, redact, encode.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--stages FOLDER]

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. The quality filter drops null and empty
texts and deduplication drops duplicate rows, but every stage also handles them when run alone.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from lendcurve.llm import pieces
from lendcurve.llm.decontamination import drop_contaminated
from lendcurve.llm.personal_data import redact_personal_data
from lendcurve.llm.quality import drop_low_quality
from lendcurve.llm.simhash import drop_near_duplicates
from lendcurve.session import get_session, size_shuffles
from lendcurve.sources.files import HadoopFileSystem
from lendcurve.sources.scratch import require_shared, shared_folder
from lendcurve.sources.store import TableStore
from lendcurve.sources.tables import read_table, ensure_parallelism, table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids."""
    n_pieces = size("piece_ids").cast("long").alias("n_pieces")
    encoded_df = pieces.encode(docs, pieces.load_model(spark))
    return encoded_df.select("doc_id", "lang", "source", n_pieces, "piece_ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed to shared storage, so losing an executor only reruns that
    executor's tasks. Each checkpoint is deleted as soon as the next one has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        stage_df = stage(spark, ensure_parallelism(docs, "doc_id"), sf_dir)
        stage_dir = HadoopFileSystem(spark).new_folder(shared_folder(spark))
        stage_df.write.parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(stage_df.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like `run`, but persist each stage's output in a `TableStore` under the stage's name.

    A restarted run resumes after the last completed stage. The stored tables also show which
    stage dropped or modified a document.

    Raises:
        ValueError: If ``folder`` contains stages built from inputs with a different path or size.
    """
    store = TableStore(spark, require_shared(spark, folder))
    fs = HadoopFileSystem(spark)
    paths = [table_path(sf_dir, table) for table in ("documents", "benchmark")]
    input_sizes = {fs.location(path): fs.size(path) for path in paths}
    if store.note("inputs", input_sizes) != input_sizes:
        raise ValueError(
            f"{folder} holds the stages of other input: {store.note('inputs')}"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.has(name):
            with store.step() as step:
                step.notes["inputs"] = input_sizes
                step.replace(
                    name, stage(spark, ensure_parallelism(docs, "doc_id"), sf_dir)
                )
        docs = store.read(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the token ids; must not exist yet")
    parser.add_argument(
        "--stages", help="folder that keeps each stage's result; reruns resume"
    )
    options = parser.parse_args(argv)
    spark = get_session()
    fs = HadoopFileSystem(spark)
    if (corpus_bytes := fs.size(table_path(options.data, "documents"))) is None:
        parser.error(f"there are no documents in {options.data}")
    if fs.size(options.output) is not None:
        parser.error(f"{options.output} exists already")
    size_shuffles(spark, corpus_bytes)
    if options.stages:
        token_ids_df = run_resumably(spark, options.data, options.stages)
    else:
        token_ids_df = run(spark, options.data)
    token_ids_df.write.parquet(options.output)


if __name__ == "__main__":
    main()
