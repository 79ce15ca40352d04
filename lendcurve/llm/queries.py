"""Predefined reports over a directory of corpus tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from lendcurve.llm import pieces
from lendcurve.llm.decontamination import find_overlaps
from lendcurve.llm.html_text import extract_main_text
from lendcurve.llm.personal_data import PII_RULES, find_personal_data
from lendcurve.llm.quality import evaluate_quality
from lendcurve.llm.simhash import cluster_near_duplicates
from lendcurve.llm.texts import text_or_empty
from lendcurve.llm.toxicity import ToxicityModel
from lendcurve.sources.tables import read_table, ensure_parallelism

TOXICITY_THRESHOLD = 0.7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use all cores."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def report_sql(name: str) -> str:
    """Load the DuckDB SQL that computes the named report's exact columns."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the fixed and adaptive rules."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the lowest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with ``benchmark`` and a hash of the matched item ids."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_overlaps(read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_records("hit_spans", "start", "end").alias("hit_spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII rule match counts by kind, a hash of the matches and all spans."""

    def count_matches(kind: str) -> Column:
        return size(F.filter("rule_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_matches(rule.kind).alias(f"n_{rule.kind}") for rule in PII_RULES),
        sha2(_format_records("rule_spans", "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_records("spans", "kind", "start", "end").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report toxicity scores and nearest examples, holding out a third of ``labels`` for testing."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _format_records("evidence", "doc_id", "toxic", "similarity").alias("evidence"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page in the ``pages`` table."""
    pages = ensure_parallelism(read_table(spark, data_dir, "pages"), "page_id")
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece ids and whether they decode to the original text."""
    model = pieces.load_model(spark)
    return pieces.decode(
        pieces.encode(read_documents(spark, data_dir), model), model
    ).select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        (col("decoded") == text_or_empty()).alias("round_trip"),
    )


def _format_records(array_col: str, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between records."""
    formatted = transform(
        array_col, lambda record: concat_ws(":", *(record[f] for f in fields))
    )
    return array_join(formatted, ",")
