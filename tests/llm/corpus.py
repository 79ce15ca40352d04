"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendcurve.llm.queries import report_sql
from tests.support.compare import assert_same_rows

SYLLABLES = "ba ke li mo nu pra ste vi wo zu än ré".split()

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", "lang", "source")),
        ("n_chars", pa.int64()),
    ]
)

# Names that collide with operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key value rank chain position chunk salt fences fences_key earlier discovered found doc "
    "start end N_Words kept outliers spans rule_spans piece_ids decoded n_hit score evidence "
    "fingerprint component_id member first counts toxic text_hash _salt a.b"
).split()


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate synthetic sentences that pass every quality rule."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + (".\n" if n % 13 == 12 else " ") for n, word in enumerate(words)
    ).strip()


def edge_case_texts() -> list[str | None]:
    """Return synthetic edge cases: null, blank, very short, unusual characters and very long."""
    long_text = generate_prose(Random(1), 55_000)
    special_chars = "\ufeffÉ İ ß 😀 a\x00b\x1c c\x85d e\r\nA\tB\x0bC\x0cD"
    return [
        None,
        "",
        " \n\t",
        "one",
        "One two THREE",
        special_chars,
        "x" * 70_000,
        long_text,
    ]


def documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    records = [
        dict(
            zip(
                DOCUMENTS_SCHEMA.names,
                (doc_id, text, *(metadata or ("en", "web")), len(text or "")),
            )
        )
        for doc_id, text, *metadata in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(documents_table(rows))


def edge_case_rows() -> list[tuple]:
    """Return rows covering `edge_case_texts`, duplicate rows and IDs, and null ID and metadata."""
    text = generate_prose(Random(2), 80)
    other_text = generate_prose(Random(3), 80)
    rows = [
        (doc_id, edge_case, "en", "web")
        for doc_id, edge_case in enumerate(edge_case_texts())
    ]
    duplicates = [
        (50, text, "en", "web"),
        (50, text, "en", "web"),
        (50, other_text, "en", "web"),
    ]
    return [*rows, *duplicates, (None, generate_prose(Random(4), 80), None, None)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_tables(
    data_dir: Path, rows: Iterable[tuple], items: Iterable[tuple] = ()
) -> str:
    """Write the ``documents`` and ``benchmark`` tables as Parquet and return the directory."""
    pq.write_table(documents_table(rows), data_dir / "documents.parquet")
    schema = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
    benchmark = pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def assert_report_matches_sql(spark: SparkSession, report_fn, data_dir: str) -> None:
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = conn.sql(report_sql(report_fn.__name__))
    assert_same_rows(
        report_fn(spark, data_dir).select(expected.columns), expected.fetchall()
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]
