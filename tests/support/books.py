"""Helpers for building small test ledgers and input tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from lendcurve.schema import LEDGER_FIELDS

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_MONEY = pa.decimal128(14, 2)
_FIELDS = [(name, _ID if name == "asset_id" else _TEXT) for name in LEDGER_FIELDS]
_APPLICANT = pa.struct(
    [("age", pa.int32()), ("monthly_income", pa.int32()), ("occupation", _TEXT)]
)

SCHEMAS = {
    "installments": pa.schema([("row_seq", _ID), *_FIELDS]),
    "ledger_exports": pa.schema(
        [
            ("export_id", _ID),
            ("file_name", _TEXT),
            ("uploaded_at", _TIME),
            ("csv_text", _TEXT),
        ]
    ),
    "installment_feed": pa.schema([("feed_seq", _ID), ("posted_at", _TIME), *_FIELDS]),
    "ledger_corrections": pa.schema(
        [
            ("correction_id", _ID),
            ("row_seq", _ID),
            ("change_type", _TEXT),
            ("corrected_at", _TIME),
            *_FIELDS,
        ]
    ),
    "loan_contracts": pa.schema(
        [
            *(
                (name, _ID)
                for name in ("asset_id", "borrower_id", "dealer_id", "prior_asset_id")
            ),
            ("signed_on", pa.date32()),
            ("device_tier", _TEXT),
            *(
                (name, _MONEY)
                for name in ("down_payment", "advance_amount", "installment_amount")
            ),
            ("installment_count", pa.int32()),
            ("interval_days", pa.int32()),
            ("applicant", _APPLICANT),
        ]
    ),
    "dealers": pa.schema(
        [
            ("dealer_id", _ID),
            ("dealer_name", _TEXT),
            ("territory", _TEXT),
            ("channel", _TEXT),
        ]
    ),
}


def make_row(asset_id=1, paid_on="2024-02-10", amount="100", **overrides) -> dict:
    """Return a valid raw ledger row with optional field overrides."""
    return {
        "asset_id": asset_id,
        "origination_date": "2024-01-10",
        "total_advance": "1000",
        "total_emi": "1400",
        "payment_date": paid_on,
        "payment_amount": amount,
        "remark": None,
        **overrides,
    }


def with_row_seq(rows) -> list[dict]:
    return [
        {"row_seq": row_seq, **fields} for row_seq, fields in enumerate(rows, start=1)
    ]


def make_df(spark: SparkSession, table: str, rows) -> DataFrame:
    """Create a DataFrame from row dictionaries using the named table's schema."""
    rows = pa.Table.from_pylist(list(rows), SCHEMAS[table])
    return spark.createDataFrame(
        rows, from_arrow_schema(rows.schema, prefer_timestamp_ntz=True)
    )


def make_ledger(spark: SparkSession, rows) -> DataFrame:
    """Create a raw ledger DataFrame, assigning ``row_seq`` in input order."""
    return make_df(spark, "installments", with_row_seq(rows))


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all six input tables as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)
