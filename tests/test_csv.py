"""Tests for whole-file and split CSV ledger reads, using Python's csv module as the reference."""

from __future__ import annotations

import csv
import gzip
import io
import re
from random import Random

import pytest
from pyspark.sql.functions import substring_index

from lendcurve.functions.csv_text import MISSING_TOKENS
from lendcurve.schema import LEDGER_FIELDS, REQUIRED_HEADERS
from lendcurve.sources import csv_chunks, csv_ledger, csv_records
from lendcurve.sources.csv_ledger import CsvLedger
from lendcurve.sources.tables import read_table
from lendcurve.sources.uploads import extract_export_id, unpack_uploads
from tests.support.books import make_row
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.messy_books import generate_messy_csv

HEADER = ",".join(REQUIRED_HEADERS.values())
RECORD = "1,1/1/2024,100,140,2/1/2024,10"


def with_source_file_name(df):
    return df.withColumn("source", substring_index("source", "/", -1))


def write_files(directory, file_contents: dict[str, str]) -> str:
    for name, text in file_contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def parse_reference_rows(file_name: str, text: str):
    file = io.StringIO(text.removeprefix("\ufeff"), newline="")
    header, *records = filter(None, csv.reader(file))
    column_names = [field.strip().replace("_", " ") for field in header]
    required_indices = [
        column_names.index(required) for required in REQUIRED_HEADERS.values()
    ]
    for record_no, fields in enumerate(records, start=1):
        if len(fields) <= len(header):
            cells = {
                i: field
                for i, field in enumerate(fields)
                if field not in MISSING_TOKENS
            }
            asset_id, *values = [cells.pop(i, None) for i in required_indices]
            asset_id = (asset_id or "").strip(" ")
            asset_id = (
                str(int(asset_id))
                if re.fullmatch("[0-9]+", asset_id)
                else asset_id or None
            )
            yield file_name, record_no, asset_id, *values, "|".join(
                cells.values()
            ) or None


@pytest.fixture
def in_splits(spark, monkeypatch):
    """Return a session that reads files larger than 300 bytes in 97-byte splits."""
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 300)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "97")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.files.maxPartitionNum", "7")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    return session


@pytest.mark.parametrize("session", ["spark", "in_splits"])
def test_rows_match_python_csv_reader(request, tmp_path, session):
    rng = Random(3)
    # Synthetic remarks that look like records, contain only quotes, or span many splits.
    remarks = [
        None,
        "x",
        f"\n{RECORD}\n",
        '"',
        '",\n,"',
        "a\r\n\r\nb",
        "line\n" * 70,
        "\\",
        "NA",
    ]
    file_contents = {
        f"{size}.csv": generate_messy_csv(
            rng, [make_row(remark=rng.choice(remarks)) for _ in range(size)]
        )
        for size in range(1, 40, 2)
    }
    input_dir = write_files(tmp_path, file_contents)
    records_df = csv_records.read_records(request.getfixturevalue(session), input_dir)
    expected = [
        row
        for name, text in file_contents.items()
        for row in parse_reference_rows(name, text)
    ]
    assert_same_rows(with_source_file_name(CsvLedger(records_df).rows), expected)


def test_whole_file_and_split_reads_match_on_malformed_quotes(
    spark, in_splits, tmp_path
):
    rng = Random(4)
    # Deliberately malformed files: random sequences of quotes, commas and line endings.
    tokens = ['"', '""', ",", ",", "\n", "\r\n", "\r", "ab", "c"]
    file_contents = {
        f"{i}.csv": "".join(rng.choices(tokens, k=600)) + "z" for i in range(12)
    }
    whole_file_df = csv_records.parse_records_from_texts(
        spark.createDataFrame(file_contents.items(), ["source", "text"])
    )
    split_df = csv_records.read_records(in_splits, write_files(tmp_path, file_contents))
    assert_same_rows(with_source_file_name(split_df), whole_file_df)


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    text = f'{HEADER},Note\n{RECORD},5" screen\n{RECORD},next\n'
    records_df = csv_records.read_records(spark, write_files(tmp_path, {"a.csv": text}))
    assert_same_rows(
        CsvLedger(records_df).rows.select("remark"), [('5" screen',), ("next",)]
    )


def test_long_fields_and_records_are_not_split(spark, tmp_path):
    remark = 'a""b\n' * 100_000
    text = f'{HEADER},Note\n{RECORD},"{remark}"\n{"," * 100_000}\n'
    records_df = csv_records.read_records(spark, write_files(tmp_path, {"a.csv": text}))
    assert_same_rows(
        CsvLedger(records_df).rows.select("remark"), [('a"b\n' * 100_000,)]
    )


def test_quarantines_files_with_missing_columns_and_records_with_extra_fields(
    spark, tmp_path
):
    invalid_header = "Asset ID,Payment Date,Total Advance,total emi,Payment Amount"
    file_contents = {
        "a.csv": f"{HEADER}\n{RECORD}\n{RECORD},\n",
        "b.csv": f"{invalid_header}\n{RECORD}",
    }
    records_df = csv_records.read_records(spark, write_files(tmp_path, file_contents))
    assert_same_rows(
        with_source_file_name(CsvLedger(records_df).set_aside),
        [
            ("a.csv", 2, "More fields than the header", f"{RECORD},"),
            ("b.csv", 0, "Missing columns: Origination Date,Total EMI", invalid_header),
        ],
    )


def test_accepts_text_asset_ids_and_strips_leading_zeros_from_numeric_ids(
    spark, tmp_path
):
    text = "\n".join([HEADER, "007", " L-1 ", "00", "01a", "unknown", "  ", "NULL"])
    parsed_df = CsvLedger(
        csv_records.read_records(spark, write_files(tmp_path, {"a": text}))
    ).rows
    assert [row.asset_id for row in parsed_df.collect()] == [
        "7",
        "L-1",
        "0",
        "01a",
        "unknown",
        None,
        None,
    ]


@pytest.mark.parametrize("session", ["spark", "in_splits"])
@pytest.mark.parametrize("last", [RECORD, '1,1/1/2024,"1,000"'])
def test_quarantines_only_the_record_with_an_unclosed_quote(
    request, tmp_path, session, last
):
    # Deliberately malformed: the first record opens a quote and never closes it.
    malformed_record = '1,1/1/2024,"100,140'
    input_dir = write_files(
        tmp_path, {"a.csv": "\n".join([HEADER, malformed_record, *[RECORD] * 99, last])}
    )
    ledger = CsvLedger(
        csv_records.read_records(request.getfixturevalue(session), input_dir)
    )
    assert_same_rows(
        ledger.set_aside.drop("source"),
        [(1, "A quote is never closed", malformed_record)],
    )
    assert_same_rows(ledger.rows.select("record_no"), zip(range(2, 102)))


def test_split_read_enforces_max_field_size(in_splits, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_chunks, "MAX_FIELD_BYTES", 500)
    input_dir = write_files(
        tmp_path, {"a.csv": "\n".join([HEADER, '1,"', *[RECORD] * 99, '2,x"'])}
    )
    ledger = CsvLedger(csv_records.read_records(in_splits, input_dir))
    assert (ledger.set_aside.count(), ledger.rows.count()) == (1, 100)


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n{RECORD}\n".encode()))
    assert CsvLedger(csv_records.read_records(spark, str(tmp_path))).rows.count() == 1


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_ledger_is_ordered_by_export_id_then_path(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(csv_ledger, "MAX_BROADCAST_PATHS", broadcast_limit)
    file_names = [
        "export_id=-1.csv",
        "export_id=9.csv",
        "export_id=10.csv",
        "a b.csv",
        "z.csv",
    ]
    file_contents = {name: f"{HEADER}\n{i}1\n{i}2" for i, name in enumerate(file_names)}
    records_df = csv_records.read_records(spark, write_files(tmp_path, file_contents))
    ledger_df = CsvLedger(records_df).as_one_ledger()
    expected_ids = "1 2 11 12 21 22 31 32 41 42".split()
    assert_same_rows(
        ledger_df.select("row_seq", "asset_id"), enumerate(expected_ids, start=1)
    )


def test_unpacked_uploads_match_archived_text(spark, messy_dir, tmp_path):
    archive_df = read_table(spark, messy_dir, "ledger_exports")
    upload_dir = tmp_path / "in box"
    unpack_uploads(archive_df, str(upload_dir))
    assert {file.name: file.read_bytes().decode() for file in upload_dir.iterdir()} == {
        f"export_id={upload.export_id}.csv": upload.csv_text or ""
        for upload in archive_df.collect()
    }


def test_unpacks_uploads_to_session_configured_hadoop_filesystem(
    spark, messy_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.lender.link./inbox", tmp_path.as_uri())
    upload_dir = "viewfs://lender/inbox/uploads"
    unpack_uploads(read_table(session, messy_dir, "ledger_exports"), upload_dir)
    parsed_df = CsvLedger(csv_records.read_records(session, upload_dir)).rows
    actual_df = parsed_df.select(
        extract_export_id(parsed_df.source).alias("export_id"),
        "record_no",
        *LEDGER_FIELDS,
    )
    assert_matches_sql(actual_df, "export_ingest", messy_dir)
