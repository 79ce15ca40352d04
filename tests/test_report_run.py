"""Tests for the batch report job, run through the CLI and the library API."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from lendcurve import LedgerSchemaError, cli
from lendcurve.plans import report_run
from lendcurve.plans.cleaning_run import clean_csv_files
from lendcurve.queries.catalog import all_queries
from lendcurve.queries.outputs import HOME_SETTING
from tests.support.books import make_ledger, with_row_seq, make_row, write_input_tables
from tests.support.compare import assert_same_rows
from tests.support.worked_example import CSV_TEXT, example_ledger

EXPECTED_ROW_COUNTS = {
    "cleaned_installments": 10,
    "excluded_rows": 6,
    "moic_table": 40,
    "cohort_summary": 4,
    "executive_insights": 4,
    "portfolio_summary": 6,
    "cumulative_moic_matrix": 3,
    "payment_moic_matrix": 3,
}


def read_csv_tables(output_dir: Path) -> dict[str, list[dict]]:
    tables = {name: [] for name in EXPECTED_ROW_COUNTS}
    for name, records in tables.items():
        for part_file in sorted((output_dir / name).glob("*.csv")):
            with part_file.open(newline="", encoding="utf-8") as csv_file:
                records.extend(csv.DictReader(csv_file))
    return tables


def get_column_values(records: list[dict], column: str) -> list[str]:
    return [record[column] for record in records]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    report_dir = tmp_path_factory.mktemp("report")
    (report_dir / "ledger.csv").write_text(CSV_TEXT)
    assert (
        cli.main(
            ["report", str(report_dir / "ledger.csv"), str(report_dir / "new" / "out")]
        )
        == 0
    )
    return read_csv_tables(report_dir / "new" / "out")


def test_all_eight_tables_are_written(published):
    assert {
        name: len(records) for name, records in published.items()
    } == EXPECTED_ROW_COUNTS


def test_output_tables_are_sorted(published):
    assert (
        get_column_values(published["cleaned_installments"], "row_seq")
        == "1 3 4 5 6 7 10 15 16 17".split()
    )
    assert (
        get_column_values(published["excluded_rows"], "row_seq")
        == "11 12 13 9 8 14".split()
    )
    assert get_column_values(published["executive_insights"], "rank_no") == [
        "1",
        "2",
        "3",
        "4",
    ]
    sort_keys = [
        (row["cohort"], int(row["months_on_book"])) for row in published["moic_table"]
    ]
    assert sort_keys == sorted(sort_keys)


def test_nulls_are_written_as_empty_fields(published):
    collected = get_column_values(published["cohort_summary"], "total_collected")
    assert collected == ["1300.0", "2000.0", "", "3000.0"]


def test_paths_are_read_from_env_vars_and_rerun_overwrites_output(
    spark, tmp_path, monkeypatch, capsys
):
    input_path = tmp_path / "ledger.csv"
    monkeypatch.setenv(cli.INPUT_VARIABLE, str(input_path))
    monkeypatch.setenv(cli.OUTPUT_VARIABLE, str(tmp_path / "out"))
    for text in (CSV_TEXT, "\n".join(CSV_TEXT.splitlines()[:4])):
        input_path.write_text(text)
        assert cli.main(["report", "--quiet"]) == 0
    tables = read_csv_tables(tmp_path / "out")
    assert len(tables["cleaned_installments"]) == 2
    assert tables["excluded_rows"] == []
    assert list(tables["payment_moic_matrix"][0]) == [
        "cohort",
        "mob_1",
        "mob_2",
        "mob_3",
    ]
    assert "row_count" in capsys.readouterr().out


def test_missing_input_exits_with_code_1_and_writes_nothing(spark, tmp_path, capsys):
    assert (
        cli.main(["report", str(tmp_path / "absent.csv"), str(tmp_path / "out")]) == 1
    )
    assert "absent.csv" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []


def test_exits_with_code_1_when_all_input_files_are_rejected(spark, tmp_path, capsys):
    (tmp_path / "ledger.csv").write_text(CSV_TEXT.replace("Total EMI", "Owed"))
    assert (
        cli.main(["report", str(tmp_path / "ledger.csv"), str(tmp_path / "out")]) == 1
    )
    assert "Total EMI" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_missing_column_raises_schema_error_before_writing(spark, tmp_path):
    with pytest.raises(LedgerSchemaError):
        report_run.publish_report(
            example_ledger(spark).drop("total_emi"), str(tmp_path / "out")
        )
    assert list(tmp_path.iterdir()) == []


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        report_run.write_table(spark.range(1), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_csv_output_preserves_whitespace_and_special_characters(spark, tmp_path):
    remarks = [
        " padded ",
        'say "no", twice',
        "two\nlines",
        "two\r\nlines",
        "a\rb",
        "back\\",
        "ü",
    ]
    raw_df = make_ledger(spark, [make_row(remark=remark) for remark in remarks])
    report = report_run.publish_report(raw_df, str(tmp_path), "csv")
    assert (
        get_column_values(read_csv_tables(tmp_path)["cleaned_installments"], "remark")
        == remarks
    )
    assert report.manifest().first().row_count == len(remarks)


def test_rerun_after_partial_write_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    uninterrupted = report_run.publish_report(
        example_ledger(spark), str(tmp_path / "unbroken")
    )
    write_table = report_run.write_table

    def fail_after_partial_write(df, output_dir, file_format):
        write_table(df.limit(1), output_dir, file_format)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(report_run, "write_table", fail_after_partial_write)
        report_run.publish_report(example_ledger(spark), str(tmp_path / "stopped"))
    restarted = report_run.publish_report(
        example_ledger(spark), str(tmp_path / "stopped")
    )
    for name in EXPECTED_ROW_COUNTS:
        assert_same_rows(restarted.tables[name], uninterrupted.tables[name])


def test_query_command_writes_result(spark, small_dir, tmp_path):
    assert (
        cli.main(["query", "portfolio_summary", small_dir, "--output", str(tmp_path)])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "portfolio_summary")).count() == 6


def test_list_command_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


@pytest.fixture
def branch_files(tmp_path) -> str:
    """Write two payments that differ only in which extra column is set, and a duplicate of the first."""
    header = CSV_TEXT.splitlines()[0]
    record = "L-1,1/1/2024,100,140,2/1/2024,10"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        f"{header},Branch,Agent\n{record},A,\n{record},,A\n2,,,,,,B"
    )
    (tmp_path / "in/b.csv").write_text(
        f"{header},cohort,branch, Branch ,,Branch\n{record},,,A,x,y"
    )
    return str(tmp_path / "in")


@pytest.mark.parametrize("command", [["clean"], ["report", "--keep-columns"]])
def test_extra_column_names_are_preserved(spark, branch_files, tmp_path, command):
    assert cli.main([*command, branch_files, str(tmp_path / "out")]) == 0
    expected_suffixes = {
        "cleaned_installments": [",A,,", "A,,,"],
        "excluded_rows": [",B,,"],
    }
    for table, expected in expected_suffixes.items():
        parts = [
            p.read_text().splitlines()
            for p in sorted(tmp_path.glob(f"out/{table}/*.csv"))
        ]
        assert parts[0][0].endswith(",Agent,Branch,branch,cohort")
        assert [line[-4:] for part in parts for line in part[1:]] == expected


def test_cleaning_job_reports_row_counts(spark, branch_files, tmp_path):
    counts = clean_csv_files(spark, branch_files, str(tmp_path / "out")).counts
    assert_same_rows(counts["cleaning_profile"], [(4, 1, 1, 2, 1, 1)])
    assert_same_rows(
        counts["exclusion_breakdown"], [("Unparseable Origination_Date", 1, 1)]
    )


def test_summary_counts_cohorts_and_loans_with_non_numeric_ids(
    spark, branch_files, tmp_path, capsys
):
    assert cli.main(["report", branch_files, str(tmp_path / "out")]) == 0
    assert "1 cohorts and 1 loans" in capsys.readouterr().out
    assert get_column_values(
        read_csv_tables(tmp_path / "out")["cohort_summary"], "asset_count"
    ) == ["1"]


def test_queries_write_side_outputs(spark, small_dir, tmp_path):
    session = spark.newSession()
    session.conf.set(HOME_SETTING, str(tmp_path / "home"))
    input_dir = write_input_tables(
        tmp_path, installments=with_row_seq([make_row(), make_row(paid_on="never")])
    )

    def run_and_read_side_output(
        query_name: str, output_name: str, data_dir: str = input_dir
    ):
        all_queries()[query_name](session, data_dir)
        return spark.read.parquet(str(tmp_path / "home" / output_name))

    assert_same_rows(
        run_and_read_side_output("cleaned_installments", "excluded_rows").select(
            "row_seq"
        ),
        [(2,)],
    )
    for matrix in ("cumulative_moic_matrix", "payment_moic_matrix"):
        assert run_and_read_side_output(matrix, matrix).first().asDict() == {
            "cohort": "2024-01",
            "mob_1": 0.1,
        }
    assert (
        0
        < run_and_read_side_output(
            "breakeven_risk_model", "breakeven_risk_quality", small_dir
        ).first()[0]
        <= 1
    )
    model_error, baseline_error = run_and_read_side_output(
        "loan_moic_forecast", "moic_forecast_quality", small_dir
    ).first()
    assert model_error < baseline_error
