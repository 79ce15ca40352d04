"""Tests for money and date parsing, using fixed examples and reference parsers on random input."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql import functions as F

from lendcurve.functions.dates import parse_date
from lendcurve.functions.money import parse_money
from tests.support.books import make_df

# Synthetic inputs, many deliberately malformed, mapped to their expected values.
MONEY_CASES = {
    " 12,480 ": "12480",
    "12,480.00": "12480",
    "12 480": "12480",
    "12480.-": "12480",
    "1.248E+04": "12480",
    "\u00a012,480\t": "12480",
    "-500": "500",
    "12-34": "1234",
    "1e-3": "1000",
    "+5": "5",
    "5.": "5",
    ".5": "0.5",
    "0.00005": "0.0001",
    "0.000049999": "0",
    "0e99": "0",
    "0" * 50 + "7": "7",
    "99999999999999.9999": "99999999999999.9999",
    **dict.fromkeys([" - ", "—", "–", "−", ".", "   ", ",", "\t"], "0"),
    **dict.fromkeys(
        [None, "", "N/A", "$5", "(500)", "1.2.3", "7d", "inf", "NaN", "1_000"]
    ),
    **dict.fromkeys(["+", "e5", "5e", "0x10", "١٢", "1\u00a0000", ",\t5", "5\x01"]),
    **dict.fromkeys(["1e14", "99999999999999.99995", "1e2147483647"]),
}

DATE_CASES = {
    "3/9/2023": datetime(2023, 3, 9),
    "03/09/2023": datetime(2023, 3, 9),
    "2023-03-09": datetime(2023, 3, 9),
    "9-Mar-2023": datetime(2023, 3, 9),
    "\u00a009-MAR-2023\n": datetime(2023, 3, 9),
    " 2023-03-09 7:05\t": datetime(2023, 3, 9, 7, 5),
    "3/9/2023 23:59:59": datetime(2023, 3, 9, 23, 59, 59),
    "2/29/2024": datetime(2024, 2, 29),
    "9/3/2023 0:30": datetime(2023, 9, 3, 0, 30),
    "1582-10-10": datetime(1582, 10, 10),
    **dict.fromkeys(
        [None, "", " ", "pending", "45217", "4/18/24", "31/1/2024", "2/29/2023"]
    ),
    **dict.fromkeys(
        ["2023-3-9", "2023-03-09T10:15:00", "2023-03-09  7:05", "2023-03-09 7"]
    ),
    **dict.fromkeys(
        ["3/9/2023 24:00", "3/9/2023 1:60", "3/9/2023 1:00:60", "3/9/2023 1:5"]
    ),
    **dict.fromkeys(
        ["9-Sept-2024", "9-Xyz-2024", "9-Mar-2023 7:05", "0000-01-01", "0/1/2024"]
    ),
}


def apply_parser(spark, parser, inputs) -> list:
    df = make_df(spark, "installments", ({"remark": text} for text in inputs))
    return [value for (value,) in df.select(parser(F.col("remark"))).collect()]


def parse_money_reference(text: str) -> Decimal | None:
    digits = re.sub("[-–—−, ]", "", text.strip())
    if digits in ("", "."):
        return Decimal(0) if text else None
    if not re.fullmatch(r"\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?", digits):
        return None
    if Decimal(digits) >= Decimal("99999999999999.99995"):
        return None
    return Decimal(digits).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def parse_date_reference(text: str) -> datetime | None:
    time_pattern = r"( \d\d?:\d\d(:[0-5]\d)?)?"
    datetime_pattern = (
        rf"(\d{{4}}-\d\d-\d\d|\d\d?/\d\d?/\d{{4}}){time_pattern}|\d+-\w+-\d{{4}}"
    )
    if re.fullmatch(datetime_pattern, text.strip()):
        for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%d-%b-%Y"):
            for time_format in ("", " %H:%M", " %H:%M:%S"):
                try:
                    return datetime.strptime(text.strip(), date_format + time_format)
                except ValueError:
                    continue
    return None


def test_parse_money_examples(spark):
    expected = {text: value and Decimal(value) for text, value in MONEY_CASES.items()}
    assert (
        dict(zip(MONEY_CASES, apply_parser(spark, parse_money, MONEY_CASES)))
        == expected
    )


def test_keep_sign_treats_only_leading_dash_as_negative(spark):
    inputs = ["-500", "\u00a0−1,000.5", "500-", "5-00", ",-5", "-", "-x"]
    amounts = apply_parser(spark, lambda col: parse_money(col, keep_sign=True), inputs)
    assert amounts == [-500, Decimal("-1000.5"), 500, 500, 5, 0, None]


def test_parse_date_examples(spark):
    assert (
        dict(zip(DATE_CASES, apply_parser(spark, parse_date, DATE_CASES))) == DATE_CASES
    )


def test_builtin_date_formats_take_precedence_over_extra_formats(spark):
    inputs = [
        " 31.01.2024",
        "03.09.2023",
        "01/02/2024",
        "13/02/2024",
        "31.02.2024",
        "1.1.2024x",
    ]
    dates = apply_parser(
        spark, lambda col: parse_date(col, ["dd.MM.yyyy", "dd/MM/yyyy"]), inputs
    )
    expected_ymd = [(2024, 1, 31), (2023, 9, 3), (2024, 1, 2), (2024, 2, 13)]
    assert dates == [*(datetime(*ymd) for ymd in expected_ymd), None, None]


def test_parse_money_matches_reference_parser(spark):
    rng = Random(1)
    alphabet = "0001234599,,..  -−+eE\t\u00a0"
    inputs = ["".join(rng.choices(alphabet, k=rng.randrange(10))) for _ in range(8000)]
    actual = dict(zip(inputs, apply_parser(spark, parse_money, inputs)))
    assert actual == {text: parse_money_reference(text) for text in inputs}


def test_parse_date_matches_reference_parser(spark):
    rng = Random(2)

    def generate_date_string() -> str:
        year = rng.choice(["2024", "2023", "1900", "0202", "9999", "24"])
        month, day = rng.choices(
            ["1", "02", "2", "12", "13", "29", "31", "00", "001"], k=2
        )
        month_name = rng.choice(["feb", "DEC", "May", "Foo"])
        variants = [
            f"{year}-{month}-{day}",
            f"{month}/{day}/{year}",
            f"{day}-{month_name}-{year}",
        ]
        time_part = rng.choice(
            ["", "", "", " 0:00", " 09:30:15", " 24:00", " 7:5", "T07:05"]
        )
        prefix, suffix = rng.choices(["", "", "", " ", "\u2003", "\n"], k=2)
        return prefix + rng.choice(variants) + time_part + suffix

    inputs = [generate_date_string() for _ in range(8000)]
    assert dict(zip(inputs, apply_parser(spark, parse_date, inputs))) == {
        t: parse_date_reference(t) for t in inputs
    }
