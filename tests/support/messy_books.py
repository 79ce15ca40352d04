"""Generate small synthetic loan books with a high rate of edge cases.

Values are drawn from small pools and deliberately corrupted, so that ties, duplicates, conflicting
terms, boundary values, rollover cycles and out-of-order messages all occur frequently.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from lendcurve.schema import LEDGER_FIELDS, REQUIRED_HEADERS

HOT_LOAN_ID = 1

_ORIGINATION_DATES = [
    date(1969, 12, 20),
    date(2022, 9, 11),
    date(2023, 1, 31),
    date(2023, 3, 1),
    date(2023, 9, 3),
    date(2024, 2, 29),
    date(2024, 6, 30),
    date(2025, 3, 15),
    date(2025, 6, 30),
    date(2025, 8, 1),
]
_BAD_DATES = [
    None,
    "",
    " ",
    "2/30/2024",
    "4/18/24",
    "1970-01-01",
    "1/1/1970 0:01",
    "9/9/2029",
]
_EDGE_CASE_AMOUNTS = [
    None,
    "",
    " - ",
    "0",
    ".",
    "N/A",
    "$5",
    "-100",
    " −250.00\t",
    "1E+2",
    "0.00005",
]
_REMARKS = ["", "é", "e\u0301", 'a "b",\nc', "x\r\n\r\ny", " \\"]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    origination_dates = {
        asset_id: rng.choice(_ORIGINATION_DATES) for asset_id in range(1, 76)
    }
    origination_dates[HOT_LOAN_ID] = date(2023, 9, 3)

    def generate_rows(count: int, asset_ids: range, existing_rows=()) -> list[dict]:
        rows = []
        for _ in range(count):
            if rows and rng.random() < 0.15:
                original = rng.choice([*rows, *existing_rows])
                rows.append({name: original[name] for name in LEDGER_FIELDS})
            else:
                asset_id = HOT_LOAN_ID if rng.random() < 0.33 else rng.choice(asset_ids)
                rows.append(
                    _random_ledger_row(rng, asset_id, origination_dates[asset_id])
                )
        return rows

    row_seqs = rng.sample(range(-50, 3000), 1100)
    ledger = [
        {"row_seq": seq, **fields}
        for seq, fields in zip(row_seqs, generate_rows(1100, range(2, 60)))
    ]
    feed = [
        {"feed_seq": seq, "posted_at": _random_timestamp(rng), **fields}
        for seq, fields in enumerate(generate_rows(400, range(45, 76), ledger[:150]))
    ]
    corrections = [
        {
            "correction_id": correction_id,
            "row_seq": rng.choice(
                [row_seqs[0], rng.choice(row_seqs), correction_id * 13]
            ),
            "change_type": rng.choice(
                ["upsert"] * 5 + ["delete"] * 3 + ["UPSERT", None]
            ),
            "corrected_at": _random_timestamp(rng),
            **fields,
        }
        for correction_id, fields in enumerate(generate_rows(500, range(2, 64), ledger))
    ]
    return {
        "installments": ledger,
        "installment_feed": rng.sample(feed + feed[::7], len(feed + feed[::7])),
        "ledger_corrections": corrections + corrections[::9],
        "ledger_exports": _random_exports(rng, generate_rows(500, range(2, 40))),
        "loan_contracts": [
            _random_contract(rng, *loan)
            for loan in origination_dates.items()
            if loan[0] % 11
        ],
        "dealers": [
            {
                "dealer_id": 1,
                "dealer_name": "A",
                "territory": "North",
                "channel": "online",
            },
            {"dealer_id": 2, "dealer_name": "A", "territory": "", "channel": None},
            {
                "dealer_id": 3,
                "dealer_name": "B",
                "territory": "north ",
                "channel": "franchise",
            },
        ],
    }


def _maybe_corrupt(rng: Random, value, replacements, probability: float = 0.06):
    return rng.choice(replacements) if rng.random() < probability else value


def _random_timestamp(rng: Random) -> datetime:
    return datetime(
        2025, rng.choice([7, 9, 10]), rng.choice([1, 7]), rng.choice([0, 23])
    )


def _random_date_string(rng: Random, day: date) -> str:
    month_first = f"{day.month}/{day.day}/{day.year}"
    formatted = rng.choice(
        [str(day), month_first, f" {day:%m/%d/%Y} ", f"{day.day}-{day:%b-%Y}"]
    )
    return _maybe_corrupt(
        rng, formatted, [f"{day} 0:00:01", f"{month_first} 23:59", *_BAD_DATES], 0.08
    )


def _random_ledger_row(rng: Random, asset_id: int, origination_date: date) -> dict:
    offset_days = rng.choice(
        [0, 1, 2, 7, 30, 42, 43, 65, 100, 136, 365, 400, 735, 760, -1]
    )
    amount = (
        rng.choice(["100", " 100.00 ", "250", "300", " - ", "0"])
        if asset_id % 9
        else "0"
    )
    reported_origination = origination_date - timedelta(
        _maybe_corrupt(rng, 0, [1, 31, 62])
    )
    return {
        "asset_id": _maybe_corrupt(rng, asset_id, [None]),
        "origination_date": _random_date_string(rng, reported_origination),
        "total_advance": _maybe_corrupt(
            rng, "1,000", ["500", "2 000", *_EDGE_CASE_AMOUNTS], 0.12
        ),
        "total_emi": _maybe_corrupt(
            rng, "1400" if asset_id % 7 else None, _EDGE_CASE_AMOUNTS
        ),
        "payment_date": _random_date_string(
            rng, origination_date + timedelta(offset_days)
        ),
        "payment_amount": _maybe_corrupt(rng, amount, _EDGE_CASE_AMOUNTS, 0.1),
        "remark": _maybe_corrupt(rng, None, _REMARKS, 0.2),
    }


def _random_contract(rng: Random, asset_id: int, origination_date: date) -> dict:
    applicant = {
        "age": 30,
        "monthly_income": rng.choice([0, -5, 9000]),
        "occupation": "cook",
    }
    terms = {
        "borrower_id": rng.choice([1, rng.randrange(2, 20)]),
        "dealer_id": rng.randrange(1, 5),
        "prior_asset_id": _maybe_corrupt(
            rng, asset_id - 1, [asset_id, asset_id + 2, 3, 999], 0.25
        ),
        "signed_on": origination_date
        + timedelta(_maybe_corrupt(rng, 0, [-45, 45, 130], 0.3)),
        "device_tier": rng.choice(["entry", " Entry ", "PLUS", "", " "]),
        "down_payment": Decimal(rng.choice([0, 200, -1000])),
        "advance_amount": Decimal(_maybe_corrupt(rng, 1000, [0, 990], 0.2)),
        "installment_amount": Decimal(rng.choice(["100", "100", "250", "33.33", "0"])),
        "installment_count": _maybe_corrupt(
            rng, rng.choice([1, 4, 14]), [0, 1000, 1001]
        ),
        "interval_days": _maybe_corrupt(rng, rng.choice([1, 7, 30]), [0, 1000]),
        "applicant": applicant,
    }
    return {
        "asset_id": asset_id,
        **{k: _maybe_corrupt(rng, v, [None]) for k, v in terms.items()},
    }


def _random_exports(rng: Random, rows: list[dict]) -> list[dict]:
    texts = [
        generate_messy_csv(rng, rows[start : start + 25])
        for start in range(0, len(rows), 25)
    ]
    header = ",".join(REQUIRED_HEADERS.values())
    texts += [
        None,
        "",
        "\ufeff\r\n\n",
        header,
        header.lower(),
        header.replace(",", ";"),
        texts[0],
    ]
    upload_metadata = {"file_name": "ledger.csv", "uploaded_at": datetime(2025, 7, 1)}
    return [
        {"export_id": export_id, "csv_text": text, **upload_metadata}
        for export_id, text in zip(rng.sample(range(-5, 200), len(texts)), texts)
    ]


def generate_messy_csv(rng: Random, rows: list[dict]) -> str:
    """Return a correctly quoted ledger CSV with shuffled columns, blank lines and ragged rows."""
    columns = [
        *REQUIRED_HEADERS,
        *rng.choice([[], ["remark"], ["remark", "total_emi"]]),
    ]
    rng.shuffle(columns)
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\ufeff", "\n", "\ufeff\r\n"]))
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    headers = [REQUIRED_HEADERS.get(name, "Note,\nif any") for name in columns]
    writer.writerow(
        rng.choice([name, f" {name}\t", name.replace(" ", "_")]) for name in headers
    )
    for fields in rows:
        raw_id = _maybe_corrupt(
            rng, fields["asset_id"], [" 007 ", "NULL", "-3", "1.0", "9" * 19]
        )
        record = [{**fields, "asset_id": raw_id}[name] for name in columns]
        writer.writerow(
            _maybe_corrupt(rng, record, [record[:-2], [*record, ""], [], [" "]], 0.15)
        )
    return rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])
