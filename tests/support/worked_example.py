"""A synthetic 17-row ledger with hand-calculated expected results.

It covers one duplicate, one violation of each validation rule, cohorts exactly at breakeven and at
target, a cohort with no payments, a payment with no loan id, and a cohort with payments but no loan.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession

from lendcurve.schema import REQUIRED_HEADERS
from tests.support.books import make_ledger

CSV_TEXT = """\
Asset ID,Origination Date, Total Advance , Total EMI ,Payment Date, Payment Amount
1,1/31/2024," 1,000 "," 1,400 ",2/1/2024," 400 "
1,01/31/2024,1000,1400,02/01/2024,400
1,1/31/2024,1000,1400,4/30/2024,-600
1,1/31/2024,9999,1400,1/1/2025,300
1,1/31/2024,1000,1400,6/1/2025," - "
2,2/15/2024,2000,2600,2/15/2024,500
2,2/15/2024,2000,2600,2/28/2026,1500
2,2/15/2024,2000,2600,3/1/2026,100
2,2/15/2024,2000,2600,2/14/2024,100
3,3/10/2024,500,700,4/10/2024,abc
4,bad,0,700,bad,100
5,3/10/2024,500,700,,100
6,3/10/2024,500,700,1/1/1970,100
7,3/10/2024," - ",700,4/10/2024,
8,4/5/2024,4000,5000,4/20/2024,2500
,4/5/2024,700,900,5/20/2024,500
1,5/1/2024,1000,1400,5/9/2024,50
"""


def example_rows() -> list[dict]:
    records = csv.DictReader(CSV_TEXT.splitlines()[1:], list(REQUIRED_HEADERS))
    return [
        {**r, "asset_id": int(r["asset_id"]) if r["asset_id"] else None}
        for r in records
    ]


def example_ledger(spark: SparkSession) -> DataFrame:
    return make_ledger(spark, example_rows())
