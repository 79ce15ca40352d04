"""Parsing and calendar arithmetic for ledger dates.

Ledger timestamps are local wall-clock times (``timestamp_ntz``). They are never converted to
instants here, so results do not depend on the session time zone or on daylight saving time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    find_in_set,
    lit,
    lower,
    lpad,
    make_date,
    month,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    to_timestamp_ntz,
    try_to_timestamp,
    weekday,
    when,
)

from lendcurve.functions.text import WHITE_SPACE, strip

_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?: \d\d?+:\d\d(?::\d\d)?+)?+"
_PAD = f"{WHITE_SPACE}*+"
_ISO = rf"{_YEAR}-\d\d-\d\d{_TIME}"
_MONTH_FIRST = rf"(\d\d?+)/(\d\d?+)/({_YEAR})({_TIME})"
_NAMED_MONTH = rf"\A{_PAD}(\d\d?+)-[A-Za-z]{{3}}-{_YEAR}{_PAD}\z"


def parse_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse ``3/9/2023`` (month first), ``2023-03-09`` or ``9-Mar-2023`` as ``timestamp_ntz``.

    The first two formats may be followed by ``H:mm`` or ``H:mm:ss``. Surrounding whitespace is
    ignored. Invalid dates return null, as do other formats not listed in ``extra_formats``.
    Two-digit years are deliberately rejected: the placeholder date ``1/1/70`` would parse as 2070
    and go undetected.
    """
    parsed = _to_iso_string(text).try_cast("timestamp_ntz")
    return coalesce(parsed, *(_parse_pattern(strip(text), p) for p in extra_formats))


def _to_iso_string(text: Column) -> Column:
    """Normalize supported formats to year-month-day, as casting is faster than pattern parsing."""
    dash = lit("-")
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), dash)
    month_and_year = substring_index(text, "-", -2)
    month_no = find_in_set(lower(substring(month_and_year, 1, 3)), lit(_MONTH_NAMES))
    day = regexp_extract(text, _NAMED_MONTH, 1)
    month_first = rf"\A{_PAD}{_MONTH_FIRST}{_PAD}\z"
    padded_iso = rf"\A{_PAD}({_ISO}){_PAD}\z"
    return (
        when(
            text.rlike(rf"\A\d\d?+/\d\d?+/{_YEAR}\z"),
            concat(substring_index(text, "/", -1), dash, month_and_day),
        )
        .when(text.rlike(rf"\A{_ISO}\z"), text)
        .when(
            text.rlike(_NAMED_MONTH),
            concat(
                substring(month_and_year, 5, 4),
                dash,
                month_no.cast("string"),
                dash,
                day,
            ),
        )
        .when(text.rlike(month_first), regexp_replace(text, month_first, "$3-$1-$2$4"))
        .when(text.rlike(padded_iso), regexp_extract(text, padded_iso, 1))
    )


def _parse_pattern(text: Column, pattern: str) -> Column:
    is_parseable = try_to_timestamp(text, lit(pattern)).isNotNull()
    return when(is_parseable, to_timestamp_ntz(text, lit(pattern)))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_calendar_date(column: str) -> Column:
    """Cast a ``timestamp_ntz`` column to a date."""
    return col(column).cast("date")


def seconds_between(start: str, end: str) -> Column:
    """Return the wall-clock seconds between two ``timestamp_ntz`` columns.

    Avoids ``timestampdiff``, which would apply the session time zone.
    """
    return (col(end) - col(start)).cast("bigint")


def week_start(column: str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(to_calendar_date(column), weekday(to_calendar_date(column)))


def month_index(date_value: Column | str | date) -> Column:
    """Convert a date to a month index, where consecutive months differ by 1."""
    if isinstance(date_value, date):
        return lit(date_value.year * 12 + date_value.month - 1)
    return F.year(date_value) * 12 + month(date_value) - 1


def month_label(date_value: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    year = lpad(F.year(date_value).cast("string"), 4, "0")
    return concat(year, lit("-"), lpad(month(date_value).cast("string"), 2, "0"))


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return make_date((index / 12).cast("int"), index % 12 + 1, lit(1))


def months_on_book(
    origination_date: Column | str, payment_date: Column | str
) -> Column:
    """Count month boundaries between two dates, ignoring days: 31 January to 1 February is 1."""
    return month_index(payment_date) - month_index(origination_date)


def cohort_year(cohort: Column | str = "cohort") -> Column:
    """Extract the year from a ``yyyy-MM`` label."""
    return substring(cohort, 1, 4).cast("int")


def cohort_index(cohort: Column | str = "cohort") -> Column:
    """Convert a ``yyyy-MM`` label to its `month_index`."""
    return cohort_year(cohort) * 12 + substring(cohort, 6, 2).cast("int") - 1


def cohort_age(as_of: date, cohort: Column | str = "cohort") -> Column:
    """Return a cohort's age in months at ``as_of``; negative for later cohorts."""
    return month_index(as_of) - cohort_index(cohort)
