"""Parsing and arithmetic for monetary amounts.

Amounts are decimals, so a sum does not depend on how rows are partitioned. Only ratios are
floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    try_divide,
    try_mod,
    when,
)

from lendcurve.functions.text import WHITE_SPACE

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"

# Hyphen, en dash, em dash and minus sign.
_DASH = "[-–—−]"
_IGNORED_CHARS = f"[, {_DASH}]"
_STRIP_PATTERN = rf"\A{WHITE_SPACE}++|{WHITE_SPACE}++\z|{_IGNORED_CHARS}"
_BLANK = rf"\A{WHITE_SPACE}*+{_IGNORED_CHARS}*+\.?+{_IGNORED_CHARS}*+{WHITE_SPACE}*+\z"
_GROUPED_DIGITS = r"\A *+\d[\d,]*+\.?+\d*+ *+\z"
_NUMBER = r"\A\+?(?:\d++\.?+\d*+|\.\d++)(?:[eE]\+?0*\d{1,8})?\z"
# Casting rejects a large exponent even when the mantissa is 0.
_ZERO_WITH_EXPONENT = r"\A[+0.]++[eE].*"


def parse_money(text: Column, keep_sign: bool = False) -> Column:
    """Parse accounting-style text such as ``' 12,480 '``, ``'12480.-'`` or ``'1.248E+04'``.

    Commas, spaces and dashes are ignored, so ``'-500'`` is 500 unless ``keep_sign`` is set.
    Text containing only those characters marks an unpaid installment and returns 0. Null, empty
    or unparseable text returns null, as do values of 1e14 or more. Values are rounded half up to
    four decimal places.
    """
    cleaned = regexp_replace(text, _STRIP_PATTERN, "")
    number = when(
        cleaned.rlike(_NUMBER), regexp_replace(cleaned, _ZERO_WITH_EXPONENT, "0")
    )
    fallback = number.try_cast(AMOUNT_TYPE)
    if keep_sign:
        sign = when(text.rlike(rf"\A{WHITE_SPACE}*+{_DASH}"), -1).otherwise(1)
        fallback = (fallback * sign).cast(AMOUNT_TYPE)
    # Fast path: nearly all values take the first branch, which needs no regex replacement.
    return (
        when(text.rlike(_GROUPED_DIGITS), replace(text, lit(",")).try_cast(AMOUNT_TYPE))
        .when(text == "", None)
        .when(text.rlike(_BLANK), 0)
        .otherwise(fallback)
    )


def has_dash(text: Column) -> Column:
    """Check whether the text contains one of the dashes that `parse_money` strips."""
    return text.rlike(_DASH)


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are no non-null values."""
    return zero_if_null(total(amount))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the floating-point quotient, or null if the denominator is null or 0."""
    dividend, divisor = (
        col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def rounded_ratio(
    numerator: Column, denominator: Column, decimal_places: int
) -> Column:
    """Divide two exact, non-negative amounts and round once, half to even.

    Rounding uses the remainder because a floating-point quotient can fall on either side of a tie.
    """
    scaled = numerator * 10**decimal_places
    remainder = try_mod(scaled, denominator)
    quotient = try_divide(scaled - remainder, denominator)
    round_up = (2 * remainder > denominator) | (
        (2 * remainder == denominator) & (quotient % 2 == 1)
    )
    return (quotient + round_up.cast("int")).cast("double") / 10**decimal_places
