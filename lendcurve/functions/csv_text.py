"""Column expressions that split CSV text into records and fields.

Spark's CSV reader applies one header to all files and does not expose a record's field count.
Each ledger file has its own header, and records with too many fields must be quarantined, so the
files are read as text and parsed here.

A field that starts with a double quote extends to the closing quote and may contain commas, line
breaks and doubled quotes. Other quotes and all backslashes are literal. Records end in LF or CRLF.

An unclosed quote must not consume subsequent records, so a field spans lines only if its closing
quote also terminates it. Otherwise the record ends at the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_size,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from lendcurve.functions.text import strip
from lendcurve.schema import REQUIRED_HEADERS

# Strings that spreadsheets and data tools write for a missing value.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_SINGLE_LINE_QUOTED_CONTENT = r'(?:[^"\r\n]++|""|\r(?!\n))*+'
_CLOSED_FIELD = rf'{_QUOTED_CONTENT}"(?=,|\r?\n|\z)'
_QUOTED_PART = rf'(?:"(?>{_CLOSED_FIELD}|{_SINGLE_LINE_QUOTED_CONTENT}"?+))?+'
_FIELD = rf"{_QUOTED_PART}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line terminators and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def has_unclosed_quote(field: Column) -> Column:
    """Check whether a field starts with a quote that is never closed."""
    return field.startswith('"') & field.rlike(rf'\A"{_QUOTED_CONTENT}\z')


def closes_quoted_field(text: Column) -> Column:
    """Check whether the closing quote ends the field, given text that starts inside the quotes.

    Return null if there is no closing quote.
    """
    has_closing_quote = text.rlike(rf'\A{_QUOTED_CONTENT}"')
    return when(has_closing_quote, text.rlike(rf"\A{_CLOSED_FIELD}"))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    field_pattern = lit(f",({_QUOTED_PART}[^,]*+)")
    quote_aware_split = regexp_extract_all(concat(lit(","), record), field_pattern, 1)
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Remove a quoted field's enclosing quotes and unescape its doubled quotes."""
    content = when(
        field.endswith('"'), substring(field, 2, length(field) - 2)
    ).otherwise(regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"?', "$1"))
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_field_value(field: Column) -> Column:
    """Return the unquoted field, or null if it is one of `MISSING_TOKENS`, quoted or not."""
    null_tokens = [*MISSING_TOKENS, *(f'"{token}"' for token in MISSING_TOKENS)]
    return when(~field.isin(null_tokens), unquote(field))


def normalize_header_name(field: Column) -> Column:
    """Normalize a header name for matching: unquote, trim and replace underscores with spaces."""
    return replace(strip(unquote(field)), lit("_"), lit(" "))


def parse_header_layout(header_column: str) -> Column:
    """Parse a header into a struct that describes its column positions.

    ``width`` is the field count, ``places`` the positions of the required columns and ``further``
    the positions of the extra columns. Positions are 1-based; a missing column gets 0, and a
    duplicate name resolves to its first occurrence. ``named`` lists the trimmed ``name`` and
    ``place`` of each extra column whose name is neither empty nor required, sorted by name.
    """
    trimmed = transform(
        split_fields(col(header_column)), lambda field: strip(unquote(field))
    )

    def build_layout(names: Column) -> Column:
        normalized = transform(names, lambda name: replace(name, lit("_"), lit(" ")))
        required = lit([*REQUIRED_HEADERS.values()])
        positions = transform(
            required, lambda x: array_position(normalized, x).cast("int")
        )
        extra = array_except(sequence(lit(1), array_size(names)), positions)
        extra_names = F.filter(
            names, lambda x, i: (x != "") & ~array_contains(required, normalized[i])
        )
        named = transform(
            sort_array(array_distinct(extra_names)),
            lambda name: struct(
                name.alias("name"), array_position(names, name).alias("place")
            ),
        )
        fields = {
            "width": array_size(names),
            "places": positions,
            "further": extra,
            "named": named,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    # Bind the names to a lambda argument so that the header is split only once.
    return transform(array(trimmed), build_layout)[0].alias("layout")
