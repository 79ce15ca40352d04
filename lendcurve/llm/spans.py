"""Locating and replacing stretches of text with built-in functions only.

Offsets count code points from 0, and ends are exclusive. No step rereads the text once per span,
so a long text with many matches costs no more than many short ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_PREFIX_SUM_BLOCK_SIZE = 256
# A decoder drops one leading byte order mark, so each stretch is given one of its own.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` reads it inside loops over arrays."""
    return transform(array(value), lambda bound: body(bound))[0]


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches nothing.

    Each has ``start``, ``end``, its ``value``, and the texts ``before`` and ``after`` it, which
    reach to the neighbouring matches.
    """

    def locate(cut: Column) -> Column:
        values, gaps = cut["values"], cut["gaps"]
        steps = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            let(steps, _prefix_sums),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def cut_at(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(struct(values.alias("values"), gaps.alias("gaps")), locate)

    return let(regexp_extract_all(text, lit(pattern), 0), cut_at)


def replace_spans(
    text: Column, spans: Column, label: Callable[[Column], Column]
) -> Column:
    """Put ``label(span)`` in place of each span; overlapping spans give the first one's label.

    ``spans`` is a column of arrays sorted by ``start``. A text without spans stays as it is.
    """

    def rewrite(bound: Column) -> Column:
        # With four bytes to a code point, a stretch is found without reading what precedes it.
        def stretch(start: Column, end: Column) -> Column:
            wide = substring(bound["wide"], 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BOM), wide), "UTF-32")

        def up_to(span: Column, i: Column) -> Column:
            clear = bound["ends"][i]
            kept = concat(stretch(clear, span["start"]), label(span))
            return when(span["start"] >= clear, kept)

        rest = stretch(element_at(bound["ends"], -1), length(text))
        return concat(array_join(transform(spans, up_to), ""), rest)

    ends = array_prepend(sort_array(spans["end"]), 0)
    bound = struct(encode(text, "UTF-32").alias("wide"), ends.alias("ends"))
    return when(size(spans) > 0, let(bound, rewrite)).otherwise(text)


def _prefix_sums(steps: Column) -> Column:
    """Inclusive prefix sums, taken in blocks because appending to an array copies it."""

    def sums_from(start: Column, values: Column) -> Column:
        return aggregate(
            values,
            array(start),
            lambda sums, x: array_append(sums, element_at(sums, -1) + x),
        )

    def over(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda b: aggregate(b, lit(0), lambda sum_, x: sum_ + x)
        )
        starts = F.slice(sums_from(lit(0), totals), 1, size(blocks))
        sums = zip_with(
            starts,
            blocks,
            lambda s, b: F.slice(sums_from(s, b), 2, _PREFIX_SUM_BLOCK_SIZE),
        )
        return flatten(sums)

    firsts = sequence(
        lit(1), greatest(size(steps), lit(1)), lit(_PREFIX_SUM_BLOCK_SIZE)
    )
    return let(
        transform(firsts, lambda first: F.slice(steps, first, _PREFIX_SUM_BLOCK_SIZE)),
        over,
    )
