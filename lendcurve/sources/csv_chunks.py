"""Parse large CSV files into records in parallel.

Quoted fields may contain line breaks, so a task reading from the middle of a file cannot tell
whether it starts inside quotes. Each chunk of lines is therefore summarized for both start states.
A window over the summaries resolves the actual state and the chunk's record offset. Only records
that span chunks are shuffled, and a record may span chunks only if its quote is known to close.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    last,
    length,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
)

from lendcurve.functions.csv_text import (
    closes_quoted_field,
    parse_header_layout,
    split_records,
)
from lendcurve.functions.money import zero_if_null
from lendcurve.operators.frames import with_pushdown_barrier, union_all
from lendcurve.operators.joins import broadcast_paths_if_small
from lendcurve.sources.scratch import checkpoint_rows

# A quote left open for more than this many bytes is treated as unmatched, even if it closes later.
MAX_FIELD_BYTES = 64 * 1024 * 1024

_CHUNK_KEY = ["source", "block", "part"]


def parse_records_from_lines(lines: DataFrame) -> DataFrame:
    """Parse records from a scan with columns ``source``, ``block`` (split offset) and ``line``."""
    chunks = lines.mapInArrow(
        _concat_lines, "source string, block bigint, part bigint, text string"
    )
    chunks = checkpoint_rows(chunks)
    lookahead = checkpoint_rows(_quote_lookahead(chunks))
    chunk_count = lookahead.count()

    def with_text(chunk_metadata: DataFrame) -> DataFrame:
        return chunks.join(
            broadcast_paths_if_small(chunk_metadata, chunk_count), _CHUNK_KEY
        )

    def parse_fragments(chunk_metadata: DataFrame) -> DataFrame:
        return _pieces(with_text(chunk_metadata))

    chunk_states = checkpoint_rows(
        _resolve_quote_states(_with_chunk_summaries(with_text(lookahead)))
    )
    is_header = col("record_no") == 0
    sorted_fragments = sort_array(collect_list(struct("block", "part", "record")))
    merged_record = array_join(sorted_fragments["record"], "")
    headers_and_spanning_records = checkpoint_rows(
        parse_fragments(
            chunk_states.filter("enters_open OR leaves_open OR records_before = 0")
        )
        .filter(col("is_partial") | is_header)
        .groupBy("source", "record_no")
        .agg(merged_record.alias("record"))
    )
    layouts = headers_and_spanning_records.filter(is_header).select(
        "source", parse_header_layout("record")
    )
    complete_records = parse_fragments(chunk_states.join(layouts, "source")).filter(
        ~col("is_partial") & ~is_header
    )
    columns = ["source", "layout", "record_no", "record"]
    return union_all(
        [complete_records, headers_and_spanning_records.join(layouts, "source")]
    ).select(columns)


def _concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's consecutive lines from the same split into one text chunk."""
    for batch_index, batch in enumerate(batches):
        run_ends = (
            pc.run_end_encode(batch[key]).run_ends.to_pylist()
            for key in ("source", "block")
        )
        offsets = sorted({0}.union(*run_ends))
        chunk_keys = batch.select(["source", "block"]).take(offsets[:-1])
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["line"]), "\n")
        yield chunk_keys.append_column(
            "part", [batch_index] * len(texts)
        ).append_column("text", texts)


def _quote_lookahead(chunks: DataFrame) -> DataFrame:
    """Compute ``closes_later`` per chunk: whether a later quote would close a field left open."""
    reverse_window = Window.partitionBy("source").orderBy(desc("block"), desc("part"))
    lookahead_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    closes_field = closes_quoted_field(concat("text", lit("\n")))
    quote_flags = chunks.select(
        *_CHUNK_KEY, closes_field.alias("ends"), octet_length("text").alias("size")
    )
    closing_candidate = when(col("ends").isNotNull(), struct("ends", "rest"))
    lookahead = quote_flags.withColumn(
        "rest", F.sum("size").over(reverse_window)
    ).withColumn(
        "next", last(closing_candidate, ignorenulls=True).over(lookahead_window)
    )
    is_within_limit = col("rest") - col("size") - col("next.rest") <= MAX_FIELD_BYTES
    closes_later = coalesce(col("next.ends") & is_within_limit, lit(False))
    return lookahead.select(*_CHUNK_KEY, closes_later.alias("closes_later"))


def _split_chunk(starts_in_quotes: Column) -> Column:
    """Split a chunk into records, padding it with sentinel quotes for those in other chunks."""
    prefix, suffix = (
        when(condition, '"').otherwise("")
        for condition in (starts_in_quotes, col("closes_later"))
    )
    return split_records(concat(prefix, "text", lit("\n"), suffix))


def _ends_in_quotes(records_col: str) -> Column:
    """Check whether a chunk ends inside quotes; an unmatched closing sentinel is its own record."""
    return col("closes_later") & (try_element_at(records_col, lit(-1)) != '"')


def _record_count(records_col: str) -> Column:
    return array_size(records_col) - (
        col("closes_later") & ~_ends_in_quotes(records_col)
    ).cast("int")


def _with_chunk_summaries(chunks: DataFrame) -> DataFrame:
    """Add the number of records started and the final quote state for both start states."""
    start_states = {"if_closed": False, "if_open": True}
    split_df = chunks.withColumns(
        {state: _split_chunk(lit(is_open)) for state, is_open in start_states.items()}
    )
    summaries = {
        state: struct(
            (_record_count(state) - int(is_open)).alias("begun"),
            _ends_in_quotes(state).alias("leaves_open"),
        )
        for state, is_open in start_states.items()
    }
    return with_pushdown_barrier(split_df.drop("text")).withColumns(summaries)


def _resolve_quote_states(chunks: DataFrame) -> DataFrame:
    """Resolve each chunk's start and end quote states and the number of records started before it.

    A chunk either forces a fixed end state or propagates its start state, possibly inverted. The
    current state is therefore the last forced state, toggled once per subsequent inversion.
    """
    chunk_window = Window.partitionBy("source").orderBy("block", "part")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    from_closed = col("if_closed.leaves_open")
    from_open = col("if_open.leaves_open")
    forced_state = when(
        from_closed == from_open, from_closed.cast("int") + col("inversions")
    )
    state = zero_if_null(
        last(forced_state, ignorenulls=True).over(preceding_window)
    ) + col("inversions")
    summary = when(col("enters_open"), col("if_open")).otherwise(col("if_closed"))
    return (
        chunks.withColumn(
            "inversions", count_if(from_closed & ~from_open).over(preceding_window)
        )
        .withColumn("enters_open", state % 2 == 1)
        .select(
            *_CHUNK_KEY,
            "closes_later",
            "enters_open",
            summary["leaves_open"].alias("leaves_open"),
            zero_if_null(F.sum(summary["begun"]).over(preceding_window)).alias(
                "records_before"
            ),
        )
    )


def _pieces(chunks: DataFrame) -> DataFrame:
    """Explode resolved chunks into numbered records; ``is_partial`` flags cross-chunk fragments."""
    starts_in_quotes = col("enters_open")
    position = col("place")
    split_df = with_pushdown_barrier(
        chunks.withColumn("records", _split_chunk(starts_in_quotes)).drop("text")
    )
    continues_previous = starts_in_quotes & (position == 0)
    continues_in_next = col("leaves_open") & (position == col("record_count") - 1)
    prefix_len = continues_previous.cast("int")
    suffix_len = continues_in_next.cast("int")
    without_sentinels = substring(
        "record", 1 + prefix_len, length("record") - prefix_len - suffix_len
    )
    return (
        split_df.withColumn("record_count", _record_count("records"))
        .select("*", posexplode("records").alias("place", "record"))
        .filter(position < col("record_count"))
        .withColumns(
            {
                "record_no": col("records_before")
                + position
                - starts_in_quotes.cast("int"),
                "record": when(
                    prefix_len + suffix_len > 0, without_sentinels
                ).otherwise(col("record")),
                "is_partial": continues_previous | continues_in_next,
            }
        )
    )
