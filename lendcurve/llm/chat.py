"""Chat formatting by prefix-target expansion: one training example per assistant reply.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from lendcurve.llm.texts import text_or_empty

# Output size is quadratic in conversation length, so conversations with more examples than this
# are sliced and repartitioned to avoid skew.
EXAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped by inserting a backslash after every backslash and after the first
    character of every marker or ``reserved`` string. This prevents content from injecting turns
    or special tokens.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        for token in self.controls:
            if len(token) < 2 or "\\" in token:
                raise ValueError(
                    f"{token!r} must be two or more characters and no backslash"
                )
        first_chars = {token[0] for token in self.controls}
        if any(first_chars.intersection(token[1:]) for token in self.controls):
            raise ValueError(
                "a character that opens a control string may not stand inside one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens that require escaping."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control tokens and backslashes in the text."""
        patterns = (f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls)
        escaped = regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")
        return _rewrite_if_contains(
            text, {"\\", *(token[0] for token in self.controls)}, escaped
        )

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        return _rewrite_if_contains(
            text, {"\\"}, regexp_replace(text, r"(?s)\\(.)", "$1")
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted example back into the original ``role`` and ``text`` of each turn."""

        def parse(turn: Column) -> Column:
            role, text = (
                substring_index(turn, self.role_end, side) for side in (1, -1)
            )
            role = substring_index(role, self.turn_start, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse
        )


def expand_replies(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per reply, with all preceding turns as context.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has ``conv_id``, ``example_no`` (0-based), ``is_last``, the formatted ``text``, and the
    loss mask ``loss_start`` and ``loss_end``: the target reply's code point offsets, 0-based and
    end-exclusive. A conversation that does not end in a reply gets a final example that is not
    ``trainable`` and has an empty mask, so that no turn is lost.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept as
    separate turns. A null role or text is treated as empty, rows with a null ``conv_id`` form one
    conversation, and empty input produces empty output. Each conversation must fit in a single
    string, since its last example contains all of it.
    """
    conversations_df = _format_conversations(turns_df, template)
    is_long = size("examples") > EXAMPLES_PER_SLICE
    slice_starts = sequence(lit(1), size("examples"), lit(EXAMPLES_PER_SLICE))
    slices = transform(
        slice_starts, lambda start: F.slice("examples", start, EXAMPLES_PER_SLICE)
    )
    text_prefix = left("text", element_at("examples", -1)["end"])
    sliced_df = (
        conversations_df.filter(is_long)
        .select("conv_id", "text", explode(slices).alias("examples"))
        .withColumn("text", text_prefix)
        .repartition(
            int(turns_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "conv_id",
            col("examples")[0]["example_no"],
        )
    )
    examples_df = conversations_df.filter(~is_long).unionByName(sliced_df)
    return examples_df.select("conv_id", "text", inline("examples")).select(
        "conv_id",
        "example_no",
        "is_last",
        "trainable",
        left("text", "end").alias("text"),
        "loss_start",
        "loss_end",
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Extract and unescape the text covered by an example's loss mask."""
    start = col("loss_start")
    return template.unescape(substring("text", start + 1, col("loss_end") - start))


def conversation_digests(
    df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct and hash each conversation from its examples to audit the training data.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_sha256``
    hashes the text covered by the loss masks, in order. ``formatted_chars`` is the total length of
    the conversation's examples.
    """
    newline = lit("\n")
    turns = transform(
        template.read_turns(col("text")),
        lambda turn: concat(turn["role"], newline, turn["text"], newline),
    )
    parsed_df = df.select(
        "conv_id",
        when(col("is_last"), turns).alias("turns"),
        struct("example_no", extract_loss_text(template).alias("text")).alias("loss"),
        length("text").alias("chars"),
    )
    totals_df = parsed_df.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join("turns", ""), 256)).alias("turns_sha256"),
        array_join(sort_array(collect_list("loss"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return totals_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _rewrite_if_contains(
    text: Column, characters: set[str], rewritten: Column
) -> Column:
    """Rewrite the text only if it contains any of ``characters``, so most rows skip the regex."""
    has_any = reduce(or_, map(text.contains, sorted(characters)))
    return when(has_any, rewritten).otherwise(text)


def _format_conversations(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Format each conversation once as ``text``, with per-example offsets in ``examples``."""
    role, text = col("role"), col("text")
    header = concat(
        lit(template.turn_start), template.escape(role), lit(template.role_end)
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), role, text
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = (
        turns_df.select(
            "conv_id", "turn", *(text_or_empty(c).alias(c) for c in ("role", "text"))
        )
        .repartition("conv_id")
        .withColumn("body", template.escape(text))
        .withColumn("written", concat(header, "body", lit(template.turn_end)))
        .select(
            "conv_id",
            struct(
                F.sum(length("written")).over(running_window).cast("int").alias("end"),
                when(role == template.trained_role, length("body")).alias(
                    "reply_chars"
                ),
                lead(lit(True)).over(turn_window).isNull().alias("is_last"),
                "written",
            ).alias("turn"),
        )
    )

    def build_example(turn: Column, index: Column) -> Column:
        loss_end = turn["end"] - len(template.turn_end)
        return struct(
            index.alias("example_no"),
            turn["is_last"].alias("is_last"),
            turn["reply_chars"].isNotNull().alias("trainable"),
            turn["end"].alias("end"),
            (loss_end - coalesce(turn["reply_chars"], lit(0))).alias("loss_start"),
            loss_end.alias("loss_end"),
        )

    agg_df = offsets_df.groupBy("conv_id").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    end_turns = F.filter(
        "turns", lambda turn: turn["reply_chars"].isNotNull() | turn["is_last"]
    )
    return agg_df.select(
        "conv_id",
        array_join("turns.written", "").alias("text"),
        transform(end_turns, build_example).alias("examples"),
    )
