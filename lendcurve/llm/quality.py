"""Quality rules whose thresholds adapt to each language and source.

Typical word lengths and symbol ratios differ between German and English, and between a news site
and a code forum. Each signal therefore gets a quantile sketch per language and source, and a
document is rejected if it falls far outside the quartiles of its own group.

The sketch counts values in logarithmic buckets (DDSketch; Masson et al., 2019). Sketches merge by
adding counts, so sketches from several runs can be unioned, and thresholds are unaffected by
partitioning or task retries. Every text is included in its group's sketch, but texts are
deduplicated first so that heavily duplicated junk cannot skew the distribution.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    grouping,
    lit,
    ln,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lendcurve.llm.lookups import with_lookup
from lendcurve.llm.texts import (
    Terms,
    text_or_empty,
    make_vectorized_udf,
    with_struct_fields,
)
from lendcurve.operators.frames import unused_column_name
from lendcurve.sources.scratch import checkpoint_rows

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)
SYMBOLS = "[#*$%&|<>]"
# Must be a power of two, because repeated n-grams are found by prefix doubling.
REPEAT_WINDOW = 8

# Quantiles have at most 1% relative error. Values below the minimum are clamped to it.
_BUCKET_RATIO = 1.01 / 0.99
_MIN_SKETCH_VALUE = 1e-6
# Aggregation levels: per language and source, per language, and over the whole corpus.
_LEVELS = (0, 1, 2)


@dataclass(frozen=True)
class Signal:
    """A ratio of two metrics that is abnormally high or low in low-quality documents.

    ``min_spread`` is a lower bound on the distance from the median to a quartile. Without it, a
    single symbol would be an outlier in a group where most documents have none.
    """

    name: str
    counted: str
    per: str
    min_spread: float
    has_floor: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null for a text without words."""
        return try_divide(self.counted, self.per)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two fixed rules, the adaptive signals and their outlier fences."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # Each fence's distance from the median, as a multiple of that side's median-to-quartile spread.
    reach: float = 4.0
    # Below this size, a group falls back to its language's fences, and a language to the corpus's.
    min_documents: int = 50
    signals: tuple[Signal, ...] = (
        Signal("word_length", "word_chars", "n_words", 0.6, has_floor=True),
        Signal("symbols", "n_symbols", "word_chars", 0.01),
        Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
        Signal("upper_case", "n_upper_words", "n_words", 0.08),
        Signal("letterless_words", "n_letterless_words", "n_words", 0.08),
    )


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `METRICS` columns, computed over each full text; all are 0 for null or empty text.

    Words are split on ASCII whitespace. A line is counted if it contains a word, and is a duplicate
    if it equals an earlier line. A word is a repeat if it is in an n-gram of `REPEAT_WINDOW` words
    that occurs more than once in its text. Also adds ``text_hash`` for deduplication.
    """
    fields = ", ".join(f"{name} long" for name in METRICS)
    hashed_df = docs.withColumn("text_hash", xxhash64("text"))
    return with_struct_fields(
        hashed_df, make_vectorized_udf(_compute_metrics, fields)(text_or_empty())
    )


def build_sketches(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Count distinct texts by ``lang``, ``source``, ``signal`` and ``bucket``.

    The union of two results is the sketch of both inputs, although a text present in both is
    counted twice. Texts without words are excluded.
    """
    signal_values = create_map(
        *(part for s in rules.signals for part in (lit(s.name), s.value))
    )
    bucket = ceil(
        ln(greatest("value", lit(_MIN_SKETCH_VALUE))) / math.log(_BUCKET_RATIO)
    )
    return (
        metrics_df.select("lang", "source", "text_hash", *METRICS)
        .distinct()
        .select("lang", "source", explode(signal_values).alias("signal", "value"))
        .filter(col("value").isNotNull())
        .groupBy("lang", "source", "signal", bucket.alias("bucket"))
        .count()
    )


def fit_fences(sketches: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Fit ``fences`` per ``lang`` and ``source``, as a map from signal to ``low`` and ``high``."""
    fences_by_level = checkpoint_rows(_compute_fences_by_level(sketches, rules))
    reliable_fences = when(col("documents") >= rules.min_documents, col("fences"))
    groups, languages, corpus = (
        fences_by_level.filter(col("level") == level) for level in _LEVELS
    )
    language_lookup = languages.select(
        struct("lang").alias("key"), reliable_fences.alias("value")
    )
    groups = with_lookup(
        groups, "of_language", language_lookup, struct("lang"), spread_by="source"
    )
    fences = coalesce(reliable_fences, "of_language", corpus.select("fences").scalar())
    return groups.select("lang", "source", fences.alias("fences"))


def apply_quality_rules(
    metrics_df: DataFrame, fences: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``outliers`` (the signals outside their fences) and ``kept``.

    A value equal to a fence passes. A null language or source is treated as a regular group key.
    Groups missing from ``fences`` are checked against the fixed rules only.
    """
    group_key = struct("lang", "source")
    fences_col = unused_column_name(metrics_df, "fences")
    lookup_df = fences.select(group_key.alias("key"), col("fences").alias("value"))
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )

    def flag_outlier(signal: Signal) -> Column:
        fence = col(fences_col)[signal.name]
        too_low = (signal.value < fence["low"]) & signal.has_floor
        return when((signal.value > fence["high"]) | too_low, signal.name)

    outliers = array_compact(array(*map(flag_outlier, rules.signals)))
    return (
        with_lookup(metrics_df, fences_col, lookup_df, group_key, spread_by="doc_id")
        .withColumns({"base_failed": base_failed, "outliers": outliers})
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop(fences_col)
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's id, language, source, metrics and rule results, scanning the texts once.

    Null and empty texts fail the minimum word count. Duplicate rows count once when fitting but are
    all returned. Other columns are ignored, and empty input gives empty output.
    """
    columns = ["doc_id", "lang", "source", *METRICS]
    metrics_df = checkpoint_rows(
        with_quality_metrics(docs).select(*columns, "text_hash")
    )
    return apply_quality_rules(
        metrics_df.select(columns),
        fit_fences(build_sketches(metrics_df, rules), rules),
        rules,
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass `evaluate_quality`, unchanged.

    Metrics are computed twice, which is cheaper than shuffling the texts to join the results back.
    """
    metrics_df = with_quality_metrics(
        docs.select(struct("*").alias("row"), "doc_id", "text", "lang", "source")
    )
    evaluated_df = apply_quality_rules(
        metrics_df, fit_fences(build_sketches(metrics_df, rules), rules), rules
    )
    return evaluated_df.filter("kept").select("row.*")


def _compute_fences_by_level(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Merge the sketches per group, per language and overall, and compute fences at each level."""
    bucket_keys = ["signal", "bucket"]
    grouping_sets = [
        ["lang", "source", *bucket_keys],
        ["lang", *bucket_keys],
        bucket_keys,
    ]
    merged = sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        (grouping("lang") + grouping("source")).cast("int").alias("level"),
        F.sum("count").alias("count"),
    )
    keys = ["level", "lang", "source"]
    window = Window.partitionBy(*keys, "signal")
    ranked = merged.withColumns(
        {
            "rank": F.sum("count").over(window.orderBy("bucket")),
            "total": F.sum("count").over(window),
        }
    )

    def estimate_quantile(q: float) -> Column:
        bucket = F.min(when(col("rank") >= q * col("total"), col("bucket")))
        return 2 * F.pow(_BUCKET_RATIO, bucket) / (_BUCKET_RATIO + 1)

    min_spreads = create_map(
        *(lit(x) for s in rules.signals for x in (s.name, s.min_spread))
    )
    min_spread = min_spreads[col("signal")]
    median = estimate_quantile(0.5)
    fence = struct(
        (
            median
            - rules.reach * greatest(median - estimate_quantile(0.25), min_spread)
        ).alias("low"),
        (
            median
            + rules.reach * greatest(estimate_quantile(0.75) - median, min_spread)
        ).alias("high"),
    )
    signal_fences = ranked.groupBy(*keys, "signal").agg(
        fence.alias("fence"), F.sum("count").alias("n")
    )
    return signal_fences.groupBy(*keys).agg(
        F.max("n").alias("documents"),
        map_from_entries(collect_list(struct("signal", "fence"))).alias("fences"),
    )


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    words = Terms.of(pc.ascii_split_whitespace(texts))
    lines = Terms.of(pc.split_pattern(texts, "\n"))

    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, minlength=len(texts)).astype(np.int64)

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return count_per_text(words.owner, np.asarray(vocab_values)[words.code])

    is_nonblank = ~np.asarray(pc.ascii_is_space(lines.distinct))[lines.code]
    n_line_codes = max(len(lines.distinct), 1)
    unique_line_text_indices = (
        np.unique((lines.owner * n_line_codes + lines.code)[is_nonblank])
        // n_line_codes
    )
    metrics = {
        "n_words": count_per_text(words.owner),
        "word_chars": sum_over_words(pc.utf8_length(words.distinct)),
        "n_symbols": sum_over_words(pc.count_substring_regex(words.distinct, SYMBOLS)),
        "n_dup_lines": count_per_text(lines.owner[is_nonblank])
        - count_per_text(unique_line_text_indices),
        "n_repeat_words": count_per_text(words.owner[_repeated_ngram_mask(words)]),
        "n_lines": count_per_text(lines.owner[is_nonblank]),
        "n_upper_words": sum_over_words(pc.utf8_is_upper(words.distinct)),
        "n_letterless_words": sum_over_words(
            pc.match_substring_regex(words.distinct, r"^\PL*$")
        ),
    }
    return pa.StructArray.from_arrays([metrics[name] for name in METRICS], METRICS)


def _repeated_ngram_mask(words: Terms) -> np.ndarray:
    """Return an exact mask of the words in repeated n-grams, using prefix doubling.

    Identical n-grams within a text share a label, and two adjacent labels identify an n-gram of
    twice the width. An n-gram that occurs once cannot be half of a repeated one, so it is pruned.
    """
    n_words = len(words.code)
    starts = np.arange(n_words)
    labels = words.code
    n_labels = len(words.distinct)
    prefix_labels = words.owner * n_labels + labels
    width = 1
    while width < REPEAT_WINDOW:
        starts = starts[starts + width < n_words]
        next_starts = starts + width
        starts = starts[
            (labels[next_starts] >= 0)
            & (words.owner[next_starts] == words.owner[starts])
        ]
        encoded = pc.dictionary_encode(
            pa.array(prefix_labels[starts] * n_labels + labels[starts + width])
        )
        codes = encoded.indices.to_numpy()
        n_labels = len(encoded.dictionary)
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        labels = np.full(n_words, -1)
        labels[starts] = codes[is_repeated]
        prefix_labels, width = labels, 2 * width
    mask = np.zeros(n_words, bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask
