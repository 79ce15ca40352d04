"""Detect personal data (PII) in text with strict rules and bootstrapped context patterns.

The rules detect email addresses, IP addresses, card numbers and international phone numbers, which
serve as seeds. The words around each candidate identifier form its context patterns, such as
``call me on <number>``. A pattern is trusted if its instances are mostly of one kind. That label is
then propagated to its unlabelled instances, which in turn provide evidence for other patterns.

Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    format_string,
    inline,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from lendcurve.llm.lookups import with_lookup
from lendcurve.llm.spans import let, matches, replace_spans
from lendcurve.llm.texts import row_key, text_or_empty, with_struct_fields
from lendcurve.operators.frames import unused_column_name
from lendcurve.sources.scratch import checkpoint_rows

# Bootstrapping that has not converged after this many iterations is assumed to be oscillating.
MAX_GENERATIONS = 200

_SPANS_SCHEMA = "array<struct<start int, end int, kind string>>"
# Use decimals so that sums do not depend on row order.
_CONFIDENCE = "decimal(7, 6)"
_CONTEXT_CHARS = 60

# Candidate identifiers: groups of digits, or a single token containing a digit or an at sign.
# Possessive quantifiers and lookbehinds keep all regexes linear and stack-safe on long inputs.
_CANDIDATE = (
    r"(?<![\p{L}0-9._%+@-])(?:"
    r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9])++(?![._-]?[\p{L}@])"
    r"|(?=[\p{L}._%+-]*+[0-9@])[\p{L}0-9@]++(?:[._%+/-]++[\p{L}0-9@]++)*+)"
)


class PiiRule(NamedTuple):
    """A detection rule for one kind of PII: a regex and a validator for its matches."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    luhn_sum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(12, 19), luhn_sum % 10 == 0
    ).otherwise(False)


PII_RULES = (
    PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiRule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]"),
    ),
    PiiRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: length(_extract_digits(v)).between(9, 15),
    ),
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern's confidence is ``support / (support + conflicts + unknown_weight * unknown + 1)``
    over its distinct instances: ``support`` covers those of its dominant kind, ``conflicts`` those
    known to be something else, and ``unknown`` the unlabelled ones.
    """

    # Maximum number of label propagation iterations; None runs until convergence.
    generations: int | None = None
    min_confidence: float = 0.75
    unknown_weight: float = 0.25
    # An inferred instance is weighted by its best pattern's confidence times this factor.
    decay: float = 0.9
    # Candidate length limits: shorter strings are years, prices or counts; longer are encoded data.
    min_chars: int = 6
    max_chars: int = 254


def rule_spans(text: Column) -> Column:
    """Return the spans of valid `PII_RULES` matches, sorted by ``start`` and then rule order."""

    def find_valid_spans(order: int, rule: PiiRule) -> Column:
        valid = F.filter(
            matches(text, rule.pattern), lambda match: rule.is_valid(match["value"])
        )
        return transform(valid, lambda match: _build_span(match, lit(rule.kind), order))

    spans = _sort_spans(
        concat(*(find_valid_spans(order, rule) for order, rule in enumerate(PII_RULES)))
    )
    return when(_may_contain_identifier(text), spans).otherwise(
        array().cast(_SPANS_SCHEMA)
    )


def find_mentions(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc``, ``start``, ``end``, ``value`` and ``patterns`` per candidate identifier."""
    candidate_docs = docs.filter(_may_contain_identifier(col("text")))
    candidates = F.filter(
        matches(text_or_empty(), _CANDIDATE),
        lambda match: length(match["value"]).between(
            settings.min_chars, settings.max_chars
        ),
    )
    keyed = with_struct_fields(
        candidate_docs, struct(row_key().alias("doc"), candidates.alias("found"))
    )
    return keyed.select("doc", inline("found")).select(
        "doc", "start", "end", "value", _context_patterns().alias("patterns")
    )


def learn_patterns(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Run bootstrapping and return each trusted ``pattern`` with its ``kind`` and ``confidence``.

    ``seeds`` may supply additional known identifiers of any kind, as ``value`` and ``kind``. The
    graph has one edge per pattern and distinct value, so duplicate texts add no evidence.

    Raises:
        ArithmeticError: If ``settings.generations`` is None and the patterns do not converge
            within `MAX_GENERATIONS`.
    """
    edges = mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    edges = edges.withColumn("seed", _classify_by_rules(col("value")))
    if seeds is not None:
        seed_lookup = seeds.groupBy(col("value").alias("key")).agg(
            F.min("kind").alias("value")
        )
        edges = with_lookup(
            edges, "given", seed_lookup, col("value"), spread_by="pattern"
        )
        edges = edges.select(
            "pattern", "value", coalesce("given", "seed").alias("seed")
        )
    edges = checkpoint_rows(edges)

    trusted = _select_trusted_patterns(edges, col("seed"), lit(1), settings)
    must_converge = settings.generations is None
    for _ in range((MAX_GENERATIONS if must_converge else settings.generations) - 1):
        propagated = _join_trusted_patterns(
            edges.filter(col("seed").isNull()), trusted, spread_by="value"
        )
        inferred = propagated.groupBy(col("value").alias("key")).agg(
            F.max("trust").alias("value")
        )
        if (inferred := checkpoint_rows(inferred)).isEmpty():
            return trusted
        labelled = with_lookup(
            edges, "found", inferred, col("value"), spread_by="pattern"
        )
        weight = coalesce(col("found.confidence") * settings.decay, lit(1))
        previous = trusted
        trusted = _select_trusted_patterns(
            labelled, coalesce("seed", "found.kind"), weight, settings
        )
        # Confidences must converge too: a rising one can push another pattern over the threshold.
        if trusted.exceptAll(previous).union(previous.exceptAll(trusted)).isEmpty():
            return trusted
    if must_converge:
        raise ArithmeticError(
            f"the patterns did not settle in {MAX_GENERATIONS} generations"
        )
    return trusted


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``rule_spans`` (rule matches only) and ``spans`` (rule, seed and pattern matches).

    A span has ``start``, ``end`` (zero-based code point offsets, end exclusive) and ``kind``. Spans
    are sorted by start. A candidate identifier is included if it occurs in a trusted pattern or is
    listed in ``seeds``; patterns never add a candidate that failed rule validation. Ties between
    kinds go to the name that sorts last.

    Null and empty texts have no spans, duplicate rows get identical spans, and empty input produces
    empty output.
    """
    mentions = checkpoint_rows(find_mentions(docs, settings))
    trusted = learn_patterns(mentions, seeds, settings)
    rule_kind = _classify_by_rules(col("value"))
    unlabelled = mentions.filter(rule_kind.isNull()).withColumn(
        "pattern", explode("patterns")
    )
    discovered = _join_trusted_patterns(unlabelled, trusted, spread_by="doc").select(
        "doc", "start", "end", "trust"
    )
    if seeds is not None:
        seed_confidence = _confidence_struct(lit(1), F.min("kind")).alias("value")
        seed_lookup = (
            seeds.dropna(subset="kind")
            .groupBy(col("value").alias("key"))
            .agg(seed_confidence)
        )
        unmatched = mentions.filter(coalesce(rule_kind, lit("")) == "")
        seeded = with_lookup(
            unmatched, "trust", seed_lookup, col("value"), spread_by="doc"
        )
        discovered = discovered.unionByName(
            seeded.dropna(subset="trust").select(*discovered.columns)
        )

    best_labels = discovered.groupBy("doc", "start", "end").agg(
        F.max("trust")["kind"].alias("kind")
    )
    span = _build_span(struct("start", "end"), col("kind"), len(PII_RULES))
    spans_by_doc = best_labels.groupBy(col("doc").alias("key")).agg(
        collect_list(span).alias("value")
    )
    temp_col = unused_column_name(docs, "discovered")
    join_key = when(_may_contain_identifier(col("text")), row_key())

    def merge_spans(rule_matches: Column) -> Column:
        ranked = transform(
            rule_matches,
            lambda span, i: _build_span(span, span["kind"], i - size(rule_matches)),
        )
        merged = when(
            col(temp_col).isNotNull(), _sort_spans(concat(ranked, col(temp_col)))
        )
        return struct(
            rule_matches.alias("rule_spans"),
            coalesce(merged, rule_matches).alias("spans"),
        )

    joined = with_lookup(docs, temp_col, spans_by_doc, join_key, spread_by="doc_id")
    return with_struct_fields(
        joined, let(text_or_empty(), lambda t: let(rule_spans(t), merge_spans))
    ).drop(temp_col)


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each detected PII span in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged into one tag. Null texts and texts without spans are unchanged.
    """
    packed = docs.select(struct("*").alias("row"), "doc_id", "text")
    redacted = replace_spans(
        col("text"),
        col("spans"),
        lambda span: format_string("[%s]", upper(span["kind"])),
    )
    row = col("row").withField("text", redacted).alias("row")
    return find_personal_data(packed, seeds, settings).select(row).select("row.*")


def _may_contain_identifier(text: Column) -> Column:
    return text.rlike("[0-9@]")


def _build_span(place: Column, kind: Column, order: Column | int) -> Column:
    start = place["start"].alias("start")
    end = place["end"].alias("end")
    return struct(start, lit(order).alias("order"), end, kind.alias("kind"))


def _sort_spans(spans: Column) -> Column:
    return transform(sort_array(spans), lambda span: span.dropFields("order"))


def _classify_by_rules(value: Column) -> Column:
    """Return the first matching rule's kind, an empty string for an invalid lookalike, or null."""

    def apply_rule(rule: PiiRule) -> Column:
        rule_matches = regexp_extract_all(value, lit(rule.pattern), 0)
        return when(exists(rule_matches, rule.is_valid), rule.kind)

    is_lookalike = value.rlike(
        r"^(?:[0-9]++(?:\.[0-9]++){3}|[0-9](?:[ -]?[0-9]){11,18}|\+.*)$"
    )
    return coalesce(*map(apply_rule, PII_RULES), when(is_lookalike, ""))


def _context_patterns() -> Column:
    """Build patterns from a mention's placeholder and up to two words before, around or after it."""

    def tokenize(text: Column) -> Column:
        return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)

    words_before = tokenize(F.right("before", lit(_CONTEXT_CHARS)))
    words_after = tokenize(F.left("after", lit(_CONTEXT_CHARS)))
    far_left, left = (try_element_at(words_before, lit(index)) for index in (-2, -1))
    right, far_right = (try_element_at(words_after, lit(index)) for index in (1, 2))
    slot = (
        when(col("value").contains("@"), "<address>")
        .when(col("value").rlike(r"\p{L}"), "<code>")
        .otherwise("<number>")
    )
    templates = (
        [left, slot],
        [far_left, left, slot],
        [left, slot, right],
        [slot, right, far_right],
    )
    patterns = (
        concat(*(x for token in template for x in (lit(" "), token)))
        for template in templates
    )
    return array_compact(array(*map(ltrim, patterns)))


def _confidence_struct(confidence: Column, kind: Column) -> Column:
    return struct(confidence.cast(_CONFIDENCE).alias("confidence"), kind.alias("kind"))


def _select_trusted_patterns(
    edges: DataFrame, kind: Column, weight: Column, settings: BootstrapConfig
) -> DataFrame:
    """Score patterns by their instances' labels and keep those that meet ``min_confidence``."""
    weights_by_kind = edges.groupBy("pattern", kind.alias("kind")).agg(
        F.sum(weight.cast(_CONFIDENCE)).alias("weight")
    )
    pattern_stats = weights_by_kind.groupBy("pattern").agg(
        F.max(when(col("kind") != "", struct("weight", "kind"))).alias("best"),
        F.sum(when(col("kind").isNotNull(), col("weight"))).alias("known"),
        F.sum(when(col("kind").isNull(), col("weight")).otherwise(0)).alias("unknown"),
    )
    evidence = col("known") + settings.unknown_weight * col("unknown") + 1
    confidence = (col("best.weight") / evidence).alias("confidence")
    scored = pattern_stats.select("pattern", "best.kind", confidence)
    return checkpoint_rows(scored.filter(col("confidence") >= settings.min_confidence))


def _join_trusted_patterns(
    df: DataFrame, trusted: DataFrame, spread_by: str
) -> DataFrame:
    """Keep rows with a trusted ``pattern``, adding its confidence and kind as ``trust``."""
    scored_label = _confidence_struct(col("confidence"), col("kind"))
    pattern_lookup = trusted.select(
        col("pattern").alias("key"), scored_label.alias("value")
    )
    joined = with_lookup(df, "trust", pattern_lookup, col("pattern"), spread_by)
    return joined.filter(col("trust").isNotNull())
