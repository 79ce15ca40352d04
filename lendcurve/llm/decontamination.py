"""Detect benchmark contamination in training text with an Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    explode,
    flatten,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from lendcurve.llm.lookups import with_lookup
from lendcurve.llm.texts import text_or_empty, make_vectorized_udf, with_struct_fields
from lendcurve.operators.frames import unused_column_name, union_all
from lendcurve.sources.scratch import checkpoint_rows

WINDOW_WORDS = 10
# An automaton uses about 50x the size of its patterns in memory, in every Python worker.
MAX_PATTERN_BYTES = 16 * 1024 * 1024

# Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SPANS_SCHEMA = "array<struct<start int, end int, first_word int, end_word int>>"
_OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_spans {_SPANS_SCHEMA}"
)


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    item_texts: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Add each document's n-gram overlap with a benchmark, ignoring ASCII case and punctuation.

    ``items`` has an ``item_id`` and the columns ``item_texts``, such as a question and an answer.
    Every n-gram of ``window_words`` words is a search pattern; shorter texts are matched whole.

    Adds ``n_words``, ``n_hit`` (the number of words covered by a match), ``item_ids`` (sorted
    strings) and ``hit_spans``. Each span is a run of matched words, given as both code point
    offsets into the original text and word offsets, zero-based and end-exclusive.

    Null and empty texts have no words, in either input. Items with the same id count as one, and a
    null id is treated as the empty string. An empty benchmark produces no matches.

    All patterns normally fit in one automaton, so the corpus is scanned once without a shuffle.
    Above ``max_pattern_bytes`` they are sharded across automata, with one scan per shard.
    """
    patterns = checkpoint_rows(_build_ngram_patterns(items, item_texts, window_words))
    (size_bytes,) = patterns.agg(
        F.sum(length("pattern") + octet_length("item_id"))
    ).first()
    num_shards = 1 + (size_bytes or 0) // max_pattern_bytes
    shard_col = pmod(xxhash64("pattern", "item_id"), lit(num_shards))
    null_hits = lit(None).cast(
        f"struct<item_ids array<string>, hit_spans {_SPANS_SCHEMA}>"
    )
    text = text_or_empty()
    if num_shards == 1:
        return with_struct_fields(docs, _build_scan_udf(patterns)(text, null_hits))

    def find_shard_hits(shard_id: int) -> DataFrame:
        overlap = _build_scan_udf(patterns.filter(shard_col == shard_id))(
            text, null_hits
        )
        matched_df = with_struct_fields(docs.select("text"), overlap).filter(
            "n_hit > 0"
        )
        return checkpoint_rows(
            matched_df.select(md5(text).alias("key"), "item_ids", "hit_spans")
        )

    agg_exprs = (
        flatten(collect_set(name)).alias(name) for name in ("item_ids", "hit_spans")
    )
    grouped_hits = union_all(map(find_shard_hits, range(1, num_shards))).groupBy("key")
    prior_col = unused_column_name(docs, "earlier")
    lookup_df = grouped_hits.agg(struct(*agg_exprs).alias("value"))
    joined_df = with_lookup(docs, prior_col, lookup_df, md5(text), spread_by="doc_id")
    return with_struct_fields(
        joined_df, _build_scan_udf(patterns.filter(shard_col == 0))(text, prior_col)
    ).drop(prior_col)


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return the rows with no benchmark overlap, unchanged. Options go to `find_overlaps`."""
    packed_df = docs.select(struct("*").alias("row"), "doc_id", "text")
    return (
        find_overlaps(packed_df, items, **options).filter("n_hit = 0").select("row.*")
    )


def _build_ngram_patterns(
    items: DataFrame, item_texts: Sequence[str], window_words: int
) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and normalised n-gram ``pattern``."""

    def extract_ngrams(texts: pa.Array) -> list[list[bytes]]:
        patterns = []
        for words in map(_tokenize, texts.cast(pa.large_binary()).to_pylist()):
            starts = range(max(len(words) - window_words, 0) + 1) if words else ()
            patterns.append(
                [_join_and_pad(words[start : start + window_words]) for start in starts]
            )
        return patterns

    text_col = explode(array(*map(text_or_empty, item_texts)))
    texts_df = items.select(
        text_or_empty("item_id").alias("item_id"), text_col.alias("text")
    )
    pattern = explode(make_vectorized_udf(extract_ngrams, "array<binary>")("text"))
    return texts_df.select("item_id", pattern.alias("pattern")).distinct()


def _build_scan_udf(patterns: DataFrame) -> Callable[..., Column]:
    """Build a UDF that scans a text and merges in the hits from other shards.

    ``patterns`` is collected to the driver, so the caller must check its size.
    """
    automaton = ahocorasick.Automaton()
    for item_id, pattern in patterns.collect():
        key = pattern.decode("latin-1")
        _, item_ids = entry = automaton.get(key, (key.count(" ") - 1, []))
        item_ids.append(item_id)
        automaton.add_word(key, entry)
    automaton.make_automaton()
    automaton_bc = patterns.sparkSession.sparkContext.broadcast(
        automaton if len(automaton) else None
    )

    def scan_batch(texts: pa.Array, prior_hits: pa.Array) -> list[tuple]:
        pairs = zip(texts.cast(pa.large_binary()).to_pylist(), prior_hits.to_pylist())
        return [
            _compute_overlap(automaton_bc.value, text, hits) for text, hits in pairs
        ]

    return make_vectorized_udf(scan_batch, _OVERLAP_SCHEMA)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_and_pad(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends so that patterns only match whole words."""
    return b" %b " % b" ".join(words)


def _compute_overlap(
    automaton: ahocorasick.Automaton | None, text: bytes, prior_hits: dict | None
) -> tuple:
    words = _tokenize(text)
    normalized = _join_and_pad(words).decode("latin-1")
    hit_mask = bytearray(len(words))
    matched_id_lists = {}
    offset = end_word = 0
    for match_end, (ngram_size, item_ids) in (
        automaton.iter(normalized) if automaton else ()
    ):
        end_word += normalized.count(" ", offset, match_end)
        offset = match_end
        hit_mask[end_word - ngram_size : end_word] = b"\1" * ngram_size
        matched_id_lists[id(item_ids)] = item_ids
    item_ids = set().union(
        *matched_id_lists.values(), prior_hits["item_ids"] if prior_hits else ()
    )
    if not item_ids:
        return len(words), 0, [], []
    mask_view = np.frombuffer(hit_mask, np.int8)
    for span in prior_hits["hit_spans"] if prior_hits else ():
        mask_view[span["first_word"] : span["end_word"]] = 1
    return (
        len(words),
        hit_mask.count(1),
        sorted(item_ids),
        _map_hits_to_spans(text.decode(), mask_view),
    )


def _map_hits_to_spans(
    text: str, hit_mask: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Map each run of matched words to its offsets in the original text."""
    offsets = np.fromiter((word.span() for word in _WORD.finditer(text)), (np.int64, 2))
    runs = np.flatnonzero(np.diff(hit_mask, prepend=0, append=0)).reshape(-1, 2)
    return [(offsets[start, 0], offsets[end - 1, 1], start, end) for start, end in runs]
