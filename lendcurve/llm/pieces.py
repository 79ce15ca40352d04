"""SentencePiece encoding and decoding, with very large documents encoded in parallel chunks.

Chunks cannot be encoded independently, because a piece may span a chunk boundary and may depend on
distant text. The state at a boundary is therefore the piece containing the next character. Each
chunk yields a transfer matrix between its entry and exit states, `find_best_states` combines the
matrices, and each chunk is then backtraced independently between its two selected states.

For a unigram model, a matrix element is the best score between two states. A BPE model has no path
scores, but a sequence of pieces is the BPE encoding if and only if every contiguous subsequence is
the encoding of its own text. Its elements are finite where that holds, so the only finite path is
the correct encoding.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
)
from sentencepiece import SentencePieceProcessor

from lendcurve.llm.max_plus import find_best_states
from lendcurve.llm.texts import (
    row_key,
    text_or_empty,
    make_vectorized_udf,
    with_struct_fields,
)
from lendcurve.operators.frames import unused_column_name
from lendcurve.sources.files import join_path
from lendcurve.sources.scratch import checkpoint_rows

DEFAULT_MODEL = "piece_bpe_32k.model"
# At this chunk size, two scan levels cover Spark's maximum string length.
CHUNK_CHARS = 32_768

# Appended to a serialised model, these fields override its normaliser: no character map, no dummy
# prefix and no trimming. This is needed because chunks come from text that is already normalised.
_DISABLE_NORMALIZER_PROTO = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"
# Unigram penalty for an unknown character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10.0

_CHUNKS_SCHEMA = "array<struct<text string, opens int, closes int>>"

Span = tuple[int, int]


def load_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a model from any Spark-readable path, defaulting to `DEFAULT_MODEL` in TOKENIZER_DIR."""
    if path is None:
        with open(join_path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Encode each text and add the result as ``piece_ids``, without BOS or EOS tokens.

    Null and empty texts have no pieces. Document ids may be duplicated or null, duplicate rows are
    preserved, and empty input produces empty output. A text that fits in one chunk is encoded
    directly, without a shuffle. For longer texts, ties between unigram segmentations may be broken
    differently than in a sequential encoder.
    """
    vocabulary = _Vocabulary.of(model)
    if chunk_chars < 2 * vocabulary.reach:
        raise ValueError(
            f"chunks of this model need at least {2 * vocabulary.reach} characters"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model, tuple(vocabulary))
    )

    def make_lattice_udf(method: Callable, result_type: str) -> Callable[..., Column]:
        def process_batch(*columns: pa.Array) -> list:
            lattice = _Lattice(
                broadcast_model.value[0], _Vocabulary(*broadcast_model.value[1])
            )
            return [
                method(lattice, *row) for row in zip(*(c.to_pylist() for c in columns))
            ]

        return make_vectorized_udf(process_batch, result_type)

    text = text_or_empty()
    join_key = unused_column_name(docs, "chain")
    is_long = coalesce(length("text"), lit(0)) > chunk_chars
    piece_ids = make_lattice_udf(_Lattice.encode, "array<int>")(text).alias("piece_ids")
    short_docs = with_struct_fields(docs.filter(~is_long), struct(piece_ids))
    long_docs = docs.filter(is_long).drop("piece_ids").withColumn(join_key, row_key())

    exploded = posexplode(
        make_lattice_udf(_Lattice.cut, _CHUNKS_SCHEMA)(text, lit(chunk_chars))
    )
    chunks = checkpoint_rows(
        long_docs.select(
            col(join_key).alias("chain"), exploded.alias("position", "chunk")
        )
        .select("chain", col("position").cast("long"), "chunk.*")
        .dropDuplicates(["chain", "position"])
    )
    matrix = make_lattice_udf(_Lattice.transfer, "array<array<double>>")(
        "text", "opens", "closes"
    )
    states = find_best_states(
        chunks.select("chain", "position", matrix.alias("matrix"))
    )
    ids = make_lattice_udf(_Lattice.backtrace, "array<int>")(
        "text", "opens", "closes", "entry", "exit"
    )
    encoded_chunks = chunks.join(states, ["chain", "position"]).withColumn("ids", ids)
    ordered_ids = flatten(sort_array(collect_list(struct("position", "ids")))["ids"])
    encoded_docs = encoded_chunks.groupBy(col("chain").alias(join_key)).agg(
        ordered_ids.alias("piece_ids")
    )
    return short_docs.unionByName(long_docs.join(encoded_docs, join_key).drop(join_key))


def decode(df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``piece_ids`` and add the resulting text as ``decoded``.

    A null or empty list decodes to an empty string, and null or out-of-range ids map to the unknown
    piece. The output reflects the model's normalisation; in particular, U+2581 becomes a space.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode_batch(id_lists: pa.Array) -> list[str]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(processor)), ids, processor.unk_id()
        )
        end_offsets = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        return [
            processor.decode(sequence.tolist())
            for sequence in np.split(valid_ids, end_offsets[:-1])
        ]

    return with_struct_fields(
        df,
        struct(
            make_vectorized_udf(decode_batch, "string")("piece_ids").alias("decoded")
        ),
    )


class _Vocabulary(NamedTuple):
    scores: dict[str, float]
    # Character bigrams that occur within a piece; any other bigram forces a piece boundary.
    joined: frozenset[str]
    reach: int
    unknown_score: float
    is_unigram: bool

    @classmethod
    def of(cls, model: bytes) -> _Vocabulary:
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = (
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        )
        scores = {processor.id_to_piece(i): processor.get_score(i) for i in ids}
        bigrams = frozenset(a + b for piece in scores for a, b in zip(piece, piece[1:]))
        try:
            is_unigram = bool(processor.nbest_encode("a", nbest_size=2))
        except RuntimeError:  # Only unigram models support n-best encoding.
            is_unigram = False
        unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        return cls(scores, bigrams, max(map(len, scores)), unknown_score, is_unigram)


class _Lattice:
    """Splits text into chunks, and scores and encodes individual chunks.

    A chunk includes context from each neighbour, up to the maximum piece length. Its boundary
    offsets are stored in ``opens`` and ``closes``, which are null at the ends of the document.
    """

    def __init__(self, model: bytes, vocabulary: _Vocabulary) -> None:
        self._whole = SentencePieceProcessor(model_proto=model)
        self._inner = SentencePieceProcessor(
            model_proto=model + _DISABLE_NORMALIZER_PROTO
        )
        self._vocabulary = vocabulary

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._whole.encode(text), np.int32)

    def cut(
        self, text: str, chunk_chars: int
    ) -> list[tuple[str, int | None, int | None]]:
        text = self._whole.normalize(text)
        overlap = self._vocabulary.reach
        chunks = []
        for start in range(0, max(len(text), 1), chunk_chars):
            context_start = max(start - overlap, 0)
            end = start + chunk_chars
            chunk_end = end - context_start if end < len(text) else None
            chunks.append(
                (
                    text[context_start : end + overlap],
                    overlap if start else None,
                    chunk_end,
                )
            )
        return chunks

    def transfer(
        self, text: str, chunk_start: int | None, chunk_end: int | None
    ) -> list[np.ndarray]:
        """Compute the chunk's transfer matrix, up to a state-independent additive constant."""
        entries = self._states(text, chunk_start, 0)
        exits = self._states(text, chunk_end, len(text))
        score_fn = (
            self._unigram_weights(text)
            if self._vocabulary.is_unigram
            else self._fits(text)
        )
        interior = range(
            max(1, *(end for _, end in entries)), min(start for start, _ in exits)
        )

        def find_forced_boundary(positions) -> Span | None:
            bigrams = self._vocabulary.joined
            return next(
                (
                    (pos, pos)
                    for pos in positions
                    if text[pos - 1 : pos + 1] not in bigrams
                ),
                None,
            )

        if not (first_boundary := find_forced_boundary(interior)):
            return [
                np.array([score_fn(entry, exit_) for exit_ in exits])
                for entry in entries
            ]
        # All paths share the forced boundaries, so only text outside the outermost two needs scoring.
        last_boundary = find_forced_boundary(reversed(interior))
        exit_scores = np.array([score_fn(last_boundary, exit_) for exit_ in exits])
        return [score_fn(entry, first_boundary) + exit_scores for entry in entries]

    def backtrace(
        self,
        text: str,
        chunk_start: int | None,
        chunk_end: int | None,
        entry_idx: int,
        exit_idx: int,
    ) -> np.ndarray:
        """Return the piece ids from the entry piece up to, but excluding, the exit piece."""
        start, _ = self._states(text, chunk_start, 0)[entry_idx]
        end, _ = self._states(text, chunk_end, len(text))[exit_idx]
        ids = np.array(self._inner.encode(text[start:end]), np.int32)
        # Without byte fallback, consecutive unknown characters form one piece, even across chunks.
        boundary_ids = start and self._inner.encode(text[start - 1 : start + 1])
        return ids[1:] if boundary_ids == [self._inner.unk_id()] else ids

    def _states(self, text: str, boundary: int | None, edge_offset: int) -> list[Span]:
        """List candidate piece spans covering ``boundary``, or one empty span at a document edge."""
        if boundary is None:
            return [(edge_offset, edge_offset)]
        max_piece_len = self._vocabulary.reach
        pieces = self._vocabulary.scores
        return [
            (start, end)
            for start in range(boundary - max_piece_len + 1, boundary + 1)
            for end in range(boundary + 1, min(start + max_piece_len, len(text)) + 1)
            if end - start == 1 or text[start:end] in pieces
        ]

    def _unigram_weights(self, text: str) -> Callable[[Span, Span], float]:
        scores = self._vocabulary.scores
        unknown_score = self._vocabulary.unknown_score

        @cache
        def get_best_score(substring: str) -> float:
            known_pieces = [
                p for p in self._inner.encode(substring, out_type=str) if p in scores
            ]
            num_unknown = len(substring) - sum(map(len, known_pieces))
            return sum(map(scores.get, known_pieces)) + num_unknown * unknown_score

        return lambda entry, exit_: get_best_score(text[entry[0] : exit_[0]])

    def _fits(self, text: str) -> Callable[[Span, Span], float]:
        encode_cached = cache(self._inner.encode)

        @cache
        def encode_range(start: int, end: int) -> list[int]:
            return encode_cached(text[start:end])

        @cache
        def get_piece_ids(span: Span) -> list[int]:
            piece = text[slice(*span)]
            in_vocabulary = piece in self._vocabulary.scores
            return (
                [self._inner.piece_to_id(piece)]
                if in_vocabulary
                else encode_cached(piece)
            )

        def score_transition(entry: Span, exit_: Span) -> float:
            ids = encode_range(entry[0], exit_[1])
            prefix = get_piece_ids(entry)
            suffix = get_piece_ids(exit_)
            is_valid = (
                ids[: len(prefix)] == prefix and ids[len(ids) - len(suffix) :] == suffix
            )
            # Both a user-defined symbol and its parts pass this check, so prefer longer pieces.
            return float(entry[1] - entry[0]) if is_valid else -np.inf

        return score_transition
