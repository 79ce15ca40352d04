"""Test chunked encoding against the sequential encoder, and encode/decode round trips."""

from __future__ import annotations

import struct
from itertools import product
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from lendcurve.llm import max_plus, pieces, queries
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, generate_prose


@pytest.fixture(scope="module")
def model(spark) -> bytes:
    return pieces.load_model(spark)


def unigram_model() -> bytes:
    """Build a synthetic unigram model over a and b, with random scores and no byte fallback."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        encoded = text.encode()
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(encoded),
            encoded,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    rng = Random(13)
    words = [
        "".join(letters) for n in (1, 2, 3, 4) for letters in product("ab▁", repeat=n)
    ]
    scored_pieces = (
        serialize_piece(word, -rng.uniform(1, 9), 1) for word in words[:3] + words[3::2]
    )
    return serialize_piece("<unk>", 0, 2) + b"".join(scored_pieces)


def test_chunked_encoding_matches_sequential_encoder(spark, model, monkeypatch):
    monkeypatch.setattr(max_plus, "FAN_IN", 4)
    rng = Random(14)
    # Synthetic texts whose tokenization depends on characters many chunks away.
    runs = [
        "a" * 1001,
        " " * 333 + "x",
        "ab" * 300,
        "=" * 515,
        "\n" * 99,
        "😀🜁▁ <s> " * 40,
    ]
    random_texts = ["".join(rng.choices("ther in\né", k=900)) for _ in range(20)]
    texts = [
        *runs,
        *random_texts,
        generate_prose(rng, 900),
        *("e" * n for n in range(36, 42)),
    ]
    encoded = pieces.encode(
        make_documents_df(spark, enumerate(texts)), model, chunk_chars=37
    )
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert [row.piece_ids for row in sorted(encoded.collect())] == expected


def test_unigram_encoding_finds_optimal_segmentation(spark):
    rng, model = Random(15), unigram_model()
    texts = ["".join(rng.choices("aaabbb ?", k=400)) for _ in range(30)] + [
        " " * 50,
        "?" * 50,
    ]
    processor = SentencePieceProcessor(model_proto=model)
    for row in pieces.encode(
        make_documents_df(spark, enumerate(texts)), model, chunk_chars=9
    ).collect():
        expected_ids = processor.encode(row.text)
        assert processor.decode(row.piece_ids) == processor.decode(expected_ids)
        scores = [
            sum(map(processor.get_score, ids)) for ids in (row.piece_ids, expected_ids)
        ]
        assert scores[0] == pytest.approx(scores[1])


def test_max_plus_scan_finds_highest_scoring_path():
    shapes = [(1, 3), (3, 2), (2, 4), (4, 1)]
    matrices = [
        np.random.default_rng(n).random(shape) for n, shape in enumerate(shapes)
    ]
    paths = [
        list(zip((0, *inner), (*inner, 0))) for inner in product(*map(range, (3, 2, 4)))
    ]

    def score_path(path) -> float:
        return sum(matrix[step] for matrix, step in zip(matrices, path))

    assert max_plus.trace_best_path(matrices, 0, 0) == max(paths, key=score_path)
    halves = max_plus.multiply(*matrices[:2]), max_plus.multiply(*matrices[2:])
    assert max_plus.multiply(*halves).item() == pytest.approx(
        max(map(score_path, paths))
    )


def test_edge_case_rows_round_trip(spark, model):
    rows = (
        corpus.edge_case_rows()
        + [(None, text) for text in corpus.edge_case_texts()[-2:]] * 2
    )
    docs = corpus.with_conflicting_columns(make_documents_df(spark, rows))
    decoded_rows = pieces.decode(pieces.encode(docs, model), model).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert row.piece_ids == SentencePieceProcessor(model_proto=model).encode(
            row.text or ""
        )
        assert (row.decoded, row.chain) == (row.text or "", "mine")


def test_decode_handles_null_and_out_of_range_ids(spark, model):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 10**6],)], "piece_ids array<int>"
    )
    unknown = SentencePieceProcessor(model_proto=model).decode([0, 0, 0])
    assert [row.decoded for row in pieces.decode(ids_df, model).collect()] == [
        "",
        "",
        unknown,
    ]


def test_sample_corpus_round_trips(spark, small_dir):
    rows = queries.piece_round_trip(spark, small_dir).collect()
    assert {row.round_trip for row in rows} == {True}


def test_loads_model_from_path(spark, tmp_path):
    (tmp_path / "own.model").write_bytes(unigram_model())
    assert pieces.load_model(spark, str(tmp_path / "own.model")) == unigram_model()


def test_empty_input_returns_no_rows(spark, model):
    assert pieces.encode(make_documents_df(spark, []), model).isEmpty()
