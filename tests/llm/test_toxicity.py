"""Test nearest-neighbour search against brute force, and scores against held-out labels."""

from __future__ import annotations

from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lendcurve.llm import block_max, queries
from lendcurve.llm.block_max import BlockMaxIndex
from lendcurve.llm.toxicity import ToxicityModel, TrainingConfig, term_counts
from lendcurve.sources.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, generate_prose

LABELS_SCHEMA = "doc_id long, toxic int"
# Nonsense words used as placeholder insults.
INSULTS = ["grob", "snax", "twud", "yelk"]


@pytest.mark.parametrize("block", [1, 8, 128])
def test_pruned_search_matches_brute_force_with_ties(monkeypatch, block):
    monkeypatch.setattr(block_max, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(2)
    matrix = rng.integers(1, 4, (700, 12)) * (rng.random((700, 12)) < 0.2) / 4
    index = BlockMaxIndex.build(*matrix.nonzero(), matrix[matrix > 0], n_terms=12)
    for query_id, query in enumerate(matrix[:150]):
        scores = matrix @ query
        ranked = [
            v
            for v in np.argsort(-scores, kind="stable")
            if scores[v] > 0 and v != query_id
        ]
        neighbours, similarity = index.nearest(
            np.flatnonzero(query), query[query > 0], 9, skip=query_id
        )
        assert neighbours.tolist() == ranked[:9]
        assert similarity.tolist() == scores[neighbours].tolist()


def test_blocks_below_top_k_threshold_are_not_scored(monkeypatch):
    weights = np.linspace(0.1, 1, 50_000)
    index = BlockMaxIndex.build(
        np.arange(50_000), np.zeros(50_000, int), weights, n_terms=1
    )
    original_score = BlockMaxIndex._score
    scored_blocks = []
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: scored_blocks.extend(args[1]) or original_score(*args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 2)[0].tolist() == [
        49_999,
        49_998,
    ]
    assert len(scored_blocks) == 2


def test_counts_words_and_stems_case_insensitively(spark):
    counts = term_counts(
        lit("Grob,grob! GROBÉST é"), ["absent", "grob", "grob*", "grobé*", "é"]
    )
    assert spark.range(1).select(counts).first()[0] == [
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 4),
    ]


@pytest.fixture(scope="module")
def trained(spark):
    rng, texts = Random(18), []
    for i in range(240):
        insults = rng.choices(INSULTS, k=rng.randint(2, 6)) if i % 4 == 0 else []
        texts.append(" ".join([generate_prose(rng, 40), *insults]))
    labels = [(100 + i, int(i % 4 == 0)) for i in range(200)]
    edge_case_labels = [
        (None, 1),
        (3, None),
        (0, 0),
        (1, 0),
        (999, 1),
        (100, 0),
        labels[4],
    ]
    rows = [*enumerate(texts, start=100), *corpus.edge_case_rows()]
    docs = corpus.with_conflicting_columns(make_documents_df(spark, rows))
    labels_df = spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    return docs, labels_df, ToxicityModel.fit(docs, labels_df)


def test_evidence_lists_nearest_examples_by_tf_idf_cosine(trained):
    docs, _, model = trained
    assert sorted(model.vocabulary) == INSULTS
    scored = model.score(docs).collect()
    counts = np.array(
        [[(row.text or "").split().count(w) for w in INSULTS] for row in scored]
    )
    idf = np.log((1 + len(scored)) / (1 + (counts > 0).sum(axis=0))) + 1
    lengths = [len((row.text or "").split()) for row in scored]
    weights = np.column_stack([np.sqrt(counts) * idf, np.sqrt(lengths) / 2])
    vectors = {
        r.doc_id: w / np.linalg.norm(w) for r, w in zip(scored, weights) if w[:-1].any()
    }
    for row in scored:
        assert (row.score >= 0.7) == (row.doc_id in vectors) and 0 < row.score < 1
        query = vectors.get(row.doc_id, np.zeros(len(INSULTS) + 1))
        cosines = sorted(
            (query @ v for doc_id, v in vectors.items() if doc_id < 300), reverse=True
        )
        expected = [cosine for cosine in cosines[:15] if cosine > 0]
        assert [neighbour.similarity for neighbour in row.evidence] == pytest.approx(
            expected
        )
        assert [
            query @ vectors[neighbour.doc_id] for neighbour in row.evidence
        ] == pytest.approx(expected)


def test_detects_insults_at_end_of_long_text(spark, trained):
    text = generate_prose(Random(19), 400_000) + " grob snax"
    assert trained[2].score(make_documents_df(spark, [(1, text)])).first().score > 0.7


def test_max_examples_limits_index_size(trained):
    docs, labels, _ = trained
    assert (
        len(
            ToxicityModel.fit(docs, labels, TrainingConfig(max_examples=60)).example_ids
        )
        <= 30
    )


def test_classifies_held_out_documents(spark, medium_dir):
    data_dir = str(Path(medium_dir).with_name("sf0.1"))
    scores = queries.toxicity_scores(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.9
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.02
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)


def test_toxic_near_duplicates_do_not_displace_insults_from_vocabulary(spark, trained):
    docs, labels, _ = trained
    # Near-duplicates of a synthetic toxic text, each missing a different word.
    words = [*(f"{i:04d}" for i in range(2_500)), INSULTS[0]]
    near_duplicates = [
        (1000 + n, " ".join(words[:n] + words[n + 1 :])) for n in range(200)
    ]
    toxic_labels = spark.createDataFrame(
        [(doc_id, 1) for doc_id, _ in near_duplicates], LABELS_SCHEMA
    )
    augmented_docs = docs.unionByName(
        make_documents_df(spark, near_duplicates), allowMissingColumns=True
    )
    model = ToxicityModel.fit(augmented_docs, labels.union(toxic_labels))
    held_out = model.score(docs.where("doc_id BETWEEN 300 AND 339")).collect()
    assert sorted(row.doc_id for row in held_out if row.score >= 0.7) == list(
        range(300, 340, 4)
    )
    assert set(INSULTS) <= set(model.vocabulary) and len(model.vocabulary) < 20


def test_empty_training_set_gives_neutral_score_and_no_evidence(spark):
    model = ToxicityModel.fit(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert model.score(make_documents_df(spark, [])).isEmpty()
    assert model.score(make_documents_df(spark, [(1, "grob")])).first()[-2:] == (
        0.5,
        [],
    )
