"""Test quality metrics against SQL, and outlier fences against exact quartiles and injected junk."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from lendcurve.llm import lookups, quality, queries
from lendcurve.operators import joins
from lendcurve.sources.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, generate_prose
from tests.support.compare import assert_same_rows


def test_metrics_match_sql_on_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = Random(5)
    # Use a tiny vocabulary so that the synthetic texts contain repeated n-grams and lines.
    fragments = ["a ", "b ", "a ", "b\n", " \n", "#é\r\n"]
    repetitive = [
        "".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(150)
    ]
    rows = [
        *corpus.edge_case_rows(),
        *enumerate([*repetitive, "w " * 8, "w " * 9], start=100),
    ]
    data_dir = corpus.write_tables(tmp_path, rows)
    corpus.assert_report_matches_sql(spark, queries.document_quality, data_dir)


def test_sample_corpus_matches_sql_and_labels(spark, medium_dir):
    corpus.assert_report_matches_sql(spark, queries.document_quality, medium_dir)
    quality_df = queries.document_quality(spark, medium_dir).filter("NOT base_failed")
    labelled = quality_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_fixed_rules_use_strict_inequalities(spark):
    words = [f"word{n}" for n in range(100)]
    texts = [words[:19], words[:20], words[:51] + words[:9], words[:50] + words[:9]]
    quality_df = quality.evaluate_quality(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert [row.base_failed for row in sorted(quality_df.collect())] == [
        True,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_markup_passes_only_in_sources_where_it_is_typical(
    scattered, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    rng = Random(6)

    def generate_markup() -> str:
        return generate_prose(rng, 90).replace(" ", "> <")

    plain = [(n, generate_prose(rng, 90), "en", "news") for n in range(200)]
    forum = [(200 + n, generate_markup(), "en", "forum") for n in range(60)]
    other_language = [(300 + n, generate_markup(), "xx", f"site{n}") for n in range(60)]
    outliers = [
        (400, generate_markup(), "en", "news"),
        (401, generate_markup(), "en", "tiny"),
    ]
    docs = make_documents_df(scattered, plain + forum + other_language + outliers)
    rejected = quality.evaluate_quality(docs).filter("NOT kept")
    assert sorted((r.doc_id, "symbols" in r.outliers) for r in rejected.collect()) == [
        (400, True),
        (401, True),
    ]


@pytest.mark.parametrize("copies", [50, 1000])
def test_duplicated_junk_does_not_skew_fences(spark, copies):
    rng = Random(22)
    clean = [generate_prose(rng, 90) for _ in range(100)]
    # Synthetic low-quality text with symbols after every word.
    junk = generate_prose(rng, 90).replace(" ", "$$$$ ")
    filtered_df = quality.drop_low_quality(
        make_documents_df(spark, enumerate(clean + [junk] * copies))
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(100))


def test_fences_from_merged_sketches_match_exact_quartiles(spark):
    rng = Random(7)
    lengths = [rng.randint(5, 60) for _ in range(400)]
    words = (str(i).ljust(length, "x") for i, length in enumerate(lengths))
    metrics_df = quality.with_quality_metrics(
        make_documents_df(spark, enumerate(words))
    )
    sketches = [
        quality.build_sketches(metrics_df.filter(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    fences = quality.fit_fences(sketches[0].union(sketches[1])).first().fences
    assert (
        fences == quality.fit_fences(quality.build_sketches(metrics_df)).first().fences
    )
    _, median, q3 = np.quantile(lengths, [0.25, 0.5, 0.75], method="inverted_cdf")
    tolerance = 0.01 * (4 * q3 + 3 * median)
    assert fences["word_length"].high == pytest.approx(
        4 * q3 - 3 * median, abs=tolerance
    )


def test_small_groups_fall_back_to_corpus_fences_without_cross_join(spark, capsys):
    rows = [(n, "x" * (n + 1), None if n < 5 else "en", f"site{n}") for n in range(9)]
    fences = quality.fit_fences(
        quality.build_sketches(
            quality.with_quality_metrics(make_documents_df(spark, rows))
        )
    )
    upper_fences = [row.fences["word_length"].high for row in fences.collect()]
    assert upper_fences == pytest.approx([5 + 4 * (7 - 5)] * 9, abs=0.5)
    assert "NestedLoop" not in corpus.get_query_plan(fences, capsys)


def test_filter_preserves_edge_case_rows_with_conflicting_columns(spark):
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, corpus.edge_case_rows())
    )
    assert_same_rows(
        quality.drop_low_quality(docs), docs.filter("doc_id >= 7 OR doc_id IS NULL")
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(make_documents_df(spark, [])).isEmpty()
