"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from lendcurve.llm import pieces
from lendcurve.sources.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import generate_prose


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(20)
    clean_docs = {doc_id: generate_prose(rng, 300) for doc_id in range(30)}
    question = generate_prose(rng, 14)
    pii_prefix = generate_prose(rng, 100)
    injected_docs = {
        30: "too short",
        31: generate_prose(rng, 100).replace(" ", "$$$ "),
        32: clean_docs[3],
        33: clean_docs[4].replace(" ", "  ").capitalize(),
        34: f"{generate_prose(rng, 100)} {question}",
        # Synthetic email address.
        35: f"{pii_prefix} ann@mail.example",
        36: None,
    }
    data_dir = corpus.write_tables(
        tmp_path, (clean_docs | injected_docs).items(), [(1, question)]
    )
    decoded = pieces.decode(
        corpus_pipeline.run(spark, data_dir), pieces.load_model(spark)
    )
    assert dict(decoded.select("doc_id", "decoded").collect()) == clean_docs | {
        35: f"{pii_prefix} [EMAIL]"
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, tmp_path, stage):
    data_dir = corpus.write_tables(tmp_path, corpus.edge_case_rows())
    docs = read_table(spark, data_dir, "documents")
    result = stage(spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    assert {7, 50, None} <= {row.doc_id for row in result.collect()}


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            if started_stages == [0, 1]:
                raise InterruptedError
            return docs.filter(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    data_dir = corpus.write_tables(tmp_path, enumerate("abcde"))
    output_dir = str(tmp_path / "ids")
    stages_dir = str(tmp_path / "stages")
    with pytest.raises(InterruptedError):
        corpus_pipeline.main([data_dir, output_dir, "--stages", stages_dir])
    corpus_pipeline.main([data_dir, output_dir, "--stages", stages_dir])
    assert sorted(row.text for row in spark.read.parquet(output_dir).collect()) == [
        "d",
        "e",
    ]

    with pytest.raises(SystemExit):
        corpus_pipeline.main([data_dir, output_dir])
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run_resumably(
            spark, corpus.write_tables(tmp_path, []), stages_dir
        )
    assert started_stages == [0, 1, 1, 2]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus.write_tables(tmp_path, [])).isEmpty()
