"""Tests for PII detection: rule matches against reference SQL, bootstrapping on known patterns.

All addresses, numbers and codes are synthetic test data.
"""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lendcurve.llm import lookups, personal_data, queries
from lendcurve.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
    rule_spans,
)
from tests.llm import corpus
from tests.llm.corpus import make_documents_df
from tests.support.compare import assert_same_rows

CARD = "4111 1111 1111 1111"
PHONE = "+1 555 010 99"


def get_non_rule_spans(result_df) -> list[tuple[str, str]]:
    return sorted(
        (span.kind, doc.text[span.start : span.end])
        for doc in result_df.collect()
        for span in doc.spans
        if span not in doc.rule_spans
    )


def test_rule_spans_match_reference_sql(spark, medium_dir, tmp_path):
    rng = Random(12)
    fragments = [
        *"@.-+ ()_😀é",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "0255",
        "256",
        "1.2.3.4",
        PHONE,
        CARD,
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(600)
    ]
    dense_pii_text = "é 10.0.0.1 and a@b.example, " * 700
    rows = [
        *corpus.edge_case_rows(),
        *enumerate([*fuzzed_texts, dense_pii_text], start=100),
    ]
    for data_dir in (medium_dir, corpus.write_tables(tmp_path, rows)):
        corpus.assert_report_matches_sql(spark, queries.personal_data_spans, data_dir)


def test_long_repetitive_text_avoids_stack_overflow_and_quadratic_time(spark):
    texts = [
        "7" * 10**6,
        "7 " * 10**5,
        "a" * 10**6 + " @",
        "a@b" + ".c" * 10**5,
        "1." * 10**4,
    ]
    result_df = find_personal_data(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(
        result_df.select("doc_id", F.size("spans")), enumerate([0, 0, 0, 1, 2500])
    )


@pytest.fixture(scope="module")
def notices(spark):
    """Build a corpus where seeds bootstrap one pattern, whose matches bootstrap a second."""
    texts = [f"please ring +44 20 7946 0{n:03d} today" for n in range(40)]
    local_numbers = [f"7946-1{n:03d}" for n in range(12)]
    texts += [f"please ring {number} today" for number in local_numbers]
    texts += [
        f"our hotline {number} is free" for number in [*local_numbers, "5550-0199"]
    ]
    negative_examples = [
        "please ring 4111111111111112 today",
        "invoice 2024-00017 is due",
    ]
    duplicate_contexts = ["the serial +44 20 7946 0001 fits"] * 50 + [
        "the serial 8812-3344 fits"
    ]
    return (
        make_documents_df(
            spark, enumerate(texts + negative_examples + duplicate_contexts)
        ),
        local_numbers,
    )


def test_single_generation_finds_only_seed_pattern_matches(notices):
    docs, local_numbers = notices
    result_df = find_personal_data(docs, settings=BootstrapConfig(generations=1))
    assert get_non_rule_spans(result_df) == [
        ("phone", number) for number in local_numbers
    ]


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_discovered_values_bootstrap_new_patterns(
    notices, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs, local_numbers = notices
    expected = sorted(
        ("phone", number) for number in [*local_numbers, *local_numbers, "5550-0199"]
    )
    assert get_non_rule_spans(find_personal_data(docs)) == expected


def test_confidence_propagates_through_entire_pattern_chain(spark):
    known_numbers = [f"+1 555 010 0{n:03d}" for n in range(40)]
    texts, expected = [], []
    for verb, size in [
        ("ring", 32),
        ("dial", 20),
        ("call", 12),
        ("text", 6),
        ("fax", 1),
    ]:
        new_numbers = [f"79{size:02d}-1{n:03d}" for n in range(size)]
        texts += [f"{verb} {number}" for number in known_numbers + new_numbers]
        expected += [
            ("phone", number)
            for number in known_numbers + new_numbers
            if not number.startswith("+")
        ]
        known_numbers = new_numbers
    assert get_non_rule_spans(
        find_personal_data(make_documents_df(spark, enumerate(texts)))
    ) == sorted(expected)


def test_raises_when_bootstrapping_does_not_converge(notices, monkeypatch):
    monkeypatch.setattr(personal_data, "MAX_GENERATIONS", 2)
    with pytest.raises(ArithmeticError, match="did not settle"):
        find_personal_data(notices[0])


def test_custom_seeds_define_new_pii_kind(spark):
    codes = [f"EMP-{n:05d}" for n in range(8)]
    docs = make_documents_df(
        spark, enumerate(f"staff number {code} left" for code in codes)
    )
    seeds = spark.createDataFrame(
        [(code, "staff") for code in codes[:6]], ["value", "kind"]
    )
    assert get_non_rule_spans(find_personal_data(docs, seeds)) == [
        ("staff", code) for code in codes
    ]


def test_redaction_changes_only_matched_spans_without_python_udfs(spark, capsys):
    expected_by_text = {
        f"\ufeff😀 a@b.example\ufeff, {CARD}.": "\ufeff😀 [EMAIL]\ufeff, [CARD].",
        "x root@10.0.0.1 y 10.0.0.2": "x [EMAIL] y [IP]",
    }

    def make_corpus_df(texts):
        rows = corpus.edge_case_rows() + [(None, text) for text in texts] * 2
        return corpus.with_conflicting_columns(
            make_documents_df(spark, rows).drop("n_chars")
        )

    redacted_df = redact_personal_data(make_corpus_df(expected_by_text))
    assert_same_rows(redacted_df, make_corpus_df(expected_by_text.values()))
    assert not re.search(
        "Python|Pandas|Arrow", corpus.get_query_plan(redacted_df, capsys)
    )


def test_spans_with_same_start_follow_rule_order(spark):
    (spans,) = spark.range(1).select(rule_spans(lit("1.2.3.4@b.example"))).first()
    assert spans == [(0, 17, "email"), (0, 7, "ip")]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(
        corpus.with_conflicting_columns(make_documents_df(spark, []))
    ).isEmpty()
