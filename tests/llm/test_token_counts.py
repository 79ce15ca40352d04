"""Test that the separator scan recovers the original document boundaries from token files."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from lendcurve.llm import token_counts
from lendcurve.llm.token_counts import count_tokens, list_token_files
from tests.llm import corpus
from tests.support.compare import assert_same_rows

SEPARATOR = 0x0101


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 7), (">u4", 1), ("<u2", 10**6)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, token_type, block_tokens
):
    monkeypatch.setattr(token_counts, "SECTION_BLOCKS", 3)
    rng, expected = Random(17), []
    for name, tail_length in [("a.bin", 0), ("b 100%+#?.bin", 30), ("c.bin", 1)]:
        ids = []
        lengths = [
            rng.choice([0, 0, 1, 6, 7, 40]) for _ in range(15 * (name != "c.bin"))
        ]
        for doc_index, length in enumerate(lengths):
            expected.append((name, doc_index, len(ids), length, True))
            # A misaligned read (odd byte offset) would decode these ids as separators.
            ids += [*rng.choices([0x0100, 0x0001], k=length), SEPARATOR]
        if tail_length:
            expected.append((name, len(lengths), len(ids), tail_length, False))
        (tmp_path / name).write_bytes(
            np.array(ids + [5] * tail_length, token_type).tobytes() + b"\1"
        )
    (tmp_path / "empty.bin").touch()
    (tmp_path / "notes.txt").write_text("not tokens")

    listing_df = list_token_files(spark, str(tmp_path))
    nulls_df = spark.createDataFrame(
        [(None, 8), ("lost.bin", None)], listing_df.schema.toNullable()
    )
    files_df = corpus.with_conflicting_columns(
        listing_df.union(listing_df).union(nulls_df)
    )
    counts_df = count_tokens(files_df, SEPARATOR, token_type, block_tokens)
    assert_same_rows(
        counts_df.withColumn("path", substring_index("path", "/", -1)), expected
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR).isEmpty()
