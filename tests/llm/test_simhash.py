"""Test SimHash fingerprints, near-duplicate edges and clusters against brute force."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from lendcurve.llm import pigeonhole, queries, simhash
from lendcurve.llm.components import find_connected_components
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, generate_prose
from tests.support.compare import assert_same_rows


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_component_roots(values: list[int], distance: int) -> list[int]:
    """Return the lowest index in each value's connected component."""
    bits = np.array([value % 2**64 for value in values], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= distance
    roots = np.arange(len(values))
    while (
        (next_roots := np.where(adjacency, roots, len(values)).min(axis=1)) != roots
    ).any():
        roots = next_roots
    return roots.tolist()


def test_clusters_match_brute_force(spark, tmp_path):
    rng, texts = Random(8), corpus.edge_case_texts()
    for _ in range(12):
        words = generate_prose(rng, 400).split(" ")
        for _ in range(rng.randint(1, 15)):
            words[rng.randrange(len(words))] = "edited"
            texts += [" ".join(words)] * rng.randint(1, 2)
    rng.shuffle(texts)
    fingerprints = list(map(slow_fingerprint, texts))
    expected = zip(
        range(len(texts)),
        (f"{fp:016x}" for fp in fingerprints),
        brute_force_component_roots(fingerprints, 4),
    )
    data_dir = corpus.write_tables(tmp_path, enumerate(texts))
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)


def test_shingle_hash_matches_spark_xxhash64(spark):
    text = lit("é b c d")
    actual, expected = (
        spark.range(1).select(simhash.compute_simhash(text), xxhash64(text)).first()
    )
    assert actual == expected


@pytest.mark.parametrize("distance", [0, 4, 7])
def test_oversized_and_tiled_cells_preserve_connectivity(
    scattered, monkeypatch, distance
):
    for name, row_limit in {
        "CELL_ROWS": 100,
        "TILE_STORED": 150,
        "TILE_PROBES": 200,
    }.items():
        monkeypatch.setattr(pigeonhole, name, row_limit)
    monkeypatch.setattr(pigeonhole, "part_count", lambda size, distance: 3)
    rng, fingerprints = Random(9), set()
    for size, max_flips in [(500, 9), *[(6, 5)] * 100]:
        centre = rng.getrandbits(64)
        for _ in range(size):
            flips = rng.sample(range(64), rng.randint(1, max_flips))
            fingerprints.add((centre ^ sum(1 << bit for bit in flips)) - 2**63)
    values = sorted(fingerprints)
    fingerprints_df = scattered.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    roots = find_connected_components(
        pigeonhole.find_spanning_edges(fingerprints_df, distance)
    )
    expected = [
        (value, values[root])
        for value, root in zip(values, brute_force_component_roots(values, distance))
    ]
    assert_same_rows(roots, [(node, root) for node, root in expected if node != root])


def test_radius_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).random((40, 3, 6)).cumsum(axis=2)
    valid_allocations = [
        units for units in product(range(6), repeat=3) if sum(units) == 5
    ]
    for cost, radii in zip(costs, pigeonhole.allocate_radii(costs)):
        assert tuple(radii + 1) == min(
            valid_allocations, key=lambda units: cost[range(3), units].sum()
        )


def test_correlated_bits_are_grouped_into_one_skipped_part(spark):
    rng, correlated_bits = Random(10), range(1, 64, 8)
    mask = sum(1 << bit for bit in correlated_bits)
    values = [rng.getrandbits(63) & ~mask | rng.choice([0, mask]) for _ in range(3000)]
    plan = pigeonhole.SearchPlan.fit(
        spark.createDataFrame(zip(values), "fingerprint long"), 4
    )
    (skewed_part,) = (
        i for i, part in enumerate(plan.parts) if set(part) & set(correlated_bits)
    )
    radii = pigeonhole.allocate_radii(plan.costs(np.array(values, np.uint64)))
    assert (radii[:, skewed_part] == -1).all()


def test_part_count_decreases_with_corpus_size():
    assert [pigeonhole.part_count(10**power, 4) for power in (3, 6, 10)] == [5, 3, 2]


def test_long_path_forms_single_component(spark):
    edges = spark.range(1, 60).selectExpr("id AS high", "id - 1 AS low")
    assert_same_rows(
        find_connected_components(edges), [(node, 0) for node in range(1, 60)]
    )


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, corpus.edge_case_rows())
    )
    expected_clusters = [
        (0, 0),
        (1, 0),
        (2, 0),
        *((n, n) for n in (3, 4, 5, 6, 7, 50, 50, 50, None)),
    ]
    assert_same_rows(
        simhash.cluster_near_duplicates(docs).drop("fingerprint"), expected_clusters
    )
    expected_docs = docs.filter("doc_id NOT IN (1, 2) OR doc_id IS NULL").distinct()
    assert_same_rows(simhash.drop_near_duplicates(docs), expected_docs)


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
