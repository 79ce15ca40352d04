"""Test transfer plans against lower bounds and brute force, and that resharding preserves rows."""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lendcurve.llm import lookups, sharding
from lendcurve.llm.flow import FlowNetwork
from lendcurve.llm.sharding import Shards, plan_transfers
from tests.llm import corpus
from tests.llm.corpus import make_documents_df
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_assignment(seed):
    rng = Random(seed)
    network = FlowNetwork("s", "t")
    size = 6
    costs = [[rng.randint(0, 9) for _ in range(size)] for _ in range(size)]
    for left in range(size):
        network.add("s", ("left", left), 3)
        network.add(("right", left), "t", 3)
        for right in range(size):
            network.add(("left", left), ("right", right), 3, costs[left][right])
    paths = list(network.cheapest_paths())
    min_cost = min(
        sum(row[col] for row, col in zip(costs, order))
        for order in permutations(range(size))
    )
    assert sum(amount for _, amount in paths) == 3 * size
    assert (
        sum(amount * costs[nodes[1][1]][nodes[2][1]] for nodes, amount in paths)
        == 3 * min_cost
    )


@pytest.mark.parametrize(
    ("old", "new"), [(1, 5), (8, 16), (9, 3), (6, 6), (5000, 6000)]
)
def test_plan_moves_only_surplus_per_shard_and_zone(old, new):
    rng = Random(old)
    sizes = {shard: rng.randrange(10**12) for shard in range(old)}
    capacities = sharding.even_capacities(sum(sizes.values()), new)
    zones = {shard: shard % 3 for shard in range(max(old, new))}
    plan = plan_transfers(sizes, capacities, zones)
    sent = Counter()
    received = Counter()
    surplus = Counter()
    for origin, target, size in plan:
        sent[origin] += size
        received[target] += size
    for shard, zone in zones.items():
        surplus[zone] += sizes.get(shard, 0) - capacities.get(shard, 0)
    assert (sent, received) == (sizes, capacities)
    assert (
        sum(t.size for t in plan if t.origin != t.target) == (sent - received).total()
    )
    assert (
        sum(t.size for t in plan if zones[t.origin] != zones[t.target])
        == (+surplus).total()
    )


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError):
        plan_transfers({0: 10}, {0: 4, 1: 5})


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_resharding_moves_only_surplus_rows_and_reuses_unaffected_files(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(sharding, "ROWS_PER_FILE", 30)
    docs = make_documents_df(spark, [(n, "é" * 12) for n in range(400)]).coalesce(1)
    sharded_df = docs.withColumn("shard", expr("if(doc_id < 330, 0, doc_id % 2 + 3)"))
    old = Shards.write(sharded_df, str(tmp_path / "old 5%+"))
    new = old.resharded(4, str(tmp_path / "new"))

    assert new.sizes() == dict.fromkeys(range(4), 2500)
    assert_same_rows(
        new.rows().select("shard", "slot"), [divmod(n, 100) for n in range(400)]
    )
    assert_same_rows(new.rows().drop("shard", "slot"), docs)
    assert new.rows().join(old.rows(), ["doc_id", "shard"]).count() == 100 + 35
    assert new.files.join(old.files, ["path", "first_slot"]).count() == 3 + 2
    assert new.resharded(4, str(tmp_path / "unused")) is new
    assert_same_rows(Shards.open(spark, str(tmp_path / "old 5%+")).rows(), old.rows())


def test_repeated_resharding_preserves_edge_case_rows(spark, tmp_path):
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, corpus.edge_case_rows())
    )
    docs = docs.withColumns(
        dict.fromkeys(["path", "place", "size", "_metadata"], lit("mine"))
    )
    shards = Shards.write(
        docs.withColumn("shard", F.col("doc_id") % 2), str(tmp_path / "0")
    )
    for num_shards in (5, 2):
        shards = shards.resharded(num_shards, str(tmp_path / str(num_shards)))
        assert set(shards.sizes()) <= set(range(num_shards))
        assert_same_rows(shards.rows().drop("shard", "slot"), docs)


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs = make_documents_df(spark, []).withColumn("shard", lit(0))
    empty_shards = Shards.write(docs, str(tmp_path / "old"))
    assert empty_shards.resharded(16, str(tmp_path / "new")).rows().isEmpty()
