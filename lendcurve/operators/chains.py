"""Resolve chains of rolled-over loans to their root loan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from lendcurve.functions.money import ratio, total
from lendcurve.operators.frames import union_all
from lendcurve.operators.joins import salted_lookup
from lendcurve.sources.scratch import checkpoint_rows


def find_chain_roots(contracts: DataFrame) -> DataFrame:
    """Find each contract's ``root_asset_id`` and ``depth``, both null if its path reaches a cycle.

    A contract is a root if it has no prior loan, or its prior loan has no contract. Pointer jumping
    doubles the path length each iteration, so a chain of n loans takes about log2(n) iterations.
    If an iteration resolves no contracts, all remaining paths lead into cycles.
    """
    parent_id = col("prior_asset_id")
    edges = contracts.filter(parent_id.isNotNull()).select(
        "asset_id", parent_id.alias("ancestor")
    )
    contract_ids = contracts.select(col("asset_id").alias("ancestor"))
    paths = checkpoint_rows(
        salted_lookup(
            edges, contract_ids, "ancestor", "asset_id", "left_semi"
        ).withColumns({"depth": lit(1).cast("bigint"), "finished": lit(False)})
    )
    previous_count = None
    unresolved_count = paths.count()
    while unresolved_count not in (0, previous_count):
        paths = checkpoint_rows(_jump_pointers(paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter(~col("finished")).count()

    is_root = col("finished").isNull()
    is_resolved = col("finished")
    root = when(is_root, col("asset_id")).when(is_resolved, col("ancestor"))
    depth = when(is_root, 0).when(is_resolved, col("depth")).cast("int")
    return contracts.join(paths, "asset_id", "left").select(
        "asset_id", root.alias("root_asset_id"), depth.alias("depth")
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path by its ancestor's path. An ancestor with no path is a root."""
    ancestor_paths = paths.select(
        col("asset_id").alias("ancestor"),
        struct("ancestor", "depth", "finished").alias("next"),
    )
    unresolved = paths.filter(~col("finished"))
    extended = salted_lookup(unresolved, ancestor_paths, "ancestor", "asset_id").select(
        "asset_id",
        coalesce("next.ancestor", "ancestor").alias("ancestor"),
        (col("depth") + coalesce("next.depth", lit(0))).alias("depth"),
        coalesce("next.finished", lit(True)).alias("finished"),
    )
    return union_all([extended, paths.filter("finished")]).hint("rebalance", "asset_id")


def chain_recovery(contracts: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each contract with its root, its depth, and its chain's loan count and MOIC."""
    members = checkpoint_rows(find_chain_roots(contracts))
    chains = (
        members.filter(col("root_asset_id").isNotNull())
        .join(loans, "asset_id", "left")
        .groupBy("root_asset_id")
        .agg(
            count("*").alias("chain_loans"),
            ratio(total("collected"), total("total_advance")).alias("chain_moic"),
        )
    )
    return salted_lookup(members, chains, "root_asset_id", "asset_id").select(
        *members.columns, "chain_loans", "chain_moic"
    )
