"""Tests for the skew-handling operators against standard window functions and joins."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from lendcurve.operators import joins
from lendcurve.operators.ordering import OrderedGroups
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def facts(scattered):
    """Return 600 rows: half with one hot key, a quarter with a null key, the rest in small groups."""
    id_col = col("id")
    return scattered.range(600).select(
        id_col.alias("row_seq"),
        when(id_col % 2 == 0, 50).when(id_col % 4 == 1, id_col % 97).alias("key"),
        (id_col * 7 % 5).alias("moment"),
        when(id_col % 3 > 0, id_col % 11).alias("value"),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_window_functions(facts, keys):
    order_by = [desc("moment"), "row_seq"]
    ordered_groups = (
        OrderedGroups(facts, keys, order_by)
        .number("place")
        .count_so_far("high", col("value") > 5)
        .sum_so_far("sum", col("moment"))
        .previous("before", "value", "row_seq")
        .following("after", "value")
    )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = facts.select(
        "*",
        row_number().over(window),
        count_if(col("value") > 5).over(window),
        F.sum("moment").over(window),
        lag(struct("value", "row_seq")).over(window),
        lead(struct("value")).over(window),
    )
    assert_same_rows(ordered_groups.rows, expected_df)


def count_hot_key_tasks(df) -> int:
    rows = df.withColumn("task", spark_partition_id()).collect()
    return len({row.task for row in rows if row.key == 50})


def test_ordered_groups_distribute_hot_key_across_partitions(facts):
    numbered_df = OrderedGroups(facts, ["key"], ["row_seq"]).number("place").rows
    assert count_hot_key_tasks(numbered_df) > 1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_matches_unsalted_join_and_distributes_hot_key(
    facts, monkeypatch, how
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    lookup_df = facts.sparkSession.range(0, 97, 2).select(
        col("id").alias("key"), F.hex("id")
    )
    joined_df = joins.salted_lookup(facts, lookup_df, "key", "row_seq", how)
    assert_same_rows(joined_df, facts.join(lookup_df, "key", how))
    assert count_hot_key_tasks(joined_df) > 1


def test_salt_column_does_not_collide_with_input_columns(facts, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    input_df = facts.withColumn("_salt", lit("mine"))
    lookup_df = facts.sparkSession.range(97).selectExpr(
        "id AS key", "hex(id) AS _SALT_"
    )
    joined_df = joins.salted_lookup(input_df, lookup_df, "key", "row_seq")
    assert_same_rows(joined_df, input_df.join(lookup_df, "key", "left"))


def test_salted_lookup_supports_struct_keys_with_null_fields(facts, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    input_df = facts.withColumn("pair", struct("key", "moment"))
    counts_df = input_df.groupBy("pair").count()
    joined_df = joins.salted_lookup(input_df, counts_df, "pair", "row_seq")
    assert_same_rows(joined_df, input_df.join(counts_df, "pair"))


@pytest.mark.parametrize("limit", [1000, 0])
def test_filter_by_keys_is_consistent_below_and_above_broadcast_limit(
    facts, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    filtered_df = joins.filter_by_keys(
        facts, facts.sparkSession.range(40, 60).toDF("key"), 20
    )
    assert_same_rows(filtered_df, facts.filter("key between 40 and 59"))
