"""Tests that operators match their naive equivalents and handle key skew."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import get_executed_plan, make_df, values
from tillhouse.execution import materialize
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import _large_basket_pairs, count_frequent_pairs
from tillhouse.operators.equality import RowEquality, new_rows
from tillhouse.operators.joins import (
    Lookup,
    broadcast_threshold,
    look_up,
    filter_by_keys,
)
from tillhouse.operators.ordering import (
    assign_tiers,
    number_rows,
    rank_with_running_total,
)
from tillhouse.operators.rules import (
    Constraints,
    ConstraintViolation,
    apply_rules,
    in_range,
    not_null,
    one_of,
)
from tillhouse.operators.versions import chain_versions, latest_per_key
from tillhouse.session import overridden

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows with unique, unevenly spaced IDs. Half have key 0, and a few have a null key."""
    return spark.range(ROW_COUNT, numPartitions=5).selectExpr(
        "id * id AS id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 3000 END AS key",
        "CAST(id % 17 / 4 AS decimal(18,4)) AS amount",
    )


def largest_task_share(df):
    partition_sizes = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_match_global_window_for_any_partitioning(
    skewed, as_if_large, partitions
):
    sort_cols = ["key", F.desc("id")]
    numbered_df = number_rows(skewed.repartition(partitions), sort_cols, "n", start=100)
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.orderBy(*sort_cols)) + 99
    )
    assert values(numbered_df, "id", "n") == values(expected_df, "id", "n")
    assert largest_task_share(numbered_df) < 0.25


def test_running_totals_match_global_window(skewed, as_if_large):
    ranked_df = rank_with_running_total(
        skewed, ["amount", "id"], "amount", "rank", "total"
    )
    window = Window.orderBy("amount", "id")
    expected_df = skewed.select(
        "*", F.row_number().over(window), F.sum("amount").over(window)
    )
    assert values(ranked_df) == values(expected_df)


@pytest.mark.parametrize("within", [[], ["size"]])
def test_tiers_match_ntile_for_every_group_size(spark, as_if_large, within):
    df = spark.range(1, 15).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS place"
    )
    ntile = F.ntile(4).over(Window.partitionBy(*within).orderBy("place", "size"))
    tiered_df = assign_tiers(df, ["place", "size"], "tier", within=within)
    assert values(tiered_df) == values(df.withColumn("tier", ntile))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    labels = [(0, "hot"), (0, "hot again"), (None, "none"), (1, "one"), (-7, "unused")]
    lookup_df = make_df(spark, {"key": "int", "label": "string"}, labels)
    joined_df = look_up(
        skewed, Lookup(lookup_df, ["key"], null_safe=["key"]), spread_by="id", how=how
    )
    expected_df = skewed.join(
        lookup_df.toDF("theirs", "label"), F.expr("key <=> theirs"), how
    )
    assert values(joined_df) == values(expected_df.drop("theirs"))


def test_large_lookup_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = spark.range(3000).selectExpr("id AS key", "id + 1 AS found")
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 0.5
    assert (
        largest_task_share(look_up(skewed, Lookup(lookup_df, ["key"]), spread_by="id"))
        < 0.25
    )


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark, skewed):
    def make_lookup(width):
        return Lookup(
            spark.range(10).selectExpr("id AS key", f"space({width}) AS text"), ["key"]
        )

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}):
        assert broadcast_threshold(spark) == 20_480
        assert "hashpartitioning" not in get_executed_plan(
            look_up(skewed, make_lookup(10), spread_by="id")
        )
        assert "SortMergeJoin" in get_executed_plan(
            look_up(skewed, make_lookup(3000), spread_by="id")
        )


def test_filter_by_keys_avoids_shuffle_when_most_keys_are_new(spark, skewed):
    incoming_keys_df = spark.range(2990, 50_000).toDF("key")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}):
        matched_df = filter_by_keys(skewed, incoming_keys_df, ["key"], spread_by="id")
        assert "hashpartitioning" not in get_executed_plan(matched_df)
    assert values(matched_df) == values(skewed.filter("key >= 2990"))


def test_latest_per_key_preserves_nulls(spark):
    schema = {"version": "int", "key": "int", "text": "string"}
    versions_df = make_df(spark, schema, [(1, 1, "old"), (3, 1, None), (2, 2, "only")])
    latest_df = latest_per_key(
        versions_df, ["key"], "version", F.count("*").alias("versions")
    )
    assert values(latest_df) == [(2, 2, "only", 1), (3, 1, None, 2)]


def test_chain_versions_matches_window_and_distributes_hot_key(skewed, as_if_large):
    versions_df = skewed.filter("key IS NOT NULL")
    chained_df = chain_versions(versions_df, "key", "id", previous=["amount"])
    window = Window.partitionBy("key").orderBy("id")
    expected_df = versions_df.select(
        "*",
        F.row_number().over(window),
        F.lag(F.struct("id", "amount")).over(window),
        F.lead(F.struct("id")).over(window),
    )
    assert values(chained_df) == values(expected_df)
    assert largest_task_share(chained_df) < 1 / 3


def test_new_rows_returns_set_difference_ignoring_trailing_spaces(spark):
    schema = {"code": "int", "text": "string"}
    history_df = make_df(spark, schema, [(None, "seen "), (None, "seen ")])
    incoming_df = make_df(
        spark,
        schema,
        [(None, "seen"), (None, " seen"), (None, "SEEN"), (1, "b  "), (1, "b ")],
    )
    case_sensitive_df = new_rows(incoming_df, history_df, RowEquality(schema))
    assert values(case_sensitive_df) == [(None, " seen"), (None, "SEEN"), (1, "b ")]
    case_insensitive_df = new_rows(
        incoming_df, history_df, RowEquality(schema, ignore_case=True)
    )
    assert values(case_insensitive_df) == [(None, " seen"), (1, "b ")]


def test_null_violates_only_not_null_rule(spark):
    df = make_df(
        spark, {"n": "int", "name": "string"}, [(1, "O'Hara "), (None, None), (9, "x")]
    )
    rules = [
        not_null("filled", ["n"]),
        in_range("small", "n", 0, 1),
        one_of("known", "name", ["O'Hara"]),
    ]
    valid_df, rejected_df = apply_rules(df, rules)
    assert values(valid_df, "n") == [(1,)]
    assert values(rejected_df, "n", "broken_rules") == [
        (None, "filled"),
        (9, "small,known"),
    ]


def test_constraints_report_every_violation(spark):
    df = make_df(spark, {"key": "int", "n": "int"}, [(1, 0), (1, 5), (2, 0)])
    with pytest.raises(ConstraintViolation) as exc_info:
        Constraints("key", (in_range("small", "n", 0, 1),)).enforce(df)
    assert exc_info.value.violations == {"primary_key": 2, "small": 1}


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(0).sample(range(1000), 400)
    chain = sorted(nodes[:100])
    star = nodes[100:300]
    cycle = nodes[300:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (2000, 2000),
    ]
    roots_df = connected_components(
        make_df(spark, {"a": "int", "b": "int"}, edges), "a", "b"
    )
    assert values(roots_df) == sorted(
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    )


@pytest.mark.parametrize("small_basket", [1, 6, 100])
def test_pair_counts_match_brute_force_for_any_basket_size_threshold(
    spark, small_basket
):
    rng = random.Random(1)
    baskets = [
        rng.sample(range(70), size) for size in [40, 25, 25, 12, *[1, 2, 3, 5, 7] * 5]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = count_frequent_pairs(
        make_df(spark, {"basket": "int", "item": "int"}, basket_items), small_basket
    )
    assert values(pairs_df) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    )


def test_basket_with_billions_of_pairs_is_not_expanded(spark):
    items_df = spark.range(100_000).toDF("item")
    basket_items_df = items_df.selectExpr(
        "item", "explode(array(-1, item DIV 2)) AS basket"
    )
    counts_df = (
        count_frequent_pairs(basket_items_df)
        .groupBy(F.expr("item_b - item_a"), "baskets_both")
        .count()
    )
    assert values(counts_df) == [(1, 2, 50_000)]


def test_large_basket_pair_generation_is_balanced_across_tasks(spark):
    basket_df = spark.range(2500, numPartitions=1).selectExpr(
        "1 AS basket", "struct(id AS item) AS a"
    )
    task_counts_df = (
        _large_basket_pairs(materialize(basket_df))
        .groupBy(F.spark_partition_id())
        .count()
    )
    pairs_per_task = [count for _, count in values(task_counts_df)]
    assert sum(pairs_per_task) == 2500 * 2499 // 2
    assert len(pairs_per_task) >= 8 and max(pairs_per_task) < 2 * sum(
        pairs_per_task
    ) / len(pairs_per_task)


def test_lookup_reuses_materialized_dataframe(spark):
    renamed_df = materialize(spark.range(3)).selectExpr("id AS key")
    assert Lookup(renamed_df, ["key"]).table is renamed_df
