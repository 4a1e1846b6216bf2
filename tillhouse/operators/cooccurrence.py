"""Exact co-occurrence counts for item pairs that share at least two baskets of any size.

Enumerating every pair in a very large basket is too expensive, and unnecessary. A pair that shares
two baskets must co-occur in one that is not the largest basket of either item. Each item is
therefore excluded from its largest basket, pairs are generated from the remaining rows, and a
lookup checks the one basket that each count may have missed. This is the prefix filter used in set
similarity joins.

As a result, the largest basket overall is never expanded. Other large baskets retain only items
that they share with a larger one, whose pairs with each other belong in the result anyway.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.operators.hot_keys import shuffle_bucket_count
from tillhouse.operators.joins import Lookup, look_up

SMALL_BASKET_THRESHOLD = 32
"""Up to this basket size, enumerating all pairs is cheaper than prefix filtering."""


def count_frequent_pairs(
    basket_items: DataFrame, size_threshold: int = SMALL_BASKET_THRESHOLD
) -> DataFrame:
    """Count the shared baskets of each item pair that co-occurs at least twice.

    ``basket_items`` must be stored or materialized, with distinct rows of ``basket`` and ``item``.
    Returns ``item_a`` < ``item_b``, with ``baskets_both``, ``baskets_a`` and ``baskets_b``.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = Lookup(
        basket_sizes.filter(F.col("size") > size_threshold), ["basket"]
    )
    with_sizes = look_up(basket_items, large_baskets, spread_by="item")
    in_large_basket = F.col("size").isNotNull()

    item_stats = with_sizes.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.max(F.when(in_large_basket, F.struct("size", "basket"))).alias("withheld"),
    )
    frequent_items = Lookup(item_stats.filter("baskets >= 2"), ["item"])
    filtered_items = materialize(
        look_up(with_sizes, frequent_items, spread_by="basket", how="inner")
        .filter("NOT basket <=> withheld.basket")
        .select("basket", "size", F.struct("item", "baskets", "withheld").alias("a"))
    )

    pairs = _small_basket_pairs(filtered_items.filter(~in_large_basket)).unionByName(
        _large_basket_pairs(filtered_items.filter(in_large_basket))
    )
    # Only the smaller of a pair's two excluded baskets can contain both items.
    needs_lookup = "a.withheld IS NOT NULL AND b.withheld IS NOT NULL"
    candidates = materialize(
        pairs.groupBy("a", "b")
        .count()
        .filter(f"count >= 2 OR {needs_lookup}")
        .selectExpr(
            "*",
            f"IF({needs_lookup}, least(a.withheld, b.withheld).basket, NULL) AS basket",
            "IF(a.withheld < b.withheld, b.item, a.item) AS item",
            "xxhash64(a.item, b.item) AS pair",
        )
    )
    membership = with_sizes.filter(in_large_basket).selectExpr(
        "basket", "item", "1 AS found"
    )
    return (
        look_up(candidates, Lookup(membership, ["basket", "item"]), spread_by="pair")
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "count + coalesce(found, 0) AS baskets_both",
            "a.baskets AS baskets_a",
            "b.baskets AS baskets_b",
        )
        .filter("baskets_both >= 2")
    )


def _small_basket_pairs(items: DataFrame) -> DataFrame:
    return (
        items.groupBy("basket")
        .agg(F.sort_array(F.collect_list("a")).alias("members"))
        .selectExpr("members", "posexplode(members) AS (position, a)")
        .selectExpr("a", "explode(slice(members, position + 2, size(members))) AS b")
    )


def _large_basket_pairs(items: DataFrame) -> DataFrame:
    items_by_basket = Lookup(items.selectExpr("basket", "a AS b"), ["basket"])
    # The self-join expands few rows into many pairs, so parallelism must not depend on input size.
    repartitioned = items.repartition(
        shuffle_bucket_count(items.sparkSession), "basket", "a"
    )
    pairs = look_up(repartitioned, items_by_basket, spread_by="a", how="inner")
    return pairs.filter("a.item < b.item").select("a", "b")
