"""Next-product recommendations for each customer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.operators.ordering import number_rows_by_group

_RANKS_PER_PAGE = 1000


def recommend_products(
    lines: DataFrame, top_n: int = 10, prior_weight: int = 40
) -> DataFrame:
    """Recommend the ``top_n`` highest-scoring products that each customer has not yet purchased.

    ``score`` is the probability that the customer picks the product's sub-category, times the
    product's share of that sub-category's buyers. The first factor is estimated from the customer's
    purchases, smoothed towards the global distribution with a pseudo-count of ``prior_weight``
    products.

    The ranking is exact without cross joining customers and products. Within a sub-category,
    products rank by buyer count for every customer. Candidates can therefore be limited to the
    best-seller rankings of the customer's sub-categories and the overall ranking, each to a depth
    of ``top_n`` plus the number of products that the customer has purchased from it.
    """
    purchases = materialize(lines.select("customer_id", "product_id").distinct())
    products = _build_product_lookup(lines, purchases)
    ranks = _places(_purchases_by_ranking(purchases, products), top_n)
    candidates = look_up(
        ranks, _rank_best_sellers(products), spread_by="customer_id", how="inner"
    )

    # The overall ranking omits the affinity term. Any product that needs it to reach the top N is
    # also a candidate from its sub-category's ranking.
    affinity = "IF(list IS NULL, 0, held) * group_share"
    score = F.expr(
        f"({affinity} + {prior_weight} * overall_share) / (all_held + {prior_weight})"
    )
    unpurchased = (
        candidates.select("customer_id", "product_id", score.alias("score"))
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_owned"),
        )
        .filter("NOT is_owned")
    )
    # Spark applies the per-customer limit within each task before shuffling for this window.
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return unpurchased.select(
        "customer_id",
        F.row_number().over(score_window).alias("rank_no"),
        "product_id",
        "score",
    ).filter(F.col("rank_no") <= top_n)


def _build_product_lookup(lines: DataFrame, purchases: DataFrame) -> Lookup:
    """Build a lookup of each product's latest sub-category and buyer count."""
    latest_sub_categories = lines.groupBy("product_id").agg(
        F.max_by("sub_category", F.struct("order_date", "row_id")).alias("sub_category")
    )
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    return Lookup(
        latest_sub_categories.join(buyer_counts, "product_id"), ["product_id"]
    )


def _ranking_keys() -> Column:
    """Explode a product's two ranking keys: its sub-category, and null for the overall ranking."""
    return F.explode(F.array("sub_category", F.lit(None)))


def _purchases_by_ranking(purchases: DataFrame, products: Lookup) -> DataFrame:
    """Count each customer's products per ranking (``held``) and in total (``all_held``)."""
    return (
        look_up(purchases, products, spread_by="customer_id")
        .withColumn("list", _ranking_keys())
        .groupBy("customer_id", "list")
        .agg(F.count("*").alias("held"))
        .withColumn("all_held", F.max("held").over(Window.partitionBy("customer_id")))
    )


def _places(purchase_counts: DataFrame, top_n: int) -> DataFrame:
    """Generate candidate ranks per ranking, in pages to distribute large ranges across tasks."""
    max_rank = F.col("held") + top_n
    page_starts = F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_PAGE))
    pages = purchase_counts.withColumn("first", F.explode(page_starts))
    page_end = F.least(max_rank, F.col("first") + _RANKS_PER_PAGE - 1)
    repartitioned = materialize(pages.repartition("customer_id", "first"))
    return repartitioned.withColumn("place", F.explode(F.sequence("first", page_end)))


def _rank_best_sellers(products: Lookup) -> Lookup:
    """Rank products by buyer count per sub-category and overall, with their buyer share in each."""
    group_totals = products.table.groupBy("sub_category").agg(
        F.sum("buyers").alias("group_buyers")
    )
    total_buyers = products.table.agg(F.sum("buyers")).scalar()
    with_totals = look_up(
        products.table, Lookup(group_totals, ["sub_category"]), spread_by="product_id"
    )
    entries = with_totals.select(
        _ranking_keys().alias("list"),
        "product_id",
        (F.col("buyers") / F.col("group_buyers")).alias("group_share"),
        (F.col("buyers") / total_buyers).alias("overall_share"),
    )
    ranked = number_rows_by_group(
        entries, ["list"], [F.desc("overall_share"), "product_id"], "place"
    )
    return Lookup(ranked.drop("group_size"), ["list", "place"], null_safe=["list"])
