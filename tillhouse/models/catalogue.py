"""Predict a product's sub-category from its name, so that missing values can be imputed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.operators.joins import Lookup, look_up


def suggest_sub_category(lines: DataFrame, incoming: DataFrame) -> DataFrame:
    """Suggest a sub-category from ``lines`` for each distinct product name in ``incoming``.

    Each word in a name votes for the sub-categories it occurs in, weighted by the squared share of
    its occurrences in each. A specific word such as "Monitor" therefore outweighs a size or a brand
    that spans many sub-categories. Adding 1 to the denominator down-weights rare words. Names with
    no known words fall back to the most frequent sub-category.
    """
    examples = materialize(lines.select("product_name", "sub_category").distinct())
    names = materialize(
        incoming.select(F.trim("product_name").alias("product_name"))
        .filter("product_name <> ''")
        .distinct()
    )

    word_counts = (
        examples.withColumn("word", _explode_words())
        .groupBy("word", "sub_category")
        .count()
    )
    share = F.col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    # Decimal sums do not depend on row order, which keeps ties deterministic.
    votes = word_counts.select(
        "word", "sub_category", (share**2).cast("decimal(12,10)").alias("vote")
    )
    name_votes = look_up(
        names.withColumn("word", _explode_words()),
        Lookup(votes, ["word"]),
        spread_by="product_name",
        how="inner",
    )
    predictions = (
        name_votes.groupBy("product_name", "sub_category")
        .agg(F.sum("vote").alias("score"))
        .groupBy("product_name")
        .agg(_top_sub_category("score").alias("winner"))
    )

    most_frequent = (
        examples.groupBy("sub_category")
        .count()
        .agg(_top_sub_category("count"))
        .scalar()
    )
    known_names = examples.selectExpr("product_name", "true AS is_known").distinct()
    return (
        names.join(predictions, "product_name", "left")
        .join(known_names, "product_name", "left")
        .select(
            "product_name",
            F.isnull("is_known").alias("is_new"),
            F.coalesce("winner", most_frequent).alias("suggested_sub_category"),
        )
    )


def _explode_words() -> Column:
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"(\p{L}+)"))
    return F.explode(F.array_distinct(words))


def _top_sub_category(score_col: str) -> Column:
    return F.min_by("sub_category", F.struct(-F.col(score_col), "sub_category"))
