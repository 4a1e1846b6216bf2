"""Year-over-year sales bridge (price and volume variance analysis)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analysis.measures import order_year
from tillhouse.execution import materialize
from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE, money_sum, ratio
from tillhouse.operators.series import pair_periods


def sales_bridge(lines_df: DataFrame) -> DataFrame:
    """Split each category's year-over-year sales change into four effects that sum to it exactly.

    Products sold in only one of the two years count as new or dropped. For the others, the volume
    effect is the change in units times the mean unit price across both years. The price effect is
    the residual, which includes changes in both discount and list price.
    """
    product_keys = ("category", "product_id")
    yearly_sales_df = lines_df.groupBy(order_year(), *product_keys).agg(
        money_sum("sales").alias("sales"), F.sum("quantity").alias("units")
    )
    unit_change_ratio = ratio(
        F.expr("units - prior_units"), F.expr("units + prior_units"), 9, 8
    )
    two_year_sales = F.expr("sales + prior_sales").cast(MONEY_TOTAL_TYPE)
    product_changes_df = pair_periods(
        materialize(yearly_sales_df), product_keys, "year"
    ).withColumns(
        {
            "kind": F.expr(
                "IF(prior_units = 0, 'new', IF(units = 0, 'dropped', 'kept'))"
            ),
            "change": F.expr("sales - prior_sales"),
            "volume": (unit_change_ratio * two_year_sales).cast(MONEY_TOTAL_TYPE),
        }
    )

    def sum_effect(product_kind: str, amount_expr: str) -> Column:
        return money_sum(F.expr(f"IF(kind = '{product_kind}', {amount_expr}, 0)"))

    return product_changes_df.groupBy("year", "category").agg(
        money_sum("prior_sales").alias("prior_year_sales"),
        sum_effect("kept", "volume").alias("volume_effect"),
        sum_effect("kept", "change - volume").alias("price_effect"),
        sum_effect("new", "change").alias("new_products_effect"),
        sum_effect("dropped", "change").alias("dropped_products_effect"),
        money_sum("sales").alias("total_sales"),
    )
