"""Report metrics: share of total and period-over-period growth.

These use a single window partition. They are meant for aggregates with one row per segment or
period, whose size does not grow with the data; use ``ordering`` for anything larger.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import percent, percent_change


def share_of_total(totals: DataFrame, measure: str, output_column: str) -> DataFrame:
    """Add each row's percentage of the sum of ``measure`` over all rows."""
    return totals.withColumn(
        output_column, percent(measure, F.sum(measure).over(Window.partitionBy()))
    )


def period_growth(
    totals: DataFrame, period: str, measure: str, prior_column: str, growth_column: str
) -> DataFrame:
    """Add the value from the previous available period and the percent change since then."""
    with_prior = totals.withColumn(
        prior_column, F.lag(measure).over(Window.orderBy(period))
    )
    return with_prior.withColumn(growth_column, percent_change(measure, prior_column))
