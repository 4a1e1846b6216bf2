"""Gap filling and prior-period comparison for time series over a common period range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize


def fill_gaps(totals: DataFrame, series_keys: Sequence[str], period: str) -> DataFrame:
    """Add missing periods so that every series covers the table's full period range.

    ``period`` is a date or an integer. All remaining columns are measures, and are 0 in new rows.
    """
    totals = materialize(totals)
    min_period, max_period = _period_bounds(totals, period)
    series_bounds = (
        totals.select(*series_keys)
        .distinct()
        .withColumns({"_first": min_period, "_last": max_period})
    )
    spine = series_bounds.select(
        *series_keys, F.explode(F.sequence("_first", "_last")).alias(period)
    )
    measures = (
        F.zeroifnull(name).cast(sql_type).alias(name)
        for name, sql_type in totals.dtypes
        if name not in spine.columns
    )
    return spine.join(totals, spine.columns, "left").select(*spine.columns, *measures)


def pair_periods(
    totals: DataFrame, series_keys: Sequence[str], period: str
) -> DataFrame:
    """Add each measure's value from the previous period as ``prior_<measure>``.

    For each period after the table's first, returns one row per series present in that period or
    the previous one; missing values are 0. ``period`` is an integer column, and ``totals`` should
    be stored or materialized.
    """
    measures = [name for name in totals.columns if name not in (*series_keys, period)]
    prior_totals = totals.withColumn(period, F.col(period) + 1).withColumnsRenamed(
        {name: f"prior_{name}" for name in measures}
    )
    combined = totals.unionByName(prior_totals, allowMissingColumns=True)
    value_columns = [
        name for name in combined.columns if name not in (*series_keys, period)
    ]
    min_period, max_period = _period_bounds(totals, period)
    return (
        combined.filter((F.col(period) > min_period) & (F.col(period) <= max_period))
        .groupBy(*series_keys, period)
        .agg(*(F.zeroifnull(F.max(name)).alias(name) for name in value_columns))
    )


def _period_bounds(totals: DataFrame, period: str) -> tuple[Column, Column]:
    return totals.agg(F.min(period)).scalar(), totals.agg(F.max(period)).scalar()
