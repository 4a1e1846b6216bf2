"""Monthly sales forecasts using a linear trend with additive monthly seasonality."""

from collections.abc import Sequence
from statistics import mean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions.calendar import month_index, month_start

_MIN_HISTORY_MONTHS = 24
_ZERO_TOLERANCE = 1e-6


def forecast_sales(
    lines: DataFrame, series_cols: Sequence[str], horizon: int = 12
) -> DataFrame:
    """Fit each series by least squares and forecast ``horizon`` months past the end of the data.

    Months without order lines count as 0. Returns no rows for less than two years of history,
    because trend and seasonality cannot be separated.

    All series share one month range, so the fit has a closed form. The slope compares each month
    with the same calendar month in other years, and each calendar month's line passes through its
    own mean. Both are simple sums to which empty months contribute nothing, so every series is
    fitted in a single aggregation.
    """
    monthly_sales = _monthly_sales(lines, series_cols)
    return _fit_and_forecast(
        monthly_sales, series_cols, *_month_range(monthly_sales), horizon
    )


def backtest(lines: DataFrame, series_cols: Sequence[str]) -> DataFrame:
    """Hold out the last twelve months and compute forecast errors for each series.

    ``naive_error`` is the mean absolute error of a seasonal naive baseline that repeats the
    previous year. The model only improves on it where ``forecast_error`` is lower.
    """
    monthly_sales = _monthly_sales(lines, series_cols)
    first, last = _month_range(monthly_sales)
    forecasts = _fit_and_forecast(
        monthly_sales, series_cols, first, last - 12, horizon=12
    )

    def lag_sales(months: int, output_col: str) -> DataFrame:
        start = month_start(F.col("month") + months).alias("month_start")
        return monthly_sales.select(
            *series_cols, start, F.col("sales").cast("double").alias(output_col)
        )

    join_keys = [*series_cols, "month_start"]
    return (
        forecasts.join(lag_sales(0, "actual"), join_keys, "left")
        .join(lag_sales(12, "year_ago"), join_keys, "left")
        .fillna(0, ["actual", "year_ago"])
        .groupBy(*series_cols)
        .agg(
            F.expr("avg(actual) AS mean_sales"),
            F.expr("avg(forecast_sales - actual) AS forecast_bias"),
            F.expr("avg(abs(forecast_sales - actual)) AS forecast_error"),
            F.expr("avg(abs(year_ago - actual)) AS naive_error"),
        )
    )


def _monthly_sales(lines: DataFrame, series_cols: Sequence[str]) -> DataFrame:
    by_month = lines.groupBy(*series_cols, month_index("order_date").alias("month"))
    return materialize(by_month.agg(F.sum("sales").alias("sales")))


def _month_range(monthly_sales: DataFrame) -> tuple[int, int]:
    return monthly_sales.agg(
        F.zeroifnull(F.min("month")), F.zeroifnull(F.max("month"))
    ).first()


def _fit_and_forecast(
    monthly_sales: DataFrame,
    series_cols: Sequence[str],
    first: int,
    last: int,
    horizon: int,
) -> DataFrame:
    """Fit on months ``first`` to ``last`` inclusive and forecast the next ``horizon`` months."""
    month = F.col("month")
    monthly_sales = monthly_sales.filter(month <= last)
    if last - first + 1 < _MIN_HISTORY_MONTHS:
        monthly_sales, last = monthly_sales.limit(0), first + _MIN_HISTORY_MONTHS

    seasons = [
        [m for m in range(first, last + 1) if m % 12 == season] for season in range(12)
    ]
    centres = [int(mean(months)) for months in seasons]
    sum_squares = sum(
        (m - centre) ** 2 for months, centre in zip(seasons, centres) for m in months
    )
    centred_month = month - F.lit(centres)[month % 12]

    def seasonal_mean(season: int) -> Column:
        total = F.expr(f"sum(IF(month % 12 = {season}, sales, 0))")
        return total.cast("double") / len(seasons[season])

    fits = monthly_sales.groupBy(*series_cols).agg(
        (F.sum(centred_month * F.col("sales")).cast("double") / sum_squares).alias(
            "slope"
        ),
        F.array(*map(seasonal_mean, range(12))).alias("means"),
    )
    future = fits.withColumn(
        "month", F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon)))
    )
    return future.select(
        *series_cols,
        month_start(month).alias("month_start"),
        _snap_to_zero(
            F.col("means")[month % 12] + F.col("slope") * centred_month
        ).alias("forecast_sales"),
        _snap_to_zero(F.col("slope")).alias("trend_per_month"),
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)
