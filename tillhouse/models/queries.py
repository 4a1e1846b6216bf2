"""Named queries that run the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import ORDER_HISTORY, ORDER_LINES
from tillhouse.models import catalogue, clusters, forecast, margins, offers

FORECAST_SERIES = ("country", "state", "category")


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount per sub-category and find the break-even discount."""
    return margins.discount_margin_fit(ORDER_LINES.read(spark, data_dir))


def predict_loss_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the loss probability of each line in the latest year, training on earlier years."""
    return margins.score_latest_year(ORDER_LINES.read(spark, data_dir))


def forecast_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next twelve months of sales for each state and category."""
    return forecast.forecast_sales(ORDER_LINES.read(spark, data_dir), FORECAST_SERIES)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the sales forecast on the last twelve months against a seasonal naive baseline."""
    return forecast.backtest(ORDER_LINES.read(spark, data_dir), FORECAST_SERIES)


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into four clusters by recency, frequency and monetary value."""
    return clusters.cluster_customers(ORDER_LINES.read(spark, data_dir))


def suggest_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a sub-category for each product name in the history, based on known products."""
    lines = ORDER_LINES.read(spark, data_dir)
    history = ORDER_HISTORY.read(spark, data_dir)
    return catalogue.suggest_sub_category(lines, history)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    return offers.recommend_products(ORDER_LINES.read(spark, data_dir))
