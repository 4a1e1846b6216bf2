"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize
from tillhouse.functions.arithmetic import money_sum

_RFM_FEATURES = ("recency_days", "total_orders", "lifetime_sales")


def cluster_customers(
    lines: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised RFM features.

    K-means can converge to a poor local optimum, so the lowest-cost of ``num_runs`` models is used.
    ``cluster_no`` numbers the clusters from 1 in descending order of mean sales.
    """
    customers = compute_rfm_features(lines)
    scaled_features = _standardise_features(customers)
    if not scaled_features:
        return customers.withColumn("cluster_no", F.lit(1))

    points = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01)
        for seed in range(num_runs)
    )
    models = run_concurrently(
        lines.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )

    means = (
        clustered.groupBy("prediction")
        .agg(F.avg("lifetime_sales").alias("sales"))
        .collect()
    )
    ids_by_sales = [
        row.prediction for row in sorted(means, key=lambda row: (-row.sales, row[0]))
    ]
    cluster_no = F.array_position(F.lit(ids_by_sales), F.col("prediction")).cast("int")
    return clustered.select(*customers.columns, cluster_no.alias("cluster_no"))


def compute_rfm_features(lines: DataFrame) -> DataFrame:
    """Compute each customer's recency, order count and total sales.

    Recency is the number of days from the customer's last order to the latest order in ``lines``.
    """
    customers = materialize(
        lines.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            F.count_distinct("order_id").alias("total_orders"),
            money_sum("sales").alias("lifetime_sales"),
        )
    )
    latest_date = F.lit(customers.agg(F.max("last_order")).first()[0])
    recency = F.datediff(latest_date, "last_order")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *_RFM_FEATURES
    )


def _standardise_features(customers: DataFrame) -> list[Column]:
    """Return z-scores of the log features, skipping constant ones as they carry no signal."""
    logs = [F.log1p(feature) for feature in _RFM_FEATURES]
    stats = customers.agg(
        *(
            F.struct(F.avg(log), F.stddev_pop(log), F.min(log) < F.max(log))
            for log in logs
        )
    ).first()
    return [
        (log - mean) / stddev
        for log, (mean, stddev, varies) in zip(logs, stats)
        if varies
    ]
