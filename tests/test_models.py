"""Tests for the models against brute-force implementations and on holdout data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import make_order_line, make_order_lines_df, values
from tillhouse.datasets import ORDER_LINES
from tillhouse.models import queries
from tillhouse.models.catalogue import suggest_sub_category
from tillhouse.models.clusters import cluster_customers
from tillhouse.models.forecast import backtest, forecast_sales
from tillhouse.models.margins import discount_margin_fit, score_latest_year
from tillhouse.models.offers import recommend_products


def read(data_dir, dataset="order_lines"):
    return pd.read_parquet(f"{data_dir}/{dataset}.parquet")


def split_off_last_year(lines_pdf):
    years = pd.to_datetime(lines_pdf.order_date).dt.year
    return lines_pdf[years < years.max()], lines_pdf[years == years.max()]


def test_break_even_requires_varying_discounts_and_negative_slope(spark):
    points = {
        "falling": [(0, 100, 30), (0.1, 100, 20)],
        "flat": [(0, "0.3", "0.1"), (0.5, "0.9", "0.3")],
        "level": [(0, 100, 10), (0.1, 100, 30), (0.2, 100, 10)],
        "one discount": [(0.2, 100, 5), (0.2, 100, 9)],
    }
    rows = [
        make_order_line(
            0, sub_category=name, discount=discount, sales=sales, profit=profit
        )
        for name, group in points.items()
        for discount, sales, profit in group
    ]
    fits_df = discount_margin_fit(make_order_lines_df(spark, rows))
    negative_slope, constant_margin, uncorrelated, constant_discount = (
        row[3:] for row in values(fits_df)
    )
    assert negative_slope == pytest.approx((0.3, -1, 1, 0.3))
    assert constant_margin == (pytest.approx(1 / 3), 0, None, None)
    assert uncorrelated == (pytest.approx(1 / 6), 0, 0, None)
    assert constant_discount == (None,) * 4


def test_loss_predictions_outperform_per_discount_baseline(spark, medium_data):
    train_pdf, holdout_pdf = split_off_last_year(read(medium_data))
    scored_pdf = (
        queries.predict_loss_lines(spark, medium_data)
        .toPandas()
        .merge(holdout_pdf, on="row_id")
    )
    baseline = scored_pdf.discount.map(
        (train_pdf.profit < 0).groupby(train_pdf.discount).mean()
    )
    assert (
        len(scored_pdf) == len(holdout_pdf)
        and scored_pdf.loss_probability.between(0, 1).all()
    )
    brier_score = (
        (scored_pdf.loss_probability - scored_pdf.is_loss_making) ** 2
    ).mean()
    assert brier_score < 0.8 * ((baseline - scored_pdf.is_loss_making) ** 2).mean()


def test_loss_predictions_have_no_target_leakage(spark, awkward_data):
    lines_df = ORDER_LINES.read(spark, awkward_data)
    modified_df = lines_df.withColumn(
        "profit", F.expr("IF(year(order_date) = 2022, -1, profit)")
    )
    before, after = (
        dict(values(score_latest_year(df), "row_id", "loss_probability"))
        for df in (lines_df, modified_df)
    )
    assert before and after == pytest.approx(before)


def test_loss_predictions_handle_unseen_values_and_require_training_year(spark):
    train_rows = [make_order_line(1), make_order_line(2, discount=0.5, profit=-1)]
    unseen_row = make_order_line(
        3, order_date="2024-01-01", product_id="P9", sub_category="New", discount=0.9
    )
    assert (
        0
        <= score_latest_year(make_order_lines_df(spark, [*train_rows, unseen_row]))
        .first()
        .loss_probability
        <= 1
    )
    assert values(
        score_latest_year(make_order_lines_df(spark, [train_rows[0], unseen_row]))
    ) == [(3, False, 0)]
    assert score_latest_year(make_order_lines_df(spark, train_rows)).isEmpty()


def test_forecasts_match_numpy_least_squares(spark, small_data):
    start_date = pd.Timestamp("2019-06-01").date()
    lines_pdf = read(small_data).loc[lambda pdf: pdf.order_date >= start_date]
    lines_pdf = lines_pdf.assign(
        month=[day.year * 12 + day.month - 1 for day in lines_pdf.order_date]
    )
    months = np.arange(lines_pdf.month.min(), lines_pdf.month.max() + 13)
    design_matrix = np.column_stack([months - months[0], np.eye(12)[months % 12]])

    recent_df = ORDER_LINES.read(spark, small_data).where(
        F.col("order_date") >= start_date
    )
    forecasts_pdf = (
        forecast_sales(recent_df, ["state"]).toPandas().sort_values("month_start")
    )
    assert set(forecasts_pdf.state) == set(lines_pdf.state)
    for state, state_forecast_pdf in forecasts_pdf.groupby("state"):
        monthly_sales = (
            lines_pdf[lines_pdf.state == state]
            .groupby("month")
            .sales.sum()
            .astype(float)
        )
        weights = np.linalg.lstsq(
            design_matrix[:-12], monthly_sales.reindex(months[:-12], fill_value=0)
        )[0]
        assert [
            day.year * 12 + day.month - 1 for day in state_forecast_pdf.month_start
        ] == list(months[-12:])
        assert list(state_forecast_pdf.forecast_sales) == pytest.approx(
            design_matrix[-12:] @ weights, abs=1e-5
        )
        assert list(state_forecast_pdf.trend_per_month) == pytest.approx(
            [weights[0]] * 12, abs=1e-5
        )


@pytest.mark.parametrize("last_day, rows", [("2024-11-30", 0), ("2024-12-01", 12)])
def test_forecast_requires_two_years_of_history(spark, last_day, rows):
    lines_df = make_order_lines_df(
        spark, [make_order_line(1), make_order_line(2, order_date=last_day)]
    )
    assert forecast_sales(lines_df, ["state"]).count() == rows


def test_backtest_holds_out_last_year(spark):
    months = pd.date_range("2020-01-01", periods=36, freq="MS").date
    trending_rows = [
        make_order_line(n, order_date=day, sales=100 + 10 * n + n % 12)
        for n, day in enumerate(months)
    ]
    discontinued_rows = [
        make_order_line(0, order_date=day, state="Ohio") for day in months[:24]
    ]
    assert values(
        backtest(
            make_order_lines_df(spark, trending_rows + discontinued_rows), ["state"]
        )
    ) == [
        ("Ohio", 0, 100, 100, 100),
        ("Texas", 400.5, 0, 0, 120),
    ]


def test_clusters_are_converged_ordered_and_tighter_than_sales_quartiles(
    spark, medium_data
):
    customers_pdf = queries.cluster_customers(spark, medium_data).toPandas()
    features = customers_pdf[["recency_days", "total_orders", "lifetime_sales"]].astype(
        float
    )
    scaled_features = (np.log1p(features) - np.log1p(features).mean()) / np.log1p(
        features
    ).std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(customers_pdf.cluster_no).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (
        features.lifetime_sales.groupby(customers_pdf.cluster_no)
        .mean()
        .is_monotonic_decreasing
    )
    assert (distances.argmin(axis=1) + 1 == customers_pdf.cluster_no).mean() >= 0.95
    assert compute_inertia(customers_pdf.cluster_no) <= compute_inertia(
        pd.qcut(features.lifetime_sales, 4, labels=False)
    )


@pytest.mark.parametrize("count", [0, 1, 5])
def test_identical_customers_share_one_cluster(spark, count):
    lines_df = make_order_lines_df(
        spark, [make_order_line(i, customer_id=i) for i in range(count)]
    )
    assert (
        values(cluster_customers(lines_df).drop("customer_id"))
        == [(0, 1, 100, 1)] * count
    )


def test_suggestions_for_new_product_names_meet_accuracy_threshold(spark, medium_data):
    history_pdf = read(medium_data, "order_history").dropna(
        subset=["product_name", "sub_category"]
    )
    ground_truth = set(
        zip(
            history_pdf.product_name.str.strip(" "),
            history_pdf.sub_category.str.strip(" "),
        )
    )
    labelled_names = {name for name, _ in ground_truth}
    suggestions_df = (
        queries.suggest_sub_category(spark, medium_data).where("is_new").drop("is_new")
    )
    hits = [
        pair in ground_truth
        for pair in values(suggestions_df)
        if pair[0] in labelled_names
    ]
    assert np.mean(hits) >= 0.8


def test_every_nonblank_name_gets_suggestion_when_training_data_exists(spark):
    examples = [
        ("Acme Chair", "Chairs"),
        ("Zed Chair", "Chairs"),
        ("Acme Pad", "Paper"),
    ]
    train_df = make_order_lines_df(
        spark, [make_order_line(0, product_name=n, sub_category=s) for n, s in examples]
    )
    names = [" Acme Pad ", "zed PAD 2", "123", " ", None]
    incoming_df = make_order_lines_df(
        spark, [make_order_line(0, product_name=name) for name in names]
    )
    assert values(suggest_sub_category(train_df, incoming_df)) == [
        ("123", True, "Chairs"),
        ("Acme Pad", False, "Paper"),
        ("zed PAD 2", True, "Chairs"),
    ]
    untrained_df = suggest_sub_category(train_df.limit(0), incoming_df)
    assert (
        values(untrained_df, "is_new", "suggested_sub_category") == [(True, None)] * 3
    )


def test_recommendations_match_brute_force_scoring(spark, awkward_data):
    lines_pdf = read(awkward_data).sort_values(["order_date", "row_id"])
    sub_category_by_product = dict(zip(lines_pdf.product_id, lines_pdf.sub_category))
    products_by_customer = lines_pdf.groupby("customer_id").product_id.agg(set)
    buyer_counts = Counter(
        product for products in products_by_customer for product in products
    )
    sub_category_totals = Counter(
        sub_category_by_product[product] for product in buyer_counts.elements()
    )

    recommendations_pdf = (
        queries.recommend_products(spark, awkward_data)
        .toPandas()
        .sort_values("rank_no")
    )
    for customer, products in products_by_customer.items():
        purchase_counts = Counter(
            sub_category_by_product[product] for product in products
        )
        scores = {
            product: count
            * (
                purchase_counts[sub_category_by_product[product]]
                / sub_category_totals[sub_category_by_product[product]]
                + 40 / buyer_counts.total()
            )
            / (len(products) + 40)
            for product, count in buyer_counts.items()
            if product not in products
        }
        actual_pdf = recommendations_pdf[recommendations_pdf.customer_id == customer]
        assert actual_pdf.product_id.is_unique
        assert list(actual_pdf.score) == pytest.approx(
            [scores[product] for product in actual_pdf.product_id]
        )
        assert list(actual_pdf.score) == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )


def test_recommendations_outperform_best_seller_baseline(spark, medium_data):
    train_pdf, holdout_pdf = split_off_last_year(read(medium_data))
    holdout_purchases = set(zip(holdout_pdf.customer_id, holdout_pdf.product_id))
    products_by_customer = train_pdf.groupby("customer_id").product_id.agg(set)
    ranking = (
        train_pdf.groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False)
        .index
    )
    best_sellers = {
        (customer, product)
        for customer, products in products_by_customer.items()
        for product in [
            candidate for candidate in ranking if candidate not in products
        ][:10]
    }
    cutoff_date = holdout_pdf.order_date.min()
    train_df = ORDER_LINES.read(spark, medium_data).where(
        F.col("order_date") < cutoff_date
    )
    recommendations = set(
        values(recommend_products(train_df), "customer_id", "product_id")
    )
    assert len(recommendations & holdout_purchases) > len(
        best_sellers & holdout_purchases
    )
