"""Model the effect of discounts on margins and predict loss-making order lines."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize
from tillhouse.operators.joins import Lookup, look_up

# A covariance within this relative tolerance of 0 is rounding error, and its sign is meaningless.
_ROUNDING_TOLERANCE = 1e-14

# Weight of the prior when smoothing a group mean, as a pseudo-count of order lines.
_PRIOR_LINES = 3

# Cap costs at this multiple of the list price so that outliers do not distort the means.
_MAX_COST_RATIO = 1.5


def discount_margin_fit(lines: DataFrame) -> DataFrame:
    """Fit margin on discount by least squares per sub-category and find the break-even discount."""
    # Decimal division maps equal margins to identical doubles, so the constant check is exact.
    points = lines.withColumns(
        {
            "x": F.col("discount").cast("double"),
            "y": F.try_divide("profit", "sales").cast("double"),
        }
    )
    x_varies, y_varies = (F.min(axis) < F.max(axis) for axis in "xy")
    tolerance = F.expr(f"{_ROUNDING_TOLERANCE} * sqrt(avg(x * x) * avg(y * y))")
    is_flat = F.abs(F.covar_pop("x", "y")) <= tolerance
    slope = F.when(x_varies, F.when(is_flat, 0.0).otherwise(F.regr_slope("y", "x")))
    r_squared = F.when(is_flat, 0.0).otherwise(F.regr_r2("y", "x"))
    fits = points.groupBy("category", "sub_category").agg(
        F.count("*").alias("line_items"),
        F.when(x_varies, F.regr_intercept("y", "x")).alias("intercept"),
        slope.alias("slope"),
        F.when(x_varies & y_varies, r_squared).alias("r_squared"),
    )
    return fits.withColumn(
        "break_even_discount", F.expr("IF(slope < 0, -intercept / slope, NULL)")
    )


def predict_losses(train_lines: DataFrame, test_lines: DataFrame) -> DataFrame:
    """Add ``loss_probability`` to ``test_lines`` without using their profit.

    A line makes a loss when its discounted price is below the product's cost. The main feature of
    the logistic regression is therefore the difference between the two, relative to list price.
    Cost is estimated from the product's training lines, backing off to the sub-category mean and
    then the global mean. The other feature is the log-odds of a loss at the same discount.
    """
    price_ratio = F.expr("double(1 - discount)")
    cost_ratio = price_ratio * F.expr("1 - try_divide(double(profit), double(sales))")
    labelled = train_lines.withColumns(
        {
            "loss": F.expr("double(profit < 0)"),
            "cost": F.greatest(F.lit(0), F.least(cost_ratio, F.lit(_MAX_COST_RATIO))),
        }
    )
    loss_rate, mean_cost = labelled.agg(F.avg("loss"), F.avg("cost")).first()
    if loss_rate in (None, 0, 1):
        return test_lines.withColumn("loss_probability", F.lit(loss_rate or 0.0))

    def build_stats_lookup(key: str, measure: str) -> Lookup:
        stats = F.struct(F.count("*").alias("lines"), F.sum(measure).alias("total"))
        return Lookup(labelled.groupBy(key).agg(stats.alias(f"seen_by_{key}")), [key])

    measure_by_key = {"product_id": "cost", "sub_category": "cost", "discount": "loss"}
    jobs = [
        partial(build_stats_lookup, key, measure)
        for key, measure in measure_by_key.items()
    ]
    lookups = run_concurrently(labelled.sparkSession, jobs)
    expected_cost = _smoothed_mean(
        "product_id", _smoothed_mean("sub_category", F.lit(mean_cost))
    )
    expected_loss = _smoothed_mean("discount", F.lit(loss_rate))
    features = [price_ratio - expected_cost, F.log(expected_loss / (1 - expected_loss))]

    examples = look_up(labelled, *lookups, spread_by="row_id").select(
        array_to_vector(F.array(*features)).alias("features"), "loss"
    )
    model = LogisticRegression(labelCol="loss", regParam=1e-4, tol=1e-4).fit(
        materialize(examples)
    )

    # Score with a column expression to stay within whole-stage code generation.
    log_odds = sum(
        (x * float(w) for x, w in zip(features, model.coefficients)), model.intercept
    )
    return look_up(test_lines, *lookups, spread_by="row_id").select(
        *test_lines.columns, (1 / (1 + F.exp(-log_odds))).alias("loss_probability")
    )


def score_latest_year(lines: DataFrame) -> DataFrame:
    """Train on earlier years and score the latest. Returns no rows if there is only one year."""
    order_date = F.col("order_date")
    first_year, last_year = lines.agg(
        F.year(F.min(order_date)), F.year(F.max(order_date))
    ).first()
    split_date = F.make_date(F.lit(last_year), F.lit(1), F.lit(1))
    test_lines = lines.filter(
        (order_date >= split_date) & F.lit(first_year != last_year)
    )
    return predict_losses(lines.filter(order_date < split_date), test_lines).selectExpr(
        "row_id", "profit < 0 AS is_loss_making", "loss_probability"
    )


def _smoothed_mean(key: str, prior: Column) -> Column:
    """Return the group's training mean shrunk towards ``prior``, more so for small groups."""
    total, count = (
        F.zeroifnull(f"seen_by_{key}.{field}") for field in ("total", "lines")
    )
    return (total + prior * _PRIOR_LINES) / (count + _PRIOR_LINES)
