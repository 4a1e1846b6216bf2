"""Validation rules and derived columns for silver order lines. Pure transformations, no I/O."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import ratio
from tillhouse.functions.text import trim_columns
from tillhouse.operators.rules import (
    Constraints,
    Rule,
    greater_than,
    in_range,
    max_length,
    not_null,
    one_of,
    passes_rules,
)
from tillhouse.operators.versions import latest_per_key
from tillhouse.schema import ORDER_COLUMNS, TEXT_COLUMNS, TEXT_LIMITS

# Business-defined allowed values for the three categorical columns.
SHIP_MODES = ("Standard Class", "Second Class", "First Class", "Same Day")
SEGMENTS = ("Consumer", "Corporate", "Home Office")
CATEGORIES = ("Office Supplies", "Furniture", "Technology")

TEXT_LENGTH = max_length("text_length", TEXT_LIMITS)


def build_silver_rules(ignore_case: bool = False) -> list[Rule]:
    """Build the silver validation rules, which are evaluated on untrimmed values.

    The last two reject order lines whose derived columns would overflow: a rounded profit margin
    that exceeds decimal(9,4), or a shipping delay that exceeds a smallint.
    """
    return [
        not_null("not_null", (name for name in ORDER_COLUMNS if name != "postal_code")),
        Rule("ship_after_order", "ship_date >= order_date"),
        one_of("known_ship_mode", "ship_mode", SHIP_MODES, ignore_case),
        one_of("known_segment", "segment", SEGMENTS, ignore_case),
        one_of("known_category", "category", CATEGORIES, ignore_case),
        greater_than("positive_sales", "sales", 0),
        greater_than("positive_quantity", "quantity", 0),
        in_range("discount_range", "discount", 0, 1),
        Rule("margin_fits", "sales = 0 OR abs(profit) < 99999.99995 * abs(sales)"),
        Rule("delay_fits", "datediff(ship_date, order_date) <= 32767"),
    ]


def build_silver_constraints(ignore_case: bool = False) -> Constraints:
    """Build the constraints enforced on the silver table."""
    return Constraints("row_id", (TEXT_LENGTH, *build_silver_rules(ignore_case)))


def is_valid(ignore_case: bool = False) -> Column:
    """Return a predicate that is true for rows passing the silver validation rules."""
    return passes_rules(build_silver_rules(ignore_case))


def latest_versions(history: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the version with the highest ``bronze_id`` for each order line, valid or not.

    All input columns are shuffled, so select only the required ones first.
    """
    return latest_per_key(history, ["row_id"], "bronze_id", *aggregates)


def trim_text(lines: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from any order line text columns present."""
    return lines.withColumns(
        trim_columns(name for name in lines.columns if name in TEXT_COLUMNS)
    )


def enrich_sales(lines: DataFrame) -> DataFrame:
    """Add silver's derived columns."""
    return lines.withColumns(
        {
            "profit_margin": ratio("profit", "sales", precision=9, scale=4),
            "order_year": F.year("order_date").try_cast("smallint"),
            "order_month": F.month("order_date").cast("tinyint"),
            "shipping_delay_days": F.datediff("ship_date", "order_date").try_cast(
                "smallint"
            ),
            "is_loss_making": F.col("profit") < 0,
        }
    )


def cleanse(versions: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Filter to valid versions, then trim and enrich them.

    Apply this after ``latest_versions``: an invalid correction must remove its order line rather
    than fall back to an older version.
    """
    return enrich_sales(trim_text(versions.filter(is_valid(ignore_case))))
