"""Dimension and fact definitions for the sales star schema."""

from collections.abc import Iterable

from tillhouse.functions.calendar import date_key_sql
from tillhouse.operators.dimensions import Dimension
from tillhouse.schema import ENRICHED_LINE, ORDER_LINE, Schema

CUSTOMER = Dimension("customer", ("customer_id",), ("customer_name", "segment"))
PRODUCT = Dimension(
    "product", ("product_id",), ("category", "sub_category", "product_name")
)
LOCATION = Dimension(
    "location",
    ("country", "state", "city", "postal_code"),
    ("region",),
    nullable=("postal_code",),
)
DIMENSIONS = (CUSTOMER, PRODUCT, LOCATION)

_MEASURES = (
    "sales",
    "quantity",
    "discount",
    "profit",
    "profit_margin",
    "shipping_delay_days",
    "is_loss_making",
)

FACT_SALES: Schema = {
    "sales_key": "bigint",
    "order_number": "string",
    "ship_mode": "string",
    **{dimension.key: "bigint" for dimension in DIMENSIONS},
    "order_date_key": "int",
    "ship_date_key": "int",
    **{name: ENRICHED_LINE[name] for name in _MEASURES},
}

DIM_DATE: Schema = {
    "date_key": "int",
    "full_date": "date",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "month_name": "string",
    "day": "int",
    "day_name": "string",
    "is_weekend": "int",
}

_FACT_COLUMN_MAPPING = {
    "sales_key": "row_id",
    "order_number": "order_id",
    "order_date_key": date_key_sql("order_date"),
    "ship_date_key": date_key_sql("ship_date"),
}


def dimension_schema(dimension: Dimension) -> Schema:
    """Return a dimension's schema: the surrogate key, then attributes typed per ``ORDER_LINE``."""
    return {
        dimension.key: "bigint",
        **{name: ORDER_LINE[name] for name in dimension.attributes},
    }


def fact_columns_sql(columns: Iterable[str] = FACT_SALES) -> list[str]:
    """Return SQL expressions that select the fact columns from silver lines with surrogate keys."""
    return [f"{_FACT_COLUMN_MAPPING.get(name, name)} AS {name}" for name in columns]
