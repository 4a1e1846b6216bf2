"""Order line schemas for each layer. Schemas are declared explicitly, never inferred."""

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in column order."""

ORDER_LINE: Schema = {
    "row_id": "bigint",
    "order_id": "string",
    "order_date": "date",
    "ship_date": "date",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "int",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": "decimal(18,4)",
    "quantity": "int",
    "discount": "decimal(5,2)",
    "profit": "decimal(18,4)",
}

# Maximum length of each text column in code points, from bronze onwards.
TEXT_LIMITS: Mapping[str, int] = {
    "order_id": 20,
    "ship_mode": 50,
    "customer_id": 20,
    "customer_name": 200,
    "segment": 50,
    "country": 100,
    "city": 100,
    "state": 100,
    "region": 50,
    "product_id": 30,
    "category": 50,
    "sub_category": 50,
    "product_name": 500,
}

ORDER_COLUMNS = tuple(ORDER_LINE)
TEXT_COLUMNS = tuple(TEXT_LIMITS)

RAW_LINE: Schema = dict.fromkeys(ORDER_LINE, "string")

LINE_VERSION: Schema = {
    "bronze_id": "bigint",
    **ORDER_LINE,
    "bronze_load_date": "timestamp_ntz",
}

ENRICHED_LINE: Schema = {
    **ORDER_LINE,
    "profit_margin": "decimal(9,4)",
    "order_year": "smallint",
    "order_month": "tinyint",
    "shipping_delay_days": "smallint",
    "is_loss_making": "boolean",
}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
