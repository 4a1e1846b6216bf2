"""Parquet datasets that the named queries read from a data directory as ``<name>.parquet``.

Each holds the input of one layer, so that the layer can be run or inspected in isolation.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import LINE_VERSION, ORDER_LINE, RAW_LINE, Schema, to_ddl
from tillhouse.star.model import CUSTOMER, LOCATION, PRODUCT, dimension_schema


@dataclass(frozen=True)
class Dataset:
    name: str
    schema: Schema

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(to_ddl(self.schema)).parquet(
            f"{data_dir}/{self.name}.parquet"
        )


EXTRACT_LINES = Dataset(
    "extract_lines", {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
)
"""The physical lines of one CSV extract."""

STAGED_ORDERS = Dataset("staged_orders", {"batch_no": "int", **RAW_LINE})
"""Successive batches loaded into the staging table."""

ORDER_HISTORY = Dataset("order_history", LINE_VERSION)
"""Bronze history containing every version of every order line."""

ORDER_LINES = Dataset("order_lines", ORDER_LINE)
"""Valid order lines, one per ``row_id``: silver without its derived columns."""

STORED_DIMENSIONS = {
    CUSTOMER: Dataset("stored_customers", dimension_schema(CUSTOMER)),
    PRODUCT: Dataset("stored_products", dimension_schema(PRODUCT)),
    LOCATION: Dataset("stored_locations", dimension_schema(LOCATION)),
}
"""Dimension tables with surrogate keys assigned by previous loads."""
