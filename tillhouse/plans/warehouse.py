"""Warehouse namespaces and table definitions."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.execution import is_local, scratch_folder
from tillhouse.operators.rules import Constraints, not_null
from tillhouse.plans.cleansing import TEXT_LENGTH, build_silver_constraints
from tillhouse.schema import ENRICHED_LINE, LINE_VERSION, RAW_LINE, Schema
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import Table, location_sql, retired_folders

LAYERS = ("staging", "bronze", "silver", "gold", "audit")

_GENERATION = "generation"


@dataclass(frozen=True)
class TableSpec:
    """A table definition, which ``Warehouse.table`` resolves to a ``Table``."""

    layer: str
    name: str
    schema: Schema
    partition_by: str | None = None
    sort_by: str | None = None
    constraints: Constraints | None = None


STAGING = TableSpec("staging", "order_lines", RAW_LINE)
"""The latest delivery as raw strings."""

BRONZE = TableSpec(
    "bronze",
    "order_lines",
    {**LINE_VERSION, "batch_no": "int", "load_no": "int"},
    partition_by="load_no",
    constraints=Constraints(
        "bronze_id",
        (
            TEXT_LENGTH,
            not_null("not_null", ["bronze_id", "row_id", "bronze_load_date"]),
        ),
    ),
)
"""Typed, append-only history of all order line versions."""

SILVER = TableSpec(
    "silver",
    "order_lines",
    {**ENRICHED_LINE, "dwh_create_date": "timestamp_ntz", "month_key": "int"},
    partition_by="month_key",
    sort_by="row_id",
    constraints=build_silver_constraints(),
)
"""One valid, current row per order line, partitioned by order month."""


class Warehouse:
    """A warehouse with ``<name>_<layer>`` namespaces and files stored under ``root``.

    Initialisation creates missing objects and preserves existing ones. ``root`` defaults to a
    folder in ``spark.sql.warehouse.dir``, which must be shared storage on a cluster. With
    ``reset``, all tables and views are dropped and the warehouse starts empty in a new generation
    folder; the previous generation's files are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str | None = None,
        reset: bool = False,
    ) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"A warehouse name must be in snake_case, unlike {name!r}")
        self.spark = spark
        self.name = name
        self.root = root or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}"
        self._tables: dict[str, Table] = {}

        self._home = Folder(spark, self.root).qualified()
        if not root and self._home.path.startswith("file:") and not is_local(spark):
            raise ValueError(
                f"{self.root} is local to one machine; give a root that all share"
            )
        for namespace in map(self.namespace, LAYERS):
            location = location_sql(self._home / "namespaces" / namespace)
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} {location}")
        if reset:
            self._drop_catalog_entries()

        latest = max(self._home.numbered(_GENERATION), default=0)
        generation = latest + 1 if reset or not latest else latest
        self.folder = self._home / f"{_GENERATION}={generation}"
        self.folder.create()

    def namespace(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, creating it empty on first use."""
        name = self._catalog_name(spec)
        if name not in self._tables:
            folder = self.folder / spec.layer / spec.name
            self._tables[name] = Table(
                name,
                folder,
                spec.schema,
                spec.partition_by,
                spec.sort_by,
                spec.constraints,
            )
        return self._tables[name]

    def recreate(self, spec: TableSpec) -> Table:
        """Drop a table and recreate it empty, for example after a schema change."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name(spec)}")
        self._tables.pop(self._catalog_name(spec), None)
        table = self.table(spec)
        table.replace(table.read().limit(0))
        return table

    def create_layer_tables(self) -> None:
        """Register the staging, bronze and silver tables in the catalog before the first load."""
        for spec in (STAGING, BRONZE, SILVER):
            self.table(spec)

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored beside its tables and reset with them."""
        return (self.folder / "streams" / stream_name).path

    def retired_folders(self) -> list[str]:
        """List the folders no longer referenced by any table. They must be deleted manually."""
        generations = self._home.numbered(_GENERATION).values()
        retired_paths = [folder.path for folder in list(generations)[:-1]]
        for layer in LAYERS:
            for table_name in (self.folder / layer).names():
                retired_paths += retired_folders(self.folder / layer / table_name)
        return retired_paths

    def _catalog_name(self, spec: TableSpec) -> str:
        return f"{self.namespace(spec.layer)}.{spec.name}"

    def _drop_catalog_entries(self) -> None:
        for namespace in map(self.namespace, reversed(LAYERS)):
            for entry in self.spark.catalog.listTables(namespace):
                if not entry.isTemporary:
                    object_type = "VIEW" if entry.tableType == "VIEW" else "TABLE"
                    self.spark.sql(f"DROP {object_type} {namespace}.{entry.name}")


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty, temporary warehouse.

    Its namespaces are dropped from the catalog on exit. DataFrames from ``Table.read`` remain
    usable because the files persist for the lifetime of the application.
    """
    name = f"scratch_{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, name, scratch_folder(spark, "warehouse"))
    try:
        yield warehouse
    finally:
        for layer in LAYERS:
            spark.sql(f"DROP DATABASE {warehouse.namespace(layer)} CASCADE")
