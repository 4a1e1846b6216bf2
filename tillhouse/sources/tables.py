"""Catalog tables backed by plain Parquet, updated with the write-audit-publish pattern.

Each write is staged in a new folder, ``write=<n>``, and validated against the table's constraints.
Publishing adds a commit marker, whose manifest maps each partition to the write that holds it, and
updates the catalog locations. As a result, a failed job leaves the table unchanged, a job can read
the table it overwrites, and a session with an empty catalog can recover the table from the latest
marker alone.

Each table supports one writer at a time. Files are never deleted: see ``retired_folders``.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import sql_literal
from tillhouse.operators.rules import Constraints
from tillhouse.schema import Schema, to_ddl
from tillhouse.sources.folders import Folder

Manifest = dict[int | None, int]
"""Maps each partition value to its write ID. An unpartitioned table has the single key ``None``."""

_WRITE = "write"
_PUBLISHED_MARKER = "_PUBLISHED"
_PUBLISHED_SETS_DIR = "_published_sets"
_LAST_WRITE_PROPERTY = "tillhouse.last_write"


class Table:
    """An external Parquet table, optionally partitioned by one non-null integer column.

    With ``sort_by``, each write rebalances a partition's rows into a small number of files, sorted
    by that column. The constructor creates the table if it is not in the catalog, and syncs the
    catalog with the latest published write.
    """

    def __init__(
        self,
        name: str,
        folder: Folder,
        schema: Schema,
        partition_by: str | None = None,
        sort_by: str | None = None,
        constraints: Constraints | None = None,
    ) -> None:
        self.spark = folder.spark
        self.name = name
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.constraints = constraints
        if not self.spark.catalog.tableExists(name):
            self._create()
        self._update_catalog()

    def under(self, constraints: Constraints) -> Table:
        """Return a handle to the same table that enforces the given constraints instead."""
        table = copy.copy(self)
        table.constraints = constraints
        return table

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self._contents())

    def last_write(self) -> int:
        """Return the ID of the latest published write, which changes whenever the table does."""
        return _read_latest_manifest(self.folder)[0]

    def partitions(self) -> dict[int, Folder]:
        """Return the folder of each non-empty partition, in ascending partition order."""
        entries = sorted(self._contents().items()) if self.partition_by else []
        return {value: self._location(value, write_id) for value, write_id in entries}

    def replace(self, df: DataFrame, partitions: Collection[int] | None = None) -> None:
        """Overwrite the whole table, or only the given partitions."""
        self.draft(df, partitions).publish()

    def append(self, df: DataFrame) -> DataFrame:
        """Atomically append the rows as the next sequential partition and return them as stored."""
        pending = self.draft_next(df)
        pending.publish()
        return pending.read()

    def draft_next(self, df: DataFrame) -> Draft:
        """Stage the rows as the next sequential partition, without publishing them."""
        next_partition = max(self._contents(), default=0) + 1
        return self.draft(
            df.withColumn(self.partition_by, F.lit(next_partition)), [next_partition]
        )

    def draft(self, df: DataFrame, partitions: Collection[int] | None = None) -> Draft:
        """Stage an overwrite of the table, or of the given partitions, without publishing it.

        Raises ``ConstraintViolation`` if the rows, as stored, violate a rule or have duplicate
        keys, either among themselves or against the retained partitions.
        """
        write_id = max(self.folder.numbered(_WRITE), default=0) + 1
        folder = self._location(None, write_id)
        df = df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.schema.items()
            )
        )
        if self.sort_by:
            rebalanced = df.hint("rebalance", self.partition_by)
            df = rebalanced.sortWithinPartitions(self.partition_by, self.sort_by)
        df.write.parquet(folder.path, partitionBy=self.partition_by)

        partition_values = (
            folder.numbered(self.partition_by) if self.partition_by else [None]
        )
        written = dict.fromkeys(partition_values, write_id)
        retained = {}
        if self.partition_by and partitions is not None:
            if unexpected := written.keys() - partitions:
                raise ValueError(
                    f"Rows for {self.name} fall in other partitions: {sorted(unexpected)}"
                )
            retained = {
                value: prior_id
                for value, prior_id in self._contents().items()
                if value not in partitions
            }
        checked_rows = self.constraints and self.constraints.enforce(
            self._scan(written), self._scan(retained) if retained else None
        )
        return Draft(self, folder, written, retained, checked_rows)

    def _create(self) -> None:
        empty_folder = self.folder / "empty"
        empty_folder.create()
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({to_ddl(self.schema)}) USING parquet {partition_clause}"
            f" {location_sql(empty_folder)} {_last_write_sql(self._location(None, 0))}"
        )

    def _update_catalog(self) -> None:
        """Sync the catalog with the latest published write if it is out of date."""
        catalog_write = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        ).get(_LAST_WRITE_PROPERTY)
        if not (catalog_write or "").startswith(f"{self.folder.path}/"):
            raise ValueError(
                f"{self.name} already exists, and not in {self.folder.path}"
            )
        latest_write_id, manifest = _read_latest_manifest(self.folder)
        if latest_write_id != (catalog_write := int(catalog_write.rpartition("=")[2])):
            changes = self._catalog_changes(manifest, catalog_write)
            for change in (
                *changes,
                f"SET {_last_write_sql(self._location(None, latest_write_id))}",
            ):
                self.spark.sql(f"ALTER TABLE {self.name} {change}")

    def _catalog_changes(self, manifest: Manifest, catalog_write_id: int) -> list[str]:
        if not self.partition_by:
            return [f"SET {location_sql(self._location(None, manifest[None]))}"]
        catalog_partitions = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        changes, additions = [], []
        for value, write_id in manifest.items():
            partition = f"{self.partition_by}={value}"
            location = self._location(value, write_id)
            if partition not in catalog_partitions:
                additions.append(f"PARTITION ({partition}) {location_sql(location)}")
            elif write_id > catalog_write_id:
                changes.append(f"PARTITION ({partition}) SET {location_sql(location)}")
            catalog_partitions.discard(partition)
        if additions:
            changes.append(f"ADD {' '.join(additions)}")
        if catalog_partitions:
            changes.append(
                f"DROP {', '.join(f'PARTITION ({stale})' for stale in catalog_partitions)}"
            )
        return changes

    def _contents(self) -> Manifest:
        return _read_latest_manifest(self.folder)[1]

    def _location(self, partition_value: int | None, write_id: int) -> Folder:
        folder = self.folder / f"{_WRITE}={write_id}"
        return (
            folder
            if partition_value is None
            else folder / f"{self.partition_by}={partition_value}"
        )

    def _scan(self, manifest: Manifest) -> DataFrame:
        if not manifest:
            null_columns = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.schema.items()
            )
            return self.spark.range(0).selectExpr(*null_columns).limit(0)
        paths = (
            self._location(value, write_id).path for value, write_id in manifest.items()
        )
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).selectExpr(*self.schema)


@dataclass(frozen=True)
class Draft:
    """A staged write that is not yet published. ``kept`` lists the existing partitions it retains.

    ``checked_rows`` is the number of staged rows, if the table has constraints.
    """

    table: Table
    folder: Folder
    written: Manifest
    kept: Manifest
    checked_rows: int | None

    def read(self) -> DataFrame:
        return self.table._scan(self.written)

    def whole_table(self) -> DataFrame:
        """Return the full table as it will be once this write is published."""
        return self.table._scan(self.kept | self.written)

    def publish(self) -> None:
        self._mark(in_set=None)
        self.table._update_catalog()

    def _mark(self, in_set: str | None) -> None:
        marker = {"contents": list((self.kept | self.written).items()), "set": in_set}
        self.folder.write(_PUBLISHED_MARKER, json.dumps(marker).encode())


def publish_atomically(pending_writes: Sequence[Draft]) -> None:
    """Atomically publish writes to tables sharing a parent folder, via one final commit marker."""
    commit_id = uuid.uuid4().hex
    for pending in pending_writes:
        pending._mark(in_set=commit_id)
    (pending_writes[0].table.folder.parent / _PUBLISHED_SETS_DIR).write(commit_id, b"")
    for pending in pending_writes:
        pending.table._update_catalog()


def read_consistent_snapshot(tables: Sequence[Table]) -> list[DataFrame]:
    """Read a consistent snapshot of several tables, retrying if any is published mid-read."""
    while True:
        write_ids = [table.last_write() for table in tables]
        dfs = [table.read() for table in tables]
        if write_ids == [table.last_write() for table in tables]:
            return dfs


def retired_folders(table_folder: Folder) -> list[str]:
    """List the folders of a table that contain only superseded or abandoned data.

    They are safe to delete once no running job reads them. Writes newer than the latest published
    one may still be in progress and are excluded.
    """
    latest_write_id, manifest = _read_latest_manifest(table_folder)
    active_write_ids, retired = set(manifest.values()), []
    for write_id, write_folder in table_folder.numbered(_WRITE).items():
        if write_id in active_write_ids:
            partitions = {
                int(name.partition("=")[2]): name
                for name in write_folder.names()
                if "=" in name
            }
            retired += [
                write_folder / partitions[value]
                for value in partitions
                if manifest.get(value) != write_id
            ]
        elif write_id < latest_write_id:
            retired.append(write_folder)
    return sorted(folder.path for folder in retired)


def location_sql(folder: Folder) -> str:
    """Return the ``LOCATION`` clause for a namespace, table or partition."""
    return f"LOCATION {sql_literal(folder.path)}"


def _read_latest_manifest(table_folder: Folder) -> tuple[int, Manifest]:
    for write_id, write_folder in reversed(table_folder.numbered(_WRITE).items()):
        if write_folder.has(_PUBLISHED_MARKER):
            marker = json.loads(write_folder.read(_PUBLISHED_MARKER))
            if not marker["set"] or (table_folder.parent / _PUBLISHED_SETS_DIR).has(
                marker["set"]
            ):
                return write_id, dict(marker["contents"])
    return 0, {}


def _last_write_sql(write_folder: Folder) -> str:
    return (
        f"TBLPROPERTIES ('{_LAST_WRITE_PROPERTY}' = {sql_literal(write_folder.path)})"
    )
