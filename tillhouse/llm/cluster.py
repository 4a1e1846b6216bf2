"""Cluster support for Python tasks: package distribution and shared storage access."""

import ctypes
import io
import re
import sys
import threading
import zipfile
from collections.abc import Callable
from contextvars import Context
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tillhouse.execution import scratch_folder, scratch_scope, snapshot
from tillhouse.llm.batches import BATCH_BYTES, Batches
from tillhouse.session import overridden
from tillhouse.sources.folders import Folder

_PACKAGE_DIR = Path(__file__).parents[1]
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with this package shipped to executors, limiting memory overhead.

    By default Spark sends 10,000 rows per batch, and each batch is copied several times in transit.
    If the session has no byte limit for Arrow batches, one is set and remains in effect afterwards.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and clean up its shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return snapshot(df)


def run_and_checkpoint(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job, checkpoint its result to the shared directory and delete its intermediate data."""
    path = f"{scratch_folder(spark, 'result')}/rows"
    with scratch_scope():
        result_df = job()
        with overridden(spark, _SHUFFLE_CLEANUP_CONF):
            result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Spark path to a PyArrow filesystem and path for use in Python tasks."""
    if uri.startswith("file:"):
        return FileSystem.from_uri(re.sub("^file:/+", "/", uri))
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def create_mounted_scratch_dir(spark: SparkSession, label: str) -> str | None:
    """Create a shared directory and return its local path, or None if it is not locally mounted."""
    uri = Folder(spark, scratch_folder(spark, label)).qualified().path
    return resolve_filesystem(uri)[1] if uri.startswith("file:") else None


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, unless it was loaded from an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        # Executors added later also fetch the zip, so it must outlive the caller's scratch scope.
        archive_dir = Folder(
            spark, Context().run(scratch_folder, spark, "code")
        ).qualified()
        archive_dir.write("tillhouse-tasks.zip", zip_buffer.getvalue())
        sc.addPyFile(f"{archive_dir.path}/tillhouse-tasks.zip")
        _shipped_app_ids.add(sc.applicationId)


def _release_memory() -> None:
    """Return freed memory to the OS, as reused workers retain Arrow's and NumPy's peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
