"""Fault-tolerant materialization of intermediate results and concurrent job submission.

Data is stored under ``spark.checkpoint.dir``, which all nodes share, so it survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in single-process local mode, where all tasks share a disk."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared directory, deleted when its ``scratch_scope`` or the application exits."""
    scratch_dir = (
        Folder(spark, get_shared_dir(spark)) / f"tillhouse-{label}-{uuid.uuid4().hex}"
    )
    cleanup = scratch_dir.create_temporary()
    if stack := _cleanup_stack.get():
        stack.callback(cleanup)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories and checkpoints made in the block or decorated function.

    Intended for jobs that write their results to tables and do not return a DataFrame.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, computing them once and preserving partitioning and order."""
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if stack := _cleanup_stack.get():
        stack.callback(_remove_checkpoint, checkpointed_df)
    return checkpointed_df


def materialize_and_sum(rows: DataFrame, value_expr: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` if needed and sum an integer SQL expression in the same pass.

    Re-executed tasks may be double-counted, so the total is an upper bound.
    """
    total = F.expr(f"coalesce(sum({value_expr}), 0) AS total")
    if _is_materialized(rows):
        return rows, rows.agg(total).first()[0]
    observed_df = rows.observe("pinned", total)
    checkpointed_df = materialize(observed_df)
    return checkpointed_df, observed_df._jdf.queryExecution().observedMetrics().apply(
        "pinned"
    ).getLong(0)


def snapshot(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in a scratch directory and read them back.

    More expensive than ``materialize``, but worthwhile for wide rows: later reads benefit from
    column pruning, and the optimizer has accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'snapshot')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently[Result](
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that none waits on another's straggler tasks."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def _is_materialized(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a checkpoint or a deterministic projection of one."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project" and plan.deterministic():
        plan = plan.child()
    return plan.nodeName() == "LogicalRDD" and plan.rdd().isCheckpointed()


def _remove_checkpoint(pinned: DataFrame) -> None:
    """Delete a checkpoint immediately. Spark's own cleanup is opt-in and runs much later."""
    cleaner = pinned.sparkSession.sparkContext._jsc.sc().cleaner()
    if cleaner.isDefined():
        cleaner.get().doCleanCheckpoint(
            pinned._jdf.queryExecution().analyzed().rdd().id()
        )
