"""Session set-up, scratch space that survives the loss of an executor, and concurrent steps."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job here. Results never depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Ids, names and payloads take far less space with this than with Spark's default.
COMPACT_CODEC = "zstd"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# What the innermost ``scratch_scope`` has to remove when it ends.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Without ``master``, spark-submit decides."""
    builder = SparkSession.builder.appName("footfall").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster has to name one,
    because a folder on a single machine would be invisible to the others.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="footfall-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """The path of a new, unused folder inside the shared folder."""
    return f"{get_shared_folder(spark)}/footfall/{purpose}-{uuid.uuid4().hex}"


def estimate_task_count(rows: DataFrame, rows_per_task: int) -> int:
    """How many tasks keep all cores busy and take about ``rows_per_task`` of the stored ``rows`` at most."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-rows.count() // rows_per_task),
    )


def materialize(df: DataFrame, purpose: str, compact: bool = False) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and continue from there.

    This cuts the lineage like a checkpoint. Later steps can also prune columns, and Spark chooses
    their join strategies from the table's real size. The table lasts until the end of the
    surrounding ``scratch_scope``; outside of one it stays, as a lazy result may still read it.
    A ``compact`` one takes more time to write and less space, which pays for rows with payloads.
    """
    return _write_and_reload(df, purpose, _cleanup_stack.get(), compact)


def _write_and_reload(
    df: DataFrame, purpose: str, removals: ExitStack | None, compact: bool = False
) -> DataFrame:
    spark = df.sparkSession
    folder = new_folder_path(spark, purpose)
    if removals is not None:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        removals.callback(
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete, path, True
        )
    writer = df.write.option("compression", COMPACT_CODEC) if compact else df.write
    writer.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove, at the end of a block or a decorated job, the tables that ``materialized`` made within it."""
    with ExitStack() as removals:
        removals.callback(_cleanup_stack.reset, _cleanup_stack.set(removals))
        yield


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame run at once and leave nothing on disk but its materialized result.

    Its scratch tables go when it returns, and the shuffle files of each query when that ends, so a
    chain of such steps needs the disk of its largest step and not that of all of them.
    """

    @wraps(step)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer = _cleanup_stack.get()
        with scratch_scope(), setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            return _write_and_reload(
                step(rows, *args, **kwargs), step.__name__.strip("_"), outer
            )

    return run


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a session setting for a block. Other threads see it too, so it must be one that no result depends on."""
    with ExitStack() as undo:
        # Of overlapping blocks only the one that made the change takes it back, so the original value returns.
        if (before := spark.conf.get(key)) != value:
            spark.conf.set(key, value)
            undo.callback(spark.conf.set, key, before)
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that don't depend on each other at the same time, and return their results.

    A small write then doesn't leave the cluster idle. A failure is raised once all steps have ended.
    """
    with ThreadPoolExecutor(len(steps)) as threads:
        running = [
            threads.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [step.result() for step in running]
