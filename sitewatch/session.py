"""Spark session setup, the shared working folder, and job execution helpers."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sitewatch.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_UNITS_PER_TASK = 32

_folder_lock = threading.Lock()
_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("sitewatch")
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


def clone_session(spark: SparkSession, overrides: dict[str, str | int]) -> SparkSession:
    """Clone ``spark`` with config overrides, leaving the original session unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level configs cannot be set here, but already apply to every session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            folder = _get_temp_folder()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="sitewatch-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they survive executor loss.

    Parquet gives downstream plans column pruning and accurate size statistics. A checkpoint
    would keep the upstream plan's size estimate, which compounds with each join in a loop.
    The output is deleted when the enclosing ``scratch_scope`` exits, or else at application exit.
    """
    spark = rows.sparkSession
    folder = new_shared_path(spark, "rows")
    rows.write.parquet(folder)
    filesystem.remove_at_exit(spark, folder)
    _scoped_folders.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(filesystem.literal(folder))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's ``materialize`` output on exit. Required for long-running streams."""
    scratch_folders = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            filesystem.remove_scratch_folder(spark, folder)


def materialize_counted(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those that match the SQL ``condition``."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.filter(condition).count()


def scanned_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def task_count(spark: SparkSession, total_work: float, per_task: float) -> int:
    """Choose a task count for a stage whose cost is not captured by AQE's byte-based sizing.

    ``per_task`` is the minimum work that justifies a task. Once every core has a task, task size
    grows up to a fixed multiple of that minimum, after which the count scales with the work.
    """
    units = int(total_work // per_task) + 1
    cores = spark.sparkContext.defaultParallelism
    return max(min(units, cores), units // MAX_UNITS_PER_TASK)


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently. Wait for all, then raise the first failure, if any."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
    return [future.result() for future in futures]
