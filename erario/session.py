"""SparkSession configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    # A sum that overflows must fail the job instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables have only a few year partitions, so a task can write them all without sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Medians span a few hundred groups, above the default threshold for sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most stages. These three settings let codegen compile each once per process.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Covers ten years of monthly data and quarantine partitions. Above this, Spark falls back to sorting.
_MAX_OPEN_FILES = 256

# Maps each session to (number of active ``unsorted_writes`` blocks, original setting value).
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("erario").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily let write tasks keep one file open per output partition, in any session.

    By default, a task first sorts its rows by partition, buffering or spilling many times its input
    size. Contexts may overlap; the last one to exit restores the session's original setting.
    """
    with _active_writes_lock:
        ref_count, original_limit = _active_writes.get(spark) or (
            0,
            spark.conf.get(OPEN_FILES_SETTING),
        )
        spark.conf.set(OPEN_FILES_SETTING, max(int(original_limit), _MAX_OPEN_FILES))
        _active_writes[spark] = ref_count + 1, original_limit
    try:
        yield
    finally:
        with _active_writes_lock:
            ref_count, original_limit = _active_writes.pop(spark)
            if ref_count > 1:
                _active_writes[spark] = ref_count - 1, original_limit
            else:
                spark.conf.set(OPEN_FILES_SETTING, original_limit)


class ActionThreadPool(ThreadPoolExecutor):
    """Thread pool that runs Spark actions concurrently so small jobs don't leave executors idle."""

    def __init__(self, spark: SparkSession, threads: int | None = None):
        super().__init__(threads)
        self._spark = spark

    def start(self, action: Callable[[], T]) -> Future[T]:
        """Submit an action that inherits the calling thread's job group and tags."""
        return self.submit(inheritable_thread_target(self._spark)(action))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently and return their results in input order.

    Any exception is raised only after all actions have finished.
    """
    with ActionThreadPool(spark) as pool:
        futures = [pool.start(action) for action in actions]
    return [future.result() for future in futures]
