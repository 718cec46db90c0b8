"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

PARALLEL_JOBS = 8

# A transaction line takes about 10 bytes on disk and 20 times that in memory. With Spark's default
# partition sizes, each task gets millions of lines and spills on every sort and aggregation.
TASK_BYTES = 16 * 2**20
TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Performance tuning only: every job produces the same result with Spark's defaults.
TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **dict.fromkeys(TASK_SIZES, str(TASK_BYTES)),
}

# Maps (session, config key) to the original value and a reference count of active overrides.
_active_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**TUNING, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring each when the last context that overrides it exits."""
    with _overrides_lock:
        for name, value in settings.items():
            original, ref_count = _active_overrides.get((spark, name)) or (
                spark.conf.get(name, None),
                0,
            )
            spark.conf.set(name, value)
            _active_overrides[spark, name] = original, ref_count + 1
    try:
        yield
    finally:
        with _overrides_lock:
            for name in settings:
                original, ref_count = _active_overrides.pop((spark, name))
                if ref_count > 1:
                    _active_overrides[spark, name] = original, ref_count - 1
                elif original is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run `jobs` concurrently and return their results. A failure is raised only after all jobs finish."""
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        futures = [pool.submit(job) for job in jobs]
    return [future.result() for future in futures]
