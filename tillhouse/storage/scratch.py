"""Shared scratch space for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.sizes import requires_shuffle
from tillhouse.storage.location import Location


def _scratch_root(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = sc.getCheckpointDir()
    return Location(spark, root).qualified()


def _round_trip_parquet(rows: DataFrame, location: Location) -> DataFrame:
    rows.write.parquet(location.uri, mode="append")
    return location.spark.read.schema(rows.schema).parquet(location.uri)


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return _scratch_root(spark).make_temporary_folder(f"tillhouse_{label}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage and, unlike caching, gives downstream steps column pruning and accurate size statistics.
    """
    return _round_trip_parquet(rows, scratch_folder(rows.sparkSession, "step"))


def materialize_if_shuffled(rows: DataFrame) -> DataFrame:
    """Materialize `rows` if its plan requires a shuffle, so that reusing it does not repeat the shuffle."""
    return materialize(rows) if requires_shuffle(rows) else rows


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table on context exit so long-running streams don't leak storage."""
    with _scratch_root(rows.sparkSession).working_folder("tillhouse_step") as temp_dir:
        yield _round_trip_parquet(rows, temp_dir)


@contextmanager
def successive_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for iterative jobs that stages a DataFrame via `staged`, then deletes the previous one."""
    with ExitStack() as stack:

        def stage_next(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(staged(rows))

        yield stage_next
