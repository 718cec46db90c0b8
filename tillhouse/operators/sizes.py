"""DataFrame and shuffle size estimates derived from the query plan, without executing it."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import TASK_BYTES, TASK_SIZES

# Rows are up to this many times larger in a shuffle than in their source files.
SHUFFLE_GROWTH = 4
MAX_PARTITIONS = 2**14
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def fits_broadcast(df: DataFrame, headroom: int = 1) -> bool:
    """Whether Spark's size estimate for `rows` is within `headroom` times `spark.sql.autoBroadcastJoinThreshold`.

    The estimate starts from the size of the files that `rows` is read from and takes no credit for
    filters or aggregation, so it grows with the data.
    """
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        estimated_bytes
        <= headroom * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def input_bytes(df: DataFrame) -> int:
    """Return the stored size, in bytes, of the largest source table of `df`."""
    tables = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(tables.apply(index).stats().sizeInBytes()) for index in range(tables.size())
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether every source table of `df` could be broadcast, in which case an extra pass is not worth its cost."""
    return input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_known_empty(df: DataFrame) -> bool:
    """Return whether the optimized plan proves that `df` is empty, for example after an always-false filter."""
    max_rows = df._jdf.queryExecution().optimizedPlan().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0


def requires_shuffle(df: DataFrame) -> bool:
    """Return whether computing `df` involves a shuffle, making it better to materialize than to recompute."""
    return bool(
        re.search(r"\bExchange ", df._jdf.queryExecution().executedPlan().toString())
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for `df`."""
    return df.sparkSession._jconf.numShufflePartitions()


def task_settings(spark: SparkSession, stored_bytes: int) -> dict[str, str]:
    """Return Spark settings that bound the data per task for `stored_bytes` of input. Stricter session settings are kept."""
    if stored_bytes <= TASK_BYTES:
        return {}
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        name: str(TASK_BYTES)
        for name in TASK_SIZES
        if to_bytes(spark.conf.get(name)) > TASK_BYTES
    }
    partitions = min(SHUFFLE_GROWTH * stored_bytes // TASK_BYTES, MAX_PARTITIONS)
    if partitions > spark._jconf.numShufflePartitions():
        settings[_INITIAL_PARTITIONS_KEY] = str(partitions)
    return settings
