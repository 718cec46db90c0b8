"""Scale a query's parallelism to its transaction volume in a session that was not tuned for it."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.sizes import task_settings
from tillhouse.session import with_settings
from tillhouse.sources.parquet import ParquetSource
from tillhouse.storage.scratch import materialize_if_shuffled


def with_bounded_tasks(
    query: Callable[[SparkSession, str], DataFrame],
) -> Callable[[SparkSession, str], DataFrame]:
    """Wrap `query` so that more transaction data produces more tasks rather than larger ones.

    The session config is restored on return, so a result that still needs a shuffle is materialized first.
    """

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        settings = task_settings(
            spark, ParquetSource(spark, data_dir).transaction_bytes()
        )
        if not settings:
            return query(spark, data_dir)
        with with_settings(spark, settings):
            return materialize_if_shuffled(query(spark, data_dir))

    return wrapper
