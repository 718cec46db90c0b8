"""Key-based joins, deduplication and uniqueness checks. All key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null


class DuplicateKeyError(ValueError):
    """Raised when multiple rows share a key that must be unique."""


def _null_safe_join(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    other_keys = other_df.select(*key).toDF(*(f"_other_{name}" for name in key))
    return df.join(
        other_keys, [equal_null(name, f"_other_{name}") for name in key], how
    )


def semi_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `other_df`."""
    return _null_safe_join(df, other_df, key, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `other_df`."""
    return _null_safe_join(df, other_df, key, "left_anti")


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit within each task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by`."""
    return top_per_key(df, key, order_by, 1, "_place").drop("_place")


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row counts in `source_rows`."""
    return (
        df.groupBy(*key)
        .agg(count("*").alias("source_rows"))
        .filter(col("source_rows") > 1)
    )


def require_unique(df: DataFrame, key: Sequence[str], dataset_name: str) -> None:
    """Raise `DuplicateKeyError` reporting the first duplicate key in `df`, if there is one."""
    if duplicate := repeated_keys(df, key).orderBy(*key).first():
        raise DuplicateKeyError(
            f"{dataset_name} holds a key more than once: {duplicate.asDict()}"
        )
