"""Run several operations after a single shuffle by partitioning on a group key, such as store.

Rows within a group are similar, so they compress well and reference few distinct keys.
Skewed groups, which are too large for one task, skip this partitioning and are shuffled per operation.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tillhouse.operators.lookup import (
    SPLITS_PER_PARTITION,
    LookupTable,
    collect_hot_buckets,
    key_bucket,
    lookup_all,
)
from tillhouse.operators.sizes import is_small_input, shuffle_partitions
from tillhouse.session import with_settings

# Lets a join reuse an existing partitioning on a subset of its join keys.
_COPARTITION_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def find_skewed_group_buckets(rows: DataFrame, group: Sequence[str]) -> list[int]:
    """Return the hash buckets of groups that would fill more than half of an average shuffle partition."""
    return [
        bucket
        for bucket, splits in collect_hot_buckets(rows, group)
        if 2 * splits > SPLITS_PER_PARTITION
    ]


def apply_per_group(
    rows: DataFrame, group: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to `rows`. The transform must process each group independently."""
    if rows.isStreaming or is_small_input(rows):
        return transform(rows)
    skewed_buckets = find_skewed_group_buckets(rows, group)
    if not skewed_buckets:
        return transform(rows.repartition(*group))
    is_skewed = key_bucket(rows, rows, group).isin(skewed_buckets)
    return transform(rows.filter(~is_skewed).repartition(*group)).unionByName(
        transform(rows.filter(is_skewed))
    )


@contextmanager
def lookup_per_group(
    rows: DataFrame, tables: Sequence[LookupTable], group: str
) -> Iterator[DataFrame]:
    """Yield the same result as `lookup_all`, shuffling `rows` once regardless of how many tables are large.

    Each task receives one copy of the lookup rows its groups reference. `rows` is scanned several times, a few
    columns at a time, so it should be materialized. Evaluate the result inside the `with` block to avoid the
    extra shuffles.
    """
    small_flags = [table.are_few() for table in tables]
    if all(small_flags):
        yield lookup_all(rows, tables)
        return
    small_tables = [table for table, is_small in zip(tables, small_flags) if is_small]
    large_tables = [
        (t.table.dropna(subset=list(t.key)), t.key)
        for t, is_small in zip(tables, small_flags)
        if not is_small
    ]
    dfs_with_group = [rows, *(table for table, key in large_tables if group in key)]
    skewed_buckets = find_skewed_group_buckets(
        reduce(DataFrame.union, (df.select(group) for df in dfs_with_group)), [group]
    )
    num_partitions = shuffle_partitions(rows)

    def assign_partition_ids(df: DataFrame) -> DataFrame:
        bucket = key_bucket(df, rows, [group])
        return df.filter(~bucket.isin(skewed_buckets)).withColumn(
            "_group", pmod(F.hash(bucket), lit(num_partitions))
        )

    joined = assign_partition_ids(rows).repartitionById(num_partitions, "_group")
    for table, key in large_tables:
        if group in key:
            lookup_df = assign_partition_ids(table)
        else:
            lookup_df = (
                assign_partition_ids(rows)
                .select("_group", *key)
                .distinct()
                .join(table.hint("merge"), list(key))
            )
        joined = joined.join(
            lookup_df.repartitionById(num_partitions, "_group").hint("shuffle_hash"),
            ["_group", *key],
            "left",
        )
    joined = joined.drop("_group")
    if skewed_buckets:
        joined = joined.unionByName(
            lookup_all(
                rows.filter(key_bucket(rows, rows, [group]).isin(skewed_buckets)),
                large_tables,
            )
        )
    lookup_columns = (
        name
        for table in tables
        for name in table.table.columns
        if name not in table.key
    )
    with with_settings(rows.sparkSession, _COPARTITION_JOIN_SETTINGS):
        yield lookup_all(joined, small_tables).select(*rows.columns, *lookup_columns)
