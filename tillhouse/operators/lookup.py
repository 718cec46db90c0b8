"""Lookup joins that handle skewed join keys by broadcasting or salting."""

import json
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillhouse.operators.sizes import fits_broadcast, shuffle_partitions
from tillhouse.storage.scratch import materialize_if_shuffled

# A hot key's rows are divided into splits, sized so that this many fill an average shuffle partition.
SPLITS_PER_PARTITION = 4
# Number of hash buckets per split used to count keys. This limits the lookup rows that are replicated
# for falling in a hot bucket to roughly a sixteenth of the lookup table.
BUCKETS_PER_SPLIT = 16


class LookupTable(NamedTuple):
    """A lookup `table` and its join `key`. It is broadcast up to `headroom` times the session's broadcast threshold."""

    table: DataFrame
    key: Sequence[str]
    headroom: int = 1

    def are_few(self) -> bool:
        """Return whether the table is small enough to broadcast, avoiding a shuffle."""
        return fits_broadcast(self.table, self.headroom)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one or a few rows per key. Null keys never match.

    The lookup table is broadcast if it is small enough. Otherwise the hot keys in `df` are salted:
    their rows are distributed across tasks and the matching lookup rows are replicated to each task.
    Detecting hot keys takes a pass over `df`, unless `counts` provides the `count` of each frequent key.
    If computing `df` requires a shuffle, it is materialized for that pass to avoid recomputation.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(key), how)
    if counts is None:
        df = materialize_if_shuffled(df)
        hot_buckets = find_hot_buckets(df, key)
    else:
        hot_buckets = find_hot_buckets(counts, key, weight=col("count"))
    return _salted_join(df, lookup_df, list(key), how, hot_buckets)


def lookup_all(
    df: DataFrame,
    tables: Sequence[LookupTable | tuple[DataFrame, Sequence[str]]],
    proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join `df` to several `(lookup_df, key)` tables, using the same strategy as `lookup`.

    All hot keys are detected in one pass, over `proxy_df` if given: a cheaper input with a similar key distribution.
    """
    tables = [LookupTable(*table) for table in tables]
    broadcastable = [table.are_few() for table in tables]
    salted_keys = [
        table.key for table, is_small in zip(tables, broadcastable) if not is_small
    ]
    hot_buckets = (
        find_hot_buckets(df if proxy_df is None else proxy_df, *salted_keys)
        if salted_keys
        else None
    )
    for (lookup_df, key, _), is_small in zip(tables, broadcastable):
        if is_small:
            df = df.join(broadcast(lookup_df), list(key), "left")
        else:
            df = _salted_join(df, lookup_df, list(key), "left", hot_buckets)
    return df


def find_hot_buckets(
    df: DataFrame, *keys: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Return the hash buckets (`_bucket`) larger than one split, and the number of splits (`_shares`) each needs.

    Counting buckets rather than keys shuffles very little data. Regardless of the size of `df`, each join key
    has fewer hot buckets than the total number of splits, so they are safe to collect and broadcast.
    """
    hot_buckets = collect_hot_buckets(df, *keys, weight=weight)
    pair = explode(
        from_json(lit(json.dumps(hot_buckets)), "array<array<bigint>>")
    ).alias("pair")
    return (
        df.sparkSession.sql("SELECT 1")
        .select(pair)
        .selectExpr("pair[0] AS _bucket", "INT(pair[1]) AS _shares")
    )


def collect_hot_buckets(
    df: DataFrame, *keys: Sequence[str], weight: Column | int = 1
) -> list[tuple[int, int]]:
    """Return the rows of `find_hot_buckets` as a list of `(bucket, num_splits)` pairs."""
    keys, total_splits = set(map(tuple, keys)), _total_splits(df)
    # Every row is also counted in the null bucket, which gives the total in the same pass.
    buckets = explode(
        array(lit(None), *(key_bucket(df, df, key) for key in keys))
    ).alias("_bucket")
    counts = (
        df.select(buckets, lit(weight).alias("weight"))
        .groupBy("_bucket")
        .agg(F.sum("weight").alias("rows"))
    )
    top_counts = dict(
        counts.orderBy(desc("rows")).limit(1 + total_splits * len(keys)).collect()
    )
    total = top_counts.pop(None, 0)
    return [
        (bucket, ceil(count * total_splits / total))
        for bucket, count in top_counts.items()
        if count * total_splits > total
    ]


def _total_splits(df: DataFrame) -> int:
    return SPLITS_PER_PARTITION * shuffle_partitions(df)


def key_bucket(df: DataFrame, reference_df: DataFrame, key: Sequence[str]) -> Column:
    """Return the hash bucket of `key` in `df`. Hashes depend on type, so both join sides use the types of `reference_df`."""
    types = dict(df.dtypes)
    target_types = dict(reference_df.dtypes)
    values = (
        (
            col(name)
            if types[name] == target_types[name]
            else col(name).try_cast(target_types[name])
        )
        for name in key
    )
    bucket_index = pmod(
        xxhash64(*values), lit(BUCKETS_PER_SPLIT * _total_splits(reference_df))
    )
    return xxhash64(lit(",".join(key)), bucket_index)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: list[str],
    how: str,
    hot_buckets: DataFrame,
) -> DataFrame:
    num_splits = coalesce("_shares", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = side.withColumn("_bucket", key_bucket(side, df, key)).join(
            broadcast(hot_buckets), "_bucket", "left"
        )
        return bucketed_df.select(*side.columns, salt.alias("_salt"))

    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    # Both salt inputs (partition ID and row values) are stable across task retries.
    salted_df = add_salt(
        df, pmod(F.hash(spark_partition_id(), *hashable_cols), num_splits)
    )
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_splits - 1)))
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")
