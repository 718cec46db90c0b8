"""Data quality checks for the stored star schema: key integrity and dimension attribute drift."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    col,
    count_if,
    equal_null,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.bits import mask_bit, mask_index
from tillhouse.functions.measures import zero_if_null
from tillhouse.gold.dimensions import DIMENSIONS, Dimension
from tillhouse.gold.fact import fact_table
from tillhouse.schemas import TEXT
from tillhouse.silver.frames import SilverFrames
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


def key_integrity(warehouse: Warehouse) -> DataFrame:
    """Check primary and foreign key constraints for each surrogate key, since Parquet does not enforce them.

    In a valid star schema, `repeated_keys`, `skipped_keys` and `orphan_rows` (fact rows with no matching member)
    are 0. `unused_members` counts members that no fact row references. The fact table is scanned once to compare
    all keys as bitmasks. It is rescanned for exact counts only if the bitmasks show duplicates or orphans.
    """
    fact_keys = (
        fact_table(warehouse)
        .read()
        .unpivot([], [dimension.key for dimension in DIMENSIONS], "key_name", "key")
        .dropna()
        .withColumn("is_member", lit(False))
    )
    dimension_keys = (
        d.table(warehouse).read().select(lit(d.key), d.key, lit(True))
        for d in DIMENSIONS
    )
    keys = reduce(DataFrame.union, dimension_keys, fact_keys)
    summary = materialize(_check_keys_by_bitmask(keys))
    failed_key_names = [
        name for (name,) in summary.filter("is_damaged").select("key_name").collect()
    ]
    failed_df = _check_keys_by_count(
        keys.filter(col("key_name").isin(failed_key_names))
    )
    passed_df = summary.filter("NOT is_damaged").withColumns(
        dict.fromkeys(("repeated_keys", "orphan_rows"), lit(0))
    )
    return failed_df.unionByName(passed_df.drop("is_damaged"))


def _check_keys_by_bitmask(keys: DataFrame) -> DataFrame:
    key, is_member, dim_mask, fact_mask = map(col, ("key", "is_member", "held", "used"))
    has_duplicates = col("members") > bit_count(dim_mask)
    has_orphans = fact_mask.bitwiseAND(bitwise_not(dim_mask)) != 0
    return (
        keys.groupBy("key_name", mask_index(key))
        .agg(
            count_if(is_member).alias("members"),
            F.max(when(is_member, key)).alias("last_key"),
            zero_if_null(bit_or(when(is_member, mask_bit(key)))).alias("held"),
            zero_if_null(bit_or(when(~is_member, mask_bit(key)))).alias("used"),
        )
        .groupBy("key_name")
        .agg(
            F.sum("members").alias("members"),
            F.sum(bit_count(dim_mask.bitwiseAND(bitwise_not(fact_mask)))).alias(
                "unused_members"
            ),
            (zero_if_null(F.max("last_key")) - F.sum(bit_count(dim_mask))).alias(
                "skipped_keys"
            ),
            bool_or(has_duplicates | has_orphans).alias("is_damaged"),
        )
    )


def _check_keys_by_count(keys: DataFrame) -> DataFrame:
    dim_rows = col("copies")
    fact_rows = col("fact_rows")
    return (
        keys.groupBy("key_name", "key")
        .agg(
            count_if("is_member").alias("copies"),
            count_if(~col("is_member")).alias("fact_rows"),
        )
        .groupBy("key_name")
        .agg(
            F.sum(dim_rows).alias("members"),
            count_if(fact_rows == 0).alias("unused_members"),
            count_if(dim_rows > 1).alias("repeated_keys"),
            (
                zero_if_null(F.max(when(dim_rows > 0, col("key"))))
                - count_if(dim_rows > 0)
            ).alias("skipped_keys"),
            zero_if_null(F.sum(when(dim_rows == 0, fact_rows))).alias("orphan_rows"),
        )
    )


def attribute_drift(warehouse: Warehouse, silver: SilverFrames) -> DataFrame:
    """Return every stored dimension attribute that differs from its current value in silver.

    Members are never updated, so a rebranded product or a household that moved keeps its original
    values in all reports. `current_value` is null for a member that no longer exists in silver.
    """

    def compare_attributes(dimension: Dimension) -> DataFrame:
        # Use a struct as a null-safe join key, since unparseable key parts are null.
        join_key = struct(*dimension.natural_key).alias("_key")
        stored = dimension.table(warehouse).read().select("*", join_key)
        current = dimension.members(dimension.rows_of(silver)).select(
            join_key, struct("*").alias("current")
        )
        comparisons = (
            struct(
                lit(name).alias("attribute"),
                col(name).cast(TEXT).alias("stored_value"),
                col(f"current.{name}").cast(TEXT).alias("current_value"),
            )
            for name in dimension.attributes
        )
        return stored.join(current, "_key", "left").select(
            lit(dimension.name).alias("dim_name"),
            col(dimension.key).alias("surrogate_key"),
            inline(array(*comparisons)),
        )

    comparison_df = reduce(
        DataFrame.unionByName,
        (compare_attributes(dim) for dim in DIMENSIONS if dim.attributes),
    )
    return comparison_df.filter(~equal_null("stored_value", "current_value"))
