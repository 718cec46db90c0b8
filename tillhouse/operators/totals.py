"""Group-level aggregates added to every row, with handling for skewed groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, isnotnull, when

# A group is large if it has more than LARGE_GROUP_ROWS rows and is among the top LARGE_GROUPS by row count.
LARGE_GROUP_ROWS = 1000
LARGE_GROUPS = 1000


def with_group_totals(
    df: DataFrame, key: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each aggregate in `aggs`, computed over the rows with the same non-null key.

    A window would send each group to one task, so large groups are aggregated separately, their totals are
    broadcast and their rows are salted across tasks. All other groups use the window, and none of them can
    exceed the greater of a thousand rows and a thousandth of all rows. Both paths produce the same values.
    """
    large_group_totals = (
        df.groupBy(*key)
        .agg(
            count("*").alias("_rows"),
            *(agg.alias(f"_{name}") for name, agg in aggs.items()),
        )
        .filter(col("_rows") > LARGE_GROUP_ROWS)
        .orderBy(desc("_rows"), *key)
        .limit(LARGE_GROUPS)
    )
    is_large = isnotnull("_rows")
    group_window = Window.partitionBy(*key, when(is_large, F.hash(*df.columns)))
    total_cols = (
        when(is_large, col(f"_{name}")).otherwise(agg.over(group_window)).alias(name)
        for name, agg in aggs.items()
    )
    return df.join(broadcast(large_group_totals), list(key), "left").select(
        *df.columns, *total_cols
    )
