"""Row numbers, running totals and medians for data too large for a single task.

An unpartitioned window, or one with a few huge partitions, sends too many rows to one task. These operators
range-partition the rows by sort order instead, and exchange only one aggregate per range.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tillhouse.storage.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after` + 1, ascending by `order_by` with nulls first.

    `order_by` must uniquely identify a row. Range boundaries are sampled randomly, so the partitions
    are materialized before they are counted.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = after + 1 - first_id
        after += row_count
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_range")]
    return partitioned.select((col("_id") + offset).alias(output_col), *df.columns)


def running_total(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], value_col: str
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `value_col` within each group, and `group_total`.

    `group_col` must not be null, and `order_by` must uniquely identify a row within its group.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(group_col, "_range").agg(
        F.sum(value_col).alias("_subtotal")
    )
    group_window = Window.partitionBy(group_col)
    offsets = subtotals.select(
        group_col,
        "_range",
        (
            F.sum("_subtotal").over(group_window.orderBy("_range")) - col("_subtotal")
        ).alias("_carried"),
        F.sum("_subtotal").over(group_window).alias("group_total"),
    )
    running_window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = col("_carried") + F.sum(value_col).over(running_window)
    return partitioned.join(offsets, [group_col, "_range"]).select(
        *df.columns, total.alias("running_total"), "group_total"
    )


def median_bounds(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    *aggs: Column
) -> DataFrame:
    """Return each group's exact `lower_middle` and `upper_middle` values, which are equal for an odd count.

    `histogram` has one row per group and distinct value, so a group's size is its number of
    distinct values, not of observations. Additional aggregates in `aggs` are computed in the same pass.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_df = histogram.withColumns(
        {
            "_reached": F.sum(weight_col).over(group_window.orderBy(value_col)),
            "_size": F.sum(weight_col).over(group_window),
        }
    )
    twice_cumulative_weight = 2 * col("_reached")
    return cumulative_df.groupBy(*group_cols).agg(
        F.min(when(twice_cumulative_weight >= col("_size"), col(value_col))).alias(
            "lower_middle"
        ),
        F.min(when(twice_cumulative_weight > col("_size"), col(value_col))).alias(
            "upper_middle"
        ),
        *aggs,
    )
