"""Match refunds to their original purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from tillhouse.functions.measures import (
    is_dated_household_line,
    money_sum,
    is_paid_line,
)


def match_refunds(lines: DataFrame) -> DataFrame:
    """Aggregate refunds by household, product and day, with the latest purchase day on or before the refund.

    Every negative line is counted. `purchase_day` is null if there is no such purchase or the refund has
    no household or day, which suggests a forgotten loyalty card or point-of-sale fraud. This as-of join avoids
    generating row pairs by aggregating lines per day and forward-filling the last purchase day over a window.
    """
    match_key = ["household", "upc"]
    is_refund = col("dollar_sales") < 0
    as_of_window = Window.partitionBy(match_key).orderBy("day")
    return (
        lines.filter(is_dated_household_line() | is_refund)
        .groupBy(*match_key, "day")
        .agg(
            count_if(is_refund).alias("refund_lines"),
            money_sum(when(is_refund, -col("dollar_sales"))).alias("refunded"),
            bool_or(is_paid_line()).alias("paid"),
        )
        .withColumn(
            "purchase_day", F.max(when(col("paid"), col("day"))).over(as_of_window)
        )
        .filter(col("refund_lines") > 0)
        .drop("paid")
    )
