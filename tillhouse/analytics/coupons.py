"""Coupon analytics: usage, effectiveness, and trial and repeat rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from tillhouse.analytics.brands import get_dated_purchases
from tillhouse.functions.calendar import CUTOFF_DAY, DAYS_PER_QUARTER
from tillhouse.functions.measures import zero_if_null, safe_divide
from tillhouse.silver.products import with_product_attributes


def effectiveness(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compare coupon and non-coupon lines per brand and per commodity. Commodity subtotals have a null brand."""
    measures = {"sales": "dollar_sales", "units": "units"}
    per_product = lines.groupBy("upc", "coupon").agg(
        count("*").alias("lines"),
        *(F.sum(column).alias(f"{name}_sum") for name, column in measures.items()),
        *(count(column).alias(f"{name}_count") for name, column in measures.items()),
    )

    def sum_for_flag(column: str, coupon_flag: int) -> Column:
        return F.sum(when(col("coupon") == coupon_flag, col(column)))

    coupon_line_count = zero_if_null(sum_for_flag("lines", 1))
    mean_exprs = (
        safe_divide(
            sum_for_flag(f"{name}_sum", coupon_flag),
            sum_for_flag(f"{name}_count", coupon_flag),
        ).alias(f"mean_{name}_{suffix}")
        for suffix, coupon_flag in (("coupon", 1), ("plain", 0))
        for name in measures
    )
    return (
        with_product_attributes(per_product, products, "commodity", "brand")
        .groupingSets([["commodity", "brand"], ["commodity"]], "commodity", "brand")
        .agg(
            F.sum("lines").alias("line_count"),
            coupon_line_count.alias("coupon_lines"),
            safe_divide(coupon_line_count, F.sum("lines")).alias("coupon_share"),
            *mean_exprs,
        )
    )


def trial_and_repeat(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's repeat rate within a quarter of first purchase, split by coupon use at trial.

    Trials without a full quarter of follow-up data are excluded.
    """
    buyer_keys = ["commodity", "brand", "household"]
    has_coupon = col("coupon") == 1
    purchase_days = (
        get_dated_purchases(lines, products, "coupon", repeats_matter=False)
        .groupBy(*buyer_keys, "day")
        .agg(
            bool_or(has_coupon).alias("used_coupon"),
            bool_or(~has_coupon).alias("paid_in_full"),
        )
        .withColumn("trial_day", F.min("day").over(Window.partitionBy(buyer_keys)))
        .filter(col("trial_day") <= CUTOFF_DAY)
    )
    days_since_trial = col("day") - col("trial_day")
    is_repeat = days_since_trial.between(1, DAYS_PER_QUARTER)
    trials = purchase_days.groupBy(buyer_keys).agg(
        bool_or((days_since_trial == 0) & col("used_coupon")).alias("with_coupon"),
        bool_or(is_repeat).alias("repeated"),
        bool_or(is_repeat & col("paid_in_full")).alias("repeated_plain"),
    )
    return (
        trials.groupBy("commodity", "brand", "with_coupon")
        .agg(
            count("*").alias("triers"),
            count_if("repeated").alias("repeaters"),
            count_if("repeated_plain").alias("plain_repeaters"),
        )
        .withColumn("repeat_rate", safe_divide("repeaters", "triers"))
    )
