"""Estimate the incremental spend caused by coupons.

A naive comparison of coupon and non-coupon lines has two confounders: coupon users differ from other
shoppers, and coupons coincide with adverts and displays. For each commodity, this module therefore fits

    log(line amount) = household fixed effect + uplift * coupon + promotion_effect * promoted + noise

by least squares, using only within-household variation. The log transform prevents rare data entry
errors (amounts a hundred times too high) from masking the effect. Standard errors are clustered by
household. The estimate is causal provided that no other line-level confounder drives both coupon
use and spend.

A single aggregation reduces the lines to five co-moments per household and commodity, and the
coefficients are computed from their sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    covar_pop,
    expm1,
    first,
    lit,
    log,
    sqrt,
    when,
)

from tillhouse.functions.measures import (
    coupon_lines,
    is_known,
    line_count,
    zero_if_null,
    is_paid_line,
    safe_divide,
)
from tillhouse.operators.groups import lookup_per_group
from tillhouse.operators.lookup import LookupTable
from tillhouse.schemas import PROMOTION_KEY
from tillhouse.silver.products import with_product_attributes
from tillhouse.storage.scratch import materialize_if_shuffled, materialize

# Variation in coupon use below this threshold is treated as numerical noise and yields a null estimate.
_MIN_VARIATION = 1e-9
_MOMENTS = (
    ("coupon", "coupon"),
    ("coupon", "promoted"),
    ("promoted", "promoted"),
    ("coupon", "amount"),
    ("promoted", "amount"),
)


def _household_moments(
    lines: DataFrame, products: DataFrame, promotions: DataFrame
) -> DataFrame:
    paid_lines = lines.filter(is_known("household") & is_paid_line()).select(
        "household", *PROMOTION_KEY, "coupon", "dollar_sales"
    )
    promotion_lookup = LookupTable(
        promotions.select(*PROMOTION_KEY, lit(1).alias("promoted")), PROMOTION_KEY
    )
    if not promotion_lookup.are_few():
        paid_lines = materialize_if_shuffled(
            paid_lines.sortWithinPartitions("store", "household", "week")
        )
    with lookup_per_group(paid_lines, [promotion_lookup], "store") as flagged_lines:
        return materialize(
            _aggregate_moments(flagged_lines.drop("store", "week"), products)
        )


def _aggregate_moments(flagged_lines: DataFrame, products: DataFrame) -> DataFrame:
    return (
        with_product_attributes(
            flagged_lines.fillna({"promoted": 0}), products, "commodity"
        )
        .withColumn("amount", log("dollar_sales"))
        .groupBy("commodity", "household")
        .agg(
            line_count(),
            coupon_lines(),
            F.sum(when(col("coupon") == 0, col("amount"))).alias("plain_amounts"),
            F.sum(when(col("coupon") == 1, col("amount"))).alias("coupon_amounts"),
            F.sum(when(col("coupon") == 1, col("dollar_sales"))).alias("coupon_sales"),
            *((covar_pop(a, b) * count("*")).alias(f"{a}_{b}") for a, b in _MOMENTS),
        )
    )


def _fit_coefficients(moments: DataFrame) -> DataFrame:
    """Fit the regression coefficients for each commodity, first partialling promotions out of coupon use."""
    projection_coef = zero_if_null(
        safe_divide(F.sum("coupon_promoted"), F.sum("promoted_promoted"))
    )
    variation = F.sum("coupon_coupon") - projection_coef * F.sum("coupon_promoted")
    covariation = F.sum("coupon_amount") - projection_coef * F.sum("promoted_amount")
    uplift = when(variation > _MIN_VARIATION, safe_divide(covariation, variation))
    promotion_effect = safe_divide(
        F.sum("promoted_amount") - uplift * F.sum("coupon_promoted"),
        F.sum("promoted_promoted"),
    )
    return moments.groupBy("commodity").agg(
        projection_coef.alias("overlap"),
        variation.alias("variation"),
        uplift.alias("uplift"),
        promotion_effect.alias("promotion_effect"),
    )


def coupon_uplift(
    lines: DataFrame, products: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Estimate the coupon effect on line amount (`uplift`) per commodity, along with the naive difference in means.

    Both are log differences, so 0.05 is about 5%. `extra_sales` is the portion of coupon-line sales, in
    dollars, attributable to coupons. The estimates are null if no household made purchases both with
    and without a coupon.
    """
    moments = _household_moments(lines, products, promotions)

    def residual_moment(regressor: str) -> Column:
        coupon_term = col(f"coupon_{regressor}") * col("uplift")
        promotion_term = col(f"{regressor}_promoted") * zero_if_null("promotion_effect")
        return col(f"{regressor}_amount") - coupon_term - promotion_term

    influence = safe_divide(
        residual_moment("coupon") - col("overlap") * residual_moment("promoted"),
        "variation",
    )
    coupon_count = F.sum("coupon_lines")
    non_coupon_count = F.sum("line_count") - F.sum("coupon_lines")
    naive_diff = safe_divide(F.sum("coupon_amounts"), coupon_count) - safe_divide(
        F.sum("plain_amounts"), non_coupon_count
    )
    # Safe to broadcast: there is one row of coefficients per commodity, and only five remain after cleaning.
    return (
        moments.join(broadcast(_fit_coefficients(moments)), "commodity")
        .groupBy("commodity")
        .agg(
            count("*").alias("households"),
            F.sum("line_count").alias("line_count"),
            coupon_count.alias("coupon_lines"),
            naive_diff.alias("naive_difference"),
            first("uplift").alias("uplift"),
            sqrt(F.sum(influence**2)).alias("standard_error"),
            first("promotion_effect").alias("promotion_effect"),
            (F.sum("coupon_sales") * -expm1(-first("uplift"))).alias("extra_sales"),
        )
    )
