"""Predict each household's propensity to use a coupon in each commodity.

The model is beta-binomial: a household's coupon rate is shrunk towards the chain-wide rate, more
strongly the fewer lines it has, and is then adjusted by the commodity's odds ratio. The shrinkage
strength is estimated from the variance between households.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, lit, when

from tillhouse.functions.calendar import CUTOFF_DAY
from tillhouse.functions.measures import is_dated_household_line, safe_divide
from tillhouse.silver.products import with_product_attributes
from tillhouse.storage.scratch import materialize

# Bounds on the within-household correlation, which keep the prior weight finite and positive.
_CORRELATION_RANGE = (0.001, 0.9)


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _smoothed_share() -> Column:
    return (F.sum("past_coupons") + 1) / (F.sum("past_lines") + 2)


def _estimate_prior(household_totals: DataFrame) -> tuple[float, float]:
    """Estimate the chain-wide coupon rate and its prior weight (a pseudo-count of lines) by the method of moments.

    Households are weighted equally in the moments, so a shared loyalty card cannot dominate them.
    """
    coupons = col("past_coupons")
    lines = col("past_lines")
    mean = avg(when(lines > 1, safe_divide(coupons, lines)))
    second_moment = avg(
        safe_divide(
            coupons.cast("double") * (coupons - 1), lines.cast("double") * (lines - 1)
        )
    )
    chain_rate, correlation = household_totals.agg(
        _smoothed_share(), safe_divide(second_moment - mean * mean, mean * (1 - mean))
    ).first()
    min_correlation, max_correlation = _CORRELATION_RANGE
    return (
        chain_rate or 0.5,
        1 / min(max(correlation or 0, min_correlation), max_correlation) - 1,
    )


def predict_coupon_use(
    lines: DataFrame, products: DataFrame, cutoff_day: int = CUTOFF_DAY
) -> DataFrame:
    """Predict the coupon probability for each household and commodity with purchases after `cutoff_day`.

    Predictions use only lines up to the cutoff. The result includes the actual post-cutoff line counts.
    """
    is_past = col("day") <= cutoff_day
    has_coupon = col("coupon") == 1
    household_lines = lines.filter(is_dated_household_line()).select(
        "household", "upc", "day", "coupon"
    )
    counts = materialize(
        with_product_attributes(household_lines, products, "commodity")
        .groupBy("household", "commodity")
        .agg(
            count_if(is_past).alias("past_lines"),
            count_if(is_past & has_coupon).alias("past_coupons"),
            count_if(~is_past).alias("line_count"),
            count_if(~is_past & has_coupon).alias("coupon_lines"),
        )
    )
    household_totals = counts.groupBy("household").agg(
        *(F.sum(name).alias(name) for name in ("past_lines", "past_coupons"))
    )
    chain_rate, prior_weight = _estimate_prior(household_totals)
    # Safe to broadcast: only five commodities remain after cleaning.
    commodity_rates = broadcast(
        counts.groupBy("commodity").agg(_smoothed_share().alias("commodity_share"))
    )

    household_rate = (col("past_coupons") + prior_weight * chain_rate) / (
        col("past_lines") + prior_weight
    )
    odds = (
        _odds(household_rate) * _odds(col("commodity_share")) / _odds(lit(chain_rate))
    )
    targets = counts.filter(col("line_count") > 0).select(
        "household", "commodity", "line_count", "coupon_lines"
    )
    return (
        targets.join(household_totals, "household")
        .join(commodity_rates, "commodity")
        .select(*targets.columns, (odds / (1 + odds)).alias("probability"))
    )
