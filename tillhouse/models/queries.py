"""Entry points that fit each model on the tables in a data directory, cleaning them on the fly."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bounded import with_bounded_tasks
from tillhouse.models.churn import predict_churn
from tillhouse.models.commodity_classifier import classify_products
from tillhouse.models.coupon_propensity import predict_coupon_use
from tillhouse.models.coupon_uplift import coupon_uplift
from tillhouse.models.forecast import forecast_demand
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.segments import segment_households
from tillhouse.silver.frames import (
    SilverFrames,
    load_clean_lines,
    load_clean_products,
    load_purchases,
)
from tillhouse.sources.parquet import ParquetSource


@with_bounded_tasks
def household_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster households into five segments by the mix of commodities they buy."""
    return segment_households(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


def commodity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a commodity for every product, including those that cleaning left as Unknown."""
    return classify_products(load_clean_products(spark, data_dir))


@with_bounded_tasks
def coupon_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each household's probability of using a coupon in the last quarter, based on earlier data."""
    return predict_coupon_use(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def coupon_causal_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental spend caused by coupons, controlling for selection bias and promotions."""
    return coupon_uplift(*SilverFrames.cleaned(ParquetSource(spark, data_dir)))


@with_bounded_tasks
def household_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active household's probability of making no purchase in the last quarter, based on earlier data."""
    return predict_churn(load_purchases(spark, data_dir))


@with_bounded_tasks
def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units by store and commodity for the last eight weeks, based on earlier data."""
    return forecast_demand(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each household that it had not bought before the last quarter."""
    return recommend_products(load_purchases(spark, data_dir))
