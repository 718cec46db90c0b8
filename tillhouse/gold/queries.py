"""Gold jobs that read the tables in a data folder and write to a scratch warehouse.

The incremental jobs replay the source's history: the first run processes all but the latest load of
each table, and the second run processes the latest loads.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.bounded import with_bounded_tasks
from tillhouse.gold import dimensions
from tillhouse.gold.dimensions import DIMENSIONS, Dimension, update_dimensions
from tillhouse.gold.weekly_mart import weekly_mart
from tillhouse.plans.load_merge import merge_lines_and_totals
from tillhouse.session import run_in_parallel
from tillhouse.silver.frames import SilverFrames
from tillhouse.silver.products import clean_products
from tillhouse.silver.promotions import clean_promotions
from tillhouse.silver.queries import (
    silver_products,
    silver_promotions,
    silver_transactions,
)
from tillhouse.silver.transactions import clean_transactions, sort_by_checkout
from tillhouse.sources.frames import FrameSource, split_latest_load
from tillhouse.sources.parquet import ParquetSource
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


def _build_dimension(dimension: Dimension, silver_df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(silver_df.sparkSession)
    dimension.extend(warehouse, silver_df)
    return dimension.table(warehouse).read()


@with_bounded_tasks
def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: every day, week and time of day at which something was sold."""
    return _build_dimension(
        dimensions.TIME_DIMENSION, silver_transactions(spark, data_dir)
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: every listed product, sold or not."""
    return _build_dimension(
        dimensions.PRODUCT_DIMENSION, silver_products(spark, data_dir)
    )


@with_bounded_tasks
def dim_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the household dimension: every household, with the region where it last shopped."""
    return _build_dimension(
        dimensions.HOUSEHOLD_DIMENSION, silver_transactions(spark, data_dir)
    )


@with_bounded_tasks
def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension: every store, with the region of its latest transactions."""
    return _build_dimension(
        dimensions.STORE_DIMENSION, silver_transactions(spark, data_dir)
    )


def dim_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trade dimension: every promotion, including those with no sales."""
    return _build_dimension(
        dimensions.TRADE_DIMENSION, silver_promotions(spark, data_dir)
    )


@with_bounded_tasks
def dimensions_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five dimensions in two runs, and list their members with the run that added each."""
    warehouse = Warehouse.scratch(spark)
    member_dfs = []
    for run_number, source in enumerate(
        split_latest_load(ParquetSource(spark, data_dir)), start=1
    ):
        for dimension, new_members in zip(
            DIMENSIONS, update_dimensions(warehouse, SilverFrames.members_of(source))
        ):
            member_dfs.append(
                dimensions.format_members(dimension, new_members).withColumn(
                    "added_in_run", lit(run_number)
                )
            )
    return reduce(DataFrame.unionByName, member_dfs)


@with_bounded_tasks
def weekly_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge transactions one load at a time, refreshing the weekly store totals after each; return the totals."""
    warehouse = Warehouse.scratch(spark)
    merge_lines_and_totals(ParquetSource(spark, data_dir).transactions(), warehouse)
    mart = weekly_mart(warehouse)
    return mart.read().drop(*mart.hidden)
