"""Silver jobs that read source tables from a data directory and write to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bounded import with_bounded_tasks
from tillhouse.functions.pack_size import with_pack_size
from tillhouse.schemas import NO_SIZE
from tillhouse.silver import loads, product_changes, refresh
from tillhouse.sources.parquet import ParquetSource
from tillhouse.storage.warehouse import Warehouse


@with_bounded_tasks
def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned transaction lines to the silver table and return its contents."""
    table = Warehouse.scratch(spark).silver_transactions
    refresh.refresh_transactions(ParquetSource(spark, data_dir).transactions(), table)
    return table.read()


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned products to the silver table and return its contents."""
    table = Warehouse.scratch(spark).silver_products
    refresh.refresh_products(ParquetSource(spark, data_dir).products(), table)
    return table.read()


def silver_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned promotions to the silver table and return its contents."""
    table = Warehouse.scratch(spark).silver_promotions
    refresh.refresh_promotions(ParquetSource(spark, data_dir).promotions(), table)
    return table.read()


def product_size_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pack size string with its size in ounces and its standardized form."""
    return with_pack_size(
        ParquetSource(spark, data_dir)
        .products()
        .select("product_size")
        .fillna(NO_SIZE)
        .distinct()
    )


@with_bounded_tasks
def silver_transactions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert transaction lines load by load, so corrections replace earlier rows, and return the final table."""
    table = loads.merged_transactions(Warehouse.scratch(spark))
    loads.merge_pending_transactions(
        table, ParquetSource(spark, data_dir).transactions()
    )
    return table.read()


def silver_products_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products load by load and return the final table."""
    table = loads.merged_products(Warehouse.scratch(spark))
    loads.merge_pending_products(table, ParquetSource(spark, data_dir).products())
    return table.read()


def silver_promotions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert promotions load by load and return the final table."""
    table = loads.merged_promotions(Warehouse.scratch(spark))
    loads.merge_pending_promotions(table, ParquetSource(spark, data_dir).promotions())
    return table.read()


def product_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed derived from successive product snapshots."""
    return product_changes.snapshot_changes(ParquetSource(spark, data_dir).products())


@with_bounded_tasks
def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product version with its validity period and the transaction line count for that period."""
    source = ParquetSource(spark, data_dir)
    return product_changes.history_with_lines(source.products(), source.transactions())
