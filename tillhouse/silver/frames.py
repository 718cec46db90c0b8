"""The three silver tables as DataFrames, either read from storage or cleaned on the fly."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.silver.products import clean_products
from tillhouse.silver.promotions import clean_promotions
from tillhouse.silver.transactions import (
    ImputationMeans,
    filter_valid_lines,
    clean_transactions,
)
from tillhouse.sources.parquet import ParquetSource
from tillhouse.sources.source import Source
from tillhouse.storage.warehouse import Warehouse


class SilverFrames(NamedTuple):
    """Cleaned transaction lines, products and promotions."""

    lines: DataFrame
    products: DataFrame
    promotions: DataFrame

    @classmethod
    def cleaned(cls, source: Source, lines: DataFrame | None = None) -> SilverFrames:
        """Clean the source tables without storing them. If given, `lines` replaces the cleaned transaction lines."""
        return cls(
            clean_transactions(source.transactions()) if lines is None else lines,
            clean_products(source.products()),
            clean_promotions(source.promotions()),
        )

    @classmethod
    def members_of(cls, source: Source) -> SilverFrames:
        """Clean the source for building dimensions, skipping line deduplication and measure imputation."""
        return cls.cleaned(source, filter_valid_lines(source.transactions()))

    @classmethod
    def stored(cls, warehouse: Warehouse) -> SilverFrames:
        """Read the silver tables from the warehouse."""
        return cls(
            warehouse.silver_transactions.read(),
            warehouse.silver_products.read(),
            warehouse.silver_promotions.read(),
        )


def load_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the transaction lines in `data_dir`."""
    return clean_transactions(ParquetSource(spark, data_dir).transactions())


def load_lines_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `load_clean_lines`, but skip the deduplication shuffle. Use for jobs that duplicates cannot affect."""
    raw_df = ParquetSource(spark, data_dir).transactions()
    return filter_valid_lines(raw_df, ImputationMeans.of(raw_df))


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `load_lines_with_duplicates`, but drop the measures to avoid computing the imputation means."""
    return filter_valid_lines(ParquetSource(spark, data_dir).transactions()).drop(
        "dollar_sales", "units"
    )


def load_clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the products in `data_dir`."""
    return clean_products(ParquetSource(spark, data_dir).products())


def load_clean_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the promotions in `data_dir`."""
    return clean_promotions(ParquetSource(spark, data_dir).promotions())
