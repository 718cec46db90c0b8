"""Run data quality audits against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bounded import with_bounded_tasks
from tillhouse.gold.dimensions import update_dimensions
from tillhouse.plans.load_merge import merge_and_report
from tillhouse.quality import (
    conflicts,
    feeds,
    losses,
    merge_report,
    profiles,
    star_checks,
)
from tillhouse.schemas import RAW_TRANSACTIONS, TEXT, schema
from tillhouse.silver.frames import (
    SilverFrames,
    load_clean_lines,
    load_clean_products,
    load_clean_promotions,
)
from tillhouse.silver.transactions import rejected_lines
from tillhouse.sources.frames import split_latest_load
from tillhouse.sources.parquet import ParquetSource
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


@with_bounded_tasks
def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the three tables, before and after cleaning."""
    source = ParquetSource(spark, data_dir)
    return profiles.nulls_before_and_after(source, SilverFrames.cleaned(source))


def upc_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw UPCs in each source by length."""
    return profiles.upc_lengths(ParquetSource(spark, data_dir))


def distinct_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value frequencies for the standardized string columns."""
    return profiles.standardized_values(
        load_clean_products(spark, data_dir), load_clean_promotions(spark, data_dir)
    )


@with_bounded_tasks
def cleaning_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleaning step removes from each source."""
    return losses.cleaning_steps(ParquetSource(spark, data_dir))


@with_bounded_tasks
def silver_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every load into silver and return the stored cleaning and upsert metrics for each."""
    warehouse = Warehouse.scratch(spark)
    merge_and_report(ParquetSource(spark, data_dir), warehouse)
    return merge_report.cleaning_report(warehouse)


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving rows in each load that a strict watermark would skip."""
    source = ParquetSource(spark, data_dir)
    return losses.late_rows(source, source.watermark_docs())


@with_bounded_tasks
def merge_ambiguous_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge keys that multiple distinct source rows would share in the next upserts."""
    return conflicts.ambiguous_merge_keys(
        load_clean_lines(spark, data_dir), ParquetSource(spark, data_dir)
    )


@with_bounded_tasks
def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimensions without the latest load, then list the attributes that load makes stale."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    earlier_loads, _ = split_latest_load(source)
    update_dimensions(warehouse, SilverFrames.members_of(earlier_loads))
    return star_checks.attribute_drift(warehouse, SilverFrames.members_of(source))


@with_bounded_tasks
def store_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of days on which a store was expected to send lines but sent none."""
    return feeds.feed_gaps(load_clean_lines(spark, data_dir))


@with_bounded_tasks
def line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction lines corrected by a later load, with their previous and new values."""
    return feeds.line_corrections(ParquetSource(spark, data_dir).transactions())


@with_bounded_tasks
def geography_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households and stores that appear in both regions."""
    return conflicts.geography_conflicts(load_clean_lines(spark, data_dir))


@with_bounded_tasks
def calendar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction lines whose week is inconsistent with their day, aggregated by day and week."""
    return conflicts.calendar_conflicts(load_clean_lines(spark, data_dir))


@with_bounded_tasks
def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction lines whose unit price is an outlier relative to the product's median."""
    return conflicts.price_outliers(
        materialize(
            load_clean_lines(spark, data_dir).drop("household", "time_of_transaction")
        )
    )
