"""End-to-end pipelines that each load the tables in a data directory into a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bounded import with_bounded_tasks
from tillhouse.plans.file_feed import load_till_files
from tillhouse.plans.inventory import table_sizes
from tillhouse.sources.frames import split_latest_load
from tillhouse.sources.parquet import ParquetSource
from tillhouse.sources.source import Source
from tillhouse.storage.warehouse import Warehouse
