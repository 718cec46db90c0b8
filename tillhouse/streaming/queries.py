"""Queries that replay the tables in a data folder through the streaming jobs; each returns its final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bounded import with_bounded_tasks
from tillhouse.gold.dimensions import update_dimensions
from tillhouse.silver.frames import SilverFrames
from tillhouse.sources.parquet import ParquetSource
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import totals, trips
