"""Bronze jobs that read the tables in a data folder and write to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.bounded import with_bounded_tasks
from tillhouse.bronze.csv_ingest import ingest_csv_lines
from tillhouse.functions.parsing import read_day
from tillhouse.sources.frames import newest_stamp
from tillhouse.sources.parquet import ParquetSource
from tillhouse.storage.scratch import scratch_folder
from tillhouse.storage.warehouse import Warehouse
