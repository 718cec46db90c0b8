"""Builders for small test tables. All values are synthetic."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources.frames import FrameSource
from tillhouse.storage.location import Location
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

LOAD_1 = "20230101000000"
LOAD_2 = "20230201000000"
LOAD_3 = "20230301000000"

DEFAULT_RAW_LINE = {
    "upc": "1",
    "dollar_sales": "2.50",
    "units": 1,
    "time_of_transaction": "930",
    "geography": 1,
    "week": 1,
    "household": "7",
    "store": "3",
    "basket": "100",
    "day": "1",
    "coupon": False,
    "load_stamp": LOAD_1,
}
DEFAULT_RAW_PRODUCT = {
    "upc": 1,
    "product_description": "THIN NOODLES",
    "commodity": "pasta",
    "brand": "Alba",
    "product_size": "16 OZ",
    "load_stamp": LOAD_1,
}
DEFAULT_RAW_PROMOTION = {
    "upc": "1",
    "store": "3",
    "week": 1,
    "feature_desc": "flyer",
    "display_desc": "aisle end",
    "geography": 1,
    "load_stamp": LOAD_1,
}


def format_upc(number: int) -> str:
    """Zero-pad a UPC to match the silver layer format."""
    return f"{number:010d}"


def at(hour: int, minute: int = 0) -> datetime:
    """Return a time of day as a timestamp on the epoch date, as stored in the silver layer."""
    return datetime(1970, 1, 1, hour, minute)


DEFAULT_LINE = {
    "upc": format_upc(1),
    "dollar_sales": Decimal("2.50"),
    "units": 1,
    "time_of_transaction": at(9, 30),
    "geography": 1,
    "week": 1,
    "household": 7,
    "store": 3,
    "basket": 100,
    "day": 1,
    "coupon": 0,
}
DEFAULT_PRODUCT = DEFAULT_RAW_PRODUCT | {
    "upc": format_upc(1),
    "product_size_standardized": "16.0 OZ",
}
DEFAULT_PROMOTION = DEFAULT_RAW_PROMOTION | {"upc": format_upc(1), "store": 3}


def make_arrow_table(
    schema: StructType, rows, defaults: dict | None = None
) -> pa.Table:
    """Build an Arrow table from row dictionaries whose values override `defaults`."""
    return pa.Table.from_pylist(
        [(defaults or {}) | row for row in rows], to_arrow_schema(schema)
    )


def frame(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def _make_df_factory(schema: StructType, defaults: dict):
    return lambda spark, *rows: spark.createDataFrame(
        make_arrow_table(schema, rows, defaults), schema
    )


raw_lines = _make_df_factory(schemas.RAW_TRANSACTIONS, DEFAULT_RAW_LINE)
raw_products = _make_df_factory(schemas.RAW_PRODUCTS, DEFAULT_RAW_PRODUCT)
raw_promotions = _make_df_factory(schemas.RAW_PROMOTIONS, DEFAULT_RAW_PROMOTION)
lines = _make_df_factory(schemas.SILVER_TRANSACTIONS, DEFAULT_LINE)
products = _make_df_factory(schemas.SILVER_PRODUCTS, DEFAULT_PRODUCT)
promotions = _make_df_factory(schemas.SILVER_PROMOTIONS, DEFAULT_PROMOTION)


def source(
    spark: SparkSession,
    transaction_rows=({},),
    product_rows=({},),
    promotion_rows=({},),
) -> FrameSource:
    """Build a FrameSource from raw rows. Each omitted table gets one row of default values."""
    return FrameSource(
        raw_lines(spark, *transaction_rows),
        raw_products(spark, *product_rows),
        raw_promotions(spark, *promotion_rows),
    )


def with_large_partitions(target: Table | Warehouse) -> Table | Warehouse:
    """Return a copy of the table or warehouse that treats every daily partition as large."""
    return replace(target, folder_bytes=0)


def count_written_rows(location: Location) -> int:
    """Count the rows in all Parquet files under `location`, including superseded files."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(urlparse(location.uri).path).rglob("*.parquet")
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, nulls first. Return scalars if exactly one column is specified."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
