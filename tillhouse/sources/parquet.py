"""A source that reads the operational tables from Parquet exports in a single directory."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources.source import (
    conform_to_schema,
    filter_after_day,
    filter_after_week,
)
from tillhouse.storage.location import Location


@dataclass(frozen=True)
class ParquetSource:
    """Reads `<folder>/<table>.parquet`, validating each table against its expected schema."""

    spark: SparkSession
    folder: str

    def _table(self, name: str, expected_schema: StructType) -> DataFrame:
        path = f"{self.folder.rstrip('/')}/{name}.parquet"
        return conform_to_schema(self.spark.read.parquet(path), expected_schema, path)

    def transactions(self, after_day: int | None = None) -> DataFrame:
        """Read transaction lines, optionally only those after a day watermark."""
        return filter_after_day(
            self._table("raw_transactions", schemas.RAW_TRANSACTIONS), after_day
        )

    def transaction_bytes(self) -> int:
        """Return the on-disk size of the transactions table in bytes, or 0 if it does not exist."""
        location = Location(
            self.spark, f"{self.folder.rstrip('/')}/raw_transactions.parquet"
        )
        return location.size() if location.exists() else 0

    def products(self) -> DataFrame:
        """Read all full snapshots of the product table."""
        return self._table("raw_products", schemas.RAW_PRODUCTS)

    def promotions(self, after_week: int | None = None) -> DataFrame:
        """Read promotion rows, optionally only those after a week watermark."""
        return filter_after_week(
            self._table("raw_promotions", schemas.RAW_PROMOTIONS), after_week
        )

    def stamped(self, load_stamp: str) -> Self:
        """Return this source unchanged, since every row already has a load stamp."""
        return self

    def csv_lines(self) -> DataFrame:
        """Read the unparsed lines of the CSV files that some tills deliver."""
        return self._table("raw_csv_lines", schemas.RAW_CSV_LINES)

    def watermark_docs(self) -> DataFrame:
        """Read the watermark documents saved by previous extracts."""
        return self._table("watermark_docs", schemas.WATERMARK_DOCS)
