"""Warehouse layout: table definitions, storage locations and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.calendar import DAYS_PER_WEEK
from tillhouse.storage.batches import BatchFolder
from tillhouse.storage.catalog import create_schema, save_as_table
from tillhouse.storage.location import Location, unique_name
from tillhouse.storage.scratch import scratch_folder
from tillhouse.storage.table import FOLDER_BYTES, Table

# Weekly tables are partitioned by the last day of the week.
WEEK_END_DAY_EXPR = f"CAST(week AS BIGINT) * {DAYS_PER_WEEK}"


@dataclass(frozen=True)
class Warehouse:
    """A storage root with `bronze`, `silver` and `gold` folders, plus the silver and gold catalog schemas.

    Attributes:
        folder_bytes: the target folder size, roughly what an upsert scans to replace one row (at least one day).
    """

    root: Location
    silver_schema: str
    gold_schema: str
    folder_bytes: int = FOLDER_BYTES

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        silver_schema: str = "silver",
        gold_schema: str = "gold",
    ) -> Warehouse:
        """Open a new or existing warehouse at `root`, creating its catalog schemas if needed."""
        location = Location(spark, root).qualified()
        create_schema(silver_schema, location / "silver")
        create_schema(gold_schema, location / "gold")
        return cls(location, silver_schema, gold_schema)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space, with unique schema names."""
        return cls.open(
            spark,
            scratch_folder(spark, "warehouse").uri,
            unique_name("silver"),
            unique_name("gold"),
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read and write the warehouse."""
        return self.root.spark

    def bronze(self, name: str, schema: StructType) -> BatchFolder:
        """Return an append-only table in the bronze layer."""
        return BatchFolder(self.root / "bronze" / name, schema)

    def silver(
        self, name: str, schema: StructType, key: Sequence[str], day: str | None = None
    ) -> Table:
        """Return an upsertable table in the silver schema."""
        location = self.root / "silver" / name
        return Table(
            location,
            schema,
            key,
            day,
            f"{self.silver_schema}.{name}",
            folder_bytes=self.folder_bytes,
        )

    def gold(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        day: str | None = None,
        hidden: Sequence[str] = (),
    ) -> Table:
        """Return an upsertable table in the gold schema."""
        location = self.root / "gold" / name
        return Table(
            location,
            schema,
            key,
            day,
            f"{self.gold_schema}.{name}",
            hidden,
            self.folder_bytes,
        )

    def stream_home(self, name: str) -> Location:
        """Return the base folder for a streaming job's output table, checkpoint and state."""
        return self.root / "streams" / name

    def read_gold(self, name: str) -> DataFrame:
        """Read a gold table through the catalog, as a reporting tool would."""
        return self.spark.table(f"{self.gold_schema}.{name}")

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` once as a plain Parquet table in the gold schema, and read it back."""
        return save_as_table(
            df, f"{self.gold_schema}.{name}", self.root / "gold" / name
        )

    @property
    def bronze_transactions(self) -> BatchFolder:
        """Raw transaction lines, one batch per run."""
        return self.bronze("transactions", schemas.RAW_TRANSACTIONS)

    @property
    def bronze_csv_transactions(self) -> BatchFolder:
        """Well-formed transaction lines from CSV files, one batch per delivery."""
        return self.bronze("csv_transactions", schemas.CSV_TRANSACTIONS)

    @property
    def bronze_products(self) -> BatchFolder:
        """Raw products, one batch per full extract."""
        return self.bronze("products", schemas.RAW_PRODUCTS)

    @property
    def bronze_promotions(self) -> BatchFolder:
        """Raw promotions, one batch per run."""
        return self.bronze("promotions", schemas.RAW_PROMOTIONS)

    @property
    def silver_transactions(self) -> Table:
        """Cleaned transaction lines."""
        table = self.silver(
            "transactions", schemas.SILVER_TRANSACTIONS, schemas.LINE_KEY, day="day"
        )
        return replace(
            table,
            compression="zstd",
            order=schemas.CHECKOUT_ORDER,
            rising=("day", "basket"),
        )

    @property
    def silver_products(self) -> Table:
        """Cleaned products. Not partitioned by day, because every load restates nearly all of them."""
        return self.silver("products", schemas.SILVER_PRODUCTS, ["upc"])

    @property
    def silver_promotions(self) -> Table:
        """Cleaned promotions."""
        return self.silver(
            "promotions",
            schemas.SILVER_PROMOTIONS,
            schemas.PROMOTION_KEY,
            day=WEEK_END_DAY_EXPR,
        )
