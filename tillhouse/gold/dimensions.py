"""The five dimensions of the star schema. They are append-only, so surrogate keys never change."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    least,
    lit,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.operators.keys import anti_join
from tillhouse.operators.ordered import number_rows
from tillhouse.schemas import GEOGRAPHIES, INT, LONG, TEXT, TIME, schema
from tillhouse.session import run_in_parallel
from tillhouse.silver.frames import SilverFrames
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


def latest_geography() -> Column:
    """Return an aggregate expression that selects the geography of a group's latest lines.

    Lines with a null day are treated as the earliest, and ties go to the lower geography code.
    """
    null_day_sentinel, no_match_sentinel = -1, -2

    def recency_sort_key(geography: int) -> Column:
        day = when(
            col("geography") == geography, coalesce("day", lit(null_day_sentinel))
        ).otherwise(no_match_sentinel)
        return struct((-F.max(day)).alias("age"), lit(geography).alias("geography"))

    return least(*map(recency_sort_key, GEOGRAPHIES))["geography"]


def _extract_all_rows(silver: DataFrame, key: Sequence[str]) -> DataFrame:
    return silver


def _extract_distinct_keys(silver: DataFrame, key: Sequence[str]) -> DataFrame:
    return silver.select(*key).distinct()


def _extract_keys_with_geography(silver: DataFrame, key: Sequence[str]) -> DataFrame:
    return silver.groupBy(*key).agg(latest_geography().alias("geography"))


@dataclass(frozen=True)
class Dimension:
    """A dimension of the star schema.

    Attributes:
        subject: the entity it describes; the table is `dim_<subject>` and its surrogate key is `<subject>_key`.
        columns: the schema of the natural key and attribute columns.
        natural_key: the columns that identify a member, in the sort order used to assign surrogate keys.
        source: the `SilverFrames` field that the members are derived from.
        derive: reduces those silver rows to one row per natural key.
        headroom: the multiplier applied to the session's broadcast threshold for this dimension.
    """

    subject: str
    columns: StructType
    natural_key: tuple[str, ...]
    source: str
    derive: Callable[[DataFrame, Sequence[str]], DataFrame]
    headroom: int = 1

    @property
    def name(self) -> str:
        """The name of the dimension table."""
        return f"dim_{self.subject}"

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.subject}_key"

    @property
    def attributes(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns.names if name not in self.natural_key]

    def table(self, warehouse: Warehouse) -> Table:
        """Return the gold table that stores this dimension."""
        return warehouse.gold(
            self.name,
            schema(schema(**{self.key: LONG}), self.columns),
            self.natural_key,
        )

    def rows_of(self, silver: SilverFrames) -> DataFrame:
        """Return the silver DataFrame that the members are derived from."""
        return getattr(silver, self.source)

    def members(self, silver_df: DataFrame) -> DataFrame:
        """Derive the dimension members from `silver_df`, without surrogate keys."""
        return self.derive(silver_df, self.natural_key).select(self.columns.names)

    def extend(self, warehouse: Warehouse, silver_df: DataFrame) -> DataFrame:
        """Append and return the new members in `silver_df`, with surrogate keys continuing from the current maximum."""
        table = self.table(warehouse)
        previous_snapshot = table.snapshot()
        members, max_key = self.members(silver_df), 0
        if previous_snapshot.folders:
            existing = table.read()
            members = anti_join(members, existing, self.natural_key)
            max_key = existing.agg(F.max(self.key)).first()[0]
        table.append(number_rows(members, self.natural_key, self.key, after=max_key))
        return table.written_since(previous_snapshot.version)


TIME_DIMENSION = Dimension(
    subject="time",
    columns=schema(day=INT, week=INT, time_of_transaction=TIME),
    natural_key=("day", "week", "time_of_transaction"),
    source="lines",
    derive=_extract_distinct_keys,
    # This dimension grows with the calendar, not sales volume, so allow a larger broadcast to avoid shuffling all lines.
    headroom=4,
)
PRODUCT_DIMENSION = Dimension(
    subject="product",
    columns=schema(schema(upc=TEXT), schemas.PRODUCT_ATTRIBUTES),
    natural_key=("upc",),
    source="products",
    derive=_extract_all_rows,
)
HOUSEHOLD_DIMENSION = Dimension(
    subject="household",
    columns=schema(household=LONG, geography=INT),
    natural_key=("household",),
    source="lines",
    derive=_extract_keys_with_geography,
)
STORE_DIMENSION = Dimension(
    subject="store",
    columns=schema(store=LONG, geography=INT),
    natural_key=("store",),
    source="lines",
    derive=_extract_keys_with_geography,
)
TRADE_DIMENSION = Dimension(
    subject="trade",
    columns=schemas.SILVER_PROMOTIONS,
    natural_key=schemas.PROMOTION_KEY,
    source="promotions",
    derive=_extract_all_rows,
)
DIMENSIONS = (
    TIME_DIMENSION,
    PRODUCT_DIMENSION,
    HOUSEHOLD_DIMENSION,
    STORE_DIMENSION,
    TRADE_DIMENSION,
)


def update_dimensions(warehouse: Warehouse, silver: SilverFrames) -> list[DataFrame]:
    """Append the new members in `silver` to all five dimensions in parallel, and return them.

    `silver` only needs the rows that arrived since the last call, because they include every row
    for any member that is not stored yet. Duplicate lines do not affect the result.
    """
    jobs = [
        partial(dimension.extend, warehouse, dimension.rows_of(silver))
        for dimension in DIMENSIONS
    ]
    return run_in_parallel(warehouse.spark, jobs)


def format_members(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Convert members to a schema common to all dimensions, with `|`-delimited natural keys and attributes."""

    def format_column(name: str) -> Column:
        value = col(name).cast(TEXT)
        if dimension.columns[name].dataType == TIME:
            value = regexp_extract(value, "[0-9]{2}:[0-9]{2}", 0)
        return coalesce(value, lit(""))

    return members.select(
        lit(dimension.name).alias("dim_name"),
        col(dimension.key).alias("surrogate_key"),
        concat_ws("|", *map(format_column, dimension.natural_key)).alias("natural_key"),
        concat_ws("|", *map(format_column, dimension.attributes)).alias("attributes"),
    )
