"""A DataFrame-backed source, and helpers for replaying a source's load history one run at a time."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.session import run_in_parallel
from tillhouse.sources.source import Source, filter_after_day, filter_after_week


@dataclass(frozen=True)
class FrameSource:
    """A source backed by three DataFrames that match the raw schemas."""

    raw_transactions: DataFrame
    raw_products: DataFrame
    raw_promotions: DataFrame

    def transactions(self, after_day: int | None = None) -> DataFrame:
        """Return transaction lines, optionally only those after a day watermark."""
        return filter_after_day(self.raw_transactions, after_day)

    def products(self) -> DataFrame:
        """Return all full snapshots of the product table."""
        return self.raw_products

    def promotions(self, after_week: int | None = None) -> DataFrame:
        """Return promotion rows, optionally only those after a week watermark."""
        return filter_after_week(self.raw_promotions, after_week)

    def stamped(self, load_stamp: str) -> Self:
        """Return this source unchanged, since every row already has a load stamp."""
        return self


def list_load_stamps(raw: DataFrame) -> list[str]:
    """Return a raw table's distinct load stamps, oldest first. There is one per export run."""
    return sorted(
        row.load_stamp for row in raw.select("load_stamp").distinct().collect()
    )


def newest_stamp(raw: DataFrame) -> str | None:
    """Return a raw table's latest load stamp, or None if the table is empty."""
    return raw.agg(F.max("load_stamp")).first()[0]


def get_latest_load(raw: DataFrame) -> DataFrame:
    """Return the rows from a raw table's latest load."""
    return raw.filter(col("load_stamp") == lit(newest_stamp(raw)))


def split_latest_load(source: Source) -> tuple[FrameSource, FrameSource]:
    """Split a source into (earlier loads, latest load), using each table's own latest load stamp."""
    tables = source.transactions(), source.products(), source.promotions()
    latest_stamps = run_in_parallel(
        tables[0].sparkSession, [partial(newest_stamp, table) for table in tables]
    )
    latest_filters = [col("load_stamp") == lit(stamp) for stamp in latest_stamps]
    return (
        FrameSource(
            *(
                table.filter(~is_latest)
                for table, is_latest in zip(tables, latest_filters)
            )
        ),
        FrameSource(
            *(
                table.filter(is_latest)
                for table, is_latest in zip(tables, latest_filters)
            )
        ),
    )
