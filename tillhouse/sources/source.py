"""The source interface for the three operational tables, and shared schema validation."""

from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from tillhouse.functions.parsing import read_day

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class SchemaMismatchError(ValueError):
    """Raised when an expected source column is missing or has an incompatible type."""


class Source(Protocol):
    """Interface for reading the operational tables. A watermark of None disables filtering."""

    def transactions(self, after_day: int | None = None) -> DataFrame:
        """Return transaction lines whose day is parseable and greater than `after_day`."""

    def products(self) -> DataFrame:
        """Return all full snapshots of the product table."""

    def promotions(self, after_week: int | None = None) -> DataFrame:
        """Return promotion rows whose week is greater than `after_week`."""

    def stamped(self, load_stamp: str) -> Self:
        """Return a source that adds the given `load_stamp` to tables without that column."""


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    type_names = actual.simpleString(), expected.simpleString()
    if all(type_name in _INTEGER_TYPES for type_name in type_names):
        return _INTEGER_TYPES.index(type_names[0]) <= _INTEGER_TYPES.index(
            type_names[1]
        )
    return type_names[0] == type_names[1]


def conform_to_schema(
    df: DataFrame, expected_schema: StructType, source_name: str
) -> DataFrame:
    """Validate `df` and return it with the columns and types of `expected_schema`.

    Narrower integer types are widened and extra columns are dropped. Any other mismatch
    raises, because a renamed or retyped column would otherwise silently become null.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = [
        (
            f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in actual_types
            else f"{field.name} is missing"
        )
        for field in expected_schema
        if field.name not in actual_types
        or not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if errors:
        raise SchemaMismatchError(f"{source_name}: {'; '.join(errors)}")
    return df if df.schema == expected_schema else df.to(expected_schema)


def filter_after_day(transactions: DataFrame, watermark: int | None) -> DataFrame:
    """Return transaction lines after a day watermark. Days are stored as strings but compared numerically."""
    return (
        transactions
        if watermark is None
        else transactions.filter(read_day() > watermark)
    )


def filter_after_week(promotions: DataFrame, watermark: int | None) -> DataFrame:
    """Return promotion rows after a week watermark."""
    return (
        promotions if watermark is None else promotions.filter(col("week") > watermark)
    )
