"""Shared predicates and aggregate expressions for transaction lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from tillhouse.schemas import AMOUNT, TOTAL, UNKNOWN_ID


def _to_column(column: str | Column) -> Column:
    return col(column) if isinstance(column, str) else column


def is_known(column: str) -> Column:
    """Return whether a household, store or basket ID differs from the `UNKNOWN_ID` sentinel."""
    return col(column) != UNKNOWN_ID


def is_dated_household_line() -> Column:
    """Return whether a line has a known household and a non-null day, as required for purchase histories."""
    return is_known("household") & col("day").isNotNull()


def is_paid_line() -> Column:
    """Return whether a line has positive sales, which excludes refunds and free items."""
    return col("dollar_sales") > 0


def is_priced_line() -> Column:
    """Return whether a line has positive sales and units, and therefore a meaningful unit price."""
    return is_paid_line() & (col("units") > 0)


def zero_if_null(column: str | Column) -> Column:
    """Replace null with zero."""
    return coalesce(_to_column(column), lit(0))


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def unit_price(amount_col: str = "dollar_sales", units_col: str = "units") -> Column:
    """Return the price per unit in dollars, rounded half up to the nearest cent."""
    return F.round(try_divide(amount_col, units_col), 2).cast(AMOUNT)


def line_count() -> Column:
    """Count the lines in a group."""
    return count("*").alias("line_count")


def coupon_lines() -> Column:
    """Count the lines in a group that were bought with a coupon."""
    return count_if(col("coupon") == 1).alias("coupon_lines")


def count_distinct_known(column: str) -> Column:
    """Count the distinct household, store or basket IDs in a group, excluding `UNKNOWN_ID`."""
    return count_distinct(when(is_known(column), col(column)))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column and keep its original name, for rolling up subtotals."""
    return [F.sum(column).alias(column) for column in columns]


def money_sum(amount: str | Column) -> Column:
    """Return the exact sum of the amounts, or zero if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def total_sales() -> Column:
    """Sum a group's dollar sales, net of refunds."""
    return F.sum("dollar_sales").cast(TOTAL).alias("dollar_sales")


def total_units() -> Column:
    """Sum a group's units sold."""
    return F.sum("units").alias("units")


def sales_or_zero() -> Column:
    """Return `total_sales`, or zero if the group has no non-null amounts."""
    return money_sum("dollar_sales").alias("dollar_sales")


def units_or_zero() -> Column:
    """Return `total_units`, or zero if the group has no non-null unit counts."""
    return zero_if_null(F.sum("units")).alias("units")
