"""Audit point-of-sale feeds for missing days and for lines corrected by later loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    median,
)

from tillhouse.functions.measures import (
    is_known,
    line_count,
    sum_columns,
    total_sales,
    total_units,
)
from tillhouse.operators.lookup import lookup, lookup_all
from tillhouse.operators.ordered import number_rows
from tillhouse.schemas import LINE_KEY, RAW_TRANSACTIONS
from tillhouse.silver.transactions import filter_valid_lines
from tillhouse.storage.scratch import materialize

# A gap is reported if the store would normally have recorded at least this many lines during it.
MIN_EXPECTED_LINES = 20
# A day is a trading day if its chain-wide line count is at least this percentage of the daily median.
TRADING_DAY_PERCENT = 10


def feed_gaps(
    lines: DataFrame, min_expected_lines: int = MIN_EXPECTED_LINES
) -> DataFrame:
    """Find gaps (consecutive trading days with no lines from a store) that are too long for the store's usual volume.

    This exposes lost deliveries, which the watermark silently skips.
    A gap is `ongoing` if it extends to the chain's latest trading day, as it does for a closed store.
    Only trading days count, and a store's volume is its median daily line count divided by its median
    interval between active days, so holidays and misdated lines neither create nor hide gaps.
    """
    daily_counts = materialize(
        lines.filter(isnotnull("day")).groupBy("store", "day").agg(line_count())
    )
    calendar = _number_trading_days(daily_counts)
    (max_day_number,) = calendar.agg(F.max("number")).first()

    store_window = Window.partitionBy("store")
    day_number = col("number")
    next_active_day = coalesce("resumed", lit((max_day_number or 0) + 1))
    median_interval = coalesce(
        median(col("resumed") - day_number).over(store_window), lit(1)
    )
    expected_lines = (
        (next_active_day - day_number - 1)
        * median("line_count").over(store_window)
        / median_interval
    )
    gaps = (
        lookup(daily_counts.filter(is_known("store")), calendar, ["day"], "inner")
        .withColumn("resumed", lead(day_number).over(store_window.orderBy(day_number)))
        .withColumns(
            {
                "first": day_number + 1,
                "last": next_active_day - 1,
                "expected_lines": expected_lines,
            }
        )
        .filter(
            (col("first") <= col("last"))
            & (col("expected_lines") >= min_expected_lines)
        )
    )
    dated_gaps = lookup_all(
        gaps,
        [
            (calendar.toDF(bound, f"{bound}_day"), [bound])
            for bound in ("first", "last")
        ],
    )
    return dated_gaps.select(
        "store",
        "first_day",
        "last_day",
        "expected_lines",
        isnull("resumed").alias("ongoing"),
    )


def _number_trading_days(daily_counts: DataFrame) -> DataFrame:
    """Assign a sequential `number`, starting at 1, to each chain-wide trading `day`."""
    daily_totals = materialize(
        daily_counts.groupBy("day").agg(*sum_columns("line_count"))
    )
    (median_lines,) = daily_totals.agg(median("line_count")).first()
    trading_days = daily_totals.filter(
        100 * col("line_count") >= TRADING_DAY_PERCENT * (median_lines or 0)
    )
    return number_rows(trading_days.select("day"), ["day"], "number")


def line_corrections(raw_lines: DataFrame) -> DataFrame:
    """Find line keys whose units or sales changed since the previous load that contained them.

    This is the audit trail of the load-by-load merge. Missing measures are not imputed here, so a
    difference in imputation means between loads does not count as a correction.
    """
    line_versions = (
        filter_valid_lines(raw_lines.select(RAW_TRANSACTIONS.names))
        .distinct()
        .groupBy(*LINE_KEY, "load_stamp")
        .agg(total_units(), total_sales())
    )
    window = Window.partitionBy(*LINE_KEY).orderBy("load_stamp")
    previous_cols = {
        f"previous_{name}": lag(name).over(window)
        for name in ("load_stamp", "units", "dollar_sales")
    }
    is_unchanged = equal_null("units", "previous_units") & equal_null(
        "dollar_sales", "previous_dollar_sales"
    )
    return line_versions.withColumns(previous_cols).filter(
        isnotnull("previous_load_stamp") & ~is_unchanged
    )
