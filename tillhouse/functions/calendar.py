"""The trading calendar: numbered days and weeks, four-week periods and 13-week quarters."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, hour, minute

from tillhouse.schemas import INT, LONG

FIRST_WEEK = 1
LAST_WEEK = 104
DAYS_PER_WEEK = 7
WEEKS_PER_PERIOD = 4
WEEKS_PER_QUARTER = 13
WEEKS_PER_YEAR = 52
MINUTES_PER_DAY = 1440

DAYS_PER_PERIOD = DAYS_PER_WEEK * WEEKS_PER_PERIOD
DAYS_PER_QUARTER = DAYS_PER_WEEK * WEEKS_PER_QUARTER
LAST_DAY = DAYS_PER_WEEK * LAST_WEEK

# The last day followed by a full quarter, so the observation window after it is complete.
CUTOFF_DAY = LAST_DAY - DAYS_PER_QUARTER


def bucket_number(column: str | Column, bucket_size: int) -> Column:
    """Return the bucket number for a position, where positions 1 to `bucket_size` form bucket 1."""
    position = col(column) if isinstance(column, str) else column
    return ceil(position / bucket_size).cast(INT)


def week_of_day(day_col: str = "day") -> Column:
    """Return the week that a day belongs to."""
    return bucket_number(day_col, DAYS_PER_WEEK)


def period_of_day(day_col: str = "day") -> Column:
    """Return the four-week period that a day belongs to."""
    return bucket_number(day_col, DAYS_PER_PERIOD)


def quarter_of_week(week_col: str = "week") -> Column:
    """Return the quarter that a week belongs to."""
    return bucket_number(week_col, WEEKS_PER_QUARTER)


def is_in_calendar(week_col: str = "week") -> Column:
    """Return whether a week falls within the trading calendar."""
    return col(week_col).between(FIRST_WEEK, LAST_WEEK)


def calendar_minute(
    day_col: str = "day", time_col: str = "time_of_transaction"
) -> Column:
    """Return the number of minutes since the start of day 1."""
    return (
        (col(day_col).cast(LONG) - 1) * MINUTES_PER_DAY
        + hour(time_col) * 60
        + minute(time_col)
    )
