"""Parse numbers, amounts, times and product codes from source strings.

Each parser defines its accepted format as a regex and returns null for anything else. A plain cast
would also accept signs, exponents and `NaN`, and would behave differently in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, floor, lit, lpad, when
from pyspark.sql.types import DataType

from tillhouse.schemas import AMOUNT, INT, LONG, TEXT, TIME

UPC_LENGTH = 10
ID_DIGITS = 18
DAY_DIGITS = 9


def _matches_pattern(column: str, pattern: str) -> Column:
    return col(column).rlike(rf"\A *+{pattern} *+\z")


def _cast_if_matches(column: str, pattern: str, data_type: DataType) -> Column:
    return when(_matches_pattern(column, pattern), col(column).try_cast(data_type))


def _is_whole_number(column: str, max_digits: int) -> Column:
    # Fast path: if the parsed number has as many digits as the string has bytes, the string contains only digits.
    # This handles most values at a fraction of the cost of the regex.
    powers_of_ten = ", ".join(str(10**exponent) for exponent in range(max_digits))
    only_digits = expr(
        f"{column} >= '1' AND {column} < ':' "
        f"AND try_cast({column} AS BIGINT) >= get(array({powers_of_ten}), octet_length({column}) - 1)"
    )
    return only_digits | _matches_pattern(column, rf"\d{{1,{max_digits}}}+")


def is_valid_id(column: str) -> Column:
    """Return whether `read_id` can parse the value; never null."""
    return coalesce(_is_whole_number(column, ID_DIGITS), lit(False))


def read_id(column: str) -> Column:
    """Parse a product, household, store or basket ID of up to 18 digits."""
    return when(_is_whole_number(column, ID_DIGITS), col(column).try_cast(LONG))


def read_day(column: str = "day") -> Column:
    """Parse a day number of up to nine digits."""
    return when(_is_whole_number(column, DAY_DIGITS), col(column).try_cast(INT))


def parse_amount(column: str = "dollar_sales") -> Column:
    """Parse a dollar amount with at most two decimal places; refunds are negative."""
    return _cast_if_matches(column, r"-?\d{1,9}+(?:\.\d\d?)?", AMOUNT)


def parse_hhmm(column: str = "time_of_transaction") -> Column:
    """Parse a time of day into an HHMM integer; leading zeros are optional."""
    return _cast_if_matches(column, r"(?:(?:[01]?\d|2[0-3])?[0-5])?\d", INT)


def hhmm_to_timestamp(hhmm: Column) -> Column:
    """Convert an HHMM integer to a timestamp on 1970-01-01, regardless of the session time zone."""
    minutes = floor(hhmm / 100) * 60 + hhmm % 100
    return lit("1970-01-01").cast(TIME) + expr("INTERVAL 1 MINUTE") * minutes


def upc_text(number: Column) -> Column:
    """Zero-pad a product number to ten digits; longer codes are never truncated."""
    digits = number.cast(TEXT)
    return when(number < 10**UPC_LENGTH, lpad(digits, UPC_LENGTH, "0")).otherwise(
        digits
    )
