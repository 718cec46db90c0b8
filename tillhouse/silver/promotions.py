"""Clean and deduplicate raw promotions into one silver row per product, store and week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, lit, lower, trim

from tillhouse.functions.calendar import is_in_calendar
from tillhouse.functions.parsing import read_id, upc_text
from tillhouse.operators.keys import first_per_key
from tillhouse.schemas import GEOGRAPHIES, PROMOTION_KEY, SILVER_PROMOTIONS

# Default value for a missing feature (advertisement) or display description.
NOT_SPECIFIED = "not specified"


def parse_promotion_values(raw_df: DataFrame) -> DataFrame:
    """Cast rows to the silver schema and normalize descriptions, keeping `load_stamp`. No rows are dropped."""
    descriptions = {
        name: trim(lower(coalesce(name, lit(NOT_SPECIFIED))))
        for name in ("feature_desc", "display_desc")
    }
    parsed_df = raw_df.withColumns(
        {"upc": upc_text(read_id("upc")), "store": read_id("store"), **descriptions}
    )
    return parsed_df.select(*SILVER_PROMOTIONS.names, "load_stamp")


def deduplicate_promotions(parsed_df: DataFrame) -> DataFrame:
    """Return the latest row for each key, valid or not, breaking ties by ascending attribute values."""
    order_by = [
        desc("load_stamp"),
        "feature_desc",
        "display_desc",
        asc_nulls_last("geography"),
    ]
    return first_per_key(parsed_df, PROMOTION_KEY, order_by)


def promotion_checks() -> dict[str, Column]:
    """Return the promotion validation checks in order, keyed by name. They never evaluate to null."""
    geography = col("geography")
    return {
        "week": col("week").isNotNull() & is_in_calendar(),
        "geography": geography.isNotNull() & geography.isin(*GEOGRAPHIES),
    }


def is_valid_promotion() -> Column:
    """Return whether a promotion passes all validation checks."""
    has_valid_week, has_valid_geography = promotion_checks().values()
    return has_valid_week & has_valid_geography


def clean_promotions(raw_df: DataFrame) -> DataFrame:
    """Parse, deduplicate and validate promotions. Validation runs last, so an invalid update removes a promotion."""
    return (
        deduplicate_promotions(parse_promotion_values(raw_df))
        .filter(is_valid_promotion())
        .drop("load_stamp")
    )
