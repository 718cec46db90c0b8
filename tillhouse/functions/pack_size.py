"""Parse free-text product pack sizes into ounces."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    try_divide,
    when,
)

from tillhouse.schemas import NO_SIZE

OUNCES_PER_POUND = 16

# Shelf codes that clerks put before a size.
SHELF_CODE_PREFIXES = ("N ", "P ", "CR ", "SO ")
# Notes that clerks write in place of a size.
CLERK_NOTES = ("KH#", "CUST REQST", "NO TAG")
# Replacements applied only when the entire string matches.
SIZE_REPLACEMENTS = {"GAL": "128 OZ", "##########": NO_SIZE, "": NO_SIZE, " ": NO_SIZE}

_INTEGER_PATTERN = "([0-9]+)"
_NUMBER_PATTERN = r"([0-9]+(?:\.[0-9]+)?)"

# Each rule pairs a weight regex with a function that converts its capture groups to ounces.
_WEIGHT_RULES = (
    (rf"{_NUMBER_PATTERN}\s*OZ(?:\s+[A-Za-z]+)?", lambda group: group(1)),
    (rf"{_NUMBER_PATTERN}\s*LB", lambda group: group(1) * OUNCES_PER_POUND),
    (
        rf"{_NUMBER_PATTERN}\s*LB\s+{_NUMBER_PATTERN}\s*OZ",
        lambda group: group(1) * OUNCES_PER_POUND + group(2),
    ),
    (rf"{_INTEGER_PATTERN}(?:\s*Z)?", lambda group: group(1)),
    (
        rf"{_INTEGER_PATTERN}\s+{_INTEGER_PATTERN}/{_INTEGER_PATTERN}\s*OZ",
        lambda group: group(1) + try_divide(group(2), group(3)),
    ),
)


def normalize_size(size: Column) -> Column:
    """Normalize a size string by applying only the first matching replacement rule."""

    def replace_when(condition: Column, old: str, new: str) -> Column:
        return when(condition, replace(size, lit(old), lit(new)))

    return coalesce(
        replace_when(size.contains("OUNCE"), "OUNCE", "OZ"),
        *(
            replace_when(size.startswith(prefix), prefix, "")
            for prefix in SHELF_CODE_PREFIXES
        ),
        *(when(size.contains(note), NO_SIZE) for note in CLERK_NOTES),
        *(
            when(size == text, replacement)
            for text, replacement in SIZE_REPLACEMENTS.items()
        ),
        replace(size, lit("FL OZ"), lit("OZ")),
    )


def ounces(normalized_size: Column) -> Column:
    """Parse a normalized size string into ounces, or return null if no weight pattern matches."""

    def make_group_extractor(pattern: str):
        return lambda index: nullif(
            regexp_extract(normalized_size, rf"\A\s*{pattern}\s*\z", index), lit("")
        ).cast("double")

    return coalesce(
        *(
            to_ounces(make_group_extractor(pattern))
            for pattern, to_ounces in _WEIGHT_RULES
        )
    )


def format_size_label(normalized_size: Column, size_oz: Column) -> Column:
    """Format a weight like `7.25 OZ`, falling back to the size string with its whitespace collapsed."""
    weight = call_function("format_number", F.round(size_oz, 4), lit("0.0###"))
    fallback = replace(
        regexp_replace(normalized_size, r"\s+", " "), lit("OZ."), lit("OZ")
    )
    return coalesce(concat(weight, lit(" OZ")), fallback)


@cache
def _pack_size_expressions() -> dict[str, Column]:
    return {
        "_tidy": normalize_size(col("product_size")),
        "size_oz": ounces(col("_tidy")),
        "product_size_standardized": format_size_label(col("_tidy"), col("size_oz")),
    }


def with_pack_size(df: DataFrame) -> DataFrame:
    """Add `size_oz` and `product_size_standardized`, both derived from `product_size`."""
    for name, expr in _pack_size_expressions().items():
        df = df.withColumn(name, expr)
    return df.drop("_tidy")
