"""Clean and deduplicate raw product snapshots into one silver row per product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, replace, when

from tillhouse.functions.pack_size import with_pack_size
from tillhouse.functions.parsing import upc_text
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.schemas import (
    COMMODITIES,
    NO_SIZE,
    PRODUCT_ATTRIBUTES,
    SILVER_PRODUCTS,
    UNKNOWN,
)
from tillhouse.storage.scratch import materialize_if_shuffled

# Default values for missing attributes.
DEFAULTS = {
    "product_description": UNKNOWN,
    "commodity": UNKNOWN,
    "brand": UNKNOWN,
    "product_size": NO_SIZE,
}

# Corrections for abbreviations and misspellings in product descriptions.
SPELLING_CORRECTIONS = {
    "SCE": "SAUCE",
    "CHAMAPNOLA": "CHAMPAGNOLA",
    "PMODORO": "POMODORO",
}


def correct_spelling(description: Column) -> Column:
    """Apply all spelling corrections. Matching is case-sensitive (uppercase only) and includes substrings of words."""
    for misspelling, correction in SPELLING_CORRECTIONS.items():
        description = replace(description, lit(misspelling), lit(correction))
    return description


def _clean_and_deduplicate(raw_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    filled = raw_df.filter(col("upc") >= 0).fillna(DEFAULTS)
    deduplicated = first_per_key(
        filled, key_columns, [desc("load_stamp"), *PRODUCT_ATTRIBUTES.names]
    )
    commodity = col("commodity")
    standardized = deduplicated.withColumns(
        {
            "upc": upc_text(col("upc")),
            "product_description": correct_spelling(col("product_description")),
            "commodity": when(commodity.isin(*COMMODITIES), commodity).otherwise(
                UNKNOWN
            ),
        }
    )
    return with_pack_size(standardized).select(*SILVER_PRODUCTS.names, "load_stamp")


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Return one cleaned row per product from its latest load, breaking ties by ascending attribute values."""
    return _clean_and_deduplicate(raw_df, ["upc"]).drop("load_stamp")


def clean_product_loads(raw_df: DataFrame) -> DataFrame:
    """Clean each load independently in a single pass, returning one row per product and `load_stamp`."""
    return _clean_and_deduplicate(raw_df, ["upc", "load_stamp"])


def with_product_attributes(
    df: DataFrame, products: DataFrame, *attributes: str, repeats_matter: bool = True
) -> DataFrame:
    """Join product attributes on `upc`, defaulting to 'Unknown' for unmatched products.

    A salted join reads `df` twice, so expensive inputs are materialized first. Salting cannot spread identical
    rows across partitions, so they are deduplicated before a salted join if `repeats_matter` is False.
    """
    lookup_df = products.select("upc", *attributes)
    if not fits_broadcast(lookup_df):
        # Until materialized, cleaned products are estimated to be as large as all raw snapshots combined.
        lookup_df = materialize_if_shuffled(lookup_df)
    if not fits_broadcast(lookup_df):
        df = materialize_if_shuffled(df if repeats_matter else df.distinct())
    return lookup(df, lookup_df, ["upc"]).fillna(UNKNOWN, list(attributes))
