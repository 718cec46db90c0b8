"""Derive a product change feed and version history from successive full snapshots."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    create_map,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    try_element_at,
    when,
)

from tillhouse.functions.measures import zero_if_null
from tillhouse.functions.parsing import read_id, upc_text
from tillhouse.schemas import PRODUCT_ATTRIBUTES, TEXT
from tillhouse.silver.products import clean_product_loads
from tillhouse.sources.frames import list_load_stamps

_TRACKED_COLUMNS = PRODUCT_ATTRIBUTES.names


def _product_load_window() -> Window:
    return Window.partitionBy("upc").orderBy("load_stamp")


def _listings_with_previous(raw_products: DataFrame) -> DataFrame:
    """Return one row per product and load, with its attribute `values` and those of its `previous` listing."""
    listings = clean_product_loads(raw_products).select(
        "upc", "load_stamp", struct(*_TRACKED_COLUMNS).alias("values")
    )
    return listings.withColumn("previous", lag("values").over(_product_load_window()))


def snapshot_changes(raw_products: DataFrame) -> DataFrame:
    """Return the products added, removed or changed in each load relative to the previous load."""
    stamps = list_load_stamps(raw_products)
    next_load_map = create_map(
        *(lit(stamp) for pair in pairwise(stamps) for stamp in pair)
    ).cast("map<string,string>")
    stamp = col("load_stamp")
    listings = _listings_with_previous(raw_products).withColumns(
        {
            "continued": try_element_at(
                next_load_map, lag(stamp).over(_product_load_window())
            ).eqNullSafe(stamp),
            "next_load": try_element_at(next_load_map, stamp),
            "next_listing": lead(stamp).over(_product_load_window()),
        }
    )

    def build_change(load_stamp, change_type: str, columns=None):
        changed_columns = lit(columns).cast(TEXT).alias("changed_columns")
        return struct(
            load_stamp.alias("load_stamp"),
            "upc",
            lit(change_type).alias("change_type"),
            changed_columns,
        )

    diff_cols = concat_ws(
        ",",
        *(
            when(col(f"values.{n}") != col(f"previous.{n}"), n)
            for n in _TRACKED_COLUMNS
        ),
    )
    changes = array(
        when(~col("continued") & stamp.isin(stamps[1:]), build_change(stamp, "added")),
        when(
            col("continued") & (diff_cols != ""),
            build_change(stamp, "changed", diff_cols),
        ),
        when(
            ~col("next_listing").eqNullSafe(col("next_load")),
            build_change(col("next_load"), "removed"),
        ),
    )
    return listings.select(inline(array_compact(changes)))


def product_versions(raw_products: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product history. Each version is valid from its load stamp until the next version's."""
    version_starts = _listings_with_previous(raw_products).filter(
        ~col("values").eqNullSafe(col("previous"))
    )
    return version_starts.select(
        "upc",
        row_number().over(_product_load_window()).alias("version_no"),
        "values.*",
        col("load_stamp").alias("valid_from"),
        lead("load_stamp").over(_product_load_window()).alias("valid_to"),
    )


def history_with_lines(raw_products: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Return each product version with the number of raw transaction lines loaded during its validity period.

    Lines are pre-aggregated by product and load so that best-selling products do not skew the join.
    """
    versions = product_versions(raw_products)
    line_counts = (
        raw_lines.groupBy(read_id("upc").alias("number"), "load_stamp")
        .count()
        .select(upc_text(col("number")).alias("upc"), "load_stamp", "count")
    )
    stamp = col("load_stamp")
    valid_to = col("valid_to")
    in_validity_period = (stamp >= col("valid_from")) & (
        valid_to.isNull() | (stamp < valid_to)
    )
    return (
        versions.join(line_counts, "upc", "left")
        .groupBy(versions.columns)
        .agg(
            zero_if_null(F.sum(when(in_validity_period, col("count")))).alias(
                "raw_lines"
            )
        )
    )
