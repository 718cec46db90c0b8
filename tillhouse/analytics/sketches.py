"""Approximate aggregations using mergeable sketches, for metrics too expensive to compute exactly on every run."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from tillhouse.functions.calendar import is_in_calendar, quarter_of_week
from tillhouse.functions.measures import is_known, line_count, sum_columns, total_sales
from tillhouse.operators.lookup import lookup
from tillhouse.schemas import UNKNOWN
from tillhouse.silver.products import with_product_attributes
from tillhouse.storage.scratch import materialize

# Sketches of 2**14 entries have a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of a percentile is 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
HEAVY_HITTER_PERCENT = 1
MAX_TRACKED_VALUES = 20_000
MERGE_TASKS = 512
TOP_BRANDS = 20


def weekly_reach_sketches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of buying households per commodity and week."""
    household_lines = lines.filter(is_known("household") & is_in_calendar()).select(
        "upc", "week", "household"
    )
    return (
        with_product_attributes(household_lines, products, "commodity")
        .groupBy("commodity", "week")
        .agg(line_count(), hll_sketch_agg("household", HLL_LG_CONFIG_K).alias("sketch"))
    )


def reach_by_quarter(weekly_sketches: DataFrame) -> DataFrame:
    """Merge weekly sketches to estimate distinct households per commodity and quarter; null keys mark cube totals."""
    households = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        weekly_sketches.withColumn("quarter_no", quarter_of_week())
        .cube("commodity", "quarter_no")
        .agg(*sum_columns("line_count"), households.alias("households"))
    )


def basket_quantiles(lines: DataFrame) -> DataFrame:
    """Compute approximate percentiles of basket totals per region and quarter, without interpolation."""
    totals = (
        lines.filter(is_known("basket") & is_in_calendar())
        .groupBy("geography", quarter_of_week().alias("quarter_no"), "basket")
        .agg(total_sales())
    )
    quantiles = percentile_approx(
        "dollar_sales", [percent / 100 for percent in PERCENTILES], PERCENTILE_ACCURACY
    )
    by_percentile = map_from_arrays(lit(list(PERCENTILES)), "quantiles")
    return (
        totals.groupBy("geography", "quarter_no")
        .agg(count("*").alias("baskets"), quantiles.alias("quantiles"))
        .select("*", explode(by_percentile).alias("percentile", "basket_sales"))
        .select("geography", "quarter_no", "percentile", "baskets", "basket_sales")
    )


def heavy_hitters(lines: DataFrame, percent: float = HEAVY_HITTER_PERCENT) -> DataFrame:
    """Return households, products and stores that account for at least `percent`% of lines, with estimated counts.

    A single pass builds a frequent-items sketch per column, which avoids shuffling a row per distinct value.
    Estimates never undercount, so there are no false negatives, and overcount by less than 0.02% of all lines.
    """
    columns = ["household", "upc", "store"]
    # Merge the per-partition sketches in two stages so that no single task has to read all of them.
    partial_sketches = lines.groupBy(spark_partition_id() % MERGE_TASKS).agg(
        line_count(),
        *(
            expr(f"approx_top_k_accumulate({name}, {MAX_TRACKED_VALUES})").alias(name)
            for name in columns
        ),
    )

    def estimate_top_k(name: str) -> Column:
        sketch = f"approx_top_k_combine({name}, {MAX_TRACKED_VALUES})"
        top_k = expr(f"approx_top_k_estimate({sketch}, {math.ceil(2 * 100 / percent)})")
        return top_k.cast("array<struct<key_value: string, line_count: bigint>>").alias(
            name
        )

    # Group by a constant: in a global aggregation, a task with no input still emits a sketch, which makes Spark fail.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(F.sum("line_count").alias("all_lines"), *map(estimate_top_k, columns))
        .unpivot("all_lines", columns, "key_name", "suspects")
        .select("all_lines", "key_name", inline("suspects"))
        .filter(col("line_count") * 100 >= col("all_lines") * percent)
        .drop("all_lines")
    )


def brand_overlap(
    lines: DataFrame,
    products: DataFrame,
    brands: int = TOP_BRANDS,
    purchases: DataFrame | None = None,
) -> DataFrame:
    """Estimate the union and intersection of buying households for each pair of top brands.

    Top brands are selected from per-product line counts first, so only their buyers are sketched. Theta
    sketches ignore duplicates, so they can be built from non-deduplicated `purchases`, if provided.
    """
    line_counts = lines.filter(is_known("household")).groupBy("upc").agg(line_count())
    product_counts = materialize(
        line_counts.join(products.select("upc", "brand"), "upc").filter(
            col("brand") != UNKNOWN
        )
    )
    ranked_brands = (
        product_counts.groupBy("brand")
        .agg(*sum_columns("line_count"))
        .orderBy(desc("line_count"), "brand")
    )
    top_brand_products = product_counts.select("upc", "brand").filter(
        col("brand").isin([row.brand for row in ranked_brands.take(brands)])
    )
    household_lines = (
        (lines if purchases is None else purchases)
        .filter(is_known("household"))
        .select("upc", "household")
    )
    brand_sketches = (
        lookup(
            household_lines,
            top_brand_products,
            ["upc"],
            "inner",
            counts=product_counts.withColumnRenamed("line_count", "count"),
        )
        .groupBy("brand")
        .agg(theta_sketch_agg("household", HLL_LG_CONFIG_K).alias("sketch"))
        .agg(sort_array(collect_list(struct("brand", "sketch"))).alias("leading"))
    )
    pairs = brand_sketches.select(
        "leading", posexplode("leading").alias("place", "b")
    ).select(explode(F.slice("leading", 1, col("place"))).alias("a"), "b")
    union_size = theta_sketch_estimate(
        theta_union("a.sketch", "b.sketch", HLL_LG_CONFIG_K)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.sketch", "b.sketch")
    )
    return pairs.select(
        col("a.brand").alias("brand_a"),
        col("b.brand").alias("brand_b"),
        union_size.alias("either_households"),
        least(intersection_size, union_size).alias("shared_households"),
    )
