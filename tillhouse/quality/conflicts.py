"""Detect conflicting rows, and fact rows with no matching dimension member."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tillhouse.functions.bits import mask_bit, mask_index
from tillhouse.functions.calendar import week_of_day
from tillhouse.functions.measures import (
    count_distinct_known,
    is_known,
    line_count,
    zero_if_null,
    is_priced_line,
    total_sales,
    unit_price,
)
from tillhouse.functions.parsing import read_id, upc_text
from tillhouse.gold.dimensions import DIMENSIONS, Dimension, latest_geography
from tillhouse.gold.fact import LOOKUP_VALUES, transaction_key
from tillhouse.operators.keys import repeated_keys
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordered import median_bounds
from tillhouse.schemas import GEOGRAPHIES, LINE_KEY, PROMOTION_KEY, TOTAL
from tillhouse.sources.frames import get_latest_load
from tillhouse.sources.source import Source
from tillhouse.storage.scratch import materialize

# A unit price is an outlier if it is above or below the median by more than this factor.
OUTLIER_FACTOR = 5

_REGIONAL_ENTITIES = ("household", "store")


def ambiguous_merge_keys(lines: DataFrame, source: Source) -> DataFrame:
    """Find merge keys shared by multiple distinct source rows for the fact, product and promotion tables.

    Products and promotions are checked on their latest raw load, so the comparison is case- and whitespace-sensitive.
    """
    product_load = get_latest_load(source.products())
    promotion_load = get_latest_load(source.promotions())
    id_cols = (read_id(name).alias(name) for name in ("upc", "store"))
    promotion_keys = promotion_load.distinct().select(*id_cols, "week")
    checks = {
        "sales_fact": (repeated_keys(lines, LINE_KEY), transaction_key()),
        "products": (
            repeated_keys(product_load.dropna(subset="upc").distinct(), ["upc"]),
            col("upc").cast("string"),
        ),
        "promotions": (
            repeated_keys(promotion_keys.dropna(), PROMOTION_KEY),
            concat_ws("-", upc_text(col("upc")), "store", "week"),
        ),
    }
    results = (
        keys.select(
            lit(target).alias("target_name"),
            merge_key.alias("merge_key"),
            "source_rows",
        )
        for target, (keys, merge_key) in checks.items()
    )
    return reduce(DataFrame.unionByName, results)


def geography_conflicts(lines: DataFrame) -> DataFrame:
    """Find households and stores with lines in both regions, along with the region their dimension retains."""
    counts = {
        f"lines_geography_{region}": count_if(col("geography") == region)
        for region in GEOGRAPHIES
    }
    return (
        lines.unpivot(
            ["geography", "day"], list(_REGIONAL_ENTITIES), "entity", "entity_id"
        )
        .groupBy("entity", "entity_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            latest_geography().alias("kept_geography"),
        )
        .filter(least(*counts) > 0)
    )


def calendar_conflicts(lines: DataFrame) -> DataFrame:
    """Find incomplete or inconsistent (day, week) pairs, along with the affected sales."""
    is_consistent = coalesce(col("week") == week_of_day(), lit(False))
    return (
        lines.filter(~is_consistent)
        .groupBy("day", "week")
        .agg(
            week_of_day().alias("expected_week"),
            line_count(),
            count_distinct_known("store").alias("stores"),
            total_sales(),
        )
    )


def price_outliers(lines: DataFrame) -> DataFrame:
    """Find lines whose unit price is an outlier relative to the product's exact median. Scans `lines` twice."""
    priced_lines = lines.filter(is_priced_line()).select(
        "upc",
        "store",
        "day",
        "basket",
        "units",
        "dollar_sales",
        unit_price().alias("unit_price"),
    )
    bounds = median_bounds(
        priced_lines.groupBy("upc", "unit_price").count(),
        ["upc"],
        "unit_price",
        "count",
    )
    medians = materialize(
        bounds.select("upc", col("lower_middle").alias("median_price"))
    )
    price = col("unit_price")
    median = col("median_price")
    return lookup(priced_lines, medians, ["upc"]).filter(
        (price > median * OUTLIER_FACTOR) | (price * OUTLIER_FACTOR < median)
    )


def _failed_lookups(fact: DataFrame) -> DataFrame:
    """Aggregate totals per failed lookup. Most lines have no promotion, so each row packs up to 64 `weeks` in a bitmask."""

    def build_failed_lookup(dimension: Dimension) -> Column:
        values = (
            when(lit(n in dimension.natural_key), col(n)).alias(n)
            for n in LOOKUP_VALUES.names
        )
        return when(
            isnull(dimension.key), struct(lit(dimension.key).alias("key_name"), *values)
        )

    lookups = array_append(
        array_compact(array(*map(build_failed_lookup, DIMENSIONS))), None
    )
    unknown_counts = (
        count_if(isnotnull(f"{e}_key") & ~is_known(e)).alias(f"unknown_{e}")
        for e in _REGIONAL_ENTITIES
    )
    week = col("lookup.week")
    return (
        fact.withColumn("lookup", explode(lookups))
        .groupBy(
            *(f"lookup.{n}" for n in ("key_name", *LOOKUP_VALUES.names) if n != "week"),
            mask_index(week),
        )
        .agg(
            bit_or(mask_bit(week)).alias("weeks"),
            line_count(),
            total_sales(),
            *unknown_counts,
        )
    )


def unmatched_keys(fact: DataFrame) -> DataFrame:
    """Summarize the unmatched fact rows, sales and lookup values for each of the five dimension keys.

    `fact` must include its lookup values. It is scanned once: each row is counted under every failed
    lookup, and under a null key name for the overall totals.
    """

    def sum_for_key(column: str | Column, key_name: str | None) -> Column:
        value = col(column) if isinstance(column, str) else column
        return zero_if_null(F.sum(when(col("key_name").eqNullSafe(key_name), value)))

    def build_metrics(dimension: Dimension) -> Column:
        has_unknown_member = dimension.subject in _REGIONAL_ENTITIES
        return struct(
            lit(dimension.key).alias("key_name"),
            sum_for_key("line_count", None).alias("fact_rows"),
            sum_for_key("line_count", dimension.key).alias("unmatched_rows"),
            sum_for_key("dollar_sales", dimension.key)
            .cast(TOTAL)
            .alias("unmatched_sales"),
            sum_for_key(bit_count("weeks"), dimension.key).alias("unmatched_members"),
            sum_for_key(
                f"unknown_{dimension.subject}" if has_unknown_member else lit(0), None
            ).alias("unknown_rows"),
        )

    return (
        _failed_lookups(fact)
        .agg(array(*map(build_metrics, DIMENSIONS)).alias("keys"))
        .select(inline("keys"))
    )
