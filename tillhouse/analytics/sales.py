"""Sales aggregations by product, time and location. All functions take silver tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    hour,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from tillhouse.functions.calendar import (
    DAYS_PER_WEEK,
    WEEKS_PER_YEAR,
    bucket_number,
    is_in_calendar,
)
from tillhouse.functions.measures import (
    count_distinct_known,
    is_known,
    line_count,
    money_sum,
    zero_if_null,
    safe_divide,
    sum_columns,
    total_sales,
    total_units,
)
from tillhouse.operators.keys import top_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.schemas import COMMODITIES, GEOGRAPHIES, INT, LONG, TOTAL, UNKNOWN
from tillhouse.silver.products import with_product_attributes

MOVING_WINDOW_WEEKS = 4
TOP_PRODUCTS = 10

_GROUPING_COLUMNS = ["commodity", "brand", "geography"]
_MEASURE_COLUMNS = ["line_count", "units", "cents"]
_COMMODITIES = [*COMMODITIES, UNKNOWN]


def _basket_count() -> Column:
    return count_distinct_known("basket").alias("baskets")


def weekly_trend(lines: DataFrame) -> DataFrame:
    """Compute weekly sales with a moving average and week-over-week change.

    Windows are based on week number rather than row position, so a week without lines counts as a gap.
    """
    weekly = (
        lines.dropna(subset="week")
        .groupBy("week")
        .agg(line_count(), _basket_count(), total_units(), total_sales())
    )
    lag_weeks = col("age")
    sales = col("dollar_sales")
    trailing_window = Window.partitionBy(col("week").cast(LONG) + lag_weeks)
    return (
        weekly.withColumn("age", explode(lit(list(range(MOVING_WINDOW_WEEKS)))))
        .withColumns(
            {
                "moving_avg_sales": safe_divide(
                    F.sum(sales).over(trailing_window),
                    F.count("*").over(trailing_window),
                ),
                "sales_change": (
                    sales - F.max(when(lag_weeks == 1, sales)).over(trailing_window)
                ).cast(TOTAL),
            }
        )
        .filter(lag_weeks == 0)
        .drop("age")
    )


def rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales by commodity, brand and region; `rollup_level` is the number of rolled-up columns.

    Additive measures and brand-level basket counts come from a small pre-aggregate. Commodity-level and
    grand total basket counts come from one narrow row per basket, regardless of basket size.
    """
    is_basket_row = isnull("commodity")
    level = col("rollup_level")
    basket_commodities = F.filter(
        lit(_COMMODITIES), lambda _, i: bit_get("mix", i) == 1
    )
    commodities = when(is_basket_row, basket_commodities).otherwise(array("commodity"))
    should_count_basket = is_known("basket") & ((level == 2) | (col("place") == 0))
    basket_count = when(is_basket_row, should_count_basket.cast(LONG)).otherwise(
        get("baskets", level)
    )
    dollar_sales = (F.sum("cents").cast(TOTAL) / 100).cast(TOTAL).alias("dollar_sales")
    grouping_keys = (
        when(level < 3 - i, col(name)).alias(name)
        for i, name in enumerate(_GROUPING_COLUMNS)
    )
    return (
        _aggregate_cells_and_baskets(lines, products)
        .select("*", posexplode(commodities).alias("place", "each_commodity"))
        .withColumn(
            "rollup_level",
            explode(sequence(when(is_basket_row, 2).otherwise(0), lit(3))),
        )
        .withColumns(
            {name: when(~is_basket_row, col(name)) for name in _MEASURE_COLUMNS}
            | {"baskets": basket_count}
        )
        .withColumn("commodity", col("each_commodity"))
        .groupBy(level, *grouping_keys)
        .agg(
            *sum_columns("line_count", "units"),
            dollar_sales,
            zero_if_null(F.sum("baskets")).alias("baskets"),
        )
    )


def _aggregate_cells_and_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per commodity, brand and region, plus one per `basket` with a commodity bitmask (`mix`).

    `baskets` holds two counts: all baskets in the cell, and those not counted in an earlier region for the same brand.
    """

    def sum_for_region(geography: int) -> Column:
        region_sums = (
            F.sum(when(col("geography") == geography, col(name))).alias(name)
            for name in _MEASURE_COLUMNS
        )
        return struct(lit(geography).alias("geography"), *region_sums)

    # Summing integer cents is faster than summing high-precision decimals.
    cents = (col("dollar_sales") * 100).cast(LONG).alias("cents")
    projected_lines = lines.select(
        "upc", "geography", "basket", lit(1).alias("line_count"), "units", cents
    )
    commodity_bit = coalesce(
        *(when(col("commodity") == name, 1 << i) for i, name in enumerate(_COMMODITIES))
    )
    basket_counts = array(
        count_if("counts"), count_if(col("counts") & (col("geography") == col("first")))
    )
    return (
        with_product_attributes(projected_lines, products, "commodity", "brand")
        .groupBy("basket", "commodity", "brand")
        .agg(
            array(*map(sum_for_region, GEOGRAPHIES)).alias("regions"),
            F.min("geography").alias("first"),
        )
        .select(
            "*",
            inline("regions"),
            commodity_bit.alias("bit"),
            is_known("basket").alias("counts"),
        )
        .filter(col("line_count") > 0)
        .groupingSets([_GROUPING_COLUMNS, ["basket"]], *_GROUPING_COLUMNS, "basket")
        .agg(
            *sum_columns(*_MEASURE_COLUMNS),
            basket_counts.alias("baskets"),
            bit_or("bit").alias("mix"),
        )
    )


def top_products_per_store(
    lines: DataFrame, products: DataFrame, count: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top `count` products per store by dollar sales, breaking ties by lowest UPC."""
    totals = (
        lines.filter(is_known("store"))
        .groupBy("store", "upc")
        .agg(total_units(), total_sales())
    )
    top_products = top_per_key(
        totals, ["store"], [desc("dollar_sales"), "upc"], count, "sales_rank"
    )
    enriched = lookup(
        top_products, products.select("upc", "product_description", "brand"), ["upc"]
    )
    return enriched.select(
        "store",
        "sales_rank",
        "upc",
        "product_description",
        "brand",
        "units",
        "dollar_sales",
    )


def brand_share_by_year(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's sales and share of its commodity in years 1 and 2, by region."""
    years = (1, 2)
    year = bucket_number("week", WEEKS_PER_YEAR)
    per_product = (
        lines.filter(is_in_calendar())
        .groupBy("upc", "geography")
        .agg(
            *(
                F.sum(when(year == y, col("dollar_sales"))).alias(f"sales_year_{y}")
                for y in years
            )
        )
    )
    market_key = ["geography", "commodity"]
    brand_sales = (
        with_product_attributes(per_product, products, "commodity", "brand")
        .groupBy(*market_key, "brand")
        .agg(*(money_sum(f"sales_year_{y}").alias(f"sales_year_{y}") for y in years))
    )
    # Safe to broadcast: cleaned data has two regions and five commodities, so at most ten rows.
    market_sales = broadcast(
        brand_sales.groupBy(market_key).agg(
            *(F.sum(f"sales_year_{y}").alias(f"market_{y}") for y in years)
        )
    )
    shares = (
        safe_divide(f"sales_year_{y}", f"market_{y}").alias(f"share_year_{y}")
        for y in years
    )
    return brand_sales.join(market_sales, market_key).select(
        *brand_sales.columns, *shares
    )


def daypart_traffic(lines: DataFrame) -> DataFrame:
    """Aggregate baskets, lines and sales by store, day of week (1 to 7) and hour."""
    day_of_week = (pmod(col("day") - 1, lit(DAYS_PER_WEEK)) + 1).cast(INT)
    return (
        lines.filter(is_known("store"))
        .dropna(subset=["day", "time_of_transaction"])
        .groupBy(
            "store",
            day_of_week.alias("day_of_week"),
            hour("time_of_transaction").alias("hour_of_day"),
        )
        .agg(_basket_count(), line_count(), total_sales())
        .withColumn(
            "line_share",
            safe_divide(
                "line_count", F.sum("line_count").over(Window.partitionBy("store"))
            ),
        )
    )
