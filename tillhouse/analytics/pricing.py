"""Pricing analytics: unit prices, elasticity, price indices and the sales bridge."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    log,
    product,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    when,
)

from tillhouse.functions.calendar import (
    FIRST_WEEK,
    WEEKS_PER_PERIOD,
    WEEKS_PER_YEAR,
    bucket_number,
    is_in_calendar,
)
from tillhouse.functions.measures import (
    is_known,
    money_sum,
    zero_if_null,
    is_priced_line,
    safe_divide,
    total_sales,
    total_units,
    unit_price,
)
from tillhouse.functions.pack_size import with_pack_size
from tillhouse.silver.products import with_product_attributes

# Minimum number of store-weeks required to fit an elasticity.
MIN_OBSERVATIONS = 10


def price_per_ounce(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's price paid per ounce and its index relative to the commodity average."""
    pack_sizes = with_pack_size(products).select("upc", "commodity", "brand", "size_oz")

    # As a filter, this predicate would be pushed down with all pack size rules inlined, making it too large to compile.
    def when_has_weight(value: Column) -> Column:
        return when(col("size_oz") > 0, value)

    brand_prices = (
        lines.filter(is_priced_line())
        .groupBy("upc")
        .agg(total_units(), total_sales())
        .join(pack_sizes, "upc")
        .groupBy("commodity", "brand")
        .agg(
            F.sum(when_has_weight(col("units") * col("size_oz"))).alias("ounces"),
            money_sum(when_has_weight(col("dollar_sales"))).alias("dollar_sales"),
        )
        .dropna(subset="ounces")
        .withColumn("price_per_ounce", safe_divide("dollar_sales", "ounces"))
    )
    avg_price = safe_divide(F.sum("dollar_sales"), F.sum("ounces")).alias("usual")
    # Safe to broadcast: there are only five commodities after cleaning.
    commodity_prices = broadcast(brand_prices.groupBy("commodity").agg(avg_price))
    index = safe_divide("price_per_ounce", "usual").alias("price_index")
    return brand_prices.join(commodity_prices, "commodity").select(
        *brand_prices.columns, index
    )


def price_elasticity(lines: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price over each product's store-weeks."""
    observations = (
        lines.filter(is_priced_line() & is_known("store") & isnotnull("week"))
        .groupBy("upc", "store", "week")
        .agg(total_units(), total_sales())
        .withColumn("price", unit_price().cast("double"))
        .filter(col("price") > 0)
    )
    log_quantity = log("units")
    log_price = log("price")
    return (
        observations.groupBy("upc")
        .agg(
            count("*").alias("observations"),
            regr_slope(log_quantity, log_price).alias("elasticity"),
            regr_intercept(log_quantity, log_price).alias("intercept"),
            (F.min("price") < F.max("price")).alias("price_varies"),
        )
        .filter((col("observations") >= MIN_OBSERVATIONS) & col("price_varies"))
        .drop("price_varies")
    )


def price_index(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a chained Fisher price index (base 100) per commodity and four-week period.

    The mean price also changes with the product mix, so each `link` compares only products sold in both
    a period and the previous one. If there are none, the link is null and the index is unchanged.
    Periods run from week 1 through the last priced line.
    """
    period_prices = (
        lines.filter(is_priced_line() & (col("week") >= FIRST_WEEK))
        .groupBy("upc", bucket_number("week", WEEKS_PER_PERIOD).alias("period"))
        .agg(
            total_units(),
            safe_divide(F.sum("dollar_sales"), F.sum("units")).alias("price"),
        )
    )
    previous = lag(struct("period", "units", "price")).over(
        Window.partitionBy("upc").orderBy("period")
    )
    with_previous = period_prices.withColumn(
        "before", when(previous["period"] == col("period") - 1, previous)
    )

    def weighted_price_ratio(units: Column) -> Column:
        current_cost = when(isnotnull("before"), units * col("price"))
        return safe_divide(F.sum(current_cost), F.sum(units * col("before.price")))

    fisher_link = sqrt(
        weighted_price_ratio(col("before.units")) * weighted_price_ratio(col("units"))
    )
    chained_index = product(coalesce("link", lit(1.0))).over(
        Window.partitionBy("commodity").orderBy("period")
    )
    return (
        with_product_attributes(with_previous, products, "commodity")
        .groupBy("commodity", "period")
        .agg(count("before").alias("matched_products"), fisher_link.alias("link"))
        .withColumn("price_index", 100 * chained_index)
    )


def sales_bridge(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each brand's sales change from year 1 to year 2 into five additive effects.

    Products sold in both years contribute the change in units at the year 1 price (`volume_effect`) and
    the change in price on year 2 units (`price_effect`). Products sold in only one year contribute their
    sales (`new_products`, `lost_products`). The remainder is the change in lines with no unit price,
    i.e. refunds and lines without units (`unpriced_effect`).
    """

    def sum_for_year(year: int, name: str, value: Column) -> Column:
        return F.sum(when(bucket_number("week", WEEKS_PER_YEAR) == year, value)).alias(
            f"{name}_{year}"
        )

    sales = col("dollar_sales")
    measures = {
        "sales": sales,
        "priced": when(is_priced_line(), sales),
        "units": when(is_priced_line(), col("units")),
    }
    yearly_sums = (
        sum_for_year(year, name, value)
        for year in (1, 2)
        for name, value in measures.items()
    )
    per_product = lines.filter(is_in_calendar()).groupBy("upc").agg(*yearly_sums)
    priced_1 = col("priced_1")
    priced_2 = col("priced_2")
    sales_at_base_price = safe_divide(priced_1, "units_1") * col("units_2")
    return (
        with_product_attributes(per_product, products, "commodity", "brand")
        .groupBy("commodity", "brand")
        .agg(
            money_sum("sales_1").alias("sales_year_1"),
            zero_if_null(F.sum(sales_at_base_price - priced_1)).alias("volume_effect"),
            zero_if_null(F.sum(priced_2 - sales_at_base_price)).alias("price_effect"),
            money_sum(when(priced_1.isNull(), priced_2)).alias("new_products"),
            money_sum(when(priced_2.isNull(), -priced_1)).alias("lost_products"),
            money_sum(
                zero_if_null("sales_2")
                - zero_if_null(priced_2)
                - zero_if_null("sales_1")
                + zero_if_null(priced_1)
            ).alias("unpriced_effect"),
            money_sum("sales_2").alias("sales_year_2"),
        )
    )
