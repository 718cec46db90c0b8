"""Brand loyalty, repeat purchase and brand switching analytics.

Purchases are always aggregated by household and day, or by household and brand, before any per-household
window function runs. This limits skew: even a loyalty card shared across all stores has one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, row_number, struct

from tillhouse.functions.measures import (
    is_dated_household_line,
    is_known,
    is_paid_line,
    safe_divide,
    total_sales,
)
from tillhouse.operators.groups import apply_per_group
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.markov import steady_state
from tillhouse.operators.ordered import median_bounds
from tillhouse.operators.sizes import is_small_input
from tillhouse.operators.totals import with_group_totals
from tillhouse.silver.products import with_product_attributes
from tillhouse.storage.scratch import materialize_if_shuffled, materialize

# Probability that a shopper's next brand follows the observed transitions rather than being chosen at random.
DAMPING_FACTOR = 0.85


def get_dated_purchases(
    lines: DataFrame, products: DataFrame, *columns: str, repeats_matter: bool = True
) -> DataFrame:
    """Return household, day, commodity, brand and `columns` for paid, dated lines with a known household."""
    paid_lines = lines.filter(is_dated_household_line() & is_paid_line()).select(
        "upc", "household", "day", *columns
    )
    return with_product_attributes(
        paid_lines, products, "commodity", "brand", repeats_matter=repeats_matter
    ).drop("upc")


def loyalty(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's share of its buyers' commodity spend, and its total, first-choice and sole buyer counts."""
    paid_lines = lines.filter(is_known("household") & is_paid_line()).select(
        "upc", "household", "dollar_sales"
    )
    group_keys = ["household", "commodity"]
    brand_spend = (
        with_product_attributes(paid_lines, products, "commodity", "brand")
        .groupBy(*group_keys, "brand")
        .agg(total_sales())
    )
    aggregations = {
        "commodity_sales": F.sum("dollar_sales"),
        "brands": count("*"),
        "favourite": F.min(struct((-col("dollar_sales")).alias("place"), "brand")),
    }
    return (
        with_group_totals(brand_spend, group_keys, aggregations)
        .groupBy("commodity", "brand")
        .agg(
            count("*").alias("buyers"),
            count_if(col("brand") == col("favourite.brand")).alias(
                "first_choice_buyers"
            ),
            count_if(col("brands") == 1).alias("sole_buyers"),
            safe_divide(F.sum("dollar_sales"), F.sum("commodity_sales")).alias(
                "share_of_requirements"
            ),
        )
    )


def repeat_purchase(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's repeat purchase rate and the mean and median gap between distinct purchase days."""
    brand_keys = ["commodity", "brand"]
    purchase_window = Window.partitionBy(*brand_keys, "household").orderBy("day")
    visits = (
        get_dated_purchases(lines, products, repeats_matter=False)
        .distinct()
        .withColumns(
            {
                "gap": col("day") - lag("day").over(purchase_window),
                "visit": row_number().over(purchase_window),
            }
        )
    )
    histogram = visits.groupBy(*brand_keys, "gap").agg(
        count("gap").alias("gaps"),
        count_if(col("visit") == 1).alias("first_visits"),
        count_if(col("visit") == 2).alias("second_visits"),
    )
    aggregations = (
        F.sum("first_visits").alias("buyers"),
        F.sum("second_visits").alias("repeat_buyers"),
        safe_divide(F.sum(col("gap") * col("gaps")), F.sum("gaps")).alias(
            "mean_gap_days"
        ),
    )
    return median_bounds(histogram, brand_keys, "gap", "gaps", *aggregations).select(
        *brand_keys,
        "buyers",
        "repeat_buyers",
        safe_divide("repeat_buyers", "buyers").alias("repeat_rate"),
        "mean_gap_days",
        ((col("lower_middle") + col("upper_middle")) / 2).alias("median_gap_days"),
    )


def _household_brand_transitions(purchases: DataFrame) -> DataFrame:
    group_keys = ["household", "commodity"]
    daily_spend = purchases.groupBy(*group_keys, "day", "brand").agg(total_sales())
    daily_top_brands = first_per_key(
        daily_spend, [*group_keys, "day"], [desc("dollar_sales"), "brand"]
    )
    return (
        daily_top_brands.withColumn(
            "from_brand",
            lag("brand").over(Window.partitionBy(group_keys).orderBy("day")),
        )
        .dropna(subset="from_brand")
        .groupBy(*group_keys, "from_brand", col("brand").alias("to_brand"))
        .agg(count("*").alias("transitions"))
    )


def switching(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute per-commodity transition probabilities between households' top brands on consecutive purchase days."""
    purchases = get_dated_purchases(lines, products, "dollar_sales")
    if not is_small_input(purchases):
        # Skewed-household detection also reads these rows. This sort order minimizes their storage size.
        purchases = materialize_if_shuffled(
            purchases.sortWithinPartitions("household", "commodity", "brand", "day")
        )
    transitions = (
        apply_per_group(purchases, ["household"], _household_brand_transitions)
        .groupBy("commodity", "from_brand", "to_brand")
        .agg(F.sum("transitions").alias("transitions"), count("*").alias("households"))
    )
    with_totals = with_group_totals(
        materialize(transitions),
        ["commodity", "from_brand"],
        {"departures": F.sum("transitions")},
    )
    return with_totals.select(
        *transitions.columns,
        safe_divide("transitions", "departures").alias("probability"),
    )


def long_run_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's steady-state share of its commodity, modeling observed switching as a Markov chain."""
    column_mapping = {
        "commodity": "chain",
        "from_brand": "source",
        "to_brand": "target",
    }
    transitions = switching(lines, products).withColumnsRenamed(column_mapping)
    return steady_state(transitions, DAMPING_FACTOR).toDF(
        "commodity", "brand", "long_run_share"
    )
