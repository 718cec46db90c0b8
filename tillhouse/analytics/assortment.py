"""Assortment analytics: ABC classification, store distribution and core range selection."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    sort_array,
    when,
)

from tillhouse.functions.calendar import is_in_calendar, quarter_of_week
from tillhouse.functions.measures import (
    is_known,
    zero_if_null,
    is_paid_line,
    safe_divide,
    sum_columns,
    total_sales,
)
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordered import running_total
from tillhouse.silver.products import with_product_attributes
from tillhouse.storage.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
TAIL_CLASS = "C"
CORE_PRODUCTS = 10


def abc_classes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Assign an ABC class to every product in `products` based on its contribution to commodity sales."""
    sales = col("dollar_sales")
    product_sales = (
        products.select("upc", "commodity")
        .join(lines.groupBy("upc").agg(total_sales()), "upc", "left")
        .withColumns(
            {
                "dollar_sales": zero_if_null(sales),
                "contribution": greatest(sales, lit(0)),
            }
        )
    )
    ranked = running_total(
        product_sales, "commodity", [sales.desc(), "upc"], "contribution"
    )
    scaled_preceding_sales = (col("running_total") - sales) * 100
    class_exprs = (
        when(
            (sales > 0) & (scaled_preceding_sales < col("group_total") * threshold),
            label,
        )
        for label, threshold in ABC_CLASS_THRESHOLDS.items()
    )
    return ranked.select(
        "upc",
        "commodity",
        "dollar_sales",
        when(sales > 0, safe_divide("running_total", "group_total")).alias(
            "cumulative_share"
        ),
        coalesce(*class_exprs, lit(TAIL_CLASS)).alias("abc_class"),
    )


def distribution(lines: DataFrame) -> DataFrame:
    """Compute the share of active stores selling each product per quarter, unweighted and weighted by store sales."""
    product_store_sales = materialize(
        lines.filter(is_paid_line() & is_known("store") & is_in_calendar())
        .groupBy("upc", "store", quarter_of_week().alias("quarter_no"))
        .agg(total_sales())
    )
    store_totals = materialize(
        product_store_sales.groupBy("store", "quarter_no").agg(
            F.sum("dollar_sales").alias("store_sales")
        )
    )
    # Safe to broadcast: the calendar has only eight quarters.
    quarter_totals = broadcast(
        store_totals.groupBy("quarter_no").agg(
            count("*").alias("active_stores"), F.sum("store_sales").alias("chain_sales")
        )
    )
    return (
        lookup(product_store_sales, store_totals, ["store", "quarter_no"])
        .groupBy("upc", "quarter_no")
        .agg(count("*").alias("stores"), F.sum("store_sales").alias("reached_sales"))
        .join(quarter_totals, "quarter_no")
        .select(
            "upc",
            "quarter_no",
            "stores",
            safe_divide("stores", "active_stores").alias("numeric_distribution"),
            safe_divide("reached_sales", "chain_sales").alias("weighted_distribution"),
        )
    )


def core_range(
    lines: DataFrame, products: DataFrame, size: int = CORE_PRODUCTS
) -> DataFrame:
    """Select up to `size` products per store and commodity by greedy maximum coverage of households.

    Ties are broken by lowest UPC, and `reach` is the cumulative share of the group's households covered.
    Each iteration picks the next product for all groups by aggregating over uncovered households, so large
    stores are spread across tasks without skew. Households with identical product sets are collapsed into one row.
    """
    group_keys = ["store", "commodity"]
    purchases = lines.filter(
        is_paid_line() & is_known("household") & is_known("store")
    ).select("store", "household", "upc")
    product_sets = materialize(
        with_product_attributes(purchases.distinct(), products, "commodity")
        .groupBy(*group_keys, "household")
        .agg(sort_array(collect_list("upc")).alias("upcs"))
        .groupBy(*group_keys, "upcs")
        .agg(count("*").alias("households"))
    )

    def count_buyers(df: DataFrame, output_col: str) -> DataFrame:
        per_product = df.withColumn("upc", explode("upcs")).groupBy(
            *group_keys, "upc", "picked"
        )
        return per_product.agg(F.sum("households").alias(output_col))

    candidate_sets = product_sets.withColumn("picked", array().cast("array<string>"))
    buyer_counts = count_buyers(candidate_sets, "buyers").drop("picked")
    selections = []
    for _ in range(size):
        if selections:
            candidate_sets = lookup(
                product_sets,
                selections[-1].select(*group_keys, "picked"),
                group_keys,
                "inner",
            )
        marginal_gains = count_buyers(
            candidate_sets.filter(~arrays_overlap("upcs", "picked")), "added_households"
        )
        top_products = first_per_key(
            marginal_gains, group_keys, [desc("added_households"), "upc"]
        )
        selections.append(
            materialize(
                top_products.withColumn("picked", array_append("picked", col("upc")))
            )
        )

    covered_households = F.sum("added_households").over(
        Window.partitionBy(group_keys).orderBy("pick_no")
    )
    return (
        reduce(DataFrame.union, selections)
        .withColumn("pick_no", F.size("picked"))
        .join(buyer_counts, [*group_keys, "upc"])
        .join(
            product_sets.groupBy(group_keys).agg(*sum_columns("households")), group_keys
        )
        .select(
            *group_keys,
            "pick_no",
            "upc",
            "buyers",
            "added_households",
            safe_divide(covered_households, "households").alias("reach")
        )
    )
