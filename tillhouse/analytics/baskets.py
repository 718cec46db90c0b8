"""Market basket analysis: cross-purchasing, brand affinity and frequent itemsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    bit_get,
    bit_or,
    bool_or,
    call_function,
    col,
    count_distinct,
    count_if,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tillhouse.functions.measures import is_known, zero_if_null, safe_divide
from tillhouse.functions.parsing import upc_text
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.lookup import lookup_all
from tillhouse.schemas import COMMODITIES, LONG, UNKNOWN
from tillhouse.silver.products import with_product_attributes
from tillhouse.storage.scratch import materialize

MIN_BRAND_PAIR_BASKETS = 5
MIN_PRODUCT_SET_BASKETS = 10
MAX_PRODUCT_SET_SIZE = 4


def commodity_cross_purchase(lines: DataFrame, products: DataFrame) -> DataFrame:
    """For each ordered commodity pair, count the households and baskets with the first commodity and with both.

    Each household and basket is aggregated into a bitmask of its commodities. Pairs are then generated
    from the few dozen distinct bitmasks rather than for every household and basket.
    """
    commodities = lit([*COMMODITIES, UNKNOWN])
    bit = call_function(
        "shiftleft",
        lit(1),
        (array_position(commodities, col("commodity")) - 1).cast("int"),
    )
    bitmask_counts = (
        with_product_attributes(
            lines.select("upc", "household", "basket"),
            products,
            "commodity",
            repeats_matter=False,
        )
        .unpivot(bit.alias("bit"), ["household", "basket"], "kind", "id")
        .groupBy("kind", "id")
        .agg(bit_or("bit").alias("mix"))
        .groupBy("kind", "mix")
        .agg(count_if(is_known("id")).alias("holders"))
    )
    has_first, has_other = (
        bit_get("mix", position_col) == 1 for position_col in ("place", "other_place")
    )

    def count_matching(entity_type: str, condition: Column) -> Column:
        return zero_if_null(
            F.sum(when((col("kind") == entity_type) & condition, col("holders")))
        )

    return (
        bitmask_counts.select("*", posexplode(commodities).alias("place", "commodity"))
        .select("*", posexplode(commodities).alias("other_place", "other_commodity"))
        .filter(col("place") != col("other_place"))
        .groupBy("commodity", "other_commodity")
        .agg(
            count_matching("household", has_first).alias("households"),
            count_matching("household", has_first & has_other).alias(
                "shared_households"
            ),
            count_matching("basket", has_first).alias("baskets"),
            count_matching("basket", has_first & has_other).alias("shared_baskets"),
            (bool_or(has_first) & bool_or(has_other)).alias("both_sold"),
        )
        .filter("both_sold")
        .drop("both_sold")
    )


def brand_affinity(
    lines: DataFrame, products: DataFrame, min_baskets: int = MIN_BRAND_PAIR_BASKETS
) -> DataFrame:
    """Compute confidence and lift for cross-commodity brand pairs that co-occur in at least `min_baskets` baskets."""
    basket_lines = lines.filter(is_known("basket")).select("basket", "upc")
    enriched_lines = with_product_attributes(
        basket_lines, products, "commodity", "brand", repeats_matter=False
    )
    basket_items = materialize(
        enriched_lines.drop("upc")
        .distinct()
        .select("basket", struct("commodity", "brand").alias("item"))
    )
    pairs = (
        frequent_itemsets(basket_items, min_baskets, max_size=2)
        .select(col("items")[0].alias("a"), col("items")[1].alias("b"), "baskets")
        .filter(col("a.commodity") != col("b.commodity"))
    )
    item_counts = basket_items.groupBy("item").count()
    pairs_with_counts = lookup_all(
        pairs, [(item_counts.toDF(side, f"baskets_{side}"), [side]) for side in "ab"]
    )
    confidence = safe_divide("baskets", "baskets_a")
    support_b = safe_divide(
        "baskets_b", basket_items.agg(count_distinct("basket")).scalar()
    )
    return pairs_with_counts.select(
        *(
            col(f"{side}.{field}").alias(f"{field}_{side}")
            for side in "ab"
            for field in ("commodity", "brand")
        ),
        "baskets",
        confidence.alias("confidence"),
        safe_divide(confidence, support_b).alias("lift"),
    )


def frequent_product_sets(
    lines: DataFrame,
    min_baskets: int = MIN_PRODUCT_SET_BASKETS,
    max_size: int = MAX_PRODUCT_SET_SIZE,
) -> DataFrame:
    """Return the product itemsets that occur in at least `min_baskets` baskets, with their support."""
    item = col("upc").cast(LONG).alias("item")
    basket_items = materialize(
        lines.filter(is_known("basket")).select("basket", item).distinct()
    )
    return frequent_itemsets(basket_items, min_baskets, max_size).select(
        array_join(array_sort(transform("items", upc_text)), ",").alias("upcs"),
        size("items").alias("set_size"),
        "baskets",
        safe_divide(
            "baskets", basket_items.agg(count_distinct("basket")).scalar()
        ).alias("support"),
    )
