"""Frequent itemset mining with exact support counts.

MLlib's FP-growth needs each basket as one array and cannot limit the itemset size, so a few huge
baskets make it impractical. Here itemsets grow one item at a time (Agrawal and Srikant 1994; Zaki 2000):
within a basket, two frequent itemsets that differ only in their last item are merged into a candidate.
Three techniques limit the cost of candidate generation for huge baskets:

* Only frequent items and itemsets are extended, rarest item first, so few itemsets share a prefix.
* The largest baskets generate no candidates. Fewer are excluded than the minimum support, so every
  frequent itemset is still generated by another basket; a per-item bitmask adds their support back.
* Any other large basket is split into tiles of bounded size, which are distributed across tasks.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.lookup import lookup
from tillhouse.storage.scratch import materialize, successive_tables

# Approximate number of items in each tile of a basket.
TILE_ITEMS = 256
_MASK_BITS = 63


def frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Find the itemsets of two to `max_size` items that occur in at least `min_support` baskets.

    Args:
        basket_items: distinct, non-null rows of `basket` and `item`; scanned several times.

    Returns:
        `items`, an ascending array, and `baskets`, the exact number of baskets containing the itemset.
    """
    basket_itemsets = _frequent_items_by_basket(basket_items, min_support, tile_items)
    levels = []
    with successive_tables() as checkpoint:
        for size in range(2, max_size + 1):
            candidates = _generate_candidates(
                checkpoint(_group_by_prefix(basket_itemsets))
            )
            frequent = materialize(
                candidates.groupBy("prefix", "item", "mask")
                .agg((count("*") + bit_count("mask")).alias("count"))
                .filter(col("count") >= min_support)
            )
            items = array_sort(array_append("prefix", col("item")))
            levels.append(
                frequent.select(items.alias("items"), col("count").alias("baskets"))
            )
            if size < max_size:
                basket_itemsets = lookup(
                    candidates,
                    frequent.select("prefix", "item"),
                    ["prefix", "item"],
                    "inner",
                    frequent,
                )
    return reduce(DataFrame.unionByName, levels)


def _frequent_items_by_basket(
    basket_items: DataFrame, min_support: int, tile_items: int
) -> DataFrame:
    """Return the frequent 1-itemsets of each non-excluded basket, represented as a `prefix` and a last `item`."""
    large_baskets = materialize(
        basket_items.groupBy("basket").count().filter(col("count") > tile_items)
    )
    largest_baskets = large_baskets.orderBy(desc("count"), "basket").limit(
        min(min_support - 1, _MASK_BITS)
    )
    excluded_ids = [row.basket for row in largest_baskets.collect()]
    bits = (
        when(col("basket") == basket, 1 << position)
        for position, basket in enumerate(excluded_ids)
    )
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(
            count("*").alias("popularity"),
            bit_or(coalesce(*bits, lit(0)).cast("long")).alias("mask"),
        )
        .filter(col("popularity") >= min_support)
    )
    counts = frequent_items.withColumnRenamed("popularity", "count")
    eligible_items = lookup(
        basket_items.filter(~col("basket").isin(excluded_ids)),
        frequent_items,
        ["item"],
        "inner",
        counts,
    )
    num_tiles = coalesce(ceil(col("count") / tile_items), lit(1)).cast("int")
    empty_prefix = F.slice(array("item"), 1, 0)
    return lookup(
        eligible_items, large_baskets, ["basket"], counts=large_baskets
    ).select(
        "basket",
        num_tiles.alias("tiles"),
        empty_prefix.alias("prefix"),
        "popularity",
        "item",
        "mask",
    )


def _group_by_prefix(basket_itemsets: DataFrame) -> DataFrame:
    """Collect the itemsets' last items by basket and prefix, rarest first, within one tile or `across` two."""
    tile_pair = least("tile", "other_tile").alias("low"), greatest(
        "tile", "other_tile"
    ).alias("high")
    return (
        basket_itemsets.withColumn("tile", pmod(F.hash("item"), "tiles"))
        .withColumn("other_tile", explode(sequence(lit(0), col("tiles") - 1)))
        .groupBy("basket", "tiles", "prefix", *tile_pair)
        .agg(
            sort_array(
                collect_list(struct("popularity", "item", "mask", "tile"))
            ).alias("siblings")
        )
        .filter(F.size("siblings") > 1)
        .select(
            "basket",
            "tiles",
            "prefix",
            "siblings",
            (col("low") != col("high")).alias("across"),
        )
    )


def _generate_candidates(prefix_groups: DataFrame) -> DataFrame:
    """Generate candidate (k+1)-itemsets from k-itemsets that share a prefix, each once per basket."""
    more_frequent_items = F.slice("siblings", col("place") + 2, F.size("siblings"))
    return (
        prefix_groups.select("*", posexplode("siblings").alias("place", "first"))
        .withColumn("second", explode(more_frequent_items))
        .filter((col("first.tile") != col("second.tile")) == col("across"))
        .select(
            "basket",
            "tiles",
            array_append("prefix", col("first.item")).alias("prefix"),
            "second.popularity",
            "second.item",
            col("first.mask").bitwiseAND(col("second.mask")).alias("mask"),
        )
    )
