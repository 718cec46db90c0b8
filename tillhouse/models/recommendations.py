"""Recommendations of products that a household has not bought yet.

Most products are stocked in only a few neighbouring stores, so popularity in a household's home
store is a much better predictor than chain-wide popularity. A product's score is its number of
buyers in the household's home store. Products not sold there rank next, with scores below 1,
ordered by their buyer counts summed over all stores.

The top-k result is exact without scoring every household-product pair: if a household has bought
`n` products, its top `k` new products are within the first `n + k` entries of a ranking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    desc,
    explode,
    grouping,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.functions.calendar import CUTOFF_DAY
from tillhouse.functions.measures import is_known, zero_if_null
from tillhouse.operators.keys import top_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordered import running_total
from tillhouse.operators.sizes import shuffle_partitions
from tillhouse.schemas import UNKNOWN_ID
from tillhouse.storage.scratch import materialize

NUM_RECOMMENDATIONS = 10

# Sentinel store ID for the chain-wide ranking; no real store uses it.
_CHAIN_STORE_ID = UNKNOWN_ID
# Candidate ranks are generated in pages of this size, so a household with a huge purchase history is spread across tasks.
_PAGE_SIZE = 4096


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Return each product's rank (`place`) and `score`, both per `store` and chain-wide."""
    is_chain_total = grouping("store") == 1
    buyers = F.sum("count").cast("double")
    scored = (
        purchases.groupBy("store", "upc")
        .count()
        .groupingSets([["store", "upc"], ["upc"]], "store", "upc")
        .agg(
            when(is_chain_total, buyers / (buyers + 1))
            .otherwise(buyers)
            .alias("score"),
            lit(1).alias("one"),
        )
        .filter(isnull("store") | is_known("store"))
        .fillna({"store": _CHAIN_STORE_ID})
    )
    ranked = running_total(scored, "store", [desc("score"), "upc"], "one")
    return materialize(
        ranked.select("store", col("running_total").alias("place"), "upc", "score")
    )


def _candidate_ranks(
    purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return each household's candidate ranks in its home store, plus chain-wide ranks if that ranking is too short."""
    home_store = F.max(struct(is_known("store"), "count", "store"))["store"].alias(
        "store"
    )
    # A product bought in two stores is counted twice, which only adds extra candidates.
    depth = (F.sum("count") + count).alias("depth")
    households = (
        purchases.groupBy("household", "store")
        .count()
        .groupBy("household")
        .agg(home_store, depth)
    )
    ranking_lengths = (
        rankings.filter(is_known("store"))
        .groupBy("store")
        .agg(F.count("*").alias("length"))
    )
    needs_fallback = zero_if_null("length") < col("depth")
    stores = array_distinct(
        array("store", when(needs_fallback, _CHAIN_STORE_ID).otherwise(col("store")))
    )
    start = col("first_place")
    return (
        lookup(households, ranking_lengths, ["store"])
        .withColumn("store", explode(stores))
        .withColumn("first_place", explode(sequence(lit(1), "depth", lit(_PAGE_SIZE))))
        # Pages are small until they are exploded, so AQE must not coalesce their partitions by size.
        .repartition(shuffle_partitions(purchases), "household", "store", start)
        .select(
            "household",
            "store",
            explode(sequence(start, least(start + _PAGE_SIZE - 1, "depth"))).alias(
                "place"
            ),
        )
    )


def recommend_products(
    lines: DataFrame, cutoff_day: int = CUTOFF_DAY, count: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top `count` products each household had not bought by `cutoff_day`, scored on lines up to that day."""
    history = lines.filter(is_known("household") & (col("day") <= cutoff_day))
    purchases = materialize(history.select("household", "store", "upc").distinct())
    rankings = _rank_products(purchases)
    candidates = (
        lookup(
            _candidate_ranks(purchases, rankings, count),
            rankings,
            ["store", "place"],
            "inner",
        )
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy("household", "upc")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("owned"))
        .filter(~col("owned"))
    )
    recommendations = top_per_key(
        candidates, ["household"], [desc("score"), "upc"], count, "recommendation_rank"
    )
    return recommendations.select("household", "recommendation_rank", "upc", "score")
