"""Group stores into trade areas based on shared households."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    size,
)

from tillhouse.functions.measures import is_known, zero_if_null
from tillhouse.operators.components import connected_components
from tillhouse.operators.keys import top_per_key
from tillhouse.operators.totals import with_group_totals
from tillhouse.storage.scratch import materialize

# Minimum number of shared households for an edge between two stores.
MIN_SHARED_HOUSEHOLDS = 3
# A card seen in more stores than this is assumed to be a shared cashier card, which does not indicate store proximity.
MAX_STORES_PER_CARD = 20


def collect_household_stores(visits: DataFrame) -> DataFrame:
    """Collect each household's `stores` from distinct (household, store) rows, excluding cashier cards."""
    # One store over the limit is enough to detect a cashier card, so cap the list size before collecting.
    capped_visits = top_per_key(
        visits.filter(is_known("household")),
        ["household"],
        ["store"],
        MAX_STORES_PER_CARD + 1,
        "place",
    )
    household_stores = capped_visits.groupBy("household").agg(
        collect_list("store").alias("stores")
    )
    return household_stores.filter(size("stores") <= MAX_STORES_PER_CARD)


def build_store_edges(visits: DataFrame) -> DataFrame:
    """Return (`node`, `neighbour`) edges between stores, in both directions, with their `shared_households` count."""
    return (
        collect_household_stores(visits)
        .select(explode("stores").alias("node"), "stores")
        .select("node", explode(array_remove("stores", col("node"))).alias("neighbour"))
        .groupBy("node", "neighbour")
        .agg(count("*").alias("shared_households"))
        .filter(col("shared_households") >= MIN_SHARED_HOUSEHOLDS)
    )


def trade_areas(lines: DataFrame) -> DataFrame:
    """Return each store's trade area ID (the area's lowest store ID), area size and number of directly linked stores."""
    visits = materialize(
        lines.filter(is_known("store")).select("household", "store").distinct()
    )
    edges = materialize(build_store_edges(visits).select("node", "neighbour"))
    components = (
        connected_components(edges)
        .join(edges.groupBy("node").count(), "node")
        .withColumnRenamed("node", "store")
    )
    stores = (
        visits.select("store")
        .distinct()
        .join(components, "store", "left")
        .select(
            "store",
            coalesce("component", "store").alias("component"),
            zero_if_null("count").alias("linked_stores"),
        )
    )
    area_aggs = {"area_id": F.min("store"), "area_stores": count("*")}
    return with_group_totals(materialize(stores), ["component"], area_aggs).select(
        "store", *area_aggs, "linked_stores"
    )
