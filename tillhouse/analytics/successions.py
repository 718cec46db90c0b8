"""Detect stores that closed and reopened under a new store ID.

The source has no store master table, so a renumbered store looks like one closure and one opening, which
breaks comparisons over time. Renumbering is inferred from households that switch together to the new ID.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    isnotnull,
    lead,
    min_by,
    struct,
    when,
)

from tillhouse.functions.measures import is_known, sum_columns
from tillhouse.operators.components import connected_components
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.lookup import lookup, lookup_all
from tillhouse.operators.sessions import with_session_start
from tillhouse.storage.scratch import materialize

# A successor opens at most this many days after the closure, and takes over at least this many households.
MAX_CLOSED_DAYS = 28
MIN_MOVED_HOUSEHOLDS = 3
# Maximum number of days that the old and new store IDs may overlap.
MAX_SHARED_DAYS = 7
# Groups of up to this many lines are outliers if more than this many days separate them from the store's other lines.
OUTLIER_MAX_LINES = 2
OUTLIER_GAP_DAYS = 7


def _count_store_switches(visits: DataFrame) -> DataFrame:
    """Count households whose primary store changed from `store` to `successor` between consecutive shopping days."""
    primary_stores = first_per_key(
        visits.filter(is_known("household")),
        ["household", "day"],
        [desc("count"), "store"],
    )
    return (
        primary_stores.withColumn(
            "successor",
            lead("store").over(Window.partitionBy("household").orderBy("day")),
        )
        .filter(col("successor") != col("store"))
        .groupBy("store", "successor")
        .agg(count_distinct("household").alias("moved_households"))
        .filter(col("moved_households") >= MIN_MOVED_HOUSEHOLDS)
    )


def _trading_periods(visits: DataFrame) -> DataFrame:
    """Return each store's first and last trading day, ignoring outliers unless the store has no other lines."""

    def boundary_day(agg_func: Callable[[Column], Column], day: Column) -> Column:
        return coalesce(
            agg_func(when(col("count") > OUTLIER_MAX_LINES, day)), agg_func(day)
        )

    return (
        with_session_start(
            visits.groupBy("store", "day").agg(*sum_columns("count")),
            ["store"],
            "day",
            OUTLIER_GAP_DAYS,
            "start",
        )
        .groupBy("store", "start")
        .agg(F.max("day").alias("stop"), *sum_columns("count"))
        .groupBy("store")
        .agg(
            boundary_day(F.min, col("start")).alias("first_day"),
            boundary_day(F.max, col("stop")).alias("last_day"),
        )
    )


def store_successions(lines: DataFrame) -> DataFrame:
    """Return each store's first and last day, and the newly opened store, if any, to which most of its shoppers moved.

    Stores in the same succession chain share a `site`: the ID of the store that opened first.
    """
    visits = materialize(
        lines.filter(is_known("store") & isnotnull("day"))
        .groupBy("household", "day", "store")
        .count()
    )
    stores = materialize(_trading_periods(visits))
    period_lookups = [
        (stores, ["store"]),
        (stores.toDF("successor", "opened", "open_until"), ["successor"]),
    ]
    candidates = (
        lookup_all(_count_store_switches(visits), period_lookups)
        .filter(
            (col("opened") - col("last_day")).between(
                1 - MAX_SHARED_DAYS, MAX_CLOSED_DAYS
            )
        )
        .filter(
            (col("opened") > col("first_day")) & (col("open_until") > col("last_day"))
        )
        .select("store", "successor", "moved_households")
    )
    successors = materialize(
        first_per_key(candidates, ["store"], [desc("moved_households"), "successor"])
    )

    edges = (
        successors.select("store", "successor")
        .union(successors.select("successor", "store"))
        .toDF("node", "neighbour")
    )
    components = (
        connected_components(edges)
        .withColumnRenamed("node", "store")
        .join(stores, "store")
    )
    earliest_stores = components.groupBy("component").agg(
        min_by("store", struct("first_day", "store")).alias("site")
    )
    sites = lookup(components, earliest_stores, ["component"]).select("store", "site")
    enriched_stores = stores.join(successors, "store", "left").join(
        sites, "store", "left"
    )
    return enriched_stores.withColumn("site", coalesce("site", "store"))
