"""Promotion analytics: the effect of feature ads and displays on sales.

Lines are aggregated by product, store and week before being joined to promotions. Both sides then
have one row per join key, and a window partitioned by product and store has one row per week.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tillhouse.functions.calendar import FIRST_WEEK, LAST_WEEK, is_in_calendar
from tillhouse.functions.measures import (
    is_known,
    line_count,
    zero_if_null,
    safe_divide,
    sales_or_zero,
    sum_columns,
    total_sales,
    total_units,
    units_or_zero,
)
from tillhouse.operators.lookup import lookup, lookup_all
from tillhouse.operators.sessions import with_session_start
from tillhouse.schemas import PROMOTION_KEY
from tillhouse.silver.products import with_product_attributes
from tillhouse.storage.scratch import materialize

# Number of weeks in the comparison windows before and after a campaign.
PRE_POST_WEEKS = 4

_PRODUCT_STORE_KEY = ["upc", "store"]
_PRODUCT_STORE_WEEK_KEY = list(PROMOTION_KEY)


def _filter_known_promotions(promotions: DataFrame) -> DataFrame:
    """Return promotions with a non-null product and store."""
    return promotions.dropna(subset=_PRODUCT_STORE_KEY).select(
        *_PRODUCT_STORE_WEEK_KEY, "feature_desc", "display_desc"
    )


def _weekly_sales(lines: DataFrame) -> DataFrame:
    return lines.groupBy(_PRODUCT_STORE_WEEK_KEY).agg(
        line_count(), total_units(), total_sales()
    )


def _product_store_weeks(weekly_sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return every product-store-week with a sale or a promotion, with a `promoted` flag."""
    weeks = weekly_sales.join(
        _filter_known_promotions(promotions), _PRODUCT_STORE_WEEK_KEY, "full"
    )
    return weeks.withColumn("promoted", isnotnull("feature_desc"))


def _weekly_window() -> Window:
    return Window.partitionBy(_PRODUCT_STORE_KEY).orderBy("week")


def lift(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Compute unit lift per feature and display type, relative to unpromoted weeks of the same product and store."""
    product_store_window = Window.partitionBy(_PRODUCT_STORE_KEY)
    is_promoted = col("promoted")
    unpromoted_weeks = (
        LAST_WEEK - FIRST_WEEK + 1 - count_if(is_promoted).over(product_store_window)
    )
    unpromoted_units = zero_if_null(
        F.sum(when(~is_promoted, col("units"))).over(product_store_window)
    )
    return (
        _product_store_weeks(_weekly_sales(lines.filter(is_in_calendar())), promotions)
        .withColumn("baseline", safe_divide(unpromoted_units, unpromoted_weeks))
        .filter(is_promoted & isnotnull("baseline"))
        .groupBy("feature_desc", "display_desc")
        .agg(
            count("*").alias("promotions"),
            units_or_zero(),
            F.sum("baseline").alias("baseline_units"),
        )
        .withColumn("lift", safe_divide("units", "baseline_units"))
    )


def spells(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Sessionize consecutive promoted weeks per product and store into campaigns, and aggregate their sales."""
    weeks = _filter_known_promotions(promotions).join(
        _weekly_sales(lines.filter(is_in_calendar())), _PRODUCT_STORE_WEEK_KEY, "left"
    )
    return (
        with_session_start(
            weeks, _PRODUCT_STORE_KEY, "week", max_gap=1, name="start_week"
        )
        .groupBy(*_PRODUCT_STORE_KEY, "start_week")
        .agg(
            F.max("week").alias("end_week"),
            count_distinct("feature_desc").alias("features"),
            units_or_zero(),
            sales_or_zero(),
        )
    )


def before_and_after(
    lines: DataFrame, products: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Compute mean weekly units by commodity during campaigns (offset 0) and in the surrounding unpromoted weeks."""
    week, offset = col("week"), col("week_offset")
    with_boundaries = _filter_known_promotions(promotions).withColumns(
        {
            "starts": ~lag("week").over(_weekly_window()).eqNullSafe(week - 1),
            "ends": ~lead("week").over(_weekly_window()).eqNullSafe(week + 1),
            "promoted_weeks": collect_list("week").over(
                Window.partitionBy(_PRODUCT_STORE_KEY)
            ),
        }
    )
    observations = (
        with_boundaries.withColumn(
            "week_offset", explode(sequence(lit(-PRE_POST_WEEKS), lit(PRE_POST_WEEKS)))
        )
        .filter(
            when(offset < 0, col("starts"))
            .when(offset > 0, col("ends"))
            .otherwise(True)
        )
        .withColumn("week", week + offset)
        .filter(
            is_in_calendar() & ((offset == 0) | ~array_contains("promoted_weeks", week))
        )
        .select(*_PRODUCT_STORE_WEEK_KEY, offset)
    )
    per_product = (
        observations.join(
            _weekly_sales(lines.filter(is_in_calendar())),
            _PRODUCT_STORE_WEEK_KEY,
            "left",
        )
        .groupBy("upc", offset)
        .agg(count("*").alias("observations"), units_or_zero())
    )
    return (
        with_product_attributes(per_product, products, "commodity")
        .groupBy("commodity", offset)
        .agg(F.sum("observations").alias("observations"), units_or_zero())
        .withColumn("mean_units", safe_divide("units", "observations"))
    )


def without_sales(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return promotions with no sales, with the store's line count that week and the week of the last prior sale."""
    weekly_sales = materialize(
        _weekly_sales(lines.filter(isnotnull("week"))).select(
            *_PRODUCT_STORE_WEEK_KEY, "line_count"
        )
    )
    has_sales = isnotnull("line_count")
    zero_sales_promotions = (
        _product_store_weeks(weekly_sales, promotions)
        .withColumn(
            "last_sold_week", F.max(when(has_sales, col("week"))).over(_weekly_window())
        )
        .filter(~has_sales)
        .select(
            *_PRODUCT_STORE_WEEK_KEY, "feature_desc", "display_desc", "last_sold_week"
        )
    )
    store_traffic = weekly_sales.groupBy("store", "week").agg(
        F.sum("line_count").alias("store_lines")
    )
    return lookup(
        materialize(zero_sales_promotions),
        materialize(store_traffic),
        ["store", "week"],
    ).select(
        *_PRODUCT_STORE_WEEK_KEY,
        "feature_desc",
        "display_desc",
        zero_if_null("store_lines").alias("store_lines"),
        "last_sold_week",
    )


def cannibalization(
    lines: DataFrame, products: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Compare units sold in a brand's promoted store-weeks with the same stores' other open weeks.

    Units are split into the promoted brand (`own`), competing brands in its commodity (`rival`) and all
    `other` commodities. A store that promoted the brand in every open week has no baseline and is excluded.
    Unpromoted weeks are never enumerated: their units are the store totals minus the promoted weeks' units.
    """
    brand_key = ["commodity", "brand"]
    store_lines = lines.filter(is_in_calendar() & is_known("store")).select(
        "upc", "store", "week", "units"
    )
    weekly = materialize(
        with_product_attributes(store_lines, products, *brand_key)
        .groupBy("store", "week", *brand_key)
        .agg(units_or_zero())
    )
    scopes = {"item": brand_key, "commodity": ["commodity"], "all": []}

    def sum_units_by_scope(
        base_key: list[str], suffix: str
    ) -> list[tuple[DataFrame, list[str]]]:
        keys = {
            f"{scope}_{suffix}": base_key + columns for scope, columns in scopes.items()
        }
        return [
            (weekly.groupBy(key).agg(F.sum("units").alias(name)), key)
            for name, key in keys.items()
        ]

    promoted_weeks = (
        with_product_attributes(
            _filter_known_promotions(promotions), products, *brand_key
        )
        .select("store", "week", *brand_key)
        .distinct()
    )
    per_store = (
        lookup_all(promoted_weeks, sum_units_by_scope(["store", "week"], "promoted"))
        .dropna(subset="all_promoted")
        .groupBy("store", *brand_key)
        .agg(
            count("*").alias("store_weeks"),
            *sum_columns(*(f"{scope}_promoted" for scope in scopes)),
        )
    )
    open_weeks = weekly.groupBy("store").agg(count_distinct("week").alias("open_weeks"))
    unpromoted_weeks = col("open_weeks") - col("store_weeks")

    def build_segment_aggs(
        segment: str, include_scope: str, exclude_scope: str | None = None
    ) -> list[Column]:
        promoted_units, overall_units = (
            zero_if_null(f"{include_scope}_{suffix}")
            - (zero_if_null(f"{exclude_scope}_{suffix}") if exclude_scope else 0)
            for suffix in ("promoted", "total")
        )
        baseline = col("store_weeks") * safe_divide(
            overall_units - promoted_units, unpromoted_weeks
        )
        return [
            F.sum(promoted_units).alias(f"{segment}_units"),
            F.sum(baseline).alias(f"{segment}_baseline"),
        ]

    segment_aggs = [
        *build_segment_aggs("own", "item"),
        *build_segment_aggs("rival", "commodity", "item"),
        *build_segment_aggs("other", "all", "commodity"),
    ]
    with_totals = lookup_all(
        materialize(per_store),
        [*sum_units_by_scope(["store"], "total"), (open_weeks, ["store"])],
    )
    return (
        with_totals.filter(unpromoted_weeks > 0)
        .groupBy(brand_key)
        .agg(*sum_columns("store_weeks"), *segment_aggs)
    )
