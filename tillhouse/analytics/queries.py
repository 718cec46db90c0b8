"""Report entry points that read tables from a data directory and clean them on the fly.

`tillhouse.plans.reports` runs the same reports on the stored tables of a loaded warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    assortment,
    baskets,
    brands,
    coupons,
    households,
    pricing,
    promotions,
    refunds,
    sales,
    same_store,
    sketches,
    successions,
)
from tillhouse.analytics.trade_areas import trade_areas
from tillhouse.bounded import with_bounded_tasks
from tillhouse.functions.measures import line_count, total_sales
from tillhouse.silver.frames import (
    SilverFrames,
    load_clean_lines,
    load_lines_with_duplicates,
    load_clean_products,
    load_clean_promotions,
    load_purchases,
)
from tillhouse.sources.parquet import ParquetSource
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


@with_bounded_tasks
def sales_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sales with a four-week moving average and week-over-week change."""
    return sales.weekly_trend(load_clean_lines(spark, data_dir))


@with_bounded_tasks
def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by commodity, brand and region, with subtotals and a grand total."""
    return sales.rollup(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per store."""
    return sales.top_products_per_store(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def brand_share_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share of commodity sales in both years, by region."""
    return sales.brand_share_by_year(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def same_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly year-over-year sales growth for sites active in both years."""
    lines = load_clean_lines(spark, data_dir).select(
        "household", "store", "day", "week", "dollar_sales"
    )
    return same_store.same_store_sales(materialize(lines))


@with_bounded_tasks
def daypart_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate baskets and sales by store, day of week and hour."""
    return sales.daypart_traffic(load_clean_lines(spark, data_dir))


@with_bounded_tasks
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class based on its share of commodity sales."""
    return assortment.abc_classes(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def product_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's quarterly distribution, by store count and weighted by store size."""
    return assortment.distribution(load_clean_lines(spark, data_dir))


@with_bounded_tasks
def assortment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a core range per store and commodity by greedily maximizing incremental household reach."""
    return assortment.core_range(
        load_lines_with_duplicates(spark, data_dir),
        load_clean_products(spark, data_dir),
    )


@with_bounded_tasks
def price_per_ounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare brands by price paid per ounce."""
    return pricing.price_per_ounce(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from weekly store sales."""
    return pricing.price_elasticity(load_clean_lines(spark, data_dir))


@with_bounded_tasks
def commodity_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index per commodity and four-week period, controlling for product mix."""
    return pricing.price_index(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each brand's year-over-year sales change into volume, price and assortment effects."""
    return pricing.sales_bridge(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all refunds with the day of the matching purchase, or null if unmatched."""
    return refunds.match_refunds(load_clean_lines(spark, data_dir))


@with_bounded_tasks
def household_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all households that bought each commodity and each brand."""
    return households.penetration(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def rolling_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commodity's household penetration over a rolling 13-week window."""
    return households.rolling_penetration(
        load_purchases(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def household_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each household by recency, frequency and monetary value (RFM)."""
    return households.rfm_scores(load_clean_lines(spark, data_dir))


@with_bounded_tasks
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household retention per period for each first-purchase cohort."""
    return households.cohort_retention(load_clean_lines(spark, data_dir))


@with_bounded_tasks
def brand_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share of its buyers' spending in the commodity."""
    return brands.loyalty(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's repeat buyers and days to repeat purchase."""
    return brands.repeat_purchase(
        load_lines_with_duplicates(spark, data_dir),
        load_clean_products(spark, data_dir),
    )


@with_bounded_tasks
def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand-to-brand transitions between households' purchases of a commodity."""
    return brands.switching(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def brand_long_run_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's steady-state share under current switching rates."""
    return brands.long_run_share(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def commodity_cross_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-purchase rates between commodities at the household and basket level."""
    return baskets.commodity_cross_purchase(
        load_purchases(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def basket_brand_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands from different commodities that are bought together."""
    return baskets.brand_affinity(
        load_purchases(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products that appear in at least ten baskets."""
    return baskets.frequent_product_sets(load_purchases(spark, data_dir))


@with_bounded_tasks
def coupon_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coupon and non-coupon lines by commodity and brand."""
    return coupons.effectiveness(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )


@with_bounded_tasks
def coupon_trial_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure repeat purchases among households that first tried a brand with a coupon."""
    return coupons.trial_and_repeat(
        load_lines_with_duplicates(spark, data_dir),
        load_clean_products(spark, data_dir),
    )


@with_bounded_tasks
def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit lift per feature and display type, relative to unpromoted weeks."""
    return promotions.lift(
        load_clean_lines(spark, data_dir), load_clean_promotions(spark, data_dir)
    )


@with_bounded_tasks
def promo_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive promoted weeks into campaigns and aggregate their sales."""
    return promotions.spells(
        load_clean_lines(spark, data_dir), load_clean_promotions(spark, data_dir)
    )


@with_bounded_tasks
def promo_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit sales in the four weeks before and after campaigns to show shifts in purchase timing."""
    return promotions.before_and_after(
        *SilverFrames.cleaned(ParquetSource(spark, data_dir))
    )


@with_bounded_tasks
def promo_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each promoted brand's cannibalization of competing brands and halo effect on other commodities."""
    return promotions.cannibalization(
        *SilverFrames.cleaned(ParquetSource(spark, data_dir))
    )


@with_bounded_tasks
def promos_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotions with no sales, which may indicate stockouts or displays that were never set up."""
    return promotions.without_sales(
        load_clean_lines(spark, data_dir), load_clean_promotions(spark, data_dir)
    )


@with_bounded_tasks
def store_trade_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into trade areas based on shared shoppers."""
    return trade_areas(load_purchases(spark, data_dir))


@with_bounded_tasks
def store_successions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's active period and the new store ID it reopened under, if any."""
    return successions.store_successions(load_clean_lines(spark, data_dir))


@with_bounded_tasks
def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of basket totals per region and quarter."""
    return sketches.basket_quantiles(load_clean_lines(spark, data_dir))


@with_bounded_tasks
def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households, products and stores estimated to account for at least 1% of all lines."""
    return sketches.heavy_hitters(load_clean_lines(spark, data_dir))


@with_bounded_tasks
def approx_brand_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise buyer overlap among the top 20 brands."""
    purchases = load_purchases(spark, data_dir)
    return sketches.brand_overlap(
        load_clean_lines(spark, data_dir),
        load_clean_products(spark, data_dir),
        purchases=purchases,
    )


@with_bounded_tasks
def approx_household_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export buyer sketches per commodity and week, then merge them to estimate quarterly and total reach."""
    weekly_sketches = sketches.weekly_reach_sketches(
        load_clean_lines(spark, data_dir), load_clean_products(spark, data_dir)
    )
    return sketches.reach_by_quarter(
        Warehouse.scratch(spark).export("weekly_reach", weekly_sketches)
    )


@with_bounded_tasks
def household_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all lines for a deterministic 5% sample of households and return totals per household."""
    panel = Warehouse.scratch(spark).export(
        "household_panel",
        households.sample_household_panel(load_clean_lines(spark, data_dir)),
    )
    return panel.groupBy("household").agg(line_count(), total_sales())
