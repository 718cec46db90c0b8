"""Run audits, reports and models against a loaded warehouse.

This is the production entry point: the stored tables are already clean, so a report reads only the
columns it needs. Each report has the same name and result as the corresponding query on raw tables.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.analytics import (
    assortment,
    baskets,
    brands,
    coupons,
    households,
    pricing,
    promotions,
    sales,
    sketches,
)
from tillhouse.analytics.refunds import match_refunds
from tillhouse.analytics.same_store import same_store_sales
from tillhouse.analytics.successions import store_successions
from tillhouse.analytics.trade_areas import trade_areas
from tillhouse.bronze.landed import bronze_as_raw
from tillhouse.gold.fact import fact_table
from tillhouse.gold.star import flat_sales
from tillhouse.models.churn import predict_churn
from tillhouse.models.commodity_classifier import classify_products
from tillhouse.models.coupon_propensity import predict_coupon_use
from tillhouse.models.coupon_uplift import coupon_uplift
from tillhouse.models.forecast import forecast_demand
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.segments import segment_households
from tillhouse.plans.inventory import register_tables
from tillhouse.quality import (
    conflicts,
    feeds,
    losses,
    merge_report,
    profiles,
    star_checks,
)
from tillhouse.silver.frames import SilverFrames
from tillhouse.silver.product_changes import history_with_lines, snapshot_changes
from tillhouse.silver.transactions import rejected_lines
from tillhouse.storage.warehouse import Warehouse

# Input loaders, matched to a report function's parameters by name.
INPUTS = {
    "warehouse": register_tables,
    "source": bronze_as_raw,
    "raw_lines": lambda warehouse: bronze_as_raw(warehouse).transactions(),
    "raw_products": lambda warehouse: bronze_as_raw(warehouse).products(),
    "silver": SilverFrames.stored,
    "lines": lambda warehouse: warehouse.silver_transactions.read(),
    "products": lambda warehouse: warehouse.silver_products.read(),
    "promotions": lambda warehouse: warehouse.silver_promotions.read(),
    "fact": lambda warehouse: fact_table(warehouse).read(),
}

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "product_snapshot_changes": snapshot_changes,
    "product_history": history_with_lines,
    "star_flat_export": flat_sales,
    "null_counts": profiles.nulls_before_and_after,
    "upc_length_audit": profiles.upc_lengths,
    "distinct_value_profile": profiles.standardized_values,
    "transactions_quarantine": rejected_lines,
    "merge_ambiguous_keys": conflicts.ambiguous_merge_keys,
    "cleaning_step_counts": losses.cleaning_steps,
    "silver_cleaning_report": merge_report.cleaning_report,
    "layer_reconciliation": losses.reconcile,
    "fact_unmatched_keys": conflicts.unmatched_keys,
    "star_key_integrity": star_checks.key_integrity,
    "dimension_drift": star_checks.attribute_drift,
    "store_feed_gaps": feeds.feed_gaps,
    "line_corrections": feeds.line_corrections,
    "geography_conflicts": conflicts.geography_conflicts,
    "calendar_conflicts": conflicts.calendar_conflicts,
    "price_outliers": conflicts.price_outliers,
    "sales_trend_weekly": sales.weekly_trend,
    "sales_rollup": sales.rollup,
    "top_products_per_store": sales.top_products_per_store,
    "brand_share_year_over_year": sales.brand_share_by_year,
    "same_store_sales": same_store_sales,
    "daypart_traffic": sales.daypart_traffic,
    "product_abc_classes": assortment.abc_classes,
    "product_distribution": assortment.distribution,
    "assortment_reach": assortment.core_range,
    "price_per_ounce": pricing.price_per_ounce,
    "price_elasticity": pricing.price_elasticity,
    "commodity_price_index": pricing.price_index,
    "sales_bridge": pricing.sales_bridge,
    "refund_matching": match_refunds,
    "household_penetration": households.penetration,
    "rolling_penetration": households.rolling_penetration,
    "household_rfm": households.rfm_scores,
    "cohort_retention": households.cohort_retention,
    "brand_loyalty": brands.loyalty,
    "repeat_purchase": brands.repeat_purchase,
    "brand_switching": brands.switching,
    "brand_long_run_share": brands.long_run_share,
    "commodity_cross_purchase": baskets.commodity_cross_purchase,
    "basket_brand_affinity": baskets.brand_affinity,
    "frequent_product_sets": baskets.frequent_product_sets,
    "coupon_effectiveness": coupons.effectiveness,
    "coupon_trial_repeat": coupons.trial_and_repeat,
    "promo_lift": promotions.lift,
    "promo_spells": promotions.spells,
    "promo_before_after": promotions.before_and_after,
    "promo_cannibalization": promotions.cannibalization,
    "promos_without_sales": promotions.without_sales,
    "store_trade_areas": trade_areas,
    "store_successions": store_successions,
    "approx_basket_quantiles": sketches.basket_quantiles,
    "approx_heavy_hitters": sketches.heavy_hitters,
    "approx_brand_overlap": sketches.brand_overlap,
    "household_segments": segment_households,
    "commodity_classifier": classify_products,
    "coupon_propensity": predict_coupon_use,
    "coupon_causal_uplift": coupon_uplift,
    "household_churn": predict_churn,
    "demand_forecast": forecast_demand,
    "product_recommendations": recommend_products,
}


def run_report(name: str, warehouse: Warehouse) -> DataFrame:
    """Run the report `name` against the warehouse's stored tables."""
    report = REPORTS[name]
    input_names = INPUTS.keys() & inspect.signature(report).parameters.keys()
    return report(
        **{input_name: INPUTS[input_name](warehouse) for input_name in input_names}
    )
