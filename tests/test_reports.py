"""Tests for reports, using cases small enough to verify by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.rows import format_upc, lines, products, promotions, values
from tillhouse.analytics import assortment, coupons, households, pricing
from tillhouse.analytics.promotions import before_and_after, cannibalization, lift
from tillhouse.analytics.refunds import match_refunds
from tillhouse.analytics.sales import brand_share_by_year, rollup
from tillhouse.analytics.same_store import same_store_sales
from tillhouse.analytics.successions import store_successions


def sales(spark, *rows):
    """Build transaction lines from (product, week, units, dollars) tuples."""
    return lines(
        spark,
        *(
            {"upc": format_upc(p), "week": w, "units": u, "dollar_sales": Decimal(d)}
            for p, w, u, d in rows
        )
    )


def test_refund_matches_latest_purchase_on_or_before_refund_day(spark):
    purchases = [{"day": day} for day in (2, 5, 9)] + [
        {"day": 7, "household": 8},
        {"day": 7, "upc": format_upc(2)},
    ]
    refunds = [{"day": day, "dollar_sales": Decimal(-2)} for day in (1, 5, 8, 8, None)]
    anonymous_rows = [
        {"household": -1, "day": 3},
        {"household": -1, "day": 4, "dollar_sales": Decimal(-3)},
    ]
    result_df = match_refunds(
        lines(spark, *purchases, {"day": None}, *refunds, *anonymous_rows)
    )
    assert values(result_df, "day", "refund_lines", "refunded", "purchase_day") == [
        (None, 1, 2, None),
        (1, 1, 2, None),
        (4, 1, 3, None),
        (5, 1, 2, 5),
        (8, 2, 4, 5),
    ]


def test_successor_must_open_soon_after_closure_and_share_households(spark):
    def build_migration_rows(household_ids, store, day):
        visits = ({"store": 1, "day": 10}, {"store": store, "day": day})
        return [
            visit | {"household": household}
            for household in household_ids
            for visit in visits
        ]

    reopened = build_migration_rows(range(3), 2, 38)
    too_few = build_migration_rows([-1, 3, 4], 3, 11)
    too_late = build_migration_rows(range(10, 20), 4, 39)
    already_open = [
        *build_migration_rows(range(20, 30), 5, 11),
        *[{"store": 5, "day": 1, "household": 99}] * 3,
    ]
    actual = values(
        store_successions(lines(spark, *reopened, *too_few, *too_late, *already_open))
    )
    assert actual[0] == (1, 10, 10, 2, 3, 1)
    assert [(successor, site) for *_, successor, _, site in actual[1:]] == [
        (None, 1),
        (None, 3),
        (None, 4),
        (None, 5),
    ]


def test_successions_form_one_site_despite_outliers_and_short_overlap(spark):
    periods = {9: range(1, 51), 2: range(48, 100), 5: range(105, 150)}
    rows = [
        {"store": s, "day": day, "household": h}
        for s, days in periods.items()
        for day in days
        for h in range(4)
    ]
    outliers = [
        {"store": 9, "day": 140, "household": 50},
        {"store": 5, "day": 3, "household": 51},
    ]
    assert values(store_successions(lines(spark, *rows, *outliers))) == [
        (2, 48, 99, 5, 4, 9),
        (5, 105, 149, None, None, 9),
        (9, 1, 50, 2, 4, 9),
    ]


def test_price_index_tracks_prices_and_ignores_product_mix(spark):
    base_period = [(1, 1, 9, 9), (2, 1, 1, 5)]
    mix_shift = [(1, 5, 1, 1), (2, 5, 9, 45), (3, 5, 1, 99)]
    doubled_prices = [(1, 9, 1, 2), (2, 9, 1, 10)]
    after_gap = [(1, 17, 1, 50)]
    result_df = pricing.price_index(
        sales(spark, *base_period, *mix_shift, *doubled_prices, *after_gap),
        products(spark),
    )
    assert values(result_df, "period", "matched_products", "link", "price_index") == [
        (1, 0, None, 100),
        (2, 2, pytest.approx(1), pytest.approx(100)),
        (3, 2, pytest.approx(2), pytest.approx(200)),
        (5, 0, None, pytest.approx(200)),
    ]


def test_sales_bridge_effects_sum_to_total_change(spark):
    continuing = [(1, 52, 10, 20), (1, 53, 15, 45)]
    discontinued = (2, 1, 1, 7)
    introduced = (3, 104, 1, 4)
    result_df = pricing.sales_bridge(
        sales(spark, *continuing, discontinued, introduced, (3, 105, 1, 99)),
        products(spark),
    )
    assert values(result_df) == [("Unknown", "Unknown", 27, 10, 15, 4, -7, 0, 49)]


def test_refunds_include_all_negative_sales_lines(silver):
    totals_df = match_refunds(silver.lines).agg(
        F.sum("refund_lines"), -F.sum("refunded")
    )
    assert (
        totals_df.first()
        == silver.lines.filter("dollar_sales < 0")
        .agg(count("*"), F.sum("dollar_sales"))
        .first()
    )


def test_sales_bridge_reconciles_with_yearly_brand_sales(silver):
    bridge_df = pricing.sales_bridge(silver.lines, silver.products)
    year_columns = ["sales_year_1", "sales_year_2"]
    brand_sales_df = (
        brand_share_by_year(silver.lines, silver.products)
        .groupBy("commodity", "brand")
        .sum(*year_columns)
    )
    assert values(bridge_df, "commodity", "brand", *year_columns) == values(
        brand_sales_df
    )
    for _, _, sales_year_1, *effects, sales_year_2 in bridge_df.collect():
        assert sum(map(float, effects)) == pytest.approx(
            float(sales_year_2 - sales_year_1), abs=1e-6
        )


def test_price_index_extends_into_third_year(spark):
    result_df = pricing.price_index(
        sales(spark, (1, 104, 1, 2), (1, 105, 1, 3)), products(spark)
    )
    assert values(result_df, "period", "price_index") == [
        (26, 100),
        (27, pytest.approx(150)),
    ]


def test_rollup_counts_distinct_baskets_at_every_level(spark):
    products_df = products(spark, {}, {"upc": format_upc(2), "brand": "Brio"})
    lines_df = lines(
        spark,
        {},
        {},
        {"geography": 2},
        {"upc": format_upc(2)},
        {"upc": format_upc(3), "basket": -1},
    )
    assert values(rollup(lines_df, products_df).drop("units", "dollar_sales")) == [
        (0, "Unknown", "Unknown", 1, 1, 0),
        (0, "pasta", "Alba", 1, 2, 1),
        (0, "pasta", "Alba", 2, 1, 1),
        (0, "pasta", "Brio", 1, 1, 1),
        (1, "Unknown", "Unknown", None, 1, 0),
        (1, "pasta", "Alba", None, 3, 1),
        (1, "pasta", "Brio", None, 1, 1),
        (2, "Unknown", None, None, 1, 0),
        (2, "pasta", None, None, 4, 1),
        (3, None, None, None, 5, 1),
    ]


def test_tied_households_get_same_rfm_score(spark):
    spend = {1: 1, 2: 5, 3: 5, 4: 5, 5: 9}
    scores_df = households.rfm_scores(
        lines(spark, *({"household": h, "dollar_sales": d} for h, d in spend.items()))
    )
    assert values(scores_df, "household", "monetary_score") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 5),
    ]
    assert set(values(scores_df, "recency_score", "frequency_score")) == {(1, 1)}


def test_week_between_two_campaigns_counts_for_both(spark):
    lines_df = sales(spark, (1, 1, 10, 1), (1, 2, 3, 1), (1, 3, 20, 1))
    result_df = before_and_after(
        lines_df, products(spark, {}), promotions(spark, {"week": 1}, {"week": 3})
    )
    expected = [(-1, 1, 3), (0, 2, 30), (1, 2, 3), (2, 1, 0), (3, 2, 0), (4, 2, 0)]
    assert values(result_df, "week_offset", "observations", "units") == expected


def test_promotion_baseline_includes_weeks_without_sales(spark):
    lines_df = sales(spark, (1, 1, 6, 1), (1, 50, 51, 1), (1, 105, 99, 1))
    result_df = lift(lines_df, promotions(spark, {"week": 1}, {"week": 2}))
    assert values(result_df, "promotions", "units", "baseline_units", "lift") == [
        (2, 6, 1.0, 6.0)
    ]


def test_abc_class_changes_after_exactly_80_and_95_percent(spark):
    lines_df = sales(spark, (1, 1, 1, 80), (2, 1, 1, 15), (3, 1, 1, 5), (4, 1, 1, -9))
    classified_df = assortment.abc_classes(
        lines_df,
        products(spark, *({"upc": format_upc(number)} for number in range(1, 6))),
    )
    actual = [
        row[1:] for row in values(classified_df, "upc", "cumulative_share", "abc_class")
    ]
    assert actual == [(0.8, "A"), (0.95, "B"), (1.0, "C"), (None, "C"), (None, "C")]


def test_trial_requires_full_quarter_of_follow_up(spark):
    purchase_days = {1: (637, 728), 2: (637, 729), 3: (638, 639)}
    rows = [
        {"household": h, "day": day, "coupon": int(day == days[0])}
        for h, days in purchase_days.items()
        for day in days
    ]
    result_df = coupons.trial_and_repeat(lines(spark, *rows), products(spark, {}))
    assert values(
        result_df, "with_coupon", "triers", "repeaters", "plain_repeaters"
    ) == [(True, 2, 1, 1)]


def test_core_range_prefers_incremental_reach_over_buyer_count(spark):
    buyers_by_upc = {1: [1, 2, 3, 4], 2: [1, 2, 3], 3: [5, 5], 4: [4, 6]}
    lines_df = lines(
        spark,
        *(
            {"upc": format_upc(upc), "household": h}
            for upc, buyers in buyers_by_upc.items()
            for h in buyers
        )
    )
    actual = values(
        assortment.core_range(lines_df, products(spark), size=4).drop(
            "store", "commodity"
        )
    )
    assert actual == [
        (1, format_upc(1), 4, 4, 4 / 6),
        (2, format_upc(3), 1, 1, 5 / 6),
        (3, format_upc(4), 2, 1, 1.0),
    ]


def test_cannibalization_baseline_uses_other_open_weeks_of_same_store(spark):
    products_df = products(spark, {}, {"upc": format_upc(2), "brand": "Brio"})
    lines_df = sales(
        spark,
        (1, 1, 9, 1),
        (2, 1, 1, 1),
        (3, 1, 5, 1),
        (1, 2, 4, 1),
        (2, 2, 6, 1),
        (3, 3, 2, 1),
    )
    result_df = cannibalization(
        lines_df, products_df, promotions(spark, {"week": 1}, {"week": 50})
    )
    assert values(result_df) == [("pasta", "Alba", 1, 9, 2.0, 1, 3.0, 5, 1.0)]


def test_renumbered_store_is_comparable_and_new_store_is_not(spark):
    def build_store_rows(
        store: int, weeks: range, dollars: int, household_ids: range
    ) -> list[dict]:
        visits = (
            {"week": week, "day": 7 * week, "household": h}
            for week in weeks
            for h in household_ids
        )
        return [visit | {"store": store, "dollar_sales": dollars} for visit in visits]

    renumbered = build_store_rows(1, range(1, 41), 2, range(3)) + build_store_rows(
        2, range(41, 66), 3, range(3)
    )
    result_df = same_store_sales(
        lines(spark, *renumbered, *build_store_rows(3, range(3, 66), 1, range(9, 10)))
    )
    assert values(result_df.filter("quarter_no = 1")) == [
        (1, 1, 13, 13, 78, 117, True, 0.5, 0.5),
        (3, 1, 11, 13, 11, 13, False, None, 0.5),
    ]
