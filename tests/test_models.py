"""Tests for model accuracy on held-out data, data leakage and behaviour on degenerate inputs."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.rows import format_upc, lines, products, promotions, values
from tillhouse.models.churn import predict_churn
from tillhouse.models.commodity_classifier import classify_products
from tillhouse.models.coupon_propensity import predict_coupon_use
from tillhouse.models.coupon_uplift import coupon_uplift
from tillhouse.models.forecast import forecast_demand, seasonal_index
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.segments import SHARE_COLUMNS, segment_households


def test_segments_are_compact_and_most_households_match_nearest_centroid(silver):
    segments = segment_households(silver.lines, silver.products).toPandas()
    features = segments[list(SHARE_COLUMNS)].to_numpy()
    centroids = segments.groupby("segment")[list(SHARE_COLUMNS)].mean()
    distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(segments)), segments.segment]

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert segments.groupby(list(SHARE_COLUMNS)).segment.nunique().max() == 1
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.9
    assert (
        assigned_distances.sum() <= ((features - features.mean(axis=0)) ** 2).sum() / 2
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    lines_df = lines(
        spark,
        {},
        {"units": 2},
        {"units": 3},
        {"upc": format_upc(2)},
        {"upc": format_upc(9)},
        {"household": -1},
    )
    products_df = products(spark, {}, {"upc": format_upc(2), "commodity": "syrups"})
    assert values(segment_households(lines_df, products_df)) == [
        (7, 0.75, 0.0, 0.25, 0.0, 0)
    ]


def test_classifier_meets_accuracy_threshold_on_held_out_products(silver):
    held_out = (
        classify_products(silver.products).where("split_name = 'test'").toPandas()
    )
    assert len(held_out) >= 100
    assert (held_out.commodity == held_out.predicted_commodity).mean() >= 0.8


def test_classifier_ignores_case_and_held_out_labels(spark):
    catalog = {
        1: ("THIN NOODLES", "pasta"),
        2: ("DARK TREACLE", "syrups"),
        3: ("dark treacle", "Unknown"),
        4: ("", "Unknown"),
        5: ("THIN NOODLES", "pancake mixes"),
        10: ("THIN NOODLES", "pancake mixes"),
    }
    rows = (
        {"upc": format_upc(n), "product_description": text, "commodity": c}
        for n, (text, c) in catalog.items()
    )
    products_df = products(spark, *rows)
    actual = [
        row[1:]
        for row in values(
            classify_products(products_df), "upc", "split_name", "predicted_commodity"
        )
    ]
    assert actual.pop(3) in {("unlabelled", "pasta"), ("unlabelled", "syrups")}
    assert actual == [
        ("train", "pasta"),
        ("train", "syrups"),
        ("unlabelled", "syrups"),
        *[("test", "pasta")] * 2,
    ]
    assert values(
        classify_products(products_df.where("commodity = 'Unknown'")),
        "predicted_commodity",
    ) == [None, None]


def test_coupon_propensity_outperforms_base_rate(silver, sample_sql):
    predictions = predict_coupon_use(silver.lines, silver.products).toPandas()
    base_rate, held_out_count = sample_sql.sql(
        "SELECT avg(coupon) FILTER (day <= 637), count(*) FILTER (day > 637) FROM lines WHERE household <> -1"
    ).fetchall()[0]

    def log_loss(probability):
        non_coupon_lines = predictions.line_count - predictions.coupon_lines
        return -(
            predictions.coupon_lines * np.log(probability)
            + non_coupon_lines * np.log(1 - probability)
        ).sum()

    assert predictions.line_count.sum() == held_out_count
    assert log_loss(predictions.probability) <= 0.95 * log_loss(base_rate)


def test_coupon_propensity_ignores_held_out_labels(spark):
    def get_predictions(coupon):
        held_out = [
            {"day": 700, "coupon": coupon},
            {"day": 700, "coupon": coupon, "household": 8, "upc": format_upc(9)},
        ]
        lines_df = lines(spark, {}, {"day": 637}, {"day": None, "coupon": 1}, *held_out)
        return values(
            predict_coupon_use(lines_df, products(spark, {})),
            "household",
            "commodity",
            "probability",
        )

    actual = get_predictions(0)
    assert actual == get_predictions(1)
    assert [row[:2] for row in actual] == [(7, "pasta"), (8, "Unknown")]
    assert all(0 < row[2] < 1 for row in actual)


def test_churn_outperforms_recency_baseline_without_leakage(silver):
    predictions = predict_churn(silver.lines).orderBy("household").toPandas()
    train_only_predictions = (
        predict_churn(silver.lines.where("day <= 637")).orderBy("household").toPandas()
    )

    def area_under_curve(score):
        return (
            score.rank()[predictions.lapsed].mean() - (predictions.lapsed.sum() + 1) / 2
        ) / (~predictions.lapsed).sum()

    assert area_under_curve(predictions.probability) > area_under_curve(
        predictions.recency_days
    )
    assert predictions.probability.mean() == pytest.approx(
        predictions.lapsed.mean(), abs=0.15
    )
    assert list(train_only_predictions.probability) == pytest.approx(
        list(predictions.probability), abs=1e-6
    )


def test_churn_window_boundaries_and_fallback_without_training_data(spark):
    days = {1: [637, 638], 2: [600, 729], 3: [600, 728, None], 4: [638], -1: [600]}
    lines_df = lines(
        spark,
        *(
            {"household": household, "day": day}
            for household in days
            for day in days[household]
        ),
    )
    assert values(predict_churn(lines_df)) == [
        (1, 0, False, 0.5),
        (2, 37, True, 0.5),
        (3, 37, False, 0.5),
    ]
    boundary_df = lines(
        spark, {"household": 1, "day": 455}, {"household": 2, "day": 456}
    )
    assert values(predict_churn(boundary_df), "household", "recency_days") == [(2, 181)]


def test_forecast_outperforms_naive_baseline_without_leakage(silver, sample_sql):
    forecast = values(forecast_demand(silver.lines, silver.products))
    train_only_forecast = values(
        forecast_demand(silver.lines.where("week <= 96"), silver.products)
    )
    weekly = sample_sql.sql(
        "SELECT store, commodity, week, sum(units) FROM lines GROUP BY ALL"
    ).fetchall()
    units = {row[:3]: row[3] for row in weekly}

    assert [row[3] for row in forecast] == [units.get(row[:3], 0) for row in forecast]
    assert sum(abs(row[3] - row[4]) for row in forecast) < sum(
        abs(row[3] - units.get((*row[:2], 96), 0)) for row in forecast
    )
    assert [row[4] for row in train_only_forecast] == pytest.approx(
        [row[4] for row in forecast]
    )


def test_forecast_handles_constant_negative_and_cold_start_series(spark):
    constant_rows = [{"week": week, "units": 4} for week in range(1, 97)]
    refund = {"store": 4, "upc": format_upc(9), "week": 96, "units": -5}
    edge_cases = [refund, {"store": 5, "week": 97}, {"store": -1}, {"week": None}]
    actual = values(
        forecast_demand(lines(spark, *constant_rows, *edge_cases), products(spark, {}))
    )
    series = [(3, "pasta", pytest.approx(4)), (4, "Unknown", 0)]
    weeks = range(97, 105)
    assert actual == [
        (store, commodity, week, 0, level)
        for store, commodity, level in series
        for week in weeks
    ]


def test_seasonal_index_repeats_yearly_and_is_flat_without_data():
    index = seasonal_index(np.tile(np.repeat([30, 10], 26), 2))
    assert (index[12], index[38]) == pytest.approx((1.5, 0.5))
    assert list(seasonal_index(np.zeros(96))) == [1] * 52


def test_recommendations_outperform_popularity_baseline(silver, sample_sql):
    sample_sql.register("recommended", recommend_products(silver.lines).toArrow())
    hits, baseline_hits, already_purchased_count, missing_count = sample_sql.sql(
        """
        WITH own AS (SELECT DISTINCT household, upc FROM lines WHERE day <= 637 AND household <> -1),
        later AS (SELECT household, upc FROM lines WHERE day > 637),
        ranking AS (SELECT list(upc ORDER BY n DESC, upc) FROM (SELECT upc, count(*) AS n FROM own GROUP BY upc)),
        lists AS (SELECT household, list(upc) AS bought, (FROM ranking) AS best FROM own GROUP BY household),
        popular AS (SELECT household, unnest([p FOR p IN best IF p NOT IN bought][:10]) AS upc FROM lists)
        SELECT (SELECT count(*) FROM recommended SEMI JOIN later USING (household, upc)),
               (SELECT count(*) FROM popular SEMI JOIN later USING (household, upc)),
               (SELECT count(*) FROM recommended JOIN own USING (household, upc)),
               (SELECT count(*) FROM popular)
                   - (SELECT count(DISTINCT (household, upc)) FROM recommended)"""
    ).fetchall()[0]
    assert hits > baseline_hits
    assert already_purchased_count == missing_count == 0


def test_recommendations_match_brute_force(spark):
    rng = random.Random(5)
    home_stores = {
        household: rng.choice([1, 2, 3, -1]) for household in range(1, 30)
    } | {99: 1}
    purchases = {
        h: {format_upc(abs(store) * 4 + rng.randrange(6)) for _ in range(3)}
        for h, store in home_stores.items()
    }
    all_upcs = set().union(*purchases.values())
    purchases[99] = all_upcs - {min(all_upcs)}

    def get_top_products(household):
        def sort_key(upc):
            buyers = [other for other in purchases if upc in purchases[other]]
            home_store_buyers = sum(
                home_stores[other] == home_stores[household] != -1 for other in buyers
            )
            return -home_store_buyers, 0 if home_store_buyers else -len(buyers), upc

        return sorted(all_upcs - purchases[household], key=sort_key)[:5]

    history = [
        {"household": h, "store": home_stores[h], "upc": upc}
        for h in purchases
        for upc in purchases[h]
    ]
    excluded_rows = [
        {"household": 1, "upc": format_upc(70), "day": 638},
        {"household": -1, "upc": format_upc(71)},
        {"household": 50, "day": None},
    ]
    recommendations_df = recommend_products(
        lines(spark, *history, *excluded_rows), count=5
    )
    actual = values(recommendations_df, "household", "recommendation_rank", "upc")
    assert actual == [
        (h, rank, upc)
        for h in sorted(purchases)
        for rank, upc in enumerate(get_top_products(h), 1)
    ]


def test_uplift_recovers_simulated_effect_despite_confounding(spark):
    # Two confounders: low-spending households use more coupons, and coupons are more common in the promoted week 1.
    rng = np.random.default_rng(2)
    household = rng.integers(0, 60, 4000)
    low_spender = household < 30
    promoted = rng.random(4000) < 0.3
    coupon = rng.random(4000) < 0.1 + 0.4 * low_spender + 0.3 * promoted
    amount = np.exp(
        2.4
        - 0.6 * low_spender
        + 0.1 * coupon
        + 0.2 * promoted
        + rng.normal(0, 0.05, 4000)
    ).round(2)
    rows = [
        {
            "household": int(h),
            "coupon": int(c),
            "week": 1 if p else 2,
            "dollar_sales": Decimal(f"{a:.2f}"),
        }
        for h, c, p, a in zip(household, coupon, promoted, amount)
    ]
    excluded_rows = [{"household": -1}, {"dollar_sales": Decimal(-50)}]
    result_df = coupon_uplift(
        lines(spark, *rows, *excluded_rows, {"upc": format_upc(9)}),
        products(spark, {}),
        promotions(spark, {}),
    )
    unknown, pasta = result_df.orderBy(col("commodity")).collect()

    design = np.column_stack([coupon, promoted, np.eye(60)[household]])
    coefficients = np.linalg.lstsq(design, np.log(amount))[0]
    influence = np.bincount(
        household, np.linalg.pinv(design)[0] * (np.log(amount) - design @ coefficients)
    )
    assert (pasta.uplift, pasta.promotion_effect) == pytest.approx(coefficients[:2])
    assert pasta.standard_error == pytest.approx(np.linalg.norm(influence))
    assert pasta.naive_difference < 0 and pasta.uplift == pytest.approx(
        0.1, abs=3 * pasta.standard_error
    )
    assert pasta.extra_sales == pytest.approx(
        amount[coupon].sum() * (1 - np.exp(-pasta.uplift))
    )
    assert (unknown.line_count, unknown.uplift, unknown.standard_error) == (
        1,
        None,
        None,
    )
