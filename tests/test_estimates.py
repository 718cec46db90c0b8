"""Tests for sketches, the household panel and long-run shares, validated against exact results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit

from tests.rows import DEFAULT_LINE, format_upc, lines, products, values
from tillhouse.analytics import brands, households, sketches
from tillhouse.check_sql import get_reference_sql
from tillhouse.functions.parsing import upc_text
from tillhouse.schemas import SILVER_TRANSACTIONS


def generate_lines(spark, count, **columns):
    """Generate `count` default transaction lines, overriding columns with SQL expressions over `id`."""
    defaults = {name: lit(str(value)) for name, value in DEFAULT_LINE.items()}
    exprs = defaults | {name: expr(expression) for name, expression in columns.items()}
    columns = [
        exprs[field.name].cast(field.dataType).alias(field.name)
        for field in SILVER_TRANSACTIONS
    ]
    df = spark.range(count).select(columns)
    return df.withColumn("upc", upc_text(col("upc").cast("bigint")))


def test_reach_is_within_five_percent_in_every_period(silver, sample_sql):
    exact = sample_sql.sql("""
        SELECT commodity, (week + 12) // 13 AS quarter_no, count(*), count(DISTINCT household)
        FROM lines WHERE household <> -1 AND week BETWEEN 1 AND 104 GROUP BY CUBE (commodity, quarter_no)
        ORDER BY 1 NULLS FIRST, 2 NULLS FIRST""").fetchall()
    actual = values(
        sketches.reach_by_quarter(
            sketches.weekly_reach_sketches(silver.lines, silver.products)
        )
    )
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_reach_sketches_stay_small_and_ignore_repeat_purchases(spark):
    lines_df = generate_lines(
        spark, 300_000, household="id % 100000 - 1", week="1 + id div 150000"
    )
    weekly_df = sketches.weekly_reach_sketches(lines_df, products(spark, {}))
    assert weekly_df.agg(F.max(length("sketch"))).first()[0] < 20_000
    assert values(sketches.reach_by_quarter(weekly_df), "households") == pytest.approx(
        [99_999] * 4, rel=0.05
    )


def test_basket_percentile_rank_error_is_within_half_a_point(silver, sample_sql):
    totals = sample_sql.sql(
        """
        SELECT geography, (week + 12) // 13 AS quarter_no, sum(dollar_sales) AS total
        FROM lines WHERE basket <> -1 AND week BETWEEN 1 AND 104 GROUP BY 1, 2, basket"""
    ).df()
    groups = {
        key: group.total.to_numpy()
        for key, group in totals.groupby(["geography", "quarter_no"])
    }
    actual = values(sketches.basket_quantiles(silver.lines))
    assert [row[:3] for row in actual] == [
        (*key, percent) for key in sorted(groups) for percent in sketches.PERCENTILES
    ]
    for geography, quarter, percent, basket_count, estimate in actual:
        group, estimate = groups[geography, quarter], float(estimate)
        assert basket_count == len(group) and estimate in group
        assert (
            (group < estimate).mean() * 100 - 0.5
            <= percent
            <= (group <= estimate).mean() * 100 + 0.5
        )


def test_basket_percentiles_are_exact_for_small_inputs(spark):
    lines_df = generate_lines(spark, 4, basket="id - 1", dollar_sales="id * 1.01 - 2")
    quantiles = values(sketches.basket_quantiles(lines_df))
    assert [float(row[-1]) for row in quantiles] == [
        -0.99,
        -0.99,
        0.02,
        1.03,
        1.03,
        1.03,
    ]


def test_heavy_hitters_one_percent_threshold_is_inclusive(spark):
    household_expr = "CASE WHEN id % 100 = 0 THEN 5 WHEN id % 200 = 1 THEN 6 WHEN id % 4 = 2 THEN -1 ELSE id + 10 END"
    assert values(
        sketches.heavy_hitters(
            generate_lines(spark, 20_000, household=household_expr, upc="id")
        )
    ) == [
        ("household", "-1", 5000),
        ("household", "5", 200),
        ("store", "3", 20_000),
    ]


def test_saturated_sketch_stays_within_error_bound(spark):
    household_expr = (
        "CASE WHEN id % 100 = 0 THEN 5 WHEN id % 110 = 1 THEN 6 ELSE id + 10 END"
    )
    actual = values(
        sketches.heavy_hitters(
            generate_lines(spark, 1_000_000, household=household_expr)
        )
    )
    ((_, household_id, estimate),) = (row for row in actual if row[0] == "household")
    assert household_id == "5" and 10_000 <= estimate < 10_000 + 0.0002 * 1_000_000


def test_heavy_hitters_handle_empty_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert values(sketches.heavy_hitters(lines(spark, {})), "line_count") == [1, 1, 1]


def test_brand_overlap_is_within_five_percent_for_top_brands(spark):
    # Alba sells to households 0 to 59,999, Brio to 40,000 to 99,999, and the other two to separate households.
    lines_df = generate_lines(
        spark, 120_000, upc="1 + id div 60000", household="id - 20000 * (id div 60000)"
    )
    purchases = (3, 10**6), (4, 10**7), (4, -1), (5, 1)
    extra_rows = [
        {"upc": format_upc(upc), "household": household} for upc, household in purchases
    ]
    products_df = products(
        spark,
        *(
            {"upc": format_upc(n), "brand": b}
            for n, b in enumerate(["Alba", "Brio", "Cora", "Dune"], 1)
        ),
    )

    actual = values(
        sketches.brand_overlap(
            lines_df.union(lines(spark, *extra_rows)), products_df, brands=3
        )
    )
    assert [row[:2] for row in actual] == [
        ("Alba", "Brio"),
        ("Alba", "Cora"),
        ("Brio", "Cora"),
    ]
    assert [row[2] for row in actual] == pytest.approx(
        [100_000, 60_001, 60_001], rel=0.05
    )
    assert [row[3] for row in actual] == [pytest.approx(20_000, abs=5000), 0, 0]


def test_panel_sample_is_uniform_and_stable_as_data_grows(spark):
    def sample_household_ids(count, **columns):
        return set(
            values(
                households.sample_household_panel(
                    generate_lines(spark, count, household="id - 1", **columns)
                ),
                "household",
            )
        )

    lower_half = sample_household_ids(20_001)
    full_panel = sample_household_ids(40_001, day="id % 700")
    assert -1 not in full_panel
    assert lower_half == {household for household in full_panel if household < 20_000}
    for half in (lower_half, full_panel - lower_half):
        assert len(half) == pytest.approx(1000, abs=1 + math.sqrt(20_000))


def test_panel_retains_all_lines_of_sampled_households(silver):
    panel_df = households.sample_household_panel(silver.lines)
    assert (
        0
        < panel_df.count()
        == silver.lines.join(panel_df, "household", "left_semi").count()
    )


def test_long_run_shares_match_brand_switching_steady_state(silver, sample_sql):
    actual = {
        (commodity, brand): share
        for commodity, brand, share in values(brands.long_run_share(*silver[:2]))
    }
    expected = {}
    for commodity, transitions in (
        sample_sql.sql(get_reference_sql("brand_switching")).df().groupby("commodity")
    ):
        brand_names = sorted({*transitions.from_brand, *transitions.to_brand})
        matrix = transitions.pivot(
            index="from_brand", columns="to_brand", values="probability"
        )
        matrix = matrix.reindex(columns=brand_names).fillna(0)
        matrix = 0.85 * matrix.reindex(brand_names).fillna(
            1 / len(brand_names)
        ).to_numpy() + 0.15 / len(brand_names)
        expected |= {
            (commodity, name): share
            for name, share in zip(brand_names, np.linalg.matrix_power(matrix, 512)[0])
        }
    assert actual == pytest.approx(expected, abs=1e-11)
