"""Tests for gold-layer dimensions and the weekly mart."""

import re
from decimal import Decimal

import pytest
from tests.rows import (
    LOAD_1,
    LOAD_2,
    LOAD_3,
    with_large_partitions,
    lines,
    products,
    promotions,
    raw_lines,
    values,
)
from tillhouse.gold import dimensions
from tillhouse.gold.weekly_mart import refresh_weekly_mart, weekly_mart
from tillhouse.silver import loads


def test_new_members_get_sequential_surrogate_keys_and_existing_members_are_unchanged(
    spark, warehouse
):
    dimension = dimensions.HOUSEHOLD_DIMENSION
    dimension.extend(warehouse, lines(spark, {"household": 20}, {"household": 5}))
    incremental_df = lines(
        spark, {"household": 5, "geography": 2}, {"household": 9}, {"household": -1}
    )
    inserted_df = dimension.extend(warehouse, incremental_df)
    assert values(inserted_df, "household") == [-1, 9]
    assert values(warehouse.read_gold("dim_household")) == [
        (1, 5, 1),
        (2, 20, 1),
        (3, -1, 1),
        (4, 9, 1),
    ]


def test_dimension_extend_is_idempotent_with_null_keys(spark, warehouse):
    dimension = dimensions.TIME_DIMENSION
    lines_df = lines(spark, {}, {"day": None}, {"time_of_transaction": None})
    table = dimension.table(warehouse)
    dimension.extend(warehouse, lines_df)
    state_before = table.snapshot(), table.location.names()
    dimension.extend(warehouse, lines_df)
    assert (table.snapshot(), table.location.names()) == state_before


def test_store_dimension_uses_region_of_latest_lines(spark):
    days_and_regions = {
        1: [(1, 1), (2, 2)],
        2: [(5, 2), (5, 1)],
        3: [(None, 1), (0, 2)],
        4: [(None, 2)],
    }
    rows = [
        {"store": store, "day": day, "geography": g}
        for store, history in days_and_regions.items()
        for day, g in history
    ]
    assert values(dimensions.STORE_DIMENSION.members(lines(spark, *rows))) == [
        (1, 2),
        (2, 1),
        (3, 2),
        (4, 2),
    ]


@pytest.mark.parametrize("large", [False, True], ids=["one folder", "a folder per day"])
def test_mart_refresh_reflects_week_corrections(spark, warehouse, large):
    warehouse = with_large_partitions(warehouse) if large else warehouse
    table = loads.merged_transactions(warehouse)
    mart = weekly_mart(warehouse)
    row_to_correct = {"basket": "200", "coupon": True}
    other_day_row = {"day": "300"}
    rows_by_load = {
        LOAD_1: [{}, other_day_row, {"store": "4", "week": 9}],
        LOAD_2: [row_to_correct],
        LOAD_3: [row_to_correct | {"week": 50}, {"store": "4", "week": None}],
    }
    for load_stamp, rows in rows_by_load.items():
        loads.merge_transaction_load(table, raw_lines(spark, *rows), load_stamp)
        refresh_weekly_mart(mart, table)

    assert values(warehouse.read_gold("weekly_store_sales")) == [
        (None, 4, 1, 0, 1, Decimal("2.5"), LOAD_3),
        (1, 3, 2, 0, 2, Decimal(5), LOAD_1),
        (50, 3, 1, 1, 1, Decimal("2.5"), LOAD_3),
    ]
    snapshot_before = mart.snapshot()
    refresh_weekly_mart(mart, table)
    assert mart.snapshot() == snapshot_before
