"""Verify that data quality audits detect injected faults. All rows are synthetic."""

from dataclasses import replace
from decimal import Decimal

import pytest
from tests.rows import (
    LOAD_1,
    LOAD_2,
    LOAD_3,
    format_upc,
    lines,
    raw_lines,
    source,
    values,
)
from tillhouse.gold.dimensions import STORE_DIMENSION
from tillhouse.quality import feeds, merge_report, queries


def test_feed_gaps_flags_missing_days_only_for_high_volume_stores(spark):
    high_volume = [
        {"store": store, "day": day}
        for store in (1, -1)
        for day in (1, 2, 3, 9, 10, None)
    ] * 8
    low_volume = [{"store": 2, "day": day} for day in (1, 3, 9)]
    no_gaps = [{"store": 3, "day": day} for day in range(1, 11)] * 5
    assert values(
        feeds.feed_gaps(lines(spark, *high_volume, *low_volume, *no_gaps))
    ) == [(1, 4, 8, 40.0, False)]


def test_feed_gaps_reports_ongoing_outages_and_ignores_outliers_and_holidays(spark):
    store_days = {1: [*range(1, 11), *range(21, 61)], 2: range(1, 31), 3: range(1, 61)}
    rows = [
        {"store": store, "day": day}
        for store, days in store_days.items()
        for day in days
        if day != 40
    ] * 30
    gaps_df = feeds.feed_gaps(lines(spark, *rows, {"store": 1, "day": 99_999}))
    assert values(gaps_df) == [(1, 11, 20, 300.0, False), (2, 31, 60, 870.0, True)]


def test_line_corrections_reports_only_redelivered_rows_with_changed_values(spark):
    loads = {
        LOAD_1: [{}, {"upc": "2"}, {"upc": "3", "dollar_sales": "VOID"}],
        LOAD_2: [
            {},
            {},
            {"upc": "2", "dollar_sales": "9", "coupon": None},
            {"upc": "3"},
            {"upc": "4"},
        ],
        LOAD_3: [{"upc": "2", "dollar_sales": "3"}],
    }
    raw_df = raw_lines(
        spark,
        *(
            row | {"load_stamp": timestamp}
            for timestamp, rows in loads.items()
            for row in rows
        ),
    )
    columns = (
        "upc",
        "previous_load_stamp",
        "previous_dollar_sales",
        "load_stamp",
        "dollar_sales",
    )
    assert values(feeds.line_corrections(raw_df), *columns) == [
        (format_upc(2), LOAD_1, Decimal("2.5"), LOAD_3, Decimal(3)),
        (format_upc(3), LOAD_1, None, LOAD_2, Decimal("2.5")),
    ]


def test_merge_metrics_are_idempotent_after_interrupted_run(spark, warehouse):
    raw_df = raw_lines(
        spark,
        {},
        {},
        {"coupon": None},
        {"load_stamp": LOAD_2},
        {"upc": "2", "load_stamp": LOAD_2},
    )
    merge = merge_report.TRANSACTIONS

    def upsert_then_fail(*args):
        merge.upsert(*args)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        replace(merge, upsert=upsert_then_fail).run(raw_df, warehouse)
    for _ in range(2):
        merge.run(raw_df, warehouse)
    metrics = [
        "rows_in",
        "duplicates",
        "rejected",
        "rows_out",
        "matched",
        "inserted",
        "table_rows",
    ]
    report_df = (
        merge.report(warehouse)
        .groupBy("load_stamp")
        .pivot("measure", metrics)
        .sum("figure")
    )
    assert values(report_df) == [
        (LOAD_1, 3, 1, 1, 1, 0, 1, 1),
        (LOAD_2, 2, 0, 0, 2, 1, 1, 2),
    ]


def test_merge_report_counts_rejected_duplicates_and_null_keys_once(
    spark, warehouse, no_broadcast
):
    # The null amount is imputed with the mean of the whole load (3), making that row a duplicate of the first.
    rejected = [{"coupon": None, "dollar_sales": amount} for amount in ("3", None, "5")]
    null_key_row = {
        "day": None,
        "store": None,
        "time_of_transaction": None,
        "dollar_sales": "2",
    }
    updates = [
        null_key_row | {"load_stamp": LOAD_2, "units": units} for units in (1, 2, 2)
    ]
    raw_df = raw_lines(
        spark,
        *rejected,
        null_key_row,
        null_key_row,
        *updates,
        {"upc": None, "load_stamp": LOAD_3},
    )
    merge_report.TRANSACTIONS.run(raw_df, warehouse)
    metrics = [
        "rows_in",
        "duplicates",
        "rejected",
        "rows_out",
        "matched",
        "inserted",
        "table_rows",
    ]
    report_df = (
        merge_report.TRANSACTIONS.report(warehouse)
        .groupBy("load_stamp")
        .pivot("measure", metrics)
        .sum("figure")
    )
    assert values(report_df) == [
        (LOAD_1, 5, 2, 2, 1, 0, 1, 1),
        (LOAD_2, 3, 1, 0, 2, 2, 0, 2),
        (LOAD_3, 1, 0, 1, 0, 0, 0, 2),
    ]
