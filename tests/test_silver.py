"""Tests for cleaning rules, incremental refreshes and per-load merges. All dirty values are synthetic."""

from decimal import Decimal

import pytest

from tests.rows import (
    DEFAULT_LINE,
    LOAD_1,
    LOAD_2,
    LOAD_3,
    format_upc,
    raw_lines,
    raw_products,
    raw_promotions,
    values,
)
from tillhouse.silver import loads, product_changes, refresh
from tillhouse.silver.products import clean_products
from tillhouse.silver.promotions import clean_promotions
from tillhouse.silver.transactions import (
    ImputationMeans,
    clean_transactions,
    rejected_lines,
)


def test_deduplicates_lines_after_normalization(spark):
    reformatted = {
        "upc": " 001",
        "dollar_sales": "2.5",
        "time_of_transaction": "0930",
        "load_stamp": LOAD_2,
    }
    assert values(clean_transactions(raw_lines(spark, {}, {}, reformatted))) == [
        tuple(DEFAULT_LINE.values())
    ]


@pytest.mark.parametrize(
    ("amounts", "units", "expected"),
    [
        (["0.01", "0.02"], [1, 2], ImputationMeans(Decimal("0.02"), 1)),
        (["-0.01", "-0.02"], [-1, -2], ImputationMeans(Decimal("-0.02"), -1)),
        (["VOID", None], [None, None], ImputationMeans(None, None)),
    ],
)
def test_imputation_means_round_amounts_half_up_and_truncate_units(
    spark, amounts, units, expected
):
    assert (
        ImputationMeans.of(
            raw_lines(
                spark,
                *({"dollar_sales": a, "units": u} for a, u in zip(amounts, units)),
            )
        )
        == expected
    )


def test_imputes_nulls_with_means_including_rejected_and_duplicate_lines(spark):
    null_fields = dict.fromkeys(
        ["dollar_sales", "units", "household", "store", "basket", "day"]
    )
    rejected = {"upc": None, "dollar_sales": "10", "units": 9}
    cleaned = clean_transactions(raw_lines(spark, null_fields, rejected, {}, {}))
    assert values(cleaned, *null_fields) == [
        (Decimal("2.50"), 1, 7, 3, 100, 1),
        (Decimal("5.00"), 3, -1, -1, -1, None),
    ]


def test_rejection_reason_is_first_failed_check(spark):
    invalid_rows = [
        {"upc": "1e5", "coupon": None},
        {"coupon": None, "geography": 3},
        {"geography": None},
        {"geography": 0},
    ]
    raw = raw_lines(spark, {"day": "soon", "week": 999}, *invalid_rows)
    assert values(rejected_lines(raw), "reason") == [
        "coupon",
        "geography",
        "geography",
        "upc",
    ]
    assert values(clean_transactions(raw), "day", "week") == [(None, 999)]


def test_keeps_and_standardizes_latest_product_record(spark):
    latest = {
        "product_description": "PMODORO SCE sce",
        "commodity": "Pasta",
        "brand": None,
        "load_stamp": LOAD_2,
    }
    raw = raw_products(
        spark, {}, latest, latest | {"brand": "Zeta"}, {"upc": None}, {"upc": -1}
    )
    assert values(clean_products(raw)) == [
        (format_upc(1), "POMODORO SAUCE sce", "Unknown", "Unknown", "16 OZ", "16.0 OZ")
    ]


def test_drops_promotion_when_latest_record_is_invalid(spark):
    valid_row = {
        "week": 2,
        "store": "north",
        "feature_desc": "  CAFÉ\t",
        "display_desc": None,
    }
    raw = raw_promotions(
        spark,
        {},
        {"upc": "01", "geography": 3, "load_stamp": LOAD_2},
        valid_row,
        {"week": 105},
    )
    assert values(clean_promotions(raw)) == [
        (format_upc(1), None, 2, "café\t", "not specified", 1)
    ]


def test_incremental_refresh_matches_full_recompute(spark, warehouse):
    bronze = warehouse.bronze_transactions
    table = warehouse.silver_transactions
    batches = {
        "1 first days": [
            {},
            {"dollar_sales": None, "upc": "2"},
            {"day": None},
            {"day": "50"},
        ],
        "2 late and resent": [
            {"day": "50"},
            {"day": "50", "coupon": True},
            {"day": "90"},
        ],
        "3 moves the mean": [{"day": "200", "dollar_sales": "100"}],
    }
    for batch_name, rows in batches.items():
        bronze.land(raw_lines(spark, *rows), batch_name)
        refresh.refresh_transactions(bronze.read(), table)
        assert values(table.read()) == values(
            clean_transactions(bronze.read())
        ), batch_name


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "salted"])
def test_changed_mean_rewrites_only_imputed_keys(
    spark, warehouse, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    bronze = warehouse.bronze_transactions
    table = warehouse.silver_transactions
    # The second line duplicates the first when imputed with the initial mean, but not with the updated mean.
    undated = {"day": None, "time_of_transaction": None}
    first_batch = [
        undated,
        undated | {"dollar_sales": None},
        {"upc": "2"},
        {"upc": "3", "units": None},
    ]
    for batch_name, rows in (
        ("1", first_batch),
        ("2", [{"upc": "4", "day": "2", "dollar_sales": "12.50", "units": 5}]),
    ):
        bronze.land(raw_lines(spark, *rows), batch_name)
        refresh.refresh_transactions(bronze.read(), table)

    assert values(table.read()) == values(clean_transactions(bronze.read()))
    assert values(table.written_since(1), "upc", "dollar_sales", "units") == [
        (format_upc(1), Decimal("2.5"), 1),
        (format_upc(1), Decimal(5), 1),
        (format_upc(3), Decimal("2.5"), 2),
        (format_upc(4), Decimal("12.5"), 5),
    ]


def test_refresh_writes_only_new_days_and_reports_on_all_rows(spark, warehouse):
    bronze = warehouse.bronze_transactions
    table = warehouse.silver_transactions
    bronze.land(raw_lines(spark, {}, {}, {"upc": None}), "1")
    refresh.refresh_transactions(bronze.read(), table)
    bronze.land(
        raw_lines(spark, {"day": "2", "upc": "123456789012", "household": None}), "2"
    )
    report = refresh.refresh_transactions(bronze.read(), table)

    assert values(table.written_since(1), "day") == [2]
    assert (report.rows_before, report.rows_after, report.odd_length_codes) == (
        4,
        2,
        None,
    )
    assert report.null_counts == dict.fromkeys(DEFAULT_LINE, 0) | {
        "upc": 1,
        "household": 1,
    }

    snapshot_before = table.snapshot()
    assert refresh.refresh_transactions(bronze.read(), table) == report
    assert table.snapshot() == snapshot_before


def test_refresh_records_metrics_in_registered_report_table(spark, warehouse):
    first_load = [{}, {}, {"upc": 10**11, "brand": None}]
    for rows in (
        first_load,
        first_load,
        [*first_load, {"upc": None, "load_stamp": LOAD_2}],
    ):
        refresh.refresh_products(raw_products(spark, *rows), warehouse.silver_products)
    assert values(
        spark.table(f"{warehouse.silver_schema}.products_report").filter("figure > 0")
    ) == [
        (LOAD_1, "nulls_in", "brand", 1),
        (LOAD_1, "removed", None, 1),
        (LOAD_1, "rows_in", None, 3),
        (LOAD_1, "rows_out", None, 2),
        (LOAD_1, "wrong_length_codes", None, 1),
        (LOAD_2, "nulls_in", "brand", 1),
        (LOAD_2, "nulls_in", "upc", 1),
        (LOAD_2, "removed", None, 2),
        (LOAD_2, "rows_in", None, 4),
        (LOAD_2, "rows_out", None, 2),
        (LOAD_2, "wrong_length_codes", None, 1),
    ]


def test_product_and_promotion_refreshes_report_overlong_upcs(spark, warehouse):
    product_report = refresh.refresh_products(
        raw_products(spark, {}, {}, {"upc": 10**11}), warehouse.silver_products
    )
    promotions = raw_promotions(spark, {}, {"upc": "1" * 12}, {"upc": "x"})
    for report in (
        product_report,
        refresh.refresh_promotions(promotions, warehouse.silver_promotions),
    ):
        assert (report.rows_before, report.odd_length_codes) == (3, 1)


def test_late_arriving_product_record_does_not_overwrite_newer_record(spark, warehouse):
    bronze = warehouse.bronze_products
    table = warehouse.silver_products
    for stamp, rows in (
        (LOAD_2, [{"brand": "New"}]),
        (LOAD_1, [{"brand": "Old"}, {"upc": 2}]),
    ):
        bronze.land(
            raw_products(spark, *(row | {"load_stamp": stamp} for row in rows)), stamp
        )
        refresh.refresh_products(bronze.read(), table)
    assert values(table.read(), "upc", "brand") == [
        (format_upc(1), "New"),
        (format_upc(2), "Alba"),
    ]


def test_refresh_deletes_existing_promotion_after_invalid_update(spark, warehouse):
    bronze = warehouse.bronze_promotions
    table = warehouse.silver_promotions
    for stamp, rows in (
        (LOAD_1, [{}, {"week": 5}, {"week": 6}]),
        (LOAD_2, [{"week": 5, "geography": None}]),
    ):
        bronze.land(
            raw_promotions(spark, *(row | {"load_stamp": stamp} for row in rows)), stamp
        )
        refresh.refresh_promotions(bronze.read(), table)
    assert values(table.read(), "week") == [1, 6]


def merge_all_loads(raw, table, merge_fn, *columns):
    """Merge all pending loads, assert that replaying the last one is idempotent, and return the table's rows."""
    pending = list(loads.pending_loads(raw, table))
    for load, stamp in pending:
        merge_fn(table, load, stamp)
    assert list(loads.pending_loads(raw, table)) == []
    rows_before = values(table.read())
    merge_fn(table, *pending[-1])
    assert values(table.read()) == rows_before
    return values(table.read(), *columns)


def test_transaction_merge_applies_corrections_and_ignores_rejected_lines(
    spark, warehouse
):
    updates = [
        {"dollar_sales": "9", "load_stamp": LOAD_2},
        {"upc": "2", "coupon": None, "load_stamp": LOAD_2},
    ]
    raw = raw_lines(spark, {}, {"units": 2}, {"upc": "2"}, *updates)
    table = loads.merged_transactions(warehouse)
    assert merge_all_loads(
        raw, table, loads.merge_transaction_load, "upc", "dollar_sales", "load_stamp"
    ) == [
        (format_upc(1), Decimal(9), LOAD_2),
        (format_upc(2), Decimal("2.5"), LOAD_1),
    ]


def test_product_merge_updates_changed_stamp_only_on_change(spark, warehouse):
    updates = [{"upc": 1}, {"upc": 2, "brand": "Brio"}, {"upc": 4}]
    raw = raw_products(
        spark,
        {},
        {"upc": 2},
        {"upc": 3},
        *(row | {"load_stamp": LOAD_2} for row in updates),
    )
    table = loads.merged_products(warehouse)
    assert merge_all_loads(
        raw, table, loads.merge_product_load, "upc", "inserted_stamp", "changed_stamp"
    ) == [
        (format_upc(1), LOAD_1, LOAD_1),
        (format_upc(2), LOAD_1, LOAD_2),
        (format_upc(3), LOAD_1, LOAD_1),
        (format_upc(4), LOAD_2, LOAD_2),
    ]


def test_promotion_merge_matches_null_keys_and_never_deletes(spark, warehouse):
    updates = [
        {"store": None, "load_stamp": LOAD_2},
        {"geography": 3, "load_stamp": LOAD_2},
    ]
    raw = raw_promotions(spark, {}, {"store": "north"}, *updates)
    table = loads.merged_promotions(warehouse)
    assert merge_all_loads(
        raw,
        table,
        loads.merge_promotion_load,
        "store",
        "inserted_stamp",
        "updated_stamp",
    ) == [
        (None, LOAD_1, LOAD_2),
        (3, LOAD_1, LOAD_1),
    ]


def test_product_keeps_version_when_removed_and_added_again(spark):
    rebranded = {"upc": 2, "brand": "Brio", "product_size": "8 OZ"}
    snapshots = {LOAD_1: [{}, {"upc": 2}], LOAD_2: [rebranded], LOAD_3: [{}, rebranded]}
    raw = raw_products(
        spark,
        *(
            row | {"load_stamp": stamp}
            for stamp, rows in snapshots.items()
            for row in rows
        ),
    )
    lines = raw_lines(
        spark,
        *(
            {"upc": "02", "load_stamp": stamp}
            for stamp in ("2022", LOAD_1, LOAD_2, LOAD_3)
        ),
    )

    assert values(product_changes.snapshot_changes(raw)) == [
        (LOAD_2, format_upc(1), "removed", None),
        (LOAD_2, format_upc(2), "changed", "brand,product_size"),
        (LOAD_3, format_upc(1), "added", None),
    ]
    history = product_changes.history_with_lines(raw, lines)
    assert values(
        history, "upc", "version_no", "valid_from", "valid_to", "raw_lines"
    ) == [
        (format_upc(1), 1, LOAD_1, None, 0),
        (format_upc(2), 1, LOAD_1, LOAD_2, 1),
        (format_upc(2), 2, LOAD_2, None, 2),
    ]
