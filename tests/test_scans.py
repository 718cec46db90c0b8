"""Tests for predicate pushdown, column pruning and partition pruning: jobs must scan only the data they need."""

import re
from dataclasses import replace

import pytest

from tests.comparison import get_formatted_plan
from tests.rows import LOAD_2, lines, products, promotions, raw_lines, source, values
from tillhouse.analytics import sales
from tillhouse.quality import merge_report
from tillhouse.silver.transactions import NO_MEANS, clean_transactions
from tillhouse.sources.parquet import ParquetSource
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import DAY_CYCLE, MAX_SMALL_FOLDERS

# Synthetic data: 300 stores with one basket each, on days 1 to 300.
HISTORY = [{"store": str(n), "basket": str(n), "day": str(n + 1)} for n in range(300)]


def materialize_lines(spark, *rows):
    return materialize(lines(spark, *rows).coalesce(1))


def test_week_watermark_is_pushed_down_to_scan(spark, small_data):
    assert "GreaterThan(week,52)" in get_formatted_plan(
        ParquetSource(spark, small_data).promotions(after_week=52)
    )


def test_bronze_batch_read_prunes_other_partitions(spark, warehouse):
    bronze = warehouse.bronze_transactions
    bronze.land(raw_lines(spark, {}), "first")
    assert re.search(
        r"PartitionFilters: .*batch_name#\d+ = first",
        get_formatted_plan(bronze.read_batch("first")),
    )


def test_cleaning_uses_one_scan_and_one_shuffle(spark, small_data):
    plan = get_formatted_plan(
        clean_transactions(ParquetSource(spark, small_data).transactions(), NO_MEANS)
    )
    assert re.findall(r"^\(\d+\) (Scan|Exchange)", plan, re.MULTILINE) == [
        "Scan",
        "Exchange",
    ]
    assert "In(geography, [1,2])" in plan


def test_report_scan_prunes_unused_columns(silver):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_formatted_plan(sales.weekly_trend(silver.lines)),
    )
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "week",
        "basket",
        "units",
        "dollar_sales",
    }


def test_upsert_of_new_days_does_not_read_or_rewrite_existing_rows(
    spark, warehouse, no_broadcast, rows_read
):
    table = warehouse.silver_transactions
    days = [None, *range(300)]
    table.upsert(materialize_lines(spark, *({"day": day} for day in days)))
    folders_before = table.snapshot().folders
    load_df = materialize_lines(spark, {"day": 300}, {"day": 300}, {"day": 301})
    assert rows_read(lambda: table.upsert(load_df)) < 20
    assert set(folders_before) < set(table.snapshot().folders)
    assert values(table.read(), "day") == [*days, 300, 300, 301]


@pytest.mark.parametrize(
    "sent", [[], [None], [0], [None, 9], [5, 5], [-3, 7], [5 + DAY_CYCLE], [2**31 - 1]]
)
def test_upsert_replaces_matching_rows_for_edge_case_days(
    spark, warehouse, no_broadcast, sent
):
    table = warehouse.silver_transactions
    days = [None, None, -3, 0, 5, 5, 2**31 - 1]
    table.upsert(materialize_lines(spark, *({"day": day} for day in days)))
    table.upsert(materialize_lines(spark, *({"day": day, "units": 9} for day in sent)))
    assert values(table.read().filter("units = 1"), "day") == [
        day for day in days if day not in sent
    ]
    assert values(table.read().filter("units = 9"), "day") == sent


def test_upserts_of_new_days_compact_small_folders(spark, warehouse, no_broadcast):
    table = warehouse.silver_transactions
    days = list(range(MAX_SMALL_FOLDERS + 2))
    for day in days:
        table.upsert(materialize_lines(spark, {"day": day}))
    assert (len(table.snapshot().folders), values(table.read(), "day")) == (2, days)


def test_small_upsert_skips_row_count_of_large_folder(spark, warehouse, rows_read):
    table = replace(warehouse.silver_transactions, day=None, folder_bytes=0)
    table.upsert(
        materialize_lines(spark, *({"basket": basket} for basket in range(300)))
    )
    correction_df = materialize_lines(spark, {"basket": 200, "units": 9})
    assert rows_read(lambda: table.upsert(correction_df)) < 1.5 * 300
    assert values(table.read(), "units") == [1] * 299 + [9]


def test_merge_with_report_cleans_each_load_once(spark, warehouse, no_broadcast):
    """Expect six input scans: one each for load stamps, means, rejected rows, large stores, cleaning and nulls."""
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    raw_df = raw_lines(spark, *HISTORY)
    merge_report.TRANSACTIONS.run(
        raw_df.mapInArrow(count_rows, raw_df.schema), warehouse
    )
    assert rows_scanned.value == 6 * len(HISTORY)


def test_merge_with_report_passes_only_matched_keys_to_upsert(
    spark, warehouse, no_broadcast
):
    second_load = [
        row | {"load_stamp": LOAD_2}
        for row in (HISTORY[5], {"basket": "1000"}, {"day": "400"})
    ]
    merge = merge_report.TRANSACTIONS
    captured_keys = []

    def upsert_spy(table, cleaned, stamp, replacing):
        captured_keys.append(values(replacing, "basket"))
        merge.upsert(table, cleaned, stamp, replacing)

    replace(merge, upsert=upsert_spy).run(
        raw_lines(spark, *HISTORY, *second_load), warehouse
    )
    assert (captured_keys, merge.table(warehouse).read().count()) == (
        [[], [5]],
        len(HISTORY) + 2,
    )
