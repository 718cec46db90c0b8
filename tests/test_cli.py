"""Tests for the CLI and for reports run against a loaded warehouse."""

import inspect
from urllib.parse import urlparse

import pytest

from tests.comparison import assert_matches_sql
from tests.rows import raw_lines, values
from tillhouse.check_sql import get_reference_sql
from tillhouse.cli import main
from tillhouse.queries import all_queries


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("warehouse")


@pytest.fixture(scope="module")
def storage(spark, root, small_data):
    options = [
        "--storage",
        str(root),
        "--silver-schema",
        "cli_silver",
        "--gold-schema",
        "cli_gold",
    ]
    main(["load", "--data", small_data, *options])
    return options


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    "name",
    [
        "promo_before_after",
        "null_counts",
        "product_history",
    ],
)
def test_warehouse_report_matches_reference_sql_on_source_data(
    spark, storage, small_data, tmp_path, name
):
    main(["report", name, *storage, "--output", str(tmp_path / "result")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        get_reference_sql(name),
        small_data,
    )


def test_merge_persists_merged_tables_and_weekly_totals(spark, storage, small_data):
    main(["merge", "--data", small_data, *storage])
    for table in ("transactions", "products", "promotions"):
        assert_matches_sql(
            spark.table(f"cli_silver.merged_{table}"),
            get_reference_sql(f"silver_{table}_merge"),
            small_data,
        )
    assert_matches_sql(
        spark.table("cli_gold.weekly_store_sales"),
        get_reference_sql("weekly_mart_refresh"),
        small_data,
    )


def test_compact_lists_only_unreferenced_directories(spark, storage, capsys):
    main(["compact", *storage])
    unused_dirs = capsys.readouterr().out.split()
    active_files = [
        urlparse(file).path
        for file in spark.table("cli_silver.promotions").inputFiles()
    ]
    assert unused_dirs and not [
        file
        for file in active_files
        for uri in unused_dirs
        if file.startswith(urlparse(uri).path + "/")
    ]


def test_csv_files_are_ingested(storage, tmp_path, capsys):
    # The second line is intentionally malformed.
    (tmp_path / "till.csv").write_text("1,2.49,1,930,1,1,7,3,100,1,0\n1;2\n")
    main(["ingest-csv", "--files", str(tmp_path), *storage])
    output = capsys.readouterr().out.replace(" ", "")
    assert "|ok|1|" in output and "|malformed|1|" in output


def test_till_files_are_loaded_into_fact_table(spark, storage, tmp_path, capsys):
    initial_count = spark.table("cli_gold.sales_fact").count()
    (tmp_path / "till.csv").write_text("1,2.49,1,930,1,1,7,3,100,1,0\n" * 2)
    main(["load-files", "--files", str(tmp_path), *storage])
    assert "|till.csv|2|0|0|1|1|" in capsys.readouterr().out.replace(" ", "")
    assert spark.table("cli_gold.sales_fact").count() == initial_count + 1


def test_stream_processes_all_available_input_files(spark, root, storage, tmp_path):
    raw_lines(spark, {}, {}, {"household": "8"}).write.parquet(
        str(tmp_path / "transactions")
    )
    main(["stream", "silver_transactions", "--inbox", str(tmp_path), *storage])
    assert values(
        spark.read.parquet(str(root / "streams" / "silver_transactions" / "table")),
        "household",
    ) == [7, 8]
