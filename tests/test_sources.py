"""Tests for schema validation, CSV parsing and the database reader. All malformed lines are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from tests.rows import LOAD_1, LOAD_2, LOAD_3, raw_lines, source, values
from tillhouse.schemas import RAW_TRANSACTIONS
from tillhouse.sources.frames import split_latest_load
from tillhouse.sources.parquet import ParquetSource
from tillhouse.sources.source import SchemaMismatchError, conform_to_schema
from tillhouse.sources.till_csv import HEADER, parse_csv_lines, read_csv_files


def test_read_fails_on_missing_column_or_type_mismatch(spark, tmp_path):
    drifted = raw_lines(spark, {}).drop("basket").withColumn("units", lit("1"))
    drifted.write.parquet(str(tmp_path / "raw_transactions.parquet"))
    with pytest.raises(
        SchemaMismatchError, match="units is string, not int; basket is missing"
    ):
        ParquetSource(spark, str(tmp_path)).transactions()


def test_integer_types_are_widened_but_never_narrowed(spark):
    raw = raw_lines(spark, {})
    narrow = raw.withColumns({"UNITS": col("units").cast("tinyint"), "extra": lit(1)})
    assert conform_to_schema(narrow, RAW_TRANSACTIONS, "lines").dtypes == raw.dtypes
    with pytest.raises(SchemaMismatchError, match="units is bigint"):
        conform_to_schema(
            raw.withColumn("units", col("units").cast("bigint")),
            RAW_TRANSACTIONS,
            "lines",
        )


def test_splits_latest_load_per_table(spark):
    earlier, latest = split_latest_load(
        source(spark, [{}, {"load_stamp": LOAD_3}], [{}, {"load_stamp": LOAD_2}], [])
    )
    assert (
        values(earlier.transactions(), "load_stamp")
        == values(earlier.products(), "load_stamp")
        == [LOAD_1]
    )
    assert values(latest.transactions(), "load_stamp") + values(
        latest.products(), "load_stamp"
    ) == [LOAD_3, LOAD_2]
    assert earlier.promotions().isEmpty() and latest.promotions().isEmpty()


def test_csv_files_are_parsed_strictly(spark, tmp_path):
    valid_line = '"1","2,49",1,"",1,001,"say ""hi""", 3 ,,1,1'
    malformed_lines = [
        "1,2,1,9,1,1,7,3,100,1",
        '1,2"4,1,9,1,1,7,3,100,1,0',
        "1,2,x,9,1,1,7,3,100,1,0",
        "1,2,1,9,1,1,7,3,100,1,2",
    ]
    (tmp_path / "till.csv").write_text(
        "\n".join([HEADER, valid_line, "", *malformed_lines])
    )

    parsed = (
        parse_csv_lines(read_csv_files(spark, str(tmp_path)))
        .orderBy("line_id")
        .drop("line_id")
        .collect()
    )
    assert parsed[0] == (
        "till.csv",
        valid_line,
        "ok",
        "1",
        "2,49",
        1,
        None,
        1,
        1,
        'say "hi"',
        " 3 ",
        None,
        "1",
        True,
    )
    assert parsed[1:] == [
        ("till.csv", text, "malformed", *[None] * 11) for text in malformed_lines
    ]


@pytest.fixture(scope="module")
def tables(spark):
    days = ["9", "10", " 11 ", "100", "+12", "1x", None]
    baskets = [*map(str, range(12)), "-3", "VOID", "9" * 30, None]
    return source(
        spark,
        [{"day": day, "basket": basket} for day in days for basket in baskets],
        [{"upc": upc} for upc in (1, 2, 2, -7, 10**18, None)],
        [
            {"week": week, "store": store}
            for week in (1, 2, 3, None)
            for store in ("1", "2", "x", None)
        ],
    )
