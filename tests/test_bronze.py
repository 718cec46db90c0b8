"""Tests for bronze extracts and high-water marks. The corrupt documents are synthetic."""

import json
import re

import pytest

from tests.rows import frame, raw_promotions, source, values
from tillhouse.bronze.csv_ingest import ingest_csv_lines
from tillhouse.schemas import RAW_CSV_LINES


def documents(spark, *rows):
    return frame(spark, "saved_stamp string, doc_json string", rows)


def test_malformed_csv_lines_are_quarantined_with_raw_text(spark, warehouse):
    rows = [(1, "a.csv", "1,2.49,1,930,1,1,7,3,100,1,0"), (2, "a.csv", "1;2.49")]
    ingested_df = ingest_csv_lines(
        frame(spark, "line_id bigint, file_name string, line_text string", rows),
        warehouse,
        "1",
    )
    assert values(ingested_df, "line_id", "status", "dollar_sales") == [
        (1, "ok", "2.49"),
        (2, "malformed", None),
    ]
    assert (
        values(warehouse.bronze("csv_quarantine", RAW_CSV_LINES).read_batch("1"))
        == rows[1:]
    )
