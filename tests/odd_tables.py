"""Edge-case data for the source tables. All values, including the corrupt ones, are synthetic.

Each column is sampled from either a small set of typical values, so keys collide often, or a list of edge cases.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import LOAD_1, LOAD_2, LOAD_3, make_arrow_table
from tillhouse import schemas
from tillhouse.sources.till_csv import HEADER

SCHEMAS = {
    "raw_transactions": schemas.RAW_TRANSACTIONS,
    "raw_products": schemas.RAW_PRODUCTS,
    "raw_promotions": schemas.RAW_PROMOTIONS,
    "raw_csv_lines": schemas.RAW_CSV_LINES,
    "watermark_docs": schemas.WATERMARK_DOCS,
}
LOADS = (LOAD_1, LOAD_2, LOAD_3)
UPCS = [*range(1, 9), 9_999_999_999, 100_000_000_000]

EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    " 2 ",
    "002",
    "0",
    "-1",
    "+3",
    "3.0",
    "1e2",
    "２",
    "2\n",
    "\t2",
    "9" * 18,
    "9" * 19,
    "x",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "0",
    "-0",
    "-2.49",
    " 3 ",
    "0.01",
    "2.",
    ".5",
    "2.495",
    "$2",
    "2,49",
    "NaN",
    "999999999.99",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "0",
    "5",
    "59",
    "60",
    "0000",
    "2359",
    "2400",
    "1275",
    "12:30",
    " 930 ",
    "00930",
]
EDGE_CASE_WEEKS = [None, -1, 0, 105, 255, -(2**31)]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " Café ",
    "CAFÉ",
    "\tFlyer",
    "a|b",
    "Unknown",
    "𝒜",
    "ﬁ",
    "long " * 500,
]
PRODUCT_SIZES = [
    *(
        None,
        "",
        " ",
        "  ",
        "GAL",
        " GAL",
        "##########",
        "%KH# 4",
        "CUST REQST",
        "N NO TAG",
        "12  CT",
        "12 oz",
    ),
    *(
        "16 OZ",
        "16OZ",
        "  7.25   OZ ",
        "1.23456 OZ",
        ".5 OZ",
        "12.5",
        "12",
        "12Z",
        "12 OZ.",
        "6 OZ BAG",
        "0 OZ",
    ),
    *(
        "2 LB",
        "1 LB 8 OZ",
        "7 1/3 OZ",
        "7 1/0 OZ",
        "N 24 FL OZ",
        "24 FL OZ",
        "P 9 OUNCE",
        "9 OUNCES",
        "N 5 OZ CAN X",
    ),
]
CSV_LINES = [
    HEADER,
    "",
    " ",
    "1,2.49,1,930,1,1,7,3,100,1,0",
    "1,2.49,1,930,1,1,7,3,100,1,0",
    ",,,,,,,,,,",
    '"1","2,49","1","","1","001","say ""hi""",""""," 100 ","1","1"',
    "1,2.49,1,930,1,1,7,3,100,1",
    "1,2.49,1,930,1,1,7,3,100,1,0,",
    "1;2.49;1;930;1;1;7;3;100;1;0",
    '1,2"49,1,930,1,1,7,3,100,1,0',
    '"1"x,2.49,1,930,1,1,7,3,100,1,0',
    '"1,2.49,1,930,1,1,7,3,100,1,0',
    "1,2.49,-1,930,1,1,7,3,100,1,0",
    "1,2.49,1,930, 1,1,7,3,100,1,0",
    "1,2.49,1,930,1,1234567890,7,3,100,1,0",
    "1,2.49,1,930,1,1,7,3,100,1,true",
    '"' + 'a,""' * 20_000 + '",2.49,1,930,1,1,7,3,100,1,0',
]


def _make_watermark_json(day: str, week: str) -> str:
    doc = {
        "transactions": {"last_day": day},
        "products": {"last_full_load": ""},
        "promotions": {"last_week": week},
    }
    return json.dumps(doc, indent=2)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for the five source tables, keyed by table name."""
    rng = random.Random(seed)

    def fuzz(default, edge_cases, probability=0.12):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_transaction(basket: int) -> dict:
        basket_rng = random.Random(basket)
        day = basket_rng.choice(
            [1, 2, 29, 91, 92, 364, 365, 480, 500, 546, 637, 638, 700, 728]
        )
        load = LOADS[min(day // 250, 2)]
        return {
            "upc": fuzz(
                str(rng.choice(UPCS[: rng.choice([4, 10])] + [77])), EDGE_CASE_NUMBERS
            ),
            "dollar_sales": fuzz(
                rng.choice(["1", "2.5", "2.50", "3.33", "40"]), EDGE_CASE_AMOUNTS
            ),
            "units": fuzz(rng.randint(1, 3), [None, 0, -1, 255, 2**31 - 1]),
            "time_of_transaction": fuzz(
                basket_rng.choice(["10", "900", "930", "1001", "1031", "2345"]),
                EDGE_CASE_TIMES,
            ),
            "geography": fuzz(basket_rng.randint(1, 2), [None, 0, 3]),
            "week": fuzz((day + 6) // 7, [*EDGE_CASE_WEEKS, 2, 3, 2**31 - 1]),
            "household": fuzz(
                str(basket_rng.choice([1, 1, 1, *range(1, 12)])), EDGE_CASE_NUMBERS
            ),
            "store": fuzz(str(basket_rng.randint(1, 4)), EDGE_CASE_NUMBERS),
            "basket": fuzz(str(basket), EDGE_CASE_NUMBERS),
            "day": fuzz(str(day), EDGE_CASE_NUMBERS + ["999999999"] * (load == LOAD_3)),
            "coupon": fuzz(rng.random() < 0.3, [None], 0.05),
            "load_stamp": fuzz(load, LOADS[LOADS.index(load) :]),
        }

    def make_product() -> dict:
        return {
            "upc": fuzz(rng.choice([*UPCS, *range(20, 60)]), [None, -5, 0, 2**63 - 1]),
            "product_description": fuzz(
                rng.choice(["PMODORO SCE", "CRESCENT", "sce", "CHAMAPNOLA"]),
                EDGE_CASE_STRINGS,
            ),
            "commodity": fuzz(
                rng.choice(schemas.COMMODITIES), [None, "Pasta", " pasta", "rice"]
            ),
            "brand": fuzz(rng.choice(["Alba", "Brio", "alba"]), EDGE_CASE_STRINGS),
            "product_size": fuzz("16 OZ", PRODUCT_SIZES, 0.8),
            "load_stamp": rng.choice(LOADS),
        }

    def make_promotion() -> dict:
        load = rng.choice(LOADS)
        weeks = [1, 2, 3, 5, 13, 14, 52, 53] + [100, 103, 104, 105] * (load == LOAD_3)
        return {
            "upc": fuzz(str(rng.choice(UPCS)), EDGE_CASE_NUMBERS),
            "store": fuzz(str(rng.randint(1, 4)), EDGE_CASE_NUMBERS),
            "week": fuzz(rng.choice(weeks), [None, -1, 0, -(2**31)]),
            "feature_desc": fuzz(
                rng.choice(["Flyer", "FLYER", "App"]), EDGE_CASE_STRINGS
            ),
            "display_desc": fuzz("Aisle End", EDGE_CASE_STRINGS),
            "geography": fuzz(rng.randint(1, 2), [None, 0, 3]),
            "load_stamp": load,
        }

    transactions = [make_transaction(rng.randint(1, 150)) for _ in range(1500)]
    redelivered = [
        row | {"load_stamp": LOAD_3} for row in rng.sample(transactions, 100)
    ]
    correction = {"dollar_sales": "9.99", "week": 7, "load_stamp": LOAD_3}
    corrected = [row | correction for row in rng.sample(transactions, 50)]
    products = [make_product() for _ in range(200)]
    reloaded_products = [
        row | {"load_stamp": load} for row in products[:40] for load in LOADS
    ]
    watermarks = {
        "20220101000000": "{broken",
        LOAD_1: _make_watermark_json(" 92", "14"),
        LOAD_2: _make_watermark_json("0499", "53"),
    }
    return {
        "raw_transactions": transactions + transactions[:100] + redelivered + corrected,
        "raw_products": products + reloaded_products,
        "raw_promotions": [make_promotion() for _ in range(400)],
        "raw_csv_lines": [
            {"line_id": i, "file_name": f"till_{i % 3}.csv", "line_text": text}
            for i, text in enumerate(CSV_LINES)
        ],
        "watermark_docs": [
            {"saved_stamp": timestamp, "doc_json": text}
            for timestamp, text in watermarks.items()
        ],
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each source table to `data_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
