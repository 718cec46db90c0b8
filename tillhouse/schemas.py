"""Schemas for the source and silver tables, plus sentinel values and domain constants."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)

# Sentinel values for a missing ID (household, store or basket), label and pack size.
UNKNOWN_ID = -1
UNKNOWN = "Unknown"
NO_SIZE = "N/A"

# The retail chain's tracked commodities and regions.
COMMODITIES = ("pasta", "pasta sauce", "syrups", "pancake mixes")
GEOGRAPHIES = (1, 2)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one nullable field per keyword argument."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TILL_LINE = schema(
    upc=TEXT,
    dollar_sales=TEXT,
    units=INT,
    time_of_transaction=TEXT,
    geography=INT,
    week=INT,
    household=TEXT,
    store=TEXT,
    basket=TEXT,
    day=TEXT,
    coupon=FLAG,
)
PRODUCT_ATTRIBUTES = schema(
    product_description=TEXT, commodity=TEXT, brand=TEXT, product_size=TEXT
)
PRODUCT = schema(schema(upc=LONG), PRODUCT_ATTRIBUTES)
PROMOTION_ATTRIBUTES = schema(feature_desc=TEXT, display_desc=TEXT, geography=INT)
PROMOTION = schema(schema(upc=TEXT, store=TEXT, week=INT), PROMOTION_ATTRIBUTES)

RAW_TRANSACTIONS = schema(TILL_LINE, load_stamp=TEXT)
RAW_PRODUCTS = schema(PRODUCT, load_stamp=TEXT)
RAW_PROMOTIONS = schema(PROMOTION, load_stamp=TEXT)
RAW_CSV_LINES = schema(line_id=LONG, file_name=TEXT, line_text=TEXT)
CSV_TRANSACTIONS = schema(schema(line_id=LONG, file_name=TEXT), TILL_LINE)

WATERMARK_DOCS = schema(saved_stamp=TEXT, doc_json=TEXT)
WATERMARK = schema(
    transactions=schema(last_day=TEXT),
    products=schema(last_full_load=TEXT),
    promotions=schema(last_week=TEXT),
)

SILVER_TRANSACTIONS = schema(
    upc=TEXT,
    dollar_sales=AMOUNT,
    units=INT,
    time_of_transaction=TIME,
    geography=INT,
    week=INT,
    household=LONG,
    store=LONG,
    basket=LONG,
    day=INT,
    coupon=INT,
)
SILVER_PRODUCTS = schema(
    schema(upc=TEXT), PRODUCT_ATTRIBUTES, product_size_standardized=TEXT
)
SILVER_PROMOTIONS = schema(schema(upc=TEXT, store=LONG, week=INT), PROMOTION_ATTRIBUTES)

# Natural keys for transaction lines and promotions.
LINE_KEY = ("day", "time_of_transaction", "store", "household", "basket", "upc")
PROMOTION_KEY = ("upc", "store", "week")
# Sort order that minimizes the differences between consecutive lines.
CHECKOUT_ORDER = ("store", "day", "time_of_transaction", "basket")
