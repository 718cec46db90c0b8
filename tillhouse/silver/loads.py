"""Merge source data into silver one load at a time.

Unlike a refresh, a merge cleans each load independently and overwrites matching rows, so a line
that is resent with a corrected amount replaces the original instead of adding a second row.
Each table records its last merged load, so a merge can safely be restarted at any time.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillhouse import schemas
from tillhouse.schemas import TEXT, schema
from tillhouse.session import run_in_parallel
from tillhouse.silver.products import clean_products
from tillhouse.silver.promotions import clean_promotions
from tillhouse.silver.transactions import clean_transactions
from tillhouse.sources.frames import list_load_stamps
from tillhouse.storage.table import Folder, Table
from tillhouse.storage.warehouse import WEEK_END_DAY_EXPR, Warehouse

_LAST_LOAD_KEY = "last_load"


def merged_transactions(warehouse: Warehouse) -> Table:
    """Return the merged transactions table, where each line has the stamp of the latest load containing its key."""
    table_schema = schema(schemas.SILVER_TRANSACTIONS, load_stamp=TEXT)
    return warehouse.silver(
        "merged_transactions", table_schema, schemas.LINE_KEY, day="day"
    )


def merged_products(warehouse: Warehouse) -> Table:
    """Return the merged products table, which records the loads that inserted and last changed each product."""
    table_schema = schema(
        schemas.SILVER_PRODUCTS, inserted_stamp=TEXT, changed_stamp=TEXT
    )
    return warehouse.silver("merged_products", table_schema, ["upc"])


def merged_promotions(warehouse: Warehouse) -> Table:
    """Return the merged promotions table, which records the first and last load containing each promotion."""
    table_schema = schema(
        schemas.SILVER_PROMOTIONS, inserted_stamp=TEXT, updated_stamp=TEXT
    )
    return warehouse.silver(
        "merged_promotions", table_schema, schemas.PROMOTION_KEY, day=WEEK_END_DAY_EXPR
    )


def last_merged_stamp(table: Table) -> str | None:
    """Return the stamp of the last load merged into `table`."""
    return table.snapshot().notes.get(_LAST_LOAD_KEY)


def pending_loads(raw_df: DataFrame, table: Table) -> list[tuple[DataFrame, str]]:
    """Return the rows and stamp of each load newer than the last one merged into `table`, oldest first."""
    last_stamp = last_merged_stamp(table)
    stamps = list_load_stamps(
        raw_df if last_stamp is None else raw_df.filter(col("load_stamp") > last_stamp)
    )
    return [(raw_df.filter(col("load_stamp") == stamp), stamp) for stamp in stamps]


def _prepare_transaction_load(
    table: Table, load: DataFrame, stamp: str
) -> list[Folder]:
    return table.prepare(clean_transactions(load).withColumn("load_stamp", lit(stamp)))


def merge_transaction_load(table: Table, load: DataFrame, stamp: str) -> None:
    """Clean a load of transaction lines and upsert it."""
    upsert_transactions(table, clean_transactions(load), stamp)


def upsert_transactions(
    table: Table, lines: DataFrame, stamp: str, replacing: DataFrame | None = None
) -> None:
    """Upsert cleaned lines, overwriting all stored lines with the same key. `replacing` is passed to the commit."""
    table.upsert(
        lines.withColumn("load_stamp", lit(stamp)),
        replacing=replacing,
        notes={_LAST_LOAD_KEY: stamp},
    )


def merge_pending_transactions(
    table: Table, raw_df: DataFrame, on_commit: Callable[[], None] = lambda: None
) -> None:
    """Merge all pending loads, cleaning them in parallel and then committing them sequentially, oldest first."""
    pending = pending_loads(raw_df, table)
    staged = run_in_parallel(
        raw_df.sparkSession,
        [partial(_prepare_transaction_load, table, *load) for load in pending],
    )
    for folders, (_, stamp) in zip(staged, pending):
        table.commit(folders, notes={_LAST_LOAD_KEY: stamp})
        on_commit()


def merge_product_load(table: Table, load: DataFrame, stamp: str) -> None:
    """Clean a product snapshot and upsert it."""
    upsert_products(table, clean_products(load), stamp)


def upsert_products(table: Table, products: DataFrame, stamp: str) -> None:
    """Insert new products and update changed ones. Most products are unchanged and are skipped."""
    # The standardized size is derived from `product_size`, so it does not need to be compared.
    attributes = struct(*schemas.PRODUCT_ATTRIBUTES.names)
    stored = table.read().select("upc", "inserted_stamp", attributes.alias("_stored"))
    changes = products.join(stored, "upc", "left").filter(
        ~attributes.eqNullSafe(col("_stored"))
    )
    upsert_df = changes.fillna({"inserted_stamp": stamp}).withColumn(
        "changed_stamp", lit(stamp)
    )
    table.upsert(upsert_df, unique=True, notes={_LAST_LOAD_KEY: stamp})


def merge_pending_products(table: Table, raw_df: DataFrame) -> None:
    """Merge all pending product snapshots, oldest first."""
    for load, stamp in pending_loads(raw_df, table):
        merge_product_load(table, load, stamp)


def merge_promotion_load(table: Table, load: DataFrame, stamp: str) -> None:
    """Clean a load of promotions and upsert it."""
    upsert_promotions(table, clean_promotions(load), stamp)


def upsert_promotions(
    table: Table, promotions: DataFrame, stamp: str, replacing: DataFrame | None = None
) -> None:
    """Upsert a load's valid promotions without deleting any rows. `replacing` is passed to the commit."""
    # Use a struct as a null-safe join key, since unparseable key parts are null.
    join_key = struct(*schemas.PROMOTION_KEY).alias("_key")
    stored = table.read().select(join_key, "inserted_stamp")
    incoming = promotions.select("*", join_key).join(stored, "_key", "left")
    upsert_df = incoming.fillna({"inserted_stamp": stamp}).withColumn(
        "updated_stamp", lit(stamp)
    )
    table.upsert(upsert_df, replacing=replacing, notes={_LAST_LOAD_KEY: stamp})


def merge_pending_promotions(table: Table, raw_df: DataFrame) -> None:
    """Merge all pending promotion loads, oldest first."""
    for load, stamp in pending_loads(raw_df, table):
        merge_promotion_load(table, load, stamp)
