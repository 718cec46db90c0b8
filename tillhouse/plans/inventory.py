"""List, register, compact and measure the tables stored in a warehouse."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.gold.dimensions import DIMENSIONS
from tillhouse.gold.fact import FACT_NAME, fact_table
from tillhouse.schemas import TOTAL
from tillhouse.session import run_in_parallel
from tillhouse.storage.batches import BatchFolder
from tillhouse.storage.table import VERSIONS_FOLDER, Table, list_unreferenced_folders
from tillhouse.storage.warehouse import Warehouse

_TABLES_WITH_SALES = ("silver_transactions", FACT_NAME)


def stored_tables(warehouse: Warehouse) -> dict[str, BatchFolder | Table]:
    """Return the twelve tables maintained by the scheduled run, keyed by name."""
    return {
        "bronze_transactions": warehouse.bronze_transactions,
        "bronze_products": warehouse.bronze_products,
        "bronze_promotions": warehouse.bronze_promotions,
        "silver_transactions": warehouse.silver_transactions,
        "silver_products": warehouse.silver_products,
        "silver_promotions": warehouse.silver_promotions,
        **{dimension.name: dimension.table(warehouse) for dimension in DIMENSIONS},
        FACT_NAME: fact_table(warehouse),
    }


def _silver_and_gold_tables(warehouse: Warehouse) -> list[Table]:
    return [
        table for table in stored_tables(warehouse).values() if isinstance(table, Table)
    ]


def register_tables(warehouse: Warehouse) -> Warehouse:
    """Register the silver and gold tables in a session catalog that lacks them, and return `warehouse`."""
    for table in _silver_and_gold_tables(warehouse):
        table.register()
    return warehouse


def compact_tables(warehouse: Warehouse) -> None:
    """Compact the small folders that scheduled runs have added to the silver and gold tables."""
    run_in_parallel(
        warehouse.spark, [table.compact for table in _silver_and_gold_tables(warehouse)]
    )


def list_unused_folders(warehouse: Warehouse) -> list[str]:
    """List the folders left unreferenced by upserts, including those from load merges and streams.

    The folders are not deleted, because a running report may still be reading them.
    """
    root = warehouse.root
    table_paths = [
        root / layer / name
        for layer in ("silver", "gold")
        for name in (root / layer).names()
    ]
    table_paths += [
        warehouse.stream_home(name) / "table" for name in (root / "streams").names()
    ]
    return [
        folder
        for path in table_paths
        if (path / VERSIONS_FOLDER).exists()
        for folder in list_unreferenced_folders(path)
    ]


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, plus total sales for silver transactions and the fact table, which must match."""
    sizes = [
        table.read().agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            (F.sum("dollar_sales") if name in _TABLES_WITH_SALES else lit(None))
            .cast(TOTAL)
            .alias("dollar_sales"),
        )
        for name, table in stored_tables(warehouse).items()
    ]
    return reduce(DataFrame.unionByName, sizes)
