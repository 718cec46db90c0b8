"""Merge loads into silver and record cleaning and upsert metrics for each load."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, isnull, length, lit, struct

from tillhouse.functions.parsing import UPC_LENGTH
from tillhouse.operators.keys import semi_join
from tillhouse.operators.sieve import bloom_prefilter
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.quality import losses
from tillhouse.session import run_in_parallel
from tillhouse.silver import loads
from tillhouse.silver.products import clean_products
from tillhouse.silver.promotions import clean_promotions
from tillhouse.silver.stored_report import Metrics, StoredReport
from tillhouse.silver.transactions import (
    ImputationMeans,
    clean_transactions,
    is_accepted,
)
from tillhouse.storage.scratch import staged
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class ReportedMerge:
    """Cleans and merges the loads of one source table, recording metrics for each.

    Attributes:
        clean: Returns a load's cleaned rows and the number of rows that failed validation.
        upsert: Takes the table, the cleaned rows, their load stamp and those of their keys that may already exist.
    """

    source_name: str
    table: Callable[[Warehouse], Table]
    clean: Callable[[DataFrame], tuple[DataFrame, int]]
    upsert: Callable[[Table, DataFrame, str, DataFrame], None]

    def run(
        self,
        raw: DataFrame,
        warehouse: Warehouse,
        on_load_merged: Callable[[], None] = lambda: None,
    ) -> None:
        """Merge the pending loads, oldest first.

        Match counts are saved before each upsert and the table's row count after it, so a run that is
        interrupted in between reports the same metrics when restarted.
        """
        table = self.table(warehouse)
        report = StoredReport(table)

        def record_row_count() -> None:
            if (load_stamp := loads.last_merged_stamp(table)) and not report.has(
                f"{load_stamp}_after"
            ):
                report.add(
                    f"{load_stamp}_after",
                    load_stamp,
                    {"table_rows": table.read().count()},
                )

        record_row_count()
        for load, load_stamp in loads.pending_loads(raw, table):
            rows, rejected_count = self.clean(load)
            with staged(rows) as cleaned, _match_existing_keys(cleaned, table) as (
                matched_count,
                keys_to_replace,
            ):
                report.add(
                    f"{load_stamp}_before",
                    load_stamp,
                    self._figures(load, cleaned, rejected_count, matched_count),
                )
                self.upsert(table, cleaned, load_stamp, keys_to_replace)
            record_row_count()
            on_load_merged()

    def report(self, warehouse: Warehouse) -> DataFrame:
        """Return the stored metrics for all loads merged so far."""
        return (
            StoredReport(self.table(warehouse))
            .read()
            .select(lit(self.source_name).alias("source_name"), "*")
        )

    def _figures(
        self,
        load: DataFrame,
        cleaned: DataFrame,
        rejected_count: int,
        matched_count: int,
    ) -> Metrics:
        def count_rows_and_nulls(suffix: str) -> list[Column]:
            null_counts = (
                count_if(isnull(name)).alias(name)
                for name in load.drop("load_stamp").columns
            )
            return [
                count("*").alias(f"rows_{suffix}"),
                struct(*null_counts).alias(f"nulls_{suffix}"),
            ]

        wrong_length_count = count_if(length("upc") != UPC_LENGTH).alias(
            "wrong_length_codes"
        )
        before, after = run_in_parallel(
            load.sparkSession,
            [
                lambda: load.agg(*count_rows_and_nulls("in"))
                .first()
                .asDict(recursive=True),
                lambda: cleaned.agg(*count_rows_and_nulls("out"), wrong_length_count)
                .first()
                .asDict(recursive=True),
            ],
        )
        dropped_counts = {
            "duplicates": before["rows_in"] - rejected_count - after["rows_out"],
            "rejected": rejected_count,
        }
        return (
            before
            | after
            | dropped_counts
            | {"matched": matched_count, "inserted": after["rows_out"] - matched_count}
        )


@contextmanager
def _match_existing_keys(
    cleaned: DataFrame, table: Table
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the count of cleaned rows with an existing key and a superset of those keys, saving the upsert a lookup."""

    def filter_existing(df: DataFrame) -> DataFrame:
        return semi_join(
            df, bloom_prefilter(table.read_near(df), df, table.key), table.key
        )

    if table.day is None or fits_broadcast(cleaned):
        yield filter_existing(cleaned).count(), cleaned
        return
    overlapping_rows = table.on_stored_days(cleaned, table.snapshot().folders)
    with staged(overlapping_rows.select(*table.key)) as keys, staged(
        filter_existing(keys)
    ) as matched_keys:
        yield matched_keys.count(), matched_keys


def _count_rejected(steps: DataFrame) -> int:
    return sum(
        step.rows_removed for step in steps.collect() if step.step_name != "duplicates"
    )


def _clean_lines(load: DataFrame) -> tuple[DataFrame, int]:
    """Clean a load and count its rejects. Only invalid lines enter the funnel, as they never duplicate valid ones."""
    means = ImputationMeans.of(load)
    with staged(load.filter(~is_accepted(raw=True))) as invalid_lines:
        return clean_transactions(load, means), _count_rejected(
            losses.transaction_steps(invalid_lines, means)
        )


TRANSACTIONS = ReportedMerge(
    "transactions", loads.merged_transactions, _clean_lines, loads.upsert_transactions
)
PRODUCTS = ReportedMerge(
    "products",
    loads.merged_products,
    lambda load: (clean_products(load), _count_rejected(losses.product_steps(load))),
    # Unchanged products are matched but not replaced, so this upsert computes its own keys to replace.
    lambda table, products, load_stamp, _: loads.upsert_products(
        table, products, load_stamp
    ),
)
PROMOTIONS = ReportedMerge(
    "promotions",
    loads.merged_promotions,
    lambda load: (
        clean_promotions(load),
        _count_rejected(losses.promotion_steps(load)),
    ),
    loads.upsert_promotions,
)


def cleaning_report(warehouse: Warehouse) -> DataFrame:
    """Return the stored metrics for all three tables, by `source_name`, load, measure and column."""
    return (
        TRANSACTIONS.report(warehouse)
        .union(PRODUCTS.report(warehouse))
        .union(PROMOTIONS.report(warehouse))
    )
