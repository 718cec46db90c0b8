"""Incrementally refresh the stored silver tables from bronze.

The result always matches a full rebuild from bronze, but only the rows that new batches can
affect are read. To support this, each table keeps a small profile of every processed batch,
committed together with its rows. Every refresh appends its metrics to the table's `StoredReport`.
"""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    struct,
)

from tillhouse.functions.parsing import UPC_LENGTH, read_day
from tillhouse.session import run_in_parallel
from tillhouse.silver.products import clean_products
from tillhouse.silver.promotions import (
    is_valid_promotion,
    parse_promotion_values,
    deduplicate_promotions,
)
from tillhouse.silver.stored_report import Metrics, StoredReport
from tillhouse.silver.transactions import (
    ImputationMeans,
    clean_transactions,
    clean_imputed_lines,
)
from tillhouse.sources.source import Source
from tillhouse.storage.batches import BATCH_COLUMN
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_UNDATED = -1


@dataclass(frozen=True)
class CleaningReport:
    """Cumulative cleaning metrics across all bronze batches.

    Attributes:
        rows_before: bronze row count.
        rows_after: silver row count.
        null_counts: null count for each source column in bronze.
        odd_length_codes: number of silver rows whose UPC is not ten characters long. This is
            None for transaction lines, where counting would require a full scan on every run.
    """

    rows_before: int
    rows_after: int
    null_counts: dict[str, int]
    odd_length_codes: int | None

    def figures(self) -> Metrics:
        """Return the metrics keyed by their stored names. `removed` counts duplicate and rejected rows."""
        counts = {
            "rows_in": self.rows_before,
            "rows_out": self.rows_after,
            "removed": self.rows_before - self.rows_after,
        }
        upc_counts = (
            {}
            if self.odd_length_codes is None
            else {"wrong_length_codes": self.odd_length_codes}
        )
        return counts | upc_counts | {"nulls_in": self.null_counts}


def _profile_batches(
    df: DataFrame, position: Column, extra_aggs: Sequence[Column]
) -> DataFrame:
    """Compute each batch's row count, null counts per column, min and max position, and `extra_aggs`."""
    null_counts = (
        expr(f"count_if({name} IS NULL) AS {name}")
        for name in df.drop(BATCH_COLUMN, "load_stamp").columns
    )
    return df.groupBy(BATCH_COLUMN).agg(
        count("*").alias("rows"),
        struct(*null_counts).alias("nulls"),
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        *extra_aggs,
    )


class _Backlog:
    """Tracks a table's processed (`seen`) and unprocessed (`fresh`) bronze batches, with their profiles.

    `position` orders the rows such that a row can only affect the cleaning of rows at or after it.
    If bronze has no batch column, each load is treated as a batch.
    """

    def __init__(
        self,
        bronze: DataFrame,
        table: Table,
        position: Column,
        extra_aggs: Sequence[Column] = (),
    ):
        self.bronze = (
            bronze
            if BATCH_COLUMN in bronze.columns
            else bronze.withColumn(BATCH_COLUMN, col("load_stamp"))
        )
        self.table = table
        self.position = position
        self.seen = table.snapshot().notes
        new_df = self.bronze.filter(~col(BATCH_COLUMN).isin(list(self.seen)))
        self.fresh = {
            row[BATCH_COLUMN]: row.asDict(recursive=True)
            for row in _profile_batches(new_df, position, extra_aggs).collect()
        }
        self.profiles = self.seen | self.fresh

    @property
    def first_position(self) -> int | str:
        """The minimum position across unprocessed batches."""
        return min(profile["first"] for profile in self.fresh.values())

    def affected_rows(self) -> DataFrame:
        """Return the rows from all batches at or after `first_position`."""
        if not self.seen:
            return self.bronze
        start_position = self.first_position
        affected_batches = [
            name
            for name, profile in self.profiles.items()
            if profile["last"] >= start_position
        ]
        return self.bronze.filter(
            col(BATCH_COLUMN).isin(affected_batches) & (self.position >= start_position)
        )

    def earlier_rows(self) -> DataFrame:
        """Return the rows before `first_position`."""
        return self.bronze.filter(self.position < self.first_position)

    def report(self, check_codes: bool = True) -> CleaningReport:
        """Compute and store the table's current metrics, labeled with the name of the latest batch."""
        null_counts = Counter()
        for profile in self.profiles.values():
            null_counts.update(profile["nulls"])
        invalid_upc_agg = (
            count_if(length("upc") != UPC_LENGTH) if check_codes else lit(None)
        )
        row_count, invalid_upc_count = (
            self.table.read().agg(count("*"), invalid_upc_agg).first()
        )
        report = CleaningReport(
            sum(profile["rows"] for profile in self.profiles.values()),
            row_count,
            dict(null_counts),
            invalid_upc_count,
        )
        log.info("%s: %s", self.table.name, report)
        entry_name = f"version_{self.table.snapshot().version}"
        StoredReport(self.table).add(
            entry_name, max(self.profiles, default=""), report.figures()
        )
        return report


def refresh_transactions(bronze: DataFrame, table: Table) -> CleaningReport:
    """Upsert transaction lines for the days affected by new batches.

    If the new batches change the imputation means, imputed lines from earlier days are
    upserted too, which requires a full scan of bronze.
    """
    backlog = _Backlog(
        bronze, table, coalesce(read_day(), lit(_UNDATED)), ImputationMeans.totals()
    )
    if backlog.fresh:
        means = ImputationMeans.from_totals(backlog.profiles.values())
        lines = clean_transactions(backlog.affected_rows(), means)
        if backlog.seen and means != ImputationMeans.from_totals(backlog.seen.values()):
            lines = lines.unionByName(
                clean_imputed_lines(backlog.earlier_rows(), means)
            )
        table.upsert(lines, notes=backlog.profiles)
    else:
        table.register()
    return backlog.report(check_codes=False)


def refresh_products(bronze: DataFrame, table: Table) -> CleaningReport:
    """Upsert products from new snapshots. Products missing from those snapshots are retained."""
    backlog = _Backlog(bronze, table, col("load_stamp"))
    if backlog.fresh:
        table.upsert(clean_products(backlog.affected_rows()), notes=backlog.profiles)
    else:
        table.register()
    return backlog.report()


def refresh_promotions(bronze: DataFrame, table: Table) -> CleaningReport:
    """Upsert promotions for the weeks affected by new batches, deleting those whose latest record is invalid."""
    backlog = _Backlog(bronze, table, coalesce("week", lit(_UNDATED)))
    if backlog.fresh:
        deduplicated = deduplicate_promotions(
            parse_promotion_values(backlog.affected_rows())
        )
        table.upsert(
            deduplicated, delete_when=~is_valid_promotion(), notes=backlog.profiles
        )
    else:
        table.register()
    return backlog.report()


def refresh_silver(bronze: Source, warehouse: Warehouse) -> list[CleaningReport]:
    """Refresh transactions, products and promotions in parallel and return a report for each."""
    return run_in_parallel(
        warehouse.spark,
        [
            lambda: refresh_transactions(
                bronze.transactions(), warehouse.silver_transactions
            ),
            lambda: refresh_products(bronze.products(), warehouse.silver_products),
            lambda: refresh_promotions(
                bronze.promotions(), warehouse.silver_promotions
            ),
        ],
    )
