"""Alternative silver pipeline that merges one load at a time, so corrections overwrite the original rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.gold.weekly_mart import refresh_weekly_mart, weekly_mart
from tillhouse.quality.merge_report import PRODUCTS, PROMOTIONS, TRANSACTIONS
from tillhouse.session import run_in_parallel
from tillhouse.silver import loads
from tillhouse.sources.source import Source
from tillhouse.storage.warehouse import Warehouse


def _make_totals_refresher(warehouse: Warehouse) -> Callable[[], None]:
    """Return a callback that refreshes the weekly store totals, calling it once in case the last run was interrupted."""
    refresh = partial(
        refresh_weekly_mart,
        weekly_mart(warehouse),
        loads.merged_transactions(warehouse),
    )
    refresh()
    return refresh


def merge_lines_and_totals(raw_lines: DataFrame, warehouse: Warehouse) -> None:
    """Merge the pending transaction loads, refreshing the weekly store totals after each."""
    loads.merge_pending_transactions(
        loads.merged_transactions(warehouse),
        raw_lines,
        _make_totals_refresher(warehouse),
    )


def merge_and_report(
    source: Source,
    warehouse: Warehouse,
    on_lines_merged: Callable[[], None] = lambda: None,
) -> None:
    """Merge the pending loads of all three tables in parallel, recording each load's metrics in the table's report."""
    run_in_parallel(
        warehouse.spark,
        [
            lambda: TRANSACTIONS.run(source.transactions(), warehouse, on_lines_merged),
            lambda: PRODUCTS.run(source.products(), warehouse),
            lambda: PROMOTIONS.run(source.promotions(), warehouse),
        ],
    )


def merge_loads(source: Source, warehouse: Warehouse) -> None:
    """Run `merge_and_report`, refreshing the weekly store totals after each transaction load."""
    merge_and_report(source, warehouse, _make_totals_refresher(warehouse))
