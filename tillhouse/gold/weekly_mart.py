"""A mart of weekly store totals, refreshed incrementally from new, late-arriving and corrected lines.

Each row keeps one subtotal per seven-day block of silver, in a column hidden from the catalog.
A row can have several, because a line's week may be inconsistent with its day. A refresh recomputes only
the changed blocks and replaces their subtotals, so it never scans the rest of silver, and non-invertible
aggregates, such as the latest load stamp, stay correct. Only changed rows are written.
"""

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    equal_null,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tillhouse.functions.calendar import DAYS_PER_WEEK
from tillhouse.functions.measures import (
    coupon_lines,
    line_count,
    sum_columns,
    total_sales,
    total_units,
)
from tillhouse.schemas import INT, LONG, TEXT, TOTAL, schema
from tillhouse.storage.table import Table, covered_days
from tillhouse.storage.warehouse import WEEK_END_DAY_EXPR, Warehouse

_GROUP_KEY_SCHEMA = schema(week=INT, store=LONG)
_MEASURES_SCHEMA = schema(
    line_count=LONG,
    coupon_lines=LONG,
    units=LONG,
    dollar_sales=TOTAL,
    newest_stamp=TEXT,
)
_SUBTOTAL_SCHEMA = schema(_MEASURES_SCHEMA, block=LONG)
_SILVER_VERSION_KEY = "silver_version"


def weekly_mart(warehouse: Warehouse) -> Table:
    """Return the gold table of weekly store totals."""
    mart_schema = schema(
        _GROUP_KEY_SCHEMA, _MEASURES_SCHEMA, subtotals=ArrayType(_SUBTOTAL_SCHEMA)
    )
    return warehouse.gold(
        "weekly_store_sales",
        mart_schema,
        _GROUP_KEY_SCHEMA.names,
        day=WEEK_END_DAY_EXPR,
        hidden=["subtotals"],
    )


def refresh_weekly_mart(mart: Table, lines: Table) -> None:
    """Incrementally refresh `mart` from the merged transaction lines, covering all loads since its last refresh."""
    silver_snapshot = lines.snapshot()
    new_folders = silver_snapshot.folders_since(
        mart.snapshot().notes.get(_SILVER_VERSION_KEY, 0)
    )
    changed_blocks = {day // DAYS_PER_WEEK for day in covered_days(new_folders)}
    if not changed_blocks:
        mart.register()
        return

    is_changed = expr(f"block IN ({', '.join(map(str, changed_blocks))})")
    existing = mart.read()
    unchanged_subtotals = existing.select(
        *_GROUP_KEY_SCHEMA.names, inline("subtotals")
    ).filter(~is_changed)
    recomputed_subtotals = (
        lines.read_days(
            {
                block * DAYS_PER_WEEK + offset
                for block in changed_blocks
                for offset in range(DAYS_PER_WEEK)
            }
        )
        .withColumn("block", floor(lines.filing_day() / DAYS_PER_WEEK))
        .filter(is_changed)
        .groupBy(*_GROUP_KEY_SCHEMA.names, "block")
        .agg(
            line_count(),
            coupon_lines(),
            total_units(),
            total_sales(),
            F.max("load_stamp").alias("newest_stamp"),
        )
    )
    subtotal = when(isnotnull("block"), struct(_SUBTOTAL_SCHEMA.names))
    changed_totals = (
        recomputed_subtotals.unionByName(unchanged_subtotals)
        .unionByName(
            existing.select(*_GROUP_KEY_SCHEMA.names, col("subtotals").alias("before")),
            allowMissingColumns=True,
        )
        .groupBy(_GROUP_KEY_SCHEMA.names)
        .agg(
            *sum_columns("line_count", "coupon_lines", "units"),
            total_sales(),
            F.max("newest_stamp").alias("newest_stamp"),
            sort_array(collect_list(subtotal)).alias("subtotals"),
            F.max("before").alias("before"),
        )
        .filter(~equal_null("subtotals", "before"))
    )
    mart.upsert(
        changed_totals,
        delete_when=isnull("line_count"),
        notes={_SILVER_VERSION_KEY: silver_snapshot.version},
    )
