"""Load a delivery of point-of-sale CSV files through bronze and silver into the star schema as a standalone batch.

A delivery is identified by a hash of its lines. Every step is idempotent: redelivering the files
resumes an interrupted load, and has no effect once the load has finished.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillhouse.bronze.csv_ingest import ingest_csv_lines
from tillhouse.bronze.landed import MERGED_ALONE
from tillhouse.functions.measures import money_sum, zero_if_null
from tillhouse.gold.dimensions import HOUSEHOLD_DIMENSION, update_dimensions
from tillhouse.gold.fact import fact_table, merge_fact
from tillhouse.operators.keys import semi_join
from tillhouse.operators.sieve import bloom_prefilter
from tillhouse.schemas import (
    CSV_TRANSACTIONS,
    LINE_KEY,
    SILVER_TRANSACTIONS,
    TEXT,
    schema,
)
from tillhouse.silver.frames import SilverFrames
from tillhouse.silver.transactions import (
    ImputationMeans,
    filter_valid_lines,
    rejected_lines,
)
from tillhouse.sources.till_csv import MALFORMED, OK
from tillhouse.stamps import run_stamp
from tillhouse.storage.journal import Journal
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

_COUNT_COLUMNS = (
    "line_count",
    "malformed_lines",
    "rejected_lines",
    "duplicate_lines",
    "fact_rows",
    "promoted_rows",
)


def load_till_files(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load a delivery's text `lines`, imputing with the delivery's own means, and return per-file metrics.

    A file's `line_count` is the sum of its `malformed_lines` and `rejected_lines` (both quarantined),
    `duplicate_lines`, and `fact_rows` (counted in the stored fact table). A line that appears in several
    files is attributed to the file with its first occurrence. The extract watermarks are not updated.
    """
    journal = _open_delivery_journal(lines, warehouse)
    state = journal.load()
    batch = state["batch"]
    parsed = ingest_csv_lines(lines, warehouse, batch)
    raw = parsed.filter(col("status") == OK)
    quarantine = warehouse.bronze("csv_rejected", schema(CSV_TRANSACTIONS, reason=TEXT))
    quarantine.land(rejected_lines(raw), batch)

    valid_lines = filter_valid_lines(raw, ImputationMeans.of(raw))
    first_file = min_by("file_name", "line_id").alias("file_name")
    cleaned = materialize(
        valid_lines.groupBy(SILVER_TRANSACTIONS.names).agg(first_file)
    )
    if not state.get("finished"):
        _merge(cleaned.select(SILVER_TRANSACTIONS.names), warehouse)
        journal.save(state | {"finished": True}, after=1)

    is_malformed = (col("status") == MALFORMED).cast("int")
    metric_dfs = [
        parsed.select(
            "file_name",
            lit(1).alias("line_count"),
            is_malformed.alias("malformed_lines"),
        ),
        quarantine.read_batch(batch).select(
            "file_name", lit(1).alias("rejected_lines")
        ),
        # A file's duplicate count is its valid lines minus its deduplicated lines.
        valid_lines.select("file_name", lit(1).alias("duplicate_lines")),
        _reconcile_with_fact(cleaned, warehouse).withColumn("duplicate_lines", lit(-1)),
    ]
    metrics = lines.select("file_name")
    for metric_df in metric_dfs:
        metrics = metrics.unionByName(metric_df, allowMissingColumns=True)
    is_new_household = (col("household_key") > state["last_household_key"]) & (
        col("fact_rows") > 0
    )
    return metrics.groupBy("file_name").agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
        count_distinct(when(is_new_household, col("household_key"))).alias(
            "new_households"
        ),
        money_sum(col("dollar_sales") * col("fact_rows")).alias("dollar_sales"),
    )


def _open_delivery_journal(lines: DataFrame, warehouse: Warehouse) -> Journal:
    """Open the delivery's journal, initializing a new one with the batch name and current maximum household key."""
    count, digest = lines.agg(
        F.count("*"), F.sum(xxhash64("file_name", "line_text").cast("decimal(38)"))
    ).first()
    delivery_id = f"{count}_{int(digest or 0) % 2**64:016x}"
    journal = Journal(warehouse.root / "deliveries" / delivery_id)
    if not journal.version():
        (last_key,) = (
            HOUSEHOLD_DIMENSION.table(warehouse)
            .read()
            .agg(F.max("household_key"))
            .first()
        )
        batch = f"{run_stamp()}_{delivery_id}{MERGED_ALONE}"
        journal.save({"batch": batch, "last_household_key": last_key or 0}, after=0)
    return journal


def _merge(lines: DataFrame, warehouse: Warehouse) -> None:
    warehouse.silver_transactions.upsert(lines)
    _, products, promotions = SilverFrames.stored(warehouse)
    update_dimensions(
        warehouse, SilverFrames(lines, products.limit(0), promotions.limit(0))
    )
    merge_fact(warehouse, lines, run=None)


def _reconcile_with_fact(cleaned: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each cleaned line with its stored `fact_rows` count, which is 1 unless the fact table is corrupt.

    The fact table has no geography column, so matches are distributed evenly across lines that differ only in geography.
    """
    # Struct equality is null-safe, so lines with unparseable (null) values still match.
    line_struct = struct(
        *(name for name in SILVER_TRANSACTIONS.names if name != "geography")
    ).alias("line")
    fact_counts = (
        semi_join(
            bloom_prefilter(
                fact_table(warehouse).read_near(cleaned), cleaned, LINE_KEY
            ),
            cleaned,
            LINE_KEY,
        )
        .groupBy(line_struct)
        .agg(
            F.count("*").alias("copies"),
            *(F.max(key).alias(key) for key in ("trade_key", "household_key")),
        )
    )
    window = Window.partitionBy("line")
    allocated = ceil(
        (zero_if_null("copies") + 1 - row_number().over(window.orderBy("geography")))
        / F.count("*").over(window)
    )
    return (
        cleaned.select("*", line_struct)
        .join(fact_counts, "line", "left")
        .select(
            "file_name",
            "household_key",
            "trade_key",
            "dollar_sales",
            allocated.alias("fact_rows"),
        )
        .withColumn("promoted_rows", when(isnotnull("trade_key"), col("fact_rows")))
    )
