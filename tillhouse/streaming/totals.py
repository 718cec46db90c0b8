"""Running totals over streams of raw rows.

These streaming aggregations use partial aggregation before the shuffle, so a skewed key, such as a
loyalty card or store with a third of all lines, reaches the state store as one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tillhouse.functions.calendar import is_in_calendar
from tillhouse.functions.measures import (
    coupon_lines,
    is_dated_household_line,
    line_count,
    safe_divide,
    sales_or_zero,
    units_or_zero,
)
from tillhouse.operators.keys import semi_join
from tillhouse.operators.sieve import flag_candidates
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.schemas import (
    AMOUNT,
    FLAG,
    INT,
    LONG,
    PROMOTION_KEY,
    TEXT,
    TOTAL,
    UNKNOWN_ID,
    schema,
)
from tillhouse.silver.promotions import is_valid_promotion, parse_promotion_values
from tillhouse.silver.transactions import is_accepted, parse_values
from tillhouse.storage.location import Location
from tillhouse.storage.table import FOLDER_BYTES, Table
from tillhouse.storage.warehouse import WEEK_END_DAY_EXPR
from tillhouse.streaming.job import StreamJob, build_foreach_batch_job, build_upsert_job
from tillhouse.streaming.layers import stream_lines

_PRODUCT_STORE_WEEK = schema(upc=TEXT, store=LONG, week=INT)
_ARRIVAL = schema(
    _PRODUCT_STORE_WEEK, units=INT, dollar_sales=AMOUNT, promotion=FLAG, batch=LONG
)
_PROMOTED_SALES = schema(
    _PRODUCT_STORE_WEEK, line_count=LONG, units=LONG, dollar_sales=TOTAL
)


def daily_store_sales(raw: DataFrame, home: Location) -> StreamJob:
    """Maintain sales totals per day and store, including arbitrarily late lines."""
    totals = (
        stream_lines(raw)
        .dropna(subset="day")
        .groupBy("day", "store")
        .agg(line_count(), coupon_lines(), units_or_zero(), sales_or_zero())
    )
    return build_upsert_job(totals, home, ["day", "store"], day="day")


def household_profiles(
    raw: DataFrame, home: Location, folder_bytes: int = FOLDER_BYTES
) -> StreamJob:
    """Maintain each household's first and last purchase day, totals and most recent store."""
    last_store = F.max(struct("day", "time_of_transaction", "store"))["store"].alias(
        "last_store"
    )
    day_bounds = F.min("day").alias("first_day"), F.max("day").alias("last_day")
    profiles = (
        stream_lines(raw)
        .filter(is_dated_household_line())
        .groupBy("household")
        .agg(*day_bounds, line_count(), coupon_lines(), sales_or_zero(), last_store)
    )
    return build_upsert_job(profiles, home, ["household"], folder_bytes=folder_bytes)


def promoted_sales(
    raw_lines: DataFrame, raw_promotions: DataFrame, home: Location
) -> StreamJob:
    """Maintain sales per promoted product, store and week, whether the lines or the promotion arrive first.

    A promotion may arrive any time after its lines, so all lines must be retained, though few are ever promoted.
    They are appended to a table, which is far cheaper than a state store entry per line, and only those that may
    match a promotion are aggregated. A key is emitted once it has both lines and a promotion.
    """
    arrivals = Table(
        home / "arrivals_by_week", _ARRIVAL, PROMOTION_KEY, WEEK_END_DAY_EXPR
    )
    sales = Table(home / "table", _PROMOTED_SALES, PROMOTION_KEY, WEEK_END_DAY_EXPR)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if arrivals.snapshot().notes.get("batch") == batch_id:
            # A replayed batch must still be evaluated so that its state is committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            arrivals.append(
                batch_df.withColumn("batch", lit(batch_id).cast(LONG)),
                notes={"batch": batch_id},
            )
        sales.upsert(_changed_promoted_sales(arrivals, batch_id))

    lines = (
        stream_lines(raw_lines)
        .filter(is_in_calendar())
        .select(*PROMOTION_KEY, "units", "dollar_sales")
    )
    promotions = (
        parse_promotion_values(raw_promotions)
        .filter(is_valid_promotion())
        .select(*PROMOTION_KEY)
        .dropna()
    )
    combined_df = lines.unionByName(
        promotions.withColumn("promotion", lit(True)), allowMissingColumns=True
    )
    return build_foreach_batch_job(
        combined_df, home, "append", process_batch, sales.read
    )


def _changed_promoted_sales(arrivals: Table, batch_id: int) -> DataFrame:
    """Recompute the totals for promoted keys that received a line or a promotion in the latest batch."""
    batch_keys = arrivals.written_since(arrivals.snapshot().version - 1).select(
        *PROMOTION_KEY
    )
    candidates = arrivals.read_near(batch_keys)
    is_promotion = isnotnull("promotion")
    if fits_broadcast(batch_keys):
        candidates = semi_join(candidates, batch_keys, PROMOTION_KEY)
    return (
        flag_candidates(
            candidates,
            candidates.filter(is_promotion),
            PROMOTION_KEY,
            "may_be_promoted",
        )
        .filter("may_be_promoted")
        .groupBy(*PROMOTION_KEY)
        .agg(
            count_if(~is_promotion).alias("line_count"),
            units_or_zero(),
            sales_or_zero(),
            (bool_or(is_promotion) & (F.max("batch") == batch_id)).alias("due"),
        )
        .filter(col("due") & (col("line_count") > 0))
    )


def quality_counts(raw: DataFrame, home: Location) -> StreamJob:
    """Maintain counts, per load and store, of raw rows that are rejected or missing an amount, household or time."""

    def count_nulls(column: str) -> Column:
        return count_if(isnull(column))

    counts = (
        parse_values(raw)
        .groupBy("load_stamp", coalesce("store", lit(UNKNOWN_ID)).alias("store"))
        .agg(
            count("*").alias("row_count"),
            count_if(~is_accepted()).alias("rejected_rows"),
            count_nulls("dollar_sales").alias("missing_amounts"),
            count_nulls("household").alias("missing_households"),
            count_nulls("time_of_transaction").alias("missing_times"),
        )
        .withColumn("rejected_share", safe_divide("rejected_rows", "row_count"))
    )
    # A load has no trading day, so partition by a hash of its load stamp instead.
    return build_upsert_job(
        counts, home, ["load_stamp", "store"], day="hash(load_stamp)"
    )
