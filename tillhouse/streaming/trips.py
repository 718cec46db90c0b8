"""Incremental sessionization of checkouts into shopping trips, per household and store.

Spark's session windows require a watermark and drop late data. Here an arbitrarily late line may
extend an existing trip or merge two of them, so checkouts are persisted in a table and the trips
affected by each batch are recomputed from it.

Time is bucketed into slots the length of the session gap, so no trip boundary can split a slot.
Lines are pre-aggregated per slot before sorting, so even a shared loyalty card that is used all day
produces only 48 rows per day.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from tillhouse.functions.calendar import MINUTES_PER_DAY, calendar_minute
from tillhouse.functions.measures import (
    is_known,
    line_count,
    sales_or_zero,
    sum_columns,
)
from tillhouse.operators.groups import apply_per_group
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sessions import with_session_start
from tillhouse.operators.sieve import bloom_prefilter
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.schemas import LONG, TOTAL, schema
from tillhouse.storage.location import Location
from tillhouse.storage.table import DAY_CYCLE, FOLDER_BYTES, Table
from tillhouse.streaming.job import StreamJob, build_foreach_batch_job
from tillhouse.streaming.layers import stream_lines

# A longer gap between two checkouts ends a trip.
MAX_GAP_MINUTES = 30

_SESSION_KEY = ["household", "store"]
_DAY_EXPR = f"start_minute div {MINUTES_PER_DAY}"
_INTERVAL = schema(
    household=LONG, store=LONG, start_minute=LONG, end_minute=LONG, line_count=LONG
)
_CHECKOUT = schema(_INTERVAL, basket=LONG, dollar_sales=TOTAL, batch=LONG)
_TRIP = schema(_INTERVAL, baskets=LONG, dollar_sales=TOTAL)


def shopping_trips(
    raw: DataFrame, home: Location, folder_bytes: int = FOLDER_BYTES
) -> StreamJob:
    """Maintain the shopping trips for known households and stores, including trips still in progress."""
    checkouts = Table(
        home / "checkouts_by_day",
        _CHECKOUT,
        _SESSION_KEY,
        _DAY_EXPR,
        folder_bytes=folder_bytes,
    )
    trips = Table(
        home / "table",
        _TRIP,
        [*_SESSION_KEY, "start_minute"],
        _DAY_EXPR,
        folder_bytes=folder_bytes,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if checkouts.snapshot().notes.get("batch") == batch_id:
            # A replayed batch must still be evaluated so that its state is committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            checkouts.append(
                _aggregate_checkouts(batch_df).withColumn(
                    "batch", lit(batch_id).cast(LONG)
                ),
                notes={"batch": batch_id},
            )
        max_trip_minutes = trips.snapshot().notes.get("longest_trip", 0)
        changes_df = apply_per_group(
            _affected_checkouts(checkouts, max_trip_minutes),
            _SESSION_KEY,
            _trip_changes,
        )
        staged = trips.prepare(changes_df, delete_when=isnull("end_minute"))
        (batch_max_minutes,) = (
            trips.read_folders(staged)
            .agg(F.max(col("end_minute") - col("start_minute")))
            .first()
        )
        trips.commit(
            staged,
            notes={"longest_trip": max(max_trip_minutes, batch_max_minutes or 0)},
        )

    lines = stream_lines(raw).withColumn("minute", calendar_minute())
    lines = lines.filter(
        is_known("household") & is_known("store") & isnotnull("minute")
    )
    return build_foreach_batch_job(
        lines.select(*_SESSION_KEY, "minute", "basket", "dollar_sales"),
        home,
        "append",
        process_batch,
        trips.read,
    )


def _time_slot(minute_col: str) -> Column:
    return floor(col(minute_col) / MAX_GAP_MINUTES)


def _interval_bounds(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("start_minute"), F.max(end_col).alias("end_minute")]


def _aggregate_checkouts(lines: DataFrame) -> DataFrame:
    """Aggregate transaction lines by session key, basket and time slot."""
    per_slot = lines.groupBy(*_SESSION_KEY, "basket", _time_slot("minute"))
    return per_slot.agg(
        *_interval_bounds("minute", "minute"), line_count(), sales_or_zero()
    )


def _affected_checkouts(checkouts: Table, max_trip_minutes: int) -> DataFrame:
    """Return the latest batch's checkouts (`is_new`) and all older ones that may belong to the same trips.

    A changed trip consists of new checkouts and existing trips within one session gap of them. So only
    the days of the new checkouts are read, padded on both sides to cover the longest existing trip.
    """
    snapshot = checkouts.snapshot()
    new_checkouts = checkouts.written_since(snapshot.version - 1)
    padding_days = ceil((max_trip_minutes + 2 * MAX_GAP_MINUTES) / MINUTES_PER_DAY)
    new_days = new_checkouts.select(checkouts.filing_day()).distinct().collect()
    days = {
        (day + offset) % DAY_CYCLE
        for (day,) in new_days
        for offset in range(-padding_days, padding_days + 1)
    }
    day_filter = expr(f"day IN ({', '.join(map(str, days)) or 'NULL'})")
    candidates = (
        checkouts.read_days(days)
        .withColumn("day", checkouts.filing_day())
        .filter(day_filter)
    )
    flagged_df = candidates.withColumn(
        "is_new", col("batch") == snapshot.notes["batch"]
    )
    batch_keys = new_checkouts.select(_SESSION_KEY).distinct()
    if fits_broadcast(batch_keys):
        return lookup(flagged_df, batch_keys, _SESSION_KEY, "left_semi")
    # Bloom filter false positives are harmless: those keys have no new checkouts, so their trips do not change.
    return bloom_prefilter(flagged_df, new_checkouts, _SESSION_KEY)


def _aggregate_slots(checkouts: DataFrame) -> DataFrame:
    """Aggregate checkouts by session key, time slot, the basket's previous slot (`last_seen`) and `is_new`."""
    basket_window = Window.partitionBy(*_SESSION_KEY, "basket").orderBy("start_minute")
    return (
        checkouts.withColumn(
            "last_seen", lag(_time_slot("start_minute")).over(basket_window)
        )
        .groupBy(
            *_SESSION_KEY,
            _time_slot("start_minute").alias("slot"),
            "last_seen",
            "is_new",
        )
        .agg(
            *_interval_bounds("start_minute", "end_minute"),
            *sum_columns("line_count"),
            count_if(is_known("basket")).alias("baskets"),
            sales_or_zero(),
        )
    )


def _trip_changes(checkouts: DataFrame) -> DataFrame:
    """Return trips with a new checkout, plus tombstones (null `end_minute`) for trips possibly merged into them.

    Each basket is counted once per trip, by skipping it if it was last seen within the same trip.
    """
    sessionized_df = with_session_start(
        _aggregate_slots(checkouts),
        _SESSION_KEY,
        "start_minute",
        MAX_GAP_MINUTES,
        "trip",
        "end_minute",
    )
    trip_start = col("trip")
    start = col("start_minute")
    # An existing checkout that is now mid-trip may have started a stored trip, which needs a tombstone.
    keys = when(col("is_new") | (start == trip_start), array(trip_start)).otherwise(
        array(trip_start, start)
    )
    return (
        sessionized_df.withColumn(
            "changed",
            bool_or("is_new").over(Window.partitionBy(*_SESSION_KEY, trip_start)),
        )
        .filter("changed")
        .withColumn("start_minute", explode(keys))
        .groupBy(*_SESSION_KEY, trip_start, start)
        .agg(
            when(start == trip_start, F.max("end_minute")).alias("end_minute"),
            *sum_columns("line_count"),
            F.sum(
                when(col("last_seen") >= _time_slot("trip"), 0).otherwise(
                    col("baskets")
                )
            ).alias("baskets"),
            sales_or_zero(),
        )
    )
