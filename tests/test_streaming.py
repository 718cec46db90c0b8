"""Tests for streaming jobs with out-of-order data, restarts and replayed batches."""

import os
import random
from decimal import Decimal
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    format_upc,
    raw_lines,
    raw_promotions,
    count_written_rows,
    source,
    values,
)
from tillhouse.schemas import RAW_PROMOTIONS, RAW_TRANSACTIONS
from tillhouse.streaming import totals, trips
from tillhouse.streaming.job import STATE_SETTINGS, read_inbox


class StreamingHarness:
    """Writes input files for a streaming job, recreating and restarting the job for each delivery."""

    def __init__(self, base_dir, job_factory, schemas=(RAW_TRANSACTIONS,)):
        self.home, self.define = base_dir, job_factory
        self.inboxes = [
            ((base_dir / f"inbox_{i}").make_folder(), schema)
            for i, schema in enumerate(schemas)
        ]

    def deliver(self, *dfs):
        for df, (inbox, _) in zip(dfs, self.inboxes):
            df.coalesce(1).write.parquet(inbox.uri, mode="append")
        job = self.define(
            *(read_inbox(inbox, schema, 1) for inbox, schema in self.inboxes),
            self.home / "job",
        )
        job.catch_up()
        return job.read()

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(urlparse(self.home.uri).path, "job", "checkpoint", "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def test_deduplicates_across_restarts(spark, home):
    harness = StreamingHarness(home, totals.household_profiles)
    harness.deliver(raw_lines(spark, {"day": "700", "dollar_sales": None}))
    late_rows = [
        {"day": " 0700", "dollar_sales": "VOID"},
        {"day": "700", "time_of_transaction": None, "store": "9"},
        {},
    ]
    assert values(harness.deliver(raw_lines(spark, *late_rows))) == [
        (7, 1, 700, 3, 0, Decimal(5), 3)
    ]
    assert not STATE_SETTINGS.keys() & spark.conf.getAll.keys()


def test_joins_lines_and_promotions_regardless_of_arrival_order(spark, home):
    harness = StreamingHarness(
        home, totals.promoted_sales, [RAW_TRANSACTIONS, RAW_PROMOTIONS]
    )
    assert harness.deliver(
        raw_lines(spark, {"upc": "1"}), raw_promotions(spark, {"upc": "2"})
    ).isEmpty()
    result = harness.deliver(
        raw_lines(spark, {"upc": "2"}, {"upc": "3"}),
        raw_promotions(spark, {}, {}, {"geography": 3}),
    )
    assert values(result, "upc", "line_count") == [
        (format_upc(1), 1),
        (format_upc(2), 1),
    ]


def test_late_lines_extend_and_merge_existing_trips(spark, home):
    def make_checkouts(*rows):
        return raw_lines(
            spark,
            *(dict(zip(("day", "time_of_transaction", "basket"), row)) for row in rows),
        )

    harness = StreamingHarness(home, trips.shopping_trips)
    midnight = 91 * 1440
    columns = "start_minute", "end_minute", "line_count", "baskets"
    evening = ("91", "2230", "1"), ("91", "2300", "1"), ("91", "2330", "2")
    first_batch = make_checkouts(*evening, ("92", "30", "2"), ("92", "101", "3"))
    assert [
        trip[0] - midnight for trip in values(harness.deliver(first_batch), *columns)
    ] == [-90, 30, 61]

    harness.deliver(make_checkouts(("92", "0", None)))
    result = harness.deliver(make_checkouts(("91", "2200", "4")))
    assert values(result, *columns) == [
        (midnight - 120, midnight + 30, 6, 3),
        (midnight + 61, midnight + 61, 1, 1),
    ]


def test_high_volume_household_trips_are_independent_of_arrival_order(spark, home):
    rng = random.Random(5)
    checkouts = [(rng.randrange(3 * 1440), rng.randrange(6)) for _ in range(300)]
    expected = []
    for minute, basket in sorted(checkouts):
        if not expected or minute - expected[-1][-1][0] > trips.MAX_GAP_MINUTES:
            expected.append([])
        expected[-1].append((minute, basket))

    def make_line(upc: int, minute: int, basket: int) -> dict:
        day, minute_of_day = divmod(minute, 1440)
        time = f"{minute_of_day // 60}{minute_of_day % 60:02d}"
        return {
            "upc": str(upc),
            "day": str(day + 1),
            "time_of_transaction": time,
            "basket": str(basket),
        }

    rows = [make_line(upc, *checkout) for upc, checkout in enumerate(checkouts)]
    harness = StreamingHarness(home, trips.shopping_trips)
    for batch in (rows[:150], rows[150:297], rows[297:]):
        result = harness.deliver(raw_lines(spark, *batch))
    assert values(result, "start_minute", "end_minute", "line_count", "baskets") == [
        (trip[0][0], trip[-1][0], len(trip), len({basket for _, basket in trip}))
        for trip in expected
    ]


@pytest.mark.parametrize("define", [totals.household_profiles, trips.shopping_trips])
def test_rows_written_are_proportional_to_batch_size(spark, home, define):
    harness = StreamingHarness(home, partial(define, folder_bytes=0))
    harness.deliver(
        raw_lines(
            spark,
            *(
                {"household": str(n), "day": day}
                for n in range(100)
                for day in ("1", "9", "17")
            ),
        )
    )
    count_before = count_written_rows(home / "job")
    result = harness.deliver(
        raw_lines(spark, {"upc": "2", "day": "1"}, {"upc": "2", "day": "17"})
    )
    assert sum(values(result, "line_count")) == 302
    assert count_written_rows(home / "job") - count_before <= 6


def test_late_line_reads_entire_multi_day_trip_and_prunes_distant_partitions(
    spark, home, tmp_path
):
    harness = StreamingHarness(home, partial(trips.shopping_trips, folder_bytes=0))
    times = [f"{hour}{minute}" for hour in range(24) for minute in ("00", "30")]
    harness.deliver(
        raw_lines(
            spark,
            {"day": "50"},
            *({"day": d, "time_of_transaction": t} for d in "1234" for t in times),
        )
    )
    # Corrupt an unrelated day's partition so that any batch that reads it fails.
    (unrelated_file,) = tmp_path.glob("job/checkouts_by_day/*/from_day=49/*.parquet")
    unrelated_file.write_bytes(b"unreadable")

    result = harness.deliver(
        raw_lines(spark, {"day": "5", "time_of_transaction": "0"}, {"day": "90"})
    )
    assert values(result, "start_minute", "end_minute", "line_count")[0] == (
        0,
        4 * 1440,
        4 * 48 + 1,
    )
