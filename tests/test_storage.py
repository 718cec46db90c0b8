"""Tests for batch storage, table upserts, journals and scratch tables."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, lit, raise_error, when

from tests.rows import with_large_partitions, frame, count_written_rows, values
from tillhouse.operators.keys import DuplicateKeyError
from tillhouse.operators.sizes import fits_broadcast, input_bytes
from tillhouse.schemas import INT, TEXT, schema
from tillhouse.storage.batches import BatchFolder
from tillhouse.storage.journal import Journal
from tillhouse.storage.location import Location
from tillhouse.storage.scratch import materialize, staged, successive_tables
from tillhouse.storage.table import DAY_CYCLE, covered_days, list_unreferenced_folders
from tillhouse.storage.warehouse import Warehouse

NOTES_SCHEMA = schema(day=INT, note=TEXT)


@pytest.fixture
def notes(spark):
    return lambda *rows: frame(spark, "day int, note string", rows)


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame that raises on its last row, after earlier rows have been written."""
    note = when(col("id") == 7, raise_error("broken row")).otherwise("x")
    return spark.range(8, numPartitions=4).select(
        col("id").cast("int").alias("day"), note.alias("note")
    )


@pytest.fixture
def small_table(warehouse):
    return warehouse.gold("notes", NOTES_SCHEMA, ["day"], day="day")


@pytest.fixture
def large_table(small_table):
    """A table that is handled like one of many terabytes: a folder per day, each searched before it is rewritten."""
    return with_large_partitions(small_table)


@pytest.fixture(params=["small_table", "large_table"])
def table(request):
    return request.getfixturevalue(request.param)


def test_batch_ingestion_is_idempotent_and_preserves_earlier_batches(home, notes):
    bronze = BatchFolder(home, NOTES_SCHEMA)
    bronze.land(notes((1, "a"), (1, "a")), "001")
    files = set(bronze.read().inputFiles())
    bronze.land(notes((9, "again")), "001")
    bronze.land(notes((2, None)), "002")
    bronze.land(notes(), "003")

    assert bronze.batches() == ["001", "002"]
    assert values(bronze.read()) == [(1, "a", "001"), (1, "a", "001"), (2, None, "002")]
    assert files < set(bronze.read().inputFiles())
    assert all(path.endswith(".snappy.parquet") for path in files)


def test_failed_batch_leaves_no_partial_data(home, failing_rows):
    bronze = BatchFolder(home, NOTES_SCHEMA)
    with pytest.raises(PySparkException, match="broken row"):
        bronze.land(failing_rows, "001")
    assert bronze.batches() == []
    assert bronze.read().count() == 0


def test_upsert_replaces_all_rows_per_key_and_matches_null_keys(
    table, notes, warehouse
):
    table.upsert(notes((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    table.upsert(notes((1, "e"), (None, "f"), (None, "g"), (3, "h")))

    expected = [(None, "f"), (None, "g"), (1, "e"), (2, "c"), (3, "h")]
    assert values(table.read()) == values(warehouse.read_gold("notes")) == expected


def test_upsert_is_idempotent(table, notes):
    for _ in range(2):
        table.upsert(notes((1, "a"), (1, "b"), (40, "c")))
    assert values(table.read()) == [(1, "a"), (1, "b"), (40, "c")]


def test_upsert_rewrites_only_large_partitions_with_matching_keys(large_table, notes):
    large_table.upsert(notes((1, "a"), (1, "b"), (40, "c"), (80, "d")))
    version = large_table.snapshot().version
    large_table.upsert(
        notes((1, "a"), (40, "inserted"), (41, "inserted")), key=["day", "note"]
    )

    assert values(large_table.written_since(version), "day") == [1, 40, 41]
    assert covered_days(large_table.snapshot().folders_since(version)) == {1, 40, 41}
    assert values(large_table.read_days({1, 40}), "note") == ["a", "b", "c", "inserted"]
    unreferenced = [
        folder.rpartition("/")[2]
        for folder in list_unreferenced_folders(large_table.location)
    ]
    assert unreferenced == ["from_day=1", "list=rows"]


def test_upsert_defers_large_partition_rewrite_until_half_is_superseded(
    large_table, notes, warehouse
):
    table = replace(large_table, day=None)
    table.upsert(notes(*((day, "old") for day in [None, *range(9)])))
    (original,), reader = table.snapshot().folders, table.read()
    for _ in range(2):
        table.upsert(notes((None, "new"), (1, None)), delete_when=isnull("note"))
    table.upsert(notes((2, "new")))

    expected = [
        (None, "new"),
        (0, "old"),
        (2, "new"),
        *((day, "old") for day in range(3, 9)),
    ]
    assert values(table.read()) == values(warehouse.read_gold("notes")) == expected
    assert values(reader, "note") == ["old"] * 10
    assert (
        table.snapshot().folders[0].path == original.path
        and count_written_rows(table.location) < 20
    )

    table.upsert(notes((3, "old"), (4, "old")))
    assert values(table.read()) == values(warehouse.read_gold("notes")) == expected
    assert not [
        folder
        for folder in table.snapshot().folders
        if folder.superseded or folder.path == original.path
    ]


def test_partitions_span_fewer_days_as_table_grows(spark, small_table):
    df = materialize(
        spark.range(728).selectExpr(
            "CAST(id AS INT) AS day", "sha1(CAST(id AS STRING)) AS note"
        )
    )
    small_table.upsert(df)
    assert len(small_table.snapshot().folders) == 1

    resized_table = replace(small_table, folder_bytes=input_bytes(df) // 4)
    resized_table.upsert(df.filter("day = 5").withColumn("note", lit("corrected")))
    assert all(
        100 < len(folder.days) <= 182 for folder in resized_table.snapshot().folders
    )
    assert values(resized_table.read(), "day") == list(range(728))
    assert values(resized_table.read_days({5}).filter("day = 5"), "note") == [
        "corrected"
    ]


def test_out_of_range_days_are_partitioned_modulo_day_cycle(large_table, notes):
    days = [None, -(2**31), -1, 7, 7 + DAY_CYCLE, 2**31 - 1]
    for note in ("old", "new"):
        large_table.upsert(notes(*((day, note) for day in days)))
    assert values(large_table.read()) == [(day, "new") for day in days]
    assert covered_days(large_table.snapshot().folders) == {0, 7, DAY_CYCLE - 1}


def test_compaction_merges_small_files_and_preserves_rows(
    small_table, notes, warehouse
):
    for day in range(3):
        small_table.append(notes((day, "a")))
    version = small_table.snapshot().version
    small_table.compact()

    assert len(small_table.read().inputFiles()) == 1
    assert values(warehouse.read_gold("notes"), "day") == [0, 1, 2]
    assert small_table.written_since(version).isEmpty()


def test_upsert_can_delete_all_rows(table, notes, warehouse):
    table.upsert(notes((1, "a"), (40, "b")))
    table.upsert(notes((1, None), (40, "c"), (99, None)), delete_when=isnull("note"))
    assert values(table.read()) == [(40, "c")]

    table.upsert(notes((40, None)), delete_when=isnull("note"))
    assert table.read().count() == warehouse.read_gold("notes").count() == 0
    assert warehouse.read_gold("notes").dtypes == [("day", "int"), ("note", "string")]


def test_empty_upsert_and_append_are_noops(table, notes):
    table.upsert(notes())
    table.append(notes())
    assert table.snapshot().version == 0
    assert table.location.names() == []


def test_failed_upsert_is_not_committed(table, notes, failing_rows, warehouse):
    table.upsert(notes((1, "a")), notes={"load": 1})
    snapshot_before = table.snapshot()
    with pytest.raises(PySparkException, match="broken row"):
        table.upsert(failing_rows, notes={"load": 2})
    assert table.snapshot() == snapshot_before
    assert values(warehouse.read_gold("notes")) == [(1, "a")]


def test_unique_upsert_rejects_duplicate_source_keys(table, notes):
    table.upsert(notes((1, "a")))
    with pytest.raises(DuplicateKeyError, match="'day': 1, 'source_rows': 2"):
        table.upsert(notes((1, "b"), (1, "c")), unique=True)
    assert values(table.read()) == [(1, "a")]


def test_reads_use_snapshot_isolation(table, notes):
    table.upsert(notes((1, "old")))
    reader = table.read()
    table.upsert(notes((1, "new")))
    assert values(reader, "note") == ["old"]


def test_hidden_columns_are_stored_but_not_registered(table, notes, warehouse):
    replace(table, hidden=["note"]).upsert(notes((1, "a")))
    assert warehouse.read_gold("notes").columns == ["day"]
    assert values(table.read()) == [(1, "a")]


def test_upserts_are_visible_across_sessions_with_special_characters_in_path(
    spark, home, notes
):
    warehouse = Warehouse.open(
        spark, (home / "Jo's 100% shop").uri, "odd_path_silver", "odd_path_gold"
    )
    table = warehouse.gold("notes", NOTES_SCHEMA, ["day"])
    other_session = spark.newSession()
    for note in ("old", "new"):
        table.upsert(notes((1, note)))
        assert values(other_session.table(table.name)) == [(1, note)]
    assert fits_broadcast(other_session.table(table.name))


def test_export_fails_if_output_exists(warehouse, notes):
    assert values(warehouse.export("notes", notes((1, "a")))) == [(1, "a")]
    with pytest.raises(FileExistsError):
        warehouse.export("notes", notes((2, "b")))


def test_journal_rejects_conflicting_write(home):
    journal = Journal(home)
    assert (journal.version(), journal.load()) == (0, {})
    journal.save({"writer": "first"}, after=0)
    with pytest.raises(FileExistsError):
        journal.save({"writer": "second"}, after=0)
    assert (journal.version(), journal.load()) == (1, {"writer": "first"})


def test_journal_loads_latest_version(home):
    journal = Journal(home)
    for version in range(1, 20):
        journal.save({"number": version}, after=version - 1)
        assert (journal.version(), journal.load()) == (version, {"number": version})


def test_scratch_tables_are_written_to_checkpoint_dir(spark, notes):
    materialized = materialize(notes((1, "a")))
    root = Location(
        spark,
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir(),
    )
    assert values(materialized) == [(1, "a")]
    assert all(
        Location(spark, path).qualified().uri.startswith(root.qualified().uri)
        for path in materialized.inputFiles()
    )


def test_staged_table_is_deleted_on_exit(spark, notes):
    with staged(notes((1, "a"))) as df:
        files = [Location(spark, path) for path in df.inputFiles()]
        assert values(df) == [(1, "a")]
    assert files and not any(file.exists() for file in files)


def test_successive_tables_retains_only_latest_iteration(spark):
    df, files = spark.range(1), []
    with successive_tables() as checkpoint:
        for _ in range(3):
            df = checkpoint(df.selectExpr("id + 1 AS id"))
            files.append(Location(spark, df.inputFiles()[0]))
        assert values(df, "id") == [3]
        assert [file.exists() for file in files] == [False, False, True]
    assert not files[-1].exists()
