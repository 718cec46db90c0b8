"""Atomic upserts on plain Parquet.

Parquet has no MERGE, and overwriting a folder exposes readers to partial data. So an upsert appends
new folders and commits by saving a snapshot that lists the folders that now make up the table.
Each folder covers a range of days, which narrows as the table grows, and an upsert scans only the
folders that overlap its rows. Rows replaced in a large folder are recorded as position deletes,
which readers anti-join, so write volume scales with the size of the load rather than the table.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    concat,
    count,
    expr,
    floor,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.calendar import LAST_DAY
from tillhouse.functions.measures import sum_columns
from tillhouse.operators.keys import semi_join, anti_join, require_unique
from tillhouse.operators.sieve import bloom_prefilter
from tillhouse.operators.sizes import fits_broadcast, input_bytes, is_known_empty
from tillhouse.storage.catalog import (
    ROW_POSITION_EXPRS,
    POSITION_DELETE_SCHEMA,
    register_folders,
)
from tillhouse.storage.journal import Journal
from tillhouse.storage.location import Location

FOLDER_BYTES = 2**30
# An upsert rewrites folders below this fraction of the target size without first scanning them for
# matching keys. That saves a join and keeps small files from accumulating.
SMALL_FOLDER_RATIO = 1 / 8
# An upsert that is known to be insert-only leaves up to this many small folders uncompacted.
MAX_SMALL_FOLDERS = 8
# A large folder is rewritten only once this fraction of its rows has been superseded.
MAX_SUPERSEDED_RATIO = 1 / 2
# If the calendar spans at most this many partitions, each task writes its own file per partition, without a shuffle.
MAX_FILES_PER_TASK = 32

# Day numbers wrap around after eleven years, so invalid values cannot create unbounded partitions.
DAY_CYCLE = 4096

VERSIONS_FOLDER = "_versions"
_DELETES_PREFIX = "deletes_"


@dataclass(frozen=True)
class Folder:
    """An immutable set of Parquet files that were written together.

    Attributes:
        version: the table version that added the newest row in this folder.
        superseded: the number of superseded rows in this folder, by position delete path.
    """

    path: str
    first_day: int
    last_day: int
    size: int
    version: int = 0
    superseded: Mapping[str, int] = field(default_factory=dict, hash=False)

    @property
    def days(self) -> range:
        """The range of partition days that this folder covers."""
        return range(self.first_day, self.last_day + 1)

    def is_worn(self, row_count: int) -> bool:
        """Return whether enough of the folder's `row_count` rows are superseded to justify a rewrite."""
        return sum(self.superseded.values()) >= MAX_SUPERSEDED_RATIO * row_count


@dataclass(frozen=True)
class Snapshot:
    """One version of a table, with the writer's commit metadata in `notes`. Version 0 is the empty table."""

    version: int
    folders: list[Folder]
    notes: dict

    @classmethod
    def current(cls, location: Location) -> Snapshot:
        """Load the latest snapshot of the table at `location`."""
        journal = Journal(location / VERSIONS_FOLDER)
        version = journal.version()
        manifest = journal.load(version)
        return cls(
            version,
            [Folder(**folder) for folder in manifest.get("folders", [])],
            manifest.get("notes", {}),
        )

    def folders_since(self, version: int) -> list[Folder]:
        """Return the folders that may contain rows inserted or updated after `version`."""
        return [folder for folder in self.folders if folder.version > version]

    def folders_of(self, days: set[int]) -> list[Folder]:
        """Return the folders that may contain rows for the given partition days."""
        return [folder for folder in self.folders if not days.isdisjoint(folder.days)]


def covered_days(folders: Iterable[Folder]) -> set[int]:
    """Return all partition days covered by `folders`."""
    return {day for folder in folders for day in folder.days}


def list_unreferenced_folders(location: Location) -> list[str]:
    """List the folders that the current snapshot does not reference; they can be deleted when no job is running."""
    referenced = {
        path
        for folder in Snapshot.current(location).folders
        for path in (folder.path, *folder.superseded)
    }
    all_paths = (
        f"{write_dir}/{part}"
        for write_dir in location.names()
        for part in (location / write_dir).names()
    )
    return [(location / path).uri for path in all_paths if path not in referenced]


def _count_rows_per_folder(positions: DataFrame) -> dict[str, Row]:
    """Return each folder's number of positions (`rows`) and the row count lower bound they imply (`at_least`)."""
    files = positions.groupBy("_file").agg(
        count("*").alias("rows"), (F.max("_row") + 1).alias("at_least")
    )
    folders = files.groupBy(substring_index("_file", "/", 2).alias("path")).agg(
        *sum_columns("rows", "at_least")
    )
    return {folder.path: folder for folder in folders.collect()}


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table that supports one writer at a time.

    Attributes:
        key: the columns on which upserts match rows, using null-safe equality.
        day: a SQL expression for a row's partition day. Rows with the same key must have the same day.
        name: the catalog name under which the table is registered, if any.
        hidden: internal columns that are not exposed through the catalog.
        folder_bytes: the target folder size. Writes are partitioned into day ranges holding about this much data.
        growth: the approximate ratio of the rows' stored size in this table to their size in the source table.
        compression: the Parquet codec. Defaults to the session's.
        order: the columns by which the rows of each file are sorted.
        rising: numeric columns that change little from row to row. They are delta-encoded.
    """

    location: Location
    schema: StructType
    key: Sequence[str]
    day: str | None = None
    name: str | None = None
    hidden: Sequence[str] = ()
    folder_bytes: int = FOLDER_BYTES
    growth: int = 1
    compression: str | None = None
    order: Sequence[str] = ()
    rising: Sequence[str] = ()

    def filing_day(self) -> Column:
        """Return a row's partition day: its day modulo `DAY_CYCLE`, or 0 if null."""
        return expr(f"pmod(coalesce({self.day or 0}, 0), {DAY_CYCLE})")

    def snapshot(self) -> Snapshot:
        """Load the current snapshot."""
        return Snapshot.current(self.location)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        return self.read_folders(self.snapshot().folders)

    def read_with_replaced(self) -> DataFrame:
        """Read without applying position deletes, which avoids a join. Superseded rows are always a minority."""
        return self._files(
            (folder.path for folder in self.snapshot().folders), self.schema
        )

    def read_days(self, days: set[int]) -> DataFrame:
        """Read the folders that cover the given partition days. The result may include other days."""
        return self.read_folders(self.snapshot().folders_of(days))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the folders that cover the partition days of `df`, which include every row that can match its keys."""
        return self.read_days(
            {day for (day,) in df.select(self.filing_day()).distinct().collect()}
        )

    def written_since(self, version: int) -> DataFrame:
        """Read the rows inserted or updated after `version`, plus any older rows compacted into the same folders."""
        return self.read_folders(self.snapshot().folders_since(version))

    def read_folders(self, folders: Collection[Folder]) -> DataFrame:
        """Read the given committed or staged folders, applying position deletes."""
        df = self._files(
            (folder.path for folder in folders if not folder.superseded), self.schema
        )
        if folders_with_deletes := [folder for folder in folders if folder.superseded]:
            return df.union(
                self._placed_rows(folders_with_deletes).select(self.schema.names)
            )
        return df

    def shared_days(self, df: DataFrame, folders: Collection[Folder]) -> list[int]:
        """Return a superset of the partition days present in both `df` and `folders`.

        The scan is filtered to the day range of `df`, so that Parquet can skip the files outside it.
        """
        day = expr(self.day)
        min_day, max_day, has_null_day = df.agg(
            F.min(day), F.max(day), bool_or(day.isNull())
        ).first()
        in_range = day.between(min_day, max_day)
        existing_df = self.read_folders(folders).filter(
            (in_range | day.isNull()) if has_null_day else in_range
        )
        return [
            partition_day
            for (partition_day,) in existing_df.select(self.filing_day())
            .distinct()
            .collect()
        ]

    def on_stored_days(
        self, df: DataFrame, folders: Collection[Folder], days: list[int] | None = None
    ) -> DataFrame:
        """Filter `df` to a superset of the rows whose keys exist in `folders`.

        A load mostly contains new days, which cannot match existing rows and so can skip the shuffle.
        Pass the result of `shared_days` as `days` if it has already been computed.
        """
        if not folders:
            return df.limit(0)
        if self.day is None or fits_broadcast(df):
            return df
        return df.filter(
            self.filing_day().isin(
                self.shared_days(df, folders) if days is None else days
            )
        )

    def append(self, df: DataFrame, notes: dict | None = None) -> None:
        """Append `df` without checking for existing keys."""
        snapshot = self.snapshot()
        self._publish(snapshot, snapshot.folders, self.prepare(df), notes)

    def overwrite(self, df: DataFrame, notes: dict | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._publish(self.snapshot(), [], self.prepare(df), notes)

    def upsert(
        self, df: DataFrame, *, delete_when: Column | None = None, **options
    ) -> None:
        """Replace all existing rows that match a key in `df`, and insert the rows with new keys.

        Combines `prepare` and `commit`, and accepts the options of both.
        """
        self.commit(self.prepare(df, delete_when=delete_when), **options)

    def prepare(
        self, df: DataFrame, *, delete_when: Column | None = None
    ) -> list[Folder]:
        """Stage `df` in folders that are not yet visible to readers, evaluating it exactly once.

        Rows matching `delete_when` are tombstones: on commit they delete their key and are not inserted.
        """
        span_days = self._days_per_folder(df)
        first_day = (
            floor(self.filing_day() / span_days) * span_days
            if span_days < DAY_CYCLE
            else lit(0)
        )
        prefix = (
            lit("")
            if delete_when is None
            else when(delete_when, _DELETES_PREFIX).otherwise("")
        )
        output_df = df.select(
            *self.schema.names,
            concat(prefix, first_day.cast("string")).alias("from_day"),
        )
        if span_days * MAX_FILES_PER_TASK < LAST_DAY:
            # Rebalance to limit the files per folder and split skewed days across several tasks.
            output_df = output_df.hint("rebalance", "from_day")
        if self.order:
            # Spark discards a sort order that does not start with the partition column.
            output_df = output_df.sortWithinPartitions("from_day", *self.order)
        writer = output_df.write.options(**self._encodings())
        with self.location.working_folder("rows", keep_if_filled=True) as staging:
            writer.parquet(
                staging.uri,
                mode="append",
                partitionBy="from_day",
                compression=self.compression,
            )
            first_days = {
                name: int(name.removeprefix("from_day=").removeprefix(_DELETES_PREFIX))
                for name in staging.names()
            }
        return [
            Folder(
                f"{staging.name}/{name}",
                start,
                start + span_days - 1,
                (staging / name).size(),
            )
            for name, start in first_days.items()
        ]

    def commit(
        self,
        staged: list[Folder],
        *,
        key: Sequence[str] | None = None,
        replacing: DataFrame | None = None,
        corrections: tuple[list[Folder], Sequence[str]] | None = None,
        unique: bool = False,
        notes: dict | None = None,
    ) -> None:
        """Commit the staged folders, replacing existing rows that have the same key.

        Args:
            key: a finer-grained key than the table's, to replace only some of the rows for a table key.
            replacing: the staged keys that may already exist, if the caller has narrowed them down.
            corrections: staged updates to existing rows, and their merge key, to apply in the same commit.
            unique: fail without changing the table if the staged rows contain duplicate keys.
            notes: metadata to commit atomically with the rows, such as which input has been consumed.
        """
        key = list(key or self.key)
        snapshot = self.snapshot()
        if unique:
            require_unique(
                self.read_folders(staged),
                key,
                f"the upsert into {self.name or self.location.uri}",
            )
        correction_folders, correction_key = corrections or ([], key)
        added = staged + correction_folders
        retained = snapshot.folders
        if overlapping := snapshot.folders_of(covered_days(added)):
            if replacing is None:
                replacing = self.on_stored_days(self.read_folders(staged), overlapping)
            key_dfs = replacing.select(*key), self.read_folders(
                correction_folders
            ).select(*correction_key)
            retained = self._without_claimed(
                retained,
                overlapping,
                [keys for keys in key_dfs if not is_known_empty(keys)],
            )
        self._publish(
            snapshot,
            retained,
            [folder for folder in added if _DELETES_PREFIX not in folder.path],
            notes,
        )

    def compact(self) -> None:
        """Compact the small folders left by frequent small writes, without changing the data."""
        snapshot = self.snapshot()
        small = [folder for folder in snapshot.folders if self._is_small(folder)]
        if len(small) > 1:
            self._publish(
                snapshot,
                self._rewrite(
                    snapshot.folders, small, self.read_folders(small).hint("rebalance")
                ),
                [],
            )

    def register(self) -> None:
        """Register the current snapshot in the catalog, if the table has a name."""
        if self.name is not None:
            folders = {
                folder.path: folder.superseded.keys()
                for folder in self.snapshot().folders
            }
            register_folders(
                self.name, self.location, self.schema, folders, self.hidden
            )

    def _encodings(self) -> dict[str, str]:
        """Return writer options to delta-encode the `rising` columns, which needs Parquet v2 and no dictionary."""
        if not self.rising:
            return {}
        return {
            "parquet.writer.version": "v2",
            **{f"parquet.enable.dictionary#{col}": "false" for col in self.rising},
        }

    def _is_small(self, folder: Folder) -> bool:
        return folder.size < self.folder_bytes * SMALL_FOLDER_RATIO

    def _days_per_folder(self, df: DataFrame) -> int:
        if self.day is None:
            return DAY_CYCLE
        size = max(
            self.growth * input_bytes(df),
            sum(folder.size for folder in self.snapshot().folders),
        )
        return (
            DAY_CYCLE
            if size <= self.folder_bytes
            else max(LAST_DAY * self.folder_bytes // size, 1)
        )

    def _is_outgrown(self, folder: Folder) -> bool:
        """Return whether a folder covering all days exceeds the target size and should be split by day range."""
        return (
            self.day is not None
            and len(folder.days) == DAY_CYCLE
            and folder.size > self.folder_bytes
        )

    def _without_claimed(
        self, folders: list[Folder], overlapping: list[Folder], key_dfs: list[DataFrame]
    ) -> list[Folder]:
        """Return `folders` with the rows matching `key_dfs` deleted. All matches must be in `overlapping`."""
        to_rewrite = {folder for folder in overlapping if self._is_outgrown(folder)}
        small = [folder for folder in overlapping if self._is_small(folder)]
        if key_dfs or len(small) > MAX_SMALL_FOLDERS:
            to_rewrite.update(small)
        large = [folder for folder in overlapping if folder not in to_rewrite]
        if key_dfs and large:
            updated, over_threshold = self._list_superseded(large, key_dfs)
            folders = [updated.get(folder.path, folder) for folder in folders]
            to_rewrite.update(over_threshold)
        if not to_rewrite:
            return folders
        remaining_df = reduce(
            lambda df, keys: anti_join(df, keys, keys.columns),
            key_dfs,
            self.read_folders(to_rewrite),
        )
        return self._rewrite(folders, to_rewrite, remaining_df)

    def _list_superseded(
        self, folders: list[Folder], key_dfs: list[DataFrame]
    ) -> tuple[dict[str, Folder], set[Folder]]:
        """Write position deletes for matching rows. Return the updated folders by path, and those needing a rewrite."""
        existing_df = self._placed_rows(folders)
        matches = (
            semi_join(
                bloom_prefilter(existing_df, keys, keys.columns), keys, keys.columns
            )
            for keys in key_dfs
        )
        matched_df = reduce(DataFrame.union, matches)
        with self.location.working_folder("superseded", keep_if_filled=True) as staging:
            deletes_df = matched_df.select(
                *POSITION_DELETE_SCHEMA.names, lit("rows").alias("list")
            ).distinct()
            deletes_df.write.parquet(staging.uri, mode="append", partitionBy="list")
            delete_paths = [f"{staging.name}/{name}" for name in staging.names()]
        delete_counts = _count_rows_per_folder(
            self._files(delete_paths, POSITION_DELETE_SCHEMA)
        )
        updated = {
            folder.path: replace(
                folder,
                superseded={
                    **folder.superseded,
                    delete_paths[0]: delete_counts[folder.path].rows,
                },
            )
            for folder in folders
            if folder.path in delete_counts
        }
        # The row count lower bound from the position deletes usually rules out a rewrite, avoiding a full count.
        candidates = [
            path
            for path, folder in updated.items()
            if folder.is_worn(delete_counts[path].at_least)
        ]
        row_counts = (
            _count_rows_per_folder(
                self._files(candidates, self.schema).selectExpr(*ROW_POSITION_EXPRS)
            )
            if candidates
            else {}
        )
        return updated, {
            updated[path]
            for path, counts in row_counts.items()
            if updated[path].is_worn(counts.rows)
        }

    def _rewrite(
        self, folders: list[Folder], to_rewrite: Collection[Folder], df: DataFrame
    ) -> list[Folder]:
        """Return `folders` with `to_rewrite` replaced by `df`, reusing their latest version so it is not seen as new."""
        to_rewrite, version = set(to_rewrite), max(
            folder.version for folder in to_rewrite
        )
        untouched = [folder for folder in folders if folder not in to_rewrite]
        return untouched + [
            replace(folder, version=version)
            for folder in replace(self, growth=1).prepare(df)
        ]

    def _placed_rows(self, folders: list[Folder]) -> DataFrame:
        """Read `folders` with file and row position columns, applying position deletes."""
        df = self._files((folder.path for folder in folders), self.schema).selectExpr(
            "*", *ROW_POSITION_EXPRS
        )
        delete_paths = {path for folder in folders for path in folder.superseded}
        return (
            df.join(
                self._files(delete_paths, POSITION_DELETE_SCHEMA),
                POSITION_DELETE_SCHEMA.names,
                "left_anti",
            )
            if delete_paths
            else df
        )

    def _files(self, paths: Iterable[str], schema: StructType) -> DataFrame:
        spark = self.location.spark
        if uris := [(self.location / path).uri for path in paths]:
            return spark.read.schema(schema).parquet(*uris)
        return spark.sql("SELECT 1 WHERE false").to(schema)

    def _publish(
        self,
        snapshot: Snapshot,
        retained: list[Folder],
        added: list[Folder],
        notes: dict | None = None,
    ) -> None:
        folders = retained + [
            replace(folder, version=snapshot.version + 1) for folder in added
        ]
        notes = snapshot.notes if notes is None else notes
        if (folders, notes) != (snapshot.folders, snapshot.notes):
            manifest = {"folders": list(map(asdict, folders)), "notes": notes}
            Journal(self.location / VERSIONS_FOLDER).save(
                manifest, after=snapshot.version
            )
        self.register()
