"""Shared streaming components: the file source, three exactly-once sinks, and query lifecycle management."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.storage.location import Location, unique_name
from tillhouse.storage.table import FOLDER_BYTES, Table

# Late data is always accepted, so there is no watermark to evict state. RocksDB keeps that state
# on disk, and with changelog checkpointing each batch uploads only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system Hadoop writes its own checksums, and the default checkpoint file manager
# spawns a process for every rename, which accounts for a fifth of a small batch's run time.
MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
FILES_PER_BATCH = 1000

_stream_start_lock = Lock()


def read_inbox(
    inbox: Location, schema: StructType, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files under `inbox` and its subfolders as a stream."""
    # By default Spark silently skips a file that was written a week or more before the newest one it has seen.
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    return inbox.spark.readStream.schema(schema).options(**options).parquet(inbox.uri)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the user has not set, so that a starting stream inherits them."""
    with _stream_start_lock:
        unset = [name for name in settings if spark.conf.get(name, None) is None]
        for name in unset:
            spark.conf.set(name, settings[name])
        try:
            yield
        finally:
            for name in unset:
                spark.conf.unset(name)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query definition and its output table.

    Attributes:
        home: the base folder for the output table, checkpoint and state. A job that is recreated
            with the same folder resumes from the checkpoint.
        read: reads the current contents of the output table.
    """

    writer: DataStreamWriter
    home: Location
    read: Callable[[], DataFrame]

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start the stream with the given trigger, such as `processingTime="1 minute"`.

        The first start permanently fixes the number of state partitions. It is `spark.sql.shuffle.partitions`
        if the session sets that, and otherwise `state_partitions`, if given.
        """
        settings = dict(STATE_SETTINGS)
        if self.home.qualified().uri.startswith("file:"):
            settings |= MOUNTED_FOLDER_SETTINGS
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = self.writer.option(
            "checkpointLocation", (self.home / "checkpoint").uri
        ).trigger(**trigger)
        with _temporary_defaults(self.home.spark, settings):
            return writer.start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available files in micro-batches, then stop."""
        query = self.start(state_partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def build_append_job(
    stream_df: DataFrame, home: Location, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Build a job that appends to snappy Parquet. The sink's commit log makes batch replays idempotent."""
    table_uri = (home / "table").make_folder().uri
    writer = (
        stream_df.writeStream.format("parquet")
        .options(path=table_uri, compression="snappy")
        .partitionBy(*partition_by)
    )
    return StreamJob(
        writer,
        home,
        lambda: home.spark.read.schema(stream_df.schema).parquet(table_uri),
    )


def build_foreach_batch_job(
    stream_df: DataFrame,
    home: Location,
    mode: str,
    handler: Callable[[DataFrame, int], None],
    read: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that passes each batch and its ID to `handler`, which must be idempotent and evaluate it once."""

    def run_in_parent_session(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream's session disables adaptive query execution, and therefore skew handling.
        view = unique_name("batch")
        batch_df.createGlobalTempView(view)
        try:
            handler(
                home.spark.table(
                    f"{home.spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
                ),
                batch_id,
            )
        finally:
            home.spark.catalog.dropGlobalTempView(view)

    return StreamJob(
        stream_df.writeStream.outputMode(mode).foreachBatch(run_in_parent_session),
        home,
        read,
    )


def build_upsert_job(
    aggregated_df: DataFrame,
    home: Location,
    key: Sequence[str],
    day: str | None = None,
    delete_when: Column | None = None,
    folder_bytes: int = FOLDER_BYTES,
) -> StreamJob:
    """Build a job that materializes a streaming aggregate by upserting the groups that each batch changes."""
    table = Table(
        home / "table",
        aggregated_df.schema.toNullable(),
        key,
        day,
        folder_bytes=folder_bytes,
    )
    return build_foreach_batch_job(
        aggregated_df,
        home,
        "update",
        lambda batch_df, _: table.upsert(batch_df, delete_when=delete_when),
        table.read,
    )
