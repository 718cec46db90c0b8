"""Tokenized corpus storage with random access to individual documents.

Corpus directory layout:

* `frames/`: shard files in the Zstandard seekable format. Each document is one frame of little-endian
  uint32 token IDs. File names sort in document order.
* `documents/`: Parquet index mapping each `doc_id` to its `shard` and `frame`.
* `shards/`: Parquet table with the starting token offset of each shard.

Each task attempt writes uniquely named shards, and Spark commits the index rows of only one
attempt, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from tillhouse.llm.columns import input_partition_id, sanitize_text
from tillhouse.llm.seekable import FrameReader, FrameWriter
from tillhouse.llm.tasks import SLICE_BYTES, slice_batches
from tillhouse.llm.tokenizing import TOKEN_DTYPE, Encoder, broadcast_encoder
from tillhouse.operators.keys import semi_join
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sizes import shuffle_partitions
from tillhouse.storage.location import Location

SHARD_BYTES = 256 << 20
COMPRESSION_LEVEL = 1

_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.string(),
        "frame": pa.int32(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token IDs to `folder` in ascending `doc_id` order.

    Each text is stored as one frame regardless of length; a null or empty text is stored as just
    `end_id`. Rows are not deduplicated: those with the same ID are ordered by the CRC-32 of their text,
    which also spreads a hot key across tasks. Null IDs sort first and other columns are ignored. Empty
    input produces a corpus with no shards.

    Args:
        folder: a nonexistent or empty directory accessible to both Spark and PyArrow on every executor.
        shard_bytes: size threshold at which the writer rolls over to a new shard.
    """
    spark = docs.sparkSession
    corpus_dir = Location(spark, folder).qualified()
    if corpus_dir.names():
        raise FileExistsError(f"{corpus_dir.uri} is not empty")
    frames_uri = (corpus_dir / "frames").make_folder().uri
    write_partition = partial(
        _write_shards,
        frames_uri,
        broadcast_encoder(spark, tokenizer_path, end_id),
        shard_bytes,
    )
    (
        docs.select(
            col("doc_id").cast("long"),
            sanitize_text("text").alias("text"),
            input_partition_id(),
        )
        .withColumn("checksum", crc32("text"))
        .repartitionByRange(shuffle_partitions(docs), "doc_id", "checksum", "split")
        .sortWithinPartitions("doc_id", "checksum", "text")
        .mapInArrow(
            write_partition, "doc_id long, shard string, frame int, n_tokens long"
        )
        .write.parquet((corpus_dir / "documents").uri)
    )
    shard_sizes = (
        spark.read.parquet((corpus_dir / "documents").uri)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    # An unpartitioned window is safe here: there is only one small row per shard file.
    token_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", token_offset.alias("shard_start")).write.parquet(
        (corpus_dir / "shards").uri
    )


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read the documents whose `doc_id` is in `doc_ids`, or all documents if it is omitted.

    Only the requested frames are read. Unknown IDs are ignored and requested IDs are deduplicated.
    A frame checksum mismatch fails the job with `CorruptFileError`.

    Returns:
        `doc_id`; `start`, the document's token offset in the corpus; and `ids`, its token IDs as
        little-endian uint32 values.
    """
    corpus_dir = Location(spark, folder).qualified()
    index = spark.read.parquet((corpus_dir / "documents").uri).drop("n_tokens")
    if doc_ids is not None:
        index = semi_join(index, doc_ids.select("doc_id").distinct(), ["doc_id"])
    return (
        lookup(index, spark.read.parquet((corpus_dir / "shards").uri), ["shard"])
        .repartitionByRange(shuffle_partitions(index), "shard", "frame")
        .sortWithinPartitions("shard", "frame")
        .mapInArrow(
            partial(_read_frames, (corpus_dir / "frames").uri),
            "doc_id long, start long, ids binary",
        )
    )


def _write_shards(
    folder: str,
    encoder: Callable[[], Encoder],
    shard_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    documents = _encode_documents(batches, encoder())
    for shard_number, first_doc in enumerate(documents):
        shard = f"shard-{TaskContext.get().partitionId():08d}-{shard_number:06d}-{uuid.uuid4().hex[:12]}.zst"
        index_rows = []
        with fs.open_output_stream(
            f"{path}/{shard}", compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            writer = FrameWriter(stream, COMPRESSION_LEVEL)
            for doc_id, ids in chain([first_doc], documents):
                frame = writer.add(ids.tobytes())
                index_rows.append(
                    {
                        "doc_id": doc_id,
                        "shard": shard,
                        "frame": frame,
                        "n_tokens": len(ids),
                    }
                )
                if stream.tell() >= shard_bytes:
                    break
            writer.finish()
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        for doc_id, start, stop in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            yield doc_id, ids[start:stop]


def _read_frames(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    documents, buffered_bytes = [], 0
    for shard, entries in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches), itemgetter("shard")
    ):
        with fs.open_input_file(f"{path}/{shard}") as file:
            reader = FrameReader(file, shard)
            for entry in entries:
                ids = reader.read(entry["frame"])
                start = (
                    entry["shard_start"]
                    + int(reader.content_bounds[entry["frame"]]) // TOKEN_DTYPE.itemsize
                )
                documents.append(
                    {"doc_id": entry["doc_id"], "start": start, "ids": ids}
                )
                buffered_bytes += len(ids)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(documents, _DOCUMENTS_SCHEMA)
                    documents, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(documents, _DOCUMENTS_SCHEMA)
