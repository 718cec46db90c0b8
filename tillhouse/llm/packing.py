"""Pack documents into fixed-length training sequences, splitting only documents that are too long.

Bin packing is solved globally rather than per partition. Spark counts the chunks of each length,
`bin_plan` plans the sequences from that histogram, and each chunk is then assigned a position
based on its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.bin_plan import BinGroup, plan_bins
from tillhouse.llm.columns import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    sanitize_text,
)
from tillhouse.llm.tasks import lengths_to_offsets, concat_ranges, slice_batches
from tillhouse.llm.tokenizing import TOKEN_DTYPE, Encoder, broadcast_encoder
from tillhouse.storage.scratch import materialize

_SLOTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("length", "low", "high", "each", "first_sequence", "first_offset"), pa.int64()
    )
)
_GROUPS_SCHEMA = pa.schema(dict.fromkeys(("length", "groups"), pa.int64()))


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into chunks of at most `capacity` tokens.

    Every chunk after a document's first has exactly `capacity` tokens. Null or empty text yields only
    `end_id`. Each row is a separate document, even if its ID is null or duplicated. Other columns are ignored.

    Returns:
        One row per chunk with `doc_id`, `piece` (zero-based chunk index), `start` (token offset within
        the document), `length` and `ids` (token IDs as little-endian uint32).
    """
    chunk_fn = partial(
        _chunk_batches,
        broadcast_encoder(docs.sparkSession, tokenizer_path, end_id),
        capacity,
    )
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(
        chunk_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, using as few sequences as the plan allows.

    Both are zero-based, have no gaps, and overwrite columns with those names. Duplicate rows each get their
    own position; ties between equal-length chunks are broken arbitrarily. Empty input produces empty output.

    Raises:
        ValueError: If any `length` is null or not between 1 and `capacity`.
    """
    materialized_df = materialize(
        chunks.select(
            *alias_passthrough_columns(chunks), col("length").cast("long"), _row_id()
        )
    )
    return restore_passthrough_columns(
        _with_sequence_positions(materialized_df, capacity),
        chunks,
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Pack `docs` into training sequences. See `tokenize_and_chunk` and `assign_chunks_to_sequences`.

    A full-length chunk is already a complete sequence, so only shorter chunks are shuffled.

    Returns:
        One row per sequence with a unique `sequence_id`, `n_tokens`, `doc_ids` and `lengths` in chunk order, and `ids`.
    """
    chunks = materialize(
        tokenize_and_chunk(docs, tokenizer_path, end_id, capacity).select(
            "*", _row_id()
        )
    )
    is_full = col("length") == capacity
    full_sequences = chunks.filter(is_full).select(
        2 * col("serial") + 1, "length", array("doc_id"), array("length"), "ids"
    )
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        _with_sequence_positions(chunks.filter(~is_full), capacity)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .select(
            (2 * col("sequence_id")).alias("sequence_id"),
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
        .union(full_sequences)
    )


def _row_id() -> Column:
    """Return a unique row ID column. The IDs are stable only after materialization."""
    return monotonically_increasing_id().alias("serial")


def _with_sequence_positions(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to materialized chunks that have `length` and `serial` columns."""
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )

    # The sizes of the histogram and the slot table are bounded by the capacity, regardless of the number of chunks.
    slots = chunks.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            list(_iter_slots(plan_bins(length_counts, capacity))), _SLOTS_SCHEMA
        )
    )
    rank_in_slot = col("rank") - col("low")
    return (
        _rank_within_length(chunks, length_counts)
        .join(broadcast(slots), "length")
        .filter(col("rank").between(col("low"), col("high")))
        .withColumn(
            "sequence_id",
            col("first_sequence") + call_function("div", rank_in_slot, col("each")),
        )
        .withColumn(
            "offset", col("first_offset") + rank_in_slot % col("each") * col("length")
        )
    )


def _chunk_batches(
    encoder: Callable[[], Encoder], capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        token_ids, doc_offsets = encoder().encode(batch["text"])
        doc_lengths = np.diff(doc_offsets)
        chunk_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_ends = (
            doc_lengths[doc_indices]
            - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
        )
        chunk_lengths = np.minimum(chunk_ends, capacity)
        byte_offsets = (
            lengths_to_offsets(chunk_lengths) * TOKEN_DTYPE.itemsize
        ).astype(np.int32)
        chunk_tokens = pa.Array.from_buffers(
            pa.binary(),
            len(chunk_indices),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
        )
        columns = [
            batch["doc_id"].take(doc_indices),
            chunk_indices.astype(np.int32),
            chunk_ends - chunk_lengths,
            chunk_lengths,
            chunk_tokens,
        ]
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _rank_within_length(chunks: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Add each chunk's zero-based `rank` among chunks of the same length.

    Lengths can be heavily skewed, so the n chunks of each length are salted into about sqrt(n) groups.
    Each group is ranked separately, then offset by the cumulative count of the preceding groups.
    """
    groups_per_length = [
        {"length": length, "groups": isqrt(count)}
        for length, count in length_counts.items()
    ]
    groups_per_length = chunks.sparkSession.createDataFrame(
        pa.Table.from_pylist(groups_per_length, _GROUPS_SCHEMA)
    )
    salted_df = chunks.join(broadcast(groups_per_length), "length").withColumn(
        "group", pmod(xxhash64("serial"), "groups")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    group_offsets = (
        salted_df.groupBy("length", "group")
        .count()
        .select("length", "group", preceding_count.alias("before"))
    )
    rank_in_group = (
        row_number().over(Window.partitionBy("length", "group").orderBy("serial")) - 1
    )
    ranked_df = salted_df.withColumn("within", rank_in_group).join(
        group_offsets, ["length", "group"]
    )
    return ranked_df.withColumn("rank", col("before") + col("within"))


def _iter_slots(plan: list[BinGroup]) -> Iterator[dict[str, int]]:
    """Yield slots that map same-length chunks ranked `low` to `high` to consecutive sequences, `each` per sequence."""
    assigned_counts, sequence_id = Counter(), 0
    for bin_group in plan:
        offset = 0
        for length, chunks_per_bin in bin_group.contents:
            first_rank = assigned_counts[length]
            assigned_counts[length] += bin_group.count * chunks_per_bin
            yield dict(
                zip(
                    _SLOTS_SCHEMA.names,
                    (
                        length,
                        first_rank,
                        assigned_counts[length] - 1,
                        chunks_per_bin,
                        sequence_id,
                        offset,
                    ),
                )
            )
            offset += chunks_per_bin * length
        sequence_id += bin_group.count
