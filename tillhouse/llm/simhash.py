"""Detect near-duplicate documents with SimHash (Charikar 2002) and meet-in-the-middle matching.

Two fingerprints are within Hamming distance r if and only if some bit-flipped variant lies within
half that radius of both. Each distinct fingerprint therefore emits every variant in its half-radius
Hamming ball, and fingerprints that share a variant become candidate pairs.

The shuffle key is a variant's bucket (the `cell` column): the variant XOR-folded to fewer bits. XOR
folding is linear, so the 2,081 variants for distance 4 map to only a few dozen buckets. One row is
shuffled per fingerprint and bucket, and the receiving task expands it into variants. The bucket key
is widened based on the data until no bucket can exceed a fixed number of variants.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillhouse.llm.columns import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    sanitize_text,
)
from tillhouse.llm.tasks import concat_ranges
from tillhouse.operators.components import connected_components
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sizes import shuffle_partitions
from tillhouse.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
VARIANTS_PER_BUCKET = 2_000_000
FINGERPRINT_BITS = 64
_HASH_BATCH_SIZE = 1 << 15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` and `component_id` of each row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. `component_id`
    is the smallest `doc_id` in the connected component. Null, empty and blank texts have fingerprint
    zero and are matched normally. Duplicate rows are preserved. Rows with a null ID are matched but
    never supply the `component_id`. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    labelled_df = materialize(
        _with_component_labels(distinct_fingerprints, max_distance)
    )
    component_ids = labelled_df.groupBy("group").agg(
        F.min("first").alias("component_id")
    )
    fingerprint_components = lookup(labelled_df, component_ids, ["group"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, fingerprint_components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs` to one row per group from `near_duplicate_groups`, with columns unchanged.

    Keeps the row with the smallest ID, with nulls ordered last. If several rows in a group share
    that ID, including exact duplicates, only one is kept.
    """
    # Use a string join key: a struct key would be cast in the join, shuffling the texts a second time.
    row_key = concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64("text"))
    ).alias("identity")
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", row_key).alias(
        "claim"
    )
    fingerprints = docs.select(
        sort_key, simhash("text", shingle_words).alias("fingerprint")
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("claim").alias("claim"))
    )
    keys_to_keep = (
        _with_component_labels(distinct_fingerprints, max_distance)
        .groupBy("group")
        .agg(F.min("claim")["identity"].alias("identity"))
    )
    deduplicated_df = first_per_key(
        docs.select(*alias_passthrough_columns(docs), row_key),
        ["identity"],
        ["identity"],
    )
    return restore_passthrough_columns(
        deduplicated_df.join(keys_to_keep, "identity", "left_semi"), docs
    )


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text. Each bit is set if it is set in more than half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words`
    words is treated as a single shingle.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed_bits = b"".join(
            _fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed_bits, "<i8"))

    return compute_fingerprints(sanitize_text(text).cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_variants: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return (`node`, `neighbour`) edges with the same connected components as all pairs within `max_distance` bits.

    Args:
        fingerprints: Distinct `fingerprint` values. This DataFrame is scanned several times.
        max_bucket_variants: Maximum number of variants a task holds in memory at once.
    """
    flip_masks = _bit_flip_masks(ceil(max_distance / 2))
    bucket_bits = _choose_bucket_bits(
        fingerprints, max(1, max_bucket_variants // len(flip_masks))
    )
    flip_masks = flip_masks[
        np.argsort(_xor_fold(flip_masks, bucket_bits), kind="stable")
    ]
    folded_masks = _xor_fold(flip_masks, bucket_bits)

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        members = np.sort(bucket["fingerprint"].to_numpy()).view(np.uint64)
        bucket_deltas = _xor_fold(members, bucket_bits) ^ bucket[
            "cell"
        ].to_numpy().view(np.uint64)
        starts = np.searchsorted(folded_masks, bucket_deltas)
        counts = np.searchsorted(folded_masks, bucket_deltas, "right") - starts
        member_indices = np.repeat(np.arange(len(members)), counts)
        candidate_pairs = _colliding_pairs(
            members, member_indices, flip_masks[concat_ranges(starts, counts)]
        )
        within_distance = (
            np.bitwise_count(members[candidate_pairs[0]] ^ members[candidate_pairs[1]])
            <= max_distance
        )
        roots = members[
            _component_representatives(
                len(members), *candidate_pairs[:, within_distance]
            )
        ]
        is_non_root = roots != members
        return pa.table(
            {
                "node": members[is_non_root].view(np.int64),
                "neighbour": roots[is_non_root].view(np.int64),
            }
        )

    base_bucket = _xor_fold_column(col("fingerprint"), bucket_bits).alias("own_cell")
    bucket_delta = explode(lit(np.unique(folded_masks).view(np.int64))).alias("move")
    bucket_key = col("own_cell").bitwiseXOR(col("move")).alias("cell")
    bucketed_df = (
        fingerprints.select("fingerprint", base_bucket)
        .select("*", bucket_delta)
        .select("fingerprint", bucket_key)
    )
    return (
        bucketed_df.groupBy("cell")
        .applyInArrow(find_bucket_edges, "node long, neighbour long")
        .distinct()
    )


def _with_component_labels(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Add a `group` column that identifies each fingerprint's connected component."""
    edges = materialize(find_near_duplicate_edges(distinct_fingerprints, max_distance))
    components = connected_components(edges.union(edges.select("neighbour", "node")))
    labelled_df = lookup(
        distinct_fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    return labelled_df.select(
        *distinct_fingerprints.columns,
        coalesce("component", "fingerprint").alias("group"),
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    hashes = map(
        xxhash.xxh64_intdigest,
        _shingles(text.lower().split(), shingle_words),
        repeat(HASH_SEED),
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _shingles(words: list[bytes], length: int) -> Iterator[bytes]:
    return map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(min(length, len(words))))
        ),
    )


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return all bit masks with at most `radius` bits set."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    )
    return np.fromiter(
        (sum(1 << bit for bit in bits) for bits in bit_combinations), np.uint64
    )


def _xor_fold(values: np.ndarray, width: int) -> np.ndarray:
    folded = reduce(
        np.bitwise_xor,
        (values >> np.uint64(shift) for shift in range(0, FINGERPRINT_BITS, width)),
    )
    return folded & np.uint64((1 << width) - 1)


def _xor_fold_column(value: Column, width: int) -> Column:
    parts = (
        shiftrightunsigned(value, shift) for shift in range(0, FINGERPRINT_BITS, width)
    )
    folded = reduce(lambda left, right: left.bitwiseXOR(right), parts)
    return folded.bitwiseAND((1 << width) - 1) if width < FINGERPRINT_BITS else folded


def _choose_bucket_bits(fingerprints: DataFrame, max_bucket_size: int) -> int:
    """Choose a key width that gives each task several buckets and folds at most `max_bucket_size` fingerprints to any key.

    For a given flip mask, all variants in a bucket come from fingerprints with the same folded value, so this
    also bounds the variants per bucket. Dense near-duplicate clusters need more bits than the row count suggests.
    """
    min_buckets = max(
        4 * fingerprints.count() / max_bucket_size, 8 * shuffle_partitions(fingerprints)
    )
    for bucket_bits in range(ceil(log2(min_buckets)), FINGERPRINT_BITS, 4):
        bucket_sizes = fingerprints.groupBy(
            _xor_fold_column(col("fingerprint"), bucket_bits)
        ).count()
        if (bucket_sizes.agg(F.max("count")).first()[0] or 0) <= max_bucket_size:
            return bucket_bits
    return FINGERPRINT_BITS


def _colliding_pairs(
    members: np.ndarray, member_indices: np.ndarray, flip_masks: np.ndarray
) -> np.ndarray:
    """Return distinct index pairs of members that share a variant, pairing each with the member nearest that variant.

    If any member is within floor(max_distance / 2) bits of the variant, the nearest member is within `max_distance`
    of all members that share it. Every near-duplicate pair shares such a variant, so no other pairs are needed.
    """
    variants = members[member_indices] ^ flip_masks
    sort_order = np.argsort(variants)
    equals_next = np.diff(variants[sort_order]) == 0
    collision_indices = sort_order[
        np.append(equals_next, False) | np.append(False, equals_next)
    ]
    collision_indices = collision_indices[
        np.lexsort(
            (
                np.bitwise_count(flip_masks[collision_indices]),
                variants[collision_indices],
            )
        )
    ]
    _, group_starts, group_sizes = np.unique(
        variants[collision_indices], return_index=True, return_counts=True
    )
    nearest_indices = np.repeat(
        member_indices[collision_indices[group_starts]], group_sizes
    )
    return np.array(
        np.divmod(
            np.unique(
                member_indices[collision_indices] * len(members) + nearest_indices
            ),
            len(members),
        )
    )


def _component_representatives(
    n_members: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each member's component (union-find), so a bucket emits at most one edge per member."""
    parents = np.arange(n_members)
    while (
        (edge_roots := np.sort([parents[left], parents[right]], axis=0))[0]
        != edge_roots[1]
    ).any():
        np.minimum.at(parents, edge_roots[1], edge_roots[0])
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
    return parents
