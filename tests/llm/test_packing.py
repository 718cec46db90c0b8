import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.bin_plan import (
    BinGroup,
    best_fit_decreasing,
    fix_dominant_bins,
    plan_bins,
)
from tillhouse.llm.packing import pack_documents, assign_chunks_to_sequences

CAPACITY = 30
LENGTHS = st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=10)


def expand_plan(plan: list[BinGroup]) -> list[list[int]]:
    return [
        [n for n, per_bin in group.contents for _ in range(per_bin)]
        for group in plan
        for _ in range(group.count)
    ]


@cache
def fewest_bins(lengths: tuple[int, ...], loads: tuple[int, ...] = ()) -> int:
    if not lengths:
        return len(loads)
    choices = [
        (*loads[:n], load + lengths[0], *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    ]
    return min(
        fewest_bins(lengths[1:], tuple(sorted(choice)))
        for choice in choices
        if max(choice) <= CAPACITY
    )


def split_token_ids(ids: list[int], capacity: int) -> list[list[int]]:
    first_length = len(ids) % capacity or capacity
    return [ids[:first_length]] + [
        ids[start : start + capacity]
        for start in range(first_length, len(ids), capacity)
    ]


def count_filled_sequences(assigned_chunks: list, capacity: int) -> int:
    seq_lengths = defaultdict(int)
    for chunk in sorted(assigned_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


@settings(max_examples=600, deadline=None)
@given(LENGTHS)
def test_reduction_preserves_optimal_bin_count(lengths):
    fixed_groups, remaining = fix_dominant_bins(Counter(lengths), CAPACITY)
    bins = expand_plan(fixed_groups)
    assert Counter(sum(bins, [])) + remaining == Counter(lengths)
    assert all(sum(contents) <= CAPACITY for contents in bins)
    remaining_lengths, all_lengths = (
        tuple(sorted(items, reverse=True)) for items in (remaining.elements(), lengths)
    )
    assert len(bins) + fewest_bins(remaining_lengths) == fewest_bins(all_lengths)


def test_reduction_fixes_triples_and_outperforms_best_fit():
    assert expand_plan(fix_dominant_bins(Counter([12, 9, 8]), 30)[0]) == [[12, 9, 8]]
    items = Counter([13, 12, 9, 9, 9, 8])
    assert (
        len(expand_plan(plan_bins(items, 30))),
        len(expand_plan(best_fit_decreasing(items, 30))),
    ) == (2, 3)


@given(st.dictionaries(st.integers(1, CAPACITY), st.integers(1, 25)))
def test_histogram_best_fit_matches_per_item_best_fit(length_counts):
    loads = []
    for length in sorted(Counter(length_counts).elements(), reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert sorted(
        map(sum, expand_plan(best_fit_decreasing(length_counts, CAPACITY)))
    ) == sorted(loads)


@pytest.mark.parametrize("capacity", [1024, 32_768])
def test_plan_size_is_bounded_for_trillions_of_chunks(capacity):
    counts = dict(
        enumerate(np.random.default_rng(1).integers(1, 2 * 10**9, capacity).tolist(), 1)
    )
    plan = plan_bins(counts, capacity)
    assert sum(len(group.contents) for group in plan) < 9 * capacity
    assert sum(
        group.count * per_bin for group in plan for _, per_bin in group.contents
    ) == sum(counts.values())


def test_sequences_contain_all_chunks_of_edge_case_documents(
    odd_docs, vocabulary, tokenize, no_broadcast
):
    actual = Counter()
    sequences = pack_documents(odd_docs, vocabulary, end_id=2, capacity=100).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sequence.n_tokens <= 100
        actual.update(
            zip(
                sequence.doc_ids, map(tuple, np.split(ids, np.cumsum(sequence.lengths)))
            )
        )
    tokenized = [
        (doc_id, tokenize(text) + [2]) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert actual == Counter(
        (doc_id, tuple(chunk))
        for doc_id, ids in tokenized
        for chunk in split_token_ids(ids, 100)
    )


def test_assigns_all_duplicate_chunks_with_skewed_lengths(spark):
    chunks_df = with_conflicting_columns(
        table(spark, [(3,)] * 900 + [(7,)] * 100 + [(1,)] * 50, "length long")
    )
    assigned_chunks = assign_chunks_to_sequences(chunks_df, 10).collect()
    assert len(assigned_chunks) == 1050 and {
        chunk.rank for chunk in assigned_chunks
    } == {"extra"}
    assert count_filled_sequences(assigned_chunks, 10) == 100 + 267


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        assign_chunks_to_sequences(table(spark, [(5,), (length,)], "length long"), 10)


def test_empty_input_returns_no_sequences(no_docs, vocabulary):
    assert pack_documents(no_docs, vocabulary, end_id=2, capacity=100).collect() == []


def test_query_packs_sample_near_optimally(spark, small_data, tokenize):
    expected = Counter()
    for doc in queries.read_table(spark, small_data, "documents").collect():
        start = 0
        for chunk_index, chunk in enumerate(
            split_token_ids(tokenize(doc.text) + [2], 1024)
        ):
            expected[
                doc.doc_id,
                chunk_index,
                start,
                len(chunk),
                zlib.crc32(np.array(chunk, "<u4")),
            ] += 1
            start += len(chunk)
    packed_df = queries.packed_pieces(spark, small_data)
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == expected
    assert (
        count_filled_sequences(packed_df.collect(), 1024)
        <= 1.02 * sum(chunk[3] for chunk in expected) / 1024
    )
