import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, prose, table
from tillhouse.llm import queries
from tillhouse.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def all_close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    ]


def reference_groups(docs) -> Counter:
    fingerprints = [
        (doc[0], to_signed_int64(reference_fingerprint(doc[1]))) for doc in docs
    ]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    components = reference_components(distinct, all_close_pairs(distinct, 4))
    return Counter(
        (
            doc_id,
            fp,
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in components[fp] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "cell_variants"),
    [(0, 10), (3, 2_000_000), (4, 2_000_000), (4, 20_000)],
)
def test_connected_components_match_brute_force(spark, distance, cell_variants):
    rng, hashes = random.Random(distance), set()
    for steps, max_flips, chained in [
        (60, 3, False),
        (25, 4, True),
        (25, 5, True),
        (25, 3, True),
        (25, 6, False),
    ]:
        centre = rng.getrandbits(64)
        for _ in range(steps):
            flipped_bits = rng.sample(
                range(64), max_flips if chained else rng.randint(0, max_flips)
            )
            variant = centre ^ sum(1 << bit for bit in flipped_bits)
            hashes.add(to_signed_int64(variant))
            centre = variant if chained else centre
    edges = find_near_duplicate_edges(
        table(spark, zip(hashes), "fingerprint long"), distance, cell_variants
    ).collect()
    assert reference_components(hashes, edges) == reference_components(
        hashes, all_close_pairs(hashes, distance)
    )


def test_groups_match_reference_with_edge_cases_and_skew(spark, odd_docs, no_broadcast):
    duplicates = [(100 + n, prose(9, 300) + f" {n % 40}") for n in range(400)]
    docs_df = odd_docs.unionByName(table(spark, duplicates), allowMissingColumns=True)
    assert to_multiset(near_duplicate_groups(docs_df)) == reference_groups(
        EDGE_CASE_DOCUMENTS + duplicates
    )


def test_deduplication_keeps_one_row_per_group(spark, odd_docs):
    near_duplicates_df = table(
        spark,
        [(9, prose(4, 40_000, "fr").upper().lower() + " more"), (0, prose(1).upper())],
    )
    result_df = drop_near_duplicates(
        odd_docs.union(odd_docs).unionByName(
            near_duplicates_df, allowMissingColumns=True
        )
    )
    assert result_df.columns == odd_docs.columns
    assert to_multiset(result_df.select("doc_id")) == {
        (doc_id,): 1 for doc_id in (0, 1, 2, None, 5, 6, -7)
    }


def test_empty_input_returns_no_rows(no_docs):
    assert (
        near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_near_duplicates_query_matches_brute_force(spark, small_data):
    expected = reference_groups(
        queries.read_table(spark, small_data, "documents").collect()
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    expected_hex = {
        (doc_id, f"{fp % (1 << 64):016x}", component): 1
        for doc_id, fp, component in expected
    }
    assert to_multiset(queries.near_duplicates(spark, small_data)) == expected_hex
