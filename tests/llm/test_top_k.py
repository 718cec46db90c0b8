from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import to_multiset, table, with_conflicting_columns
from tillhouse.llm import top_k
from tillhouse.llm.cover_tree import (
    EXPANSION_BASE,
    NO_SCORE,
    DualTreeSearch,
    Node,
    build_tree,
)
from tillhouse.llm.top_k import quantize, top_inner_products
from tillhouse.llm.vector_cells import CellIndex

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(queries: list[tuple], data: list[tuple], k: int) -> Counter:
    results = Counter()
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        results.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )
    return results


def run_tree_search(points: np.ndarray, k: int, leaf_size: int) -> DualTreeSearch:
    ids = np.arange(len(points))
    search = DualTreeSearch(ids[::10], points[::10], ids, points, k, leaf_size)
    rows = list(enumerate(points.tolist()))
    actual = [
        (10 * q, r + 1, search.ids[q, r], search.scores[q, r])
        for q, r in np.ndindex(search.ids.shape)
    ]
    assert Counter(actual) == brute_force_search(rows[::10], rows, k)
    return search


@pytest.fixture
def tiles(monkeypatch) -> dict[str, list]:
    """Record the number of rows assigned to each tile during a search, keyed by side (query or data)."""
    tile_counts = {"query_block": [], "data_block": []}
    assign_tiles = top_k._dealt

    def record_assignments(vectors, block_key, block_column, *blocks):
        tiled_df = assign_tiles(vectors, block_key, block_column, *blocks)
        tile_counts[block_column].append(
            to_multiset(tiled_df.select("cell", "query_block", "data_block"))
        )
        return tiled_df

    monkeypatch.setattr(top_k, "_dealt", record_assignments)
    return tile_counts


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = np.random.default_rng(1).integers(-99, 99, (300, 3))

    def assert_invariants(node: Node) -> None:
        assert np.linalg.norm(
            points[node.members] - node.centre, axis=1
        ).max() == pytest.approx(node.radius)
        if node.children:
            assert sorted(
                np.concatenate([child.members for child in node.children])
            ) == sorted(node.members)
            assert (node.children[0].centre == node.centre).all()
        for child in node.children:
            assert child.radius <= node.radius / EXPANSION_BASE
            assert_invariants(child)
        for left, right in combinations(node.children, 2):
            assert (
                np.linalg.norm(left.centre - right.centre)
                > node.radius / EXPANSION_BASE
            )

    assert_invariants(build_tree(points, leaf_size=1))


@pytest.mark.parametrize(
    ("dimensions", "limit"), [(1, 50), (2, 2), (5, 1), (3, 1000), (64, 100), (4, 2**29)]
)
def test_search_is_exact_with_ties_and_large_values(dimensions, limit):
    points = np.random.default_rng(dimensions).integers(
        -limit, limit + 1, (400, dimensions)
    )
    for leaf_size in (2, 32):
        run_tree_search(points, k=5, leaf_size=leaf_size)


def test_search_prunes_most_comparisons_on_clustered_data():
    rng = np.random.default_rng(1)
    points = rng.integers(-500, 500, (40, 16))[
        rng.integers(0, 40, 1500)
    ] + rng.integers(-9, 9, (1500, 16))
    assert run_tree_search(points, k=3, leaf_size=8).compared < 0.15 * 150 * 1500


def test_score_threshold_excludes_lower_scores_and_keeps_ties():
    ids = np.arange(1, 5)
    points = np.array([[1], [2], [2], [3]])
    search = DualTreeSearch(
        np.array([8, 9]),
        np.array([[1], [1]]),
        ids,
        points,
        4,
        1,
        floors=np.array([2, 4]),
    )
    assert search.scores.tolist() == [[3, 2, 2, NO_SCORE], [NO_SCORE] * 4]
    assert search.ids[0, :3].tolist() == [4, 2, 3]


def test_cell_index_covers_all_rows_including_outliers(spark):
    rows = [
        *enumerate(np.random.default_rng(3).integers(-9, 9, (999, 2)).tolist()),
        (999, [0, 0, 5000]),
    ]
    index = CellIndex.of(table(spark, rows, VECTORS_SCHEMA), len(rows), 3)
    assert len(index.centres) == 3 and index.sizes.sum() == len(rows)
    candidate_cells = (
        table(spark, [(0, [0, 0, 1])], VECTORS_SCHEMA)
        .select(index.within_reach("vector", lit(5000)))
        .first()[0]
    )
    assert candidate_cells == [index.rows.filter("vec_id = 999").first().cell]


def test_queries_are_routed_only_to_candidate_cells(spark, tiles):
    rng = np.random.default_rng(4)
    points = rng.integers(-500, 500, (20, 32))[np.arange(1000) % 20] + rng.integers(
        -9, 9, (1000, 32)
    )
    rows = list(enumerate(points.tolist()))
    result_df = top_inner_products(
        table(spark, rows[::7], VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        3,
        50,
        leaf_size=8,
    )
    assert to_multiset(result_df) == brute_force_search(rows[::7], rows, 3)
    assert sum(counts.total() for counts in tiles["query_block"]) < 2 * len(rows[::7])


def test_duplicate_rows_are_distributed_across_blocks(spark, tiles):
    rows = [
        *enumerate(np.random.default_rng(5).integers(-5, 6, (100, 4)).tolist()),
        *[(100, [9, 9, 9, 9])] * 300,
    ]
    result_df = top_inner_products(
        table(spark, rows[:20], VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        4,
        30,
        leaf_size=4,
    )
    assert to_multiset(result_df) == brute_force_search(rows[:20], rows, 4)
    assert max(size for counts in tiles["data_block"] for size in counts.values()) < 60


def test_blocked_search_matches_brute_force_on_skewed_data(spark):
    rows = list(
        enumerate(
            np.random.default_rng(2).integers(-5, 6, (200, 4)).tolist()
            + [[5, 5, 5, 5]] * 100
        )
    )
    result_df = top_inner_products(
        table(spark, rows[::4], VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        5,
        40,
        leaf_size=4,
    )
    assert to_multiset(result_df) == brute_force_search(rows[::4], rows, 5)


def test_handles_edge_case_vectors_and_empty_tables(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, 0, 9])]
    df = table(
        spark,
        [*valid_rows, valid_rows[0], (None, [9, 9]), (5, None), (6, [1, None])],
        VECTORS_SCHEMA,
    )
    df = with_conflicting_columns(df)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    for block_rows in (1, 100):
        assert to_multiset(
            top_inner_products(df, df, 9, block_rows)
        ) == brute_force_search(valid_rows, [*valid_rows, valid_rows[0]], 9)
    assert (
        top_inner_products(empty_df, df, 5).collect()
        == top_inner_products(df, empty_df, 5).collect()
        == []
    )

    overflow_df = table(
        spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])], VECTORS_SCHEMA
    )
    assert to_multiset(top_inner_products(overflow_df.limit(1), overflow_df, 2)) == {
        (1, 1, 2, 2**63 - 1): 1,
        (1, 2, 3, 1 - 2**63): 1,
    }


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = table(
        spark,
        [([0.5, -0.001, None, float("nan"), float("-inf")],), (None,)],
        "x array<float>",
    )
    assert [row[0] for row in df.select(quantize("x", 256)).collect()] == [
        [128, -1, None, None, None],
        None,
    ]
