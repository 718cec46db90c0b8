"""Tests for the generic operators against brute-force results, covering the small- and large-input code paths."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise
from statistics import median_high, median_low

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from tests.rows import frame, values
from tillhouse.operators import keys
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.lookup import find_hot_buckets, lookup, lookup_all
from tillhouse.operators.markov import steady_state
from tillhouse.operators.ordered import median_bounds, number_rows, running_total
from tillhouse.operators.sessions import with_session_start
from tillhouse.operators.totals import with_group_totals
from tillhouse.session import run_in_parallel


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing, which would hide partition boundary bugs on small inputs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def rng():
    return random.Random(3)


def test_key_matching_is_null_safe(spark):
    left_df = frame(spark, "a int, b int", [(1, None), (None, None), (2, 2), (2, 2)])
    right_df = frame(spark, "a int, b int", [(1, None), (1, None), (0, 0)])
    assert values(keys.semi_join(left_df, right_df, ["a", "b"])) == [(1, None)]
    assert values(keys.anti_join(left_df, right_df, ["a", "b"])) == [
        (None, None),
        (2, 2),
        (2, 2),
    ]
    assert values(keys.repeated_keys(right_df, ["a", "b"])) == [(1, None, 2)]


def test_top_per_key_applies_limit_before_shuffle(spark, capsys):
    top_df = keys.top_per_key(
        spark.range(100).withColumn("key", col("id") % 2),
        ["key"],
        [desc("id")],
        2,
        "place",
    )
    assert values(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    top_df.explain()
    assert "Partial" in capsys.readouterr().out


def skewed_rows(spark):
    """Return a skewed DataFrame: a third of the rows have key 0, a third a null key, and the rest unique keys."""
    remainder = col("id") % 3
    return spark.range(9000).withColumn(
        "key", when(remainder == 0, lit(0)).when(remainder == 1, col("id"))
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_unsalted_join(spark, no_broadcast, how):
    df = skewed_rows(spark)
    lookup_df = spark.range(0, 9000, 2).select(
        col("id").alias("key"), (-col("id")).alias("v")
    )
    assert values(lookup(df, lookup_df, ["key"], how)) == values(
        df.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_hot_and_null_keys_across_partitions(
    spark, no_broadcast, many_partitions
):
    df = skewed_rows(spark)
    lookup_df = spark.range(9000).select(col("id").alias("key"), col("id").alias("v"))
    hot_buckets = values(find_hot_buckets(df, ["key"]), "_bucket")
    assert len(hot_buckets) == 2 and hot_buckets == values(
        find_hot_buckets(df.filter("coalesce(key, 0) = 0"), ["key"]), "_bucket"
    )
    partition_counts_df = (
        lookup(df, lookup_df, ["key"]).groupBy(spark_partition_id()).count()
    )
    assert max(values(partition_counts_df, "count")) < 9000 / 4


def test_salted_lookup_matches_int_and_bigint_join_keys(spark, no_broadcast):
    df = skewed_rows(spark)
    lookup_df = frame(spark, "key int, v int", [(0, 1), (4, 2)])
    assert values(lookup(df, lookup_df, ["key"], "inner")) == values(
        df.join(lookup_df, "key")
    )


def test_group_totals_avoid_partition_skew_on_hot_keys(spark, many_partitions):
    df = skewed_rows(spark).fillna(1)
    result_df = with_group_totals(df, ["key"], {"total": F.sum("id")})
    expected_df = df.join(df.groupBy("key").agg(F.sum("id").alias("total")), "key")
    assert values(result_df, "id", "total") == values(expected_df, "id", "total")
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
        F.count("total").alias("rows")
    )
    assert max(values(partition_counts_df, "rows")) < 9000 / 4


def test_lookup_all_does_not_match_null_keys(spark, no_broadcast):
    df = frame(spark, "a int, b string", [(1, "x"), (None, "x"), (1, None)])
    first_df = frame(spark, "a int, p int", [(1, 10), (None, 11)])
    second_df = frame(spark, "b string, q int", [("x", 20)])
    joined_df = lookup_all(df, [(first_df, ["a"]), (second_df, ["b"])])
    assert values(joined_df, "a", "b", "p", "q") == [
        (None, "x", None, 20),
        (1, None, 10, None),
        (1, "x", 10, 20),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(
    spark, many_partitions, rng
):
    sorted_rows = [
        (None, None),
        (None, 1),
        (0, None),
        *((7, b) for b in range(500)),
        *((a, 0) for a in range(8, 500)),
    ]
    df = frame(spark, "a int, b int", rng.sample(sorted_rows, len(sorted_rows)))
    assert values(number_rows(df, ["a", "b"], "n", after=40)) == [
        (n, *row) for n, row in enumerate(sorted_rows, 41)
    ]


def test_running_totals_accumulate_across_range_partitions(spark, many_partitions, rng):
    groups = {
        "hot": [rng.randint(-5, 9) for _ in range(600)],
        "single": [4],
        "small": [1, 2, 3],
    }
    rows = [
        (name, position, amount)
        for name, amounts in groups.items()
        for position, amount in enumerate(amounts)
    ]
    shuffled_df = frame(
        spark, "g string, place int, amount int", rng.sample(rows, len(rows))
    )
    totals_df = running_total(shuffled_df, "g", ["place"], "amount")
    assert values(totals_df, "g", "place", "running_total", "group_total") == [
        (name, position, total, sum(amounts))
        for name, amounts in groups.items()
        for position, total in enumerate(accumulate(amounts))
    ]


def test_median_bounds_for_odd_and_even_counts(spark, rng):
    groups = {size: [rng.randint(1, 6) for _ in range(size)] for size in range(1, 12)}
    rows = [
        (size, value, count)
        for size, sample in groups.items()
        for value, count in Counter(sample).items()
    ]
    result_df = median_bounds(
        frame(spark, "g int, value int, n int", rows), ["g"], "value", "n"
    )
    assert values(result_df) == [
        (size, median_low(sample), median_high(sample))
        for size, sample in groups.items()
    ]


def test_sessions_split_only_when_gap_exceeds_threshold(spark, rng):
    positions = list(
        accumulate(
            (rng.choice([0, 1, 29, 30, 31, 32, 62]) for _ in range(300)), initial=-500
        )
    )
    starts = {positions[0]: positions[0]}
    for previous, current in pairwise(positions):
        starts.setdefault(
            current, starts[previous] if current - previous <= 30 else current
        )
    df = frame(
        spark,
        "key int, at int",
        [(1, position) for position in positions] + [(2, -499)],
    )
    expected = [(1, position, starts[position]) for position in positions] + [
        (2, -499, -499)
    ]
    assert values(with_session_start(df, ["key"], "at", 30, "start")) == expected


def test_session_gap_is_measured_from_latest_interval_end(spark):
    df = frame(
        spark,
        "key int, at int, until int",
        [(1, 0, 100), (1, 5, 6), (1, 110, 111), (1, 122, 122)],
    )
    assert values(
        with_session_start(df, ["key"], "at", 10, "start", "until"), "start"
    ) == [0, 0, 0, 122]


def collect_itemsets(spark, baskets, *args, **kwargs) -> dict:
    items_df = frame(
        spark,
        "basket int, item int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    return {
        tuple(items): count
        for items, count in frequent_itemsets(items_df, *args, **kwargs).collect()
    }


@pytest.mark.parametrize(
    "tile_items", [256, 3], ids=["narrow baskets", "set aside and tiled"]
)
def test_itemsets_match_brute_force(spark, rng, tile_items):
    baskets = [
        sorted(rng.sample(range(14), rng.choice([1, 2, 3, 5, 8, 12])))
        for _ in range(30)
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(basket, size)
    )
    expected = {items: count for items, count in counts.items() if count >= 5}
    assert {len(items) for items in expected} == {2, 3, 4}
    assert collect_itemsets(spark, baskets, 5, 4, tile_items=tile_items) == expected


def test_baskets_with_all_items_add_support_without_pair_explosion(spark):
    all_items = range(40_000)
    baskets = [all_items, all_items, *([item] for item in all_items), [1, 2, 3]]
    assert collect_itemsets(spark, baskets, 3, 3) == {
        (1, 2): 3,
        (1, 3): 3,
        (2, 3): 3,
        (1, 2, 3): 3,
    }


def test_connected_components_of_chain_star_and_pair(spark, rng):
    chain = rng.sample(range(100), 100)
    star = range(100, 140)
    edges = [*pairwise(chain), *((139, leaf) for leaf in star[:-1]), (200, 201)]
    result_df = connected_components(
        frame(
            spark,
            "node bigint, neighbour bigint",
            edges + [edge[::-1] for edge in edges],
        )
    )
    groups = (
        result_df.groupBy("component")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .collect()
    )
    assert sorted(group.nodes for group in groups) == [
        sorted(chain),
        list(star),
        [200, 201],
    ]
    assert all(group.component in group.nodes for group in groups)


def test_steady_state_solves_the_balance_equations(spark):
    damping = 0.85
    # State 3 has no outgoing transitions and state 4 has no incoming transitions.
    transitions = [
        (0, 0, 0.5),
        (0, 1, 0.5),
        (1, 0, 0.2),
        (1, 2, 0.8),
        (2, 1, 0.9),
        (2, 3, 0.1),
        (4, 0, 1.0),
    ]
    transition_matrix = np.zeros((5, 5))
    for source, target, probability in transitions:
        transition_matrix[source, target] = probability
    transition_matrix[3] = 1 / 5
    expected_shares = np.linalg.solve(
        np.eye(5) - damping * transition_matrix.T, np.full(5, (1 - damping) / 5)
    )

    rows = [
        ("big", str(source), str(target), prob) for source, target, prob in transitions
    ] + [("lone", "0", "0", 1.0)]
    chains_df = frame(
        spark, "chain string, source string, target string, probability double", rows
    )
    result_df = steady_state(chains_df, damping, task_moves=2, tolerance=1e-12)
    assert values(result_df, "chain", "state") == [
        *(("big", str(state)) for state in range(5)),
        ("lone", "0"),
    ]
    assert [row[2] for row in values(result_df)] == pytest.approx(
        [*expected_shares, 1.0], abs=1e-12
    )


def test_run_in_parallel_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
