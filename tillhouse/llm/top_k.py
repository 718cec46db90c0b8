"""Exact top-k maximum inner product search for a set of queries against all data rows.

Spark partitions the data into cells, which form the top level of a cover tree. Each query first probes
the cell with the highest-scoring centre. The k-th score found there becomes its pruning threshold
(`floor`), and it then probes only those other cells whose covering radius allows that score. Within a
cell, queries and data rows are split into blocks of bounded size, and each pair of blocks (a tile) is
processed with a dual-tree search.
"""

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.cover_tree import NO_SCORE, DualTreeSearch
from tillhouse.llm.vector_cells import CellIndex, as_matrix, max_dimension
from tillhouse.operators.keys import top_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sizes import shuffle_partitions
from tillhouse.storage.scratch import materialize, staged

BLOCK_ROWS = 8192
LEAF_SIZE = 128


def quantize(vector: str | Column, scale: int) -> Column:
    """Quantize each component x to floor(`scale` * x). Null and non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        value = value.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return up to `k` rows with the highest inner product for each query, breaking ties by smaller ID.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. A query never matches
    a row with its own ID. Rows with a null ID, vector or component are dropped. Shorter vectors are
    zero-padded, and scores are clamped to the 64-bit range. Duplicate rows in `data` can each be
    returned. Identical queries are deduplicated, and queries with the same ID share one ranking. The
    result is empty if either input is empty.

    Returns:
        `query_id`, `rank` (1-based), `vec_id` and `score`.
    """
    data = _filter_valid_vectors(data)
    row_count = data.count()
    # Use smaller blocks for small tables so that every task gets work.
    data_block_rows = min(
        block_rows, max(leaf_size, ceil(row_count / shuffle_partitions(data)))
    )
    index = CellIndex.of(data, row_count, 1 + row_count // data_block_rows)
    data_blocks = np.ceil(index.sizes / data_block_rows).astype(np.int32)
    search = partial(
        _search_cells,
        index.rows,
        data_blocks,
        block_rows,
        partial(_search_tile, k, leaf_size),
    )

    with staged(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("home", index.most_promising("vector"))
    ) as staged_queries:
        first_pass_queries = staged_queries.withColumns(
            {"floor": lit(NO_SCORE), "cells": array("home")}
        )
        first_pass = materialize(_top_k_per_query(search(first_pass_queries), k))
        thresholds = (
            first_pass.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        remaining_cells = array_except(
            index.within_reach("vector", "floor"), array("home")
        )
        second_pass_queries = lookup(staged_queries, thresholds, ["vec_id"]).withColumn(
            "floor", coalesce("floor", lit(NO_SCORE))
        )
        second_pass = search(
            materialize(second_pass_queries.withColumn("cells", remaining_cells))
        )
    return _top_k_per_query(first_pass.drop("rank").unionByName(second_pass), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = isnotnull("vec_id") & forall("vector", isnotnull)
    return vectors.filter(is_valid).select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _search_cells(
    rows: DataFrame,
    data_blocks: np.ndarray,
    block_rows: int,
    search_tile: Callable,
    queries: DataFrame,
) -> DataFrame:
    """Search every block of each query's `cells` for scores of at least `floor`. Unprobed cells are not shuffled."""
    probes = queries.select("vec_id", "vector", "floor", explode("cells").alias("cell"))
    query_blocks = np.zeros_like(data_blocks)
    for cell, query_count in probes.groupBy("cell").count().collect():
        query_blocks[cell] = ceil(query_count / block_rows)
    tiled_inputs = (
        _dealt(
            probes,
            xxhash64("vec_id", "vector"),
            "query_block",
            query_blocks,
            "data_block",
            data_blocks,
        ),
        _dealt(
            rows,
            xxhash64("serial"),
            "data_block",
            data_blocks,
            "query_block",
            query_blocks,
        ).drop("serial"),
    )
    # Set the partition count explicitly, or Spark would coalesce tiles that are small but compute-heavy.
    tile_key = "cell", "query_block", "data_block"
    query_groups, data_groups = (
        df.repartition(shuffle_partitions(rows), *tile_key).groupBy(*tile_key)
        for df in tiled_inputs
    )
    return query_groups.cogroup(data_groups).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )


def _dealt(
    vectors: DataFrame,
    lot: Column,
    own: str,
    own_blocks: np.ndarray,
    other: str,
    other_blocks: np.ndarray,
) -> DataFrame:
    """Assign each row to a block by the hash `lot`, and replicate it for each of the other table's blocks in its cell."""
    own_count, other_count = (
        lit(block_counts)[col("cell")] for block_counts in (own_blocks, other_blocks)
    )
    own_block_id = pmod(lot, own_count).cast("int").alias(own)
    other_block_id = explode(sequence(lit(0), other_count - 1)).alias(other)
    return vectors.filter(other_count > 0).select("*", own_block_id, other_block_id)


def _search_tile(k: int, leaf_size: int, queries: pa.Table, data: pa.Table) -> pa.Table:
    if not len(queries) or not len(data):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
        )
    width = max_dimension(queries["vector"], data["vector"])
    query_ids, data_ids = (table["vec_id"].to_numpy() for table in (queries, data))
    query_points, data_points = (
        as_matrix(table["vector"], width) for table in (queries, data)
    )
    search = DualTreeSearch(
        query_ids,
        query_points,
        data_ids,
        data_points,
        k,
        leaf_size,
        queries["floor"].to_numpy(),
    )
    hits = np.nonzero(search.scores != NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "vec_id": search.ids[hits],
            "score": search.scores[hits],
        }
    )
