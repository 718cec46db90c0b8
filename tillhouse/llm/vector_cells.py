"""Partition a table of vectors into cells around well-separated centres, forming the top level of a cover tree.

Only the centres are chosen from a sample. Every row is assigned to its nearest centre and the covering
radii are computed over all rows, so a poor sample affects performance but never correctness.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, monotonically_increasing_id

from tillhouse.llm.cover_tree import NO_SCORE, ROUNDING_TOLERANCE, partition_by_centres
from tillhouse.llm.tasks import lengths_to_offsets
from tillhouse.storage.scratch import materialize

# Tasks share only the centres and three statistics per cell, so this limits the broadcast size.
MAX_CELLS = 1024
SAMPLE_ROWS_PER_CELL = 16


@dataclass(frozen=True)
class CellIndex:
    """Materialized `rows` with their `cell` and a unique `serial`, plus centres and statistics indexed by cell ID."""

    rows: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    longest: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, row_count: int, max_cells: int) -> CellIndex:
        """Partition the `row_count` rows of `vectors` into at most `max_cells` cells. `vector` must not contain nulls."""
        centres = _select_centres(vectors, row_count, min(max_cells, MAX_CELLS))

        @arrow_udf("cell int, distance double, length double")
        def assign_cell(batch: pa.Array) -> pa.Array:
            points, padded_centres = _pad_to_same_width(batch, centres)
            nearest = (
                (
                    2 * (points @ padded_centres.T)
                    - np.square(padded_centres).sum(axis=1)
                )
                .argmax(axis=1)
                .astype(np.int32)
            )
            distances, norms = (
                np.linalg.norm(matrix, axis=1)
                for matrix in (points - padded_centres[nearest], points)
            )
            return pa.StructArray.from_arrays(
                [nearest, distances, norms], ["cell", "distance", "length"]
            )

        assigned = vectors.withColumn("place", assign_cell("vector"))
        rows = materialize(
            assigned.select(
                *vectors.columns,
                "place.*",
                monotonically_increasing_id().alias("serial"),
            )
        )
        stats = np.zeros((3, len(centres)))
        for cell, *cell_stats in (
            rows.groupBy("cell")
            .agg(count("*"), F.max("distance"), F.max("length"))
            .collect()
        ):
            stats[:, cell] = cell_stats
        return cls(rows.drop("distance", "length"), centres, *stats)

    def most_promising(self, query: str | Column) -> Column:
        """Return the cell whose centre has the highest inner product with the query."""
        centres = self.centres

        @arrow_udf("int")
        def find_best_cell(batch: pa.Array) -> pa.Array:
            queries, padded_centres = _pad_to_same_width(batch, centres)
            return pa.array((queries @ padded_centres.T).argmax(axis=1), pa.int32())

        return find_best_cell(query)

    def within_reach(self, query: str | Column, threshold: str | Column) -> Column:
        """Return the cells whose upper bound on the inner product with the query is at least `threshold`."""
        centres = self.centres
        radii = self.radii
        max_norms = self.longest

        @arrow_udf("array<int>")
        def find_candidate_cells(batch: pa.Array, thresholds: pa.Array) -> pa.Array:
            queries, padded_centres = _pad_to_same_width(batch, centres)
            query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
            upper_bounds = np.minimum(
                queries @ padded_centres.T + query_norms * radii,
                query_norms * max_norms,
            )
            upper_bounds += ROUNDING_TOLERANCE * query_norms * (max_norms + radii)
            is_candidate = (
                np.maximum(upper_bounds, NO_SCORE) >= thresholds.to_numpy()[:, None]
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(is_candidate.sum(axis=1)),
                np.nonzero(is_candidate)[1].astype(np.int32),
            )

        return find_candidate_cells(query, threshold)


def max_dimension(*vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the largest vector dimension across the given arrays."""
    return max(pc.max(pc.list_value_length(array)).as_py() or 0 for array in vectors)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer vectors to a matrix with one row per vector, zero-padded to `width`."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _select_centres(vectors: DataFrame, row_count: int, max_cells: int) -> np.ndarray:
    """Select centres by farthest-first traversal of a bounded sample, or return the origin if the sample is empty."""
    sample_size = SAMPLE_ROWS_PER_CELL * max_cells
    sample = (
        vectors.select("vector")
        .sample(sample_size / max(sample_size, row_count), seed=0)
        .limit(2 * sample_size)
        .toArrow()[0]
    )
    if not len(sample):
        return np.zeros((1, 0))
    points = as_matrix(sample, max_dimension(sample)).astype(float)
    return points[
        [
            members[0]
            for members in partition_by_centres(points - points[0], 0, max_cells)
        ]
    ]


def _pad_to_same_width(
    vectors: pa.Array, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `vectors` and `centres` as matrices zero-padded to the same width."""
    width = max(max_dimension(vectors), centres.shape[1])
    return as_matrix(vectors, width).astype(float), np.pad(
        centres, [(0, 0), (0, width - centres.shape[1])]
    )
