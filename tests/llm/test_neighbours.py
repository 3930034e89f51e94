"""Tests for inverted multi-index search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedgate.llm import queries
from feedgate.llm.neighbours import build_index, cells_by_distance, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(results: list, vectors: dict[int, list[float]]) -> float:
    """Return recall@5 against the exact nearest neighbours, after validating the scores and their order."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    unit_vectors = dict(
        zip(
            vectors, matrix / np.linalg.norm(matrix, axis=1, keepdims=True), strict=True
        )
    )
    assert sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    ) == sorted(results)
    assert [row.score for row in results] == pytest.approx(
        [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in results],
        abs=1e-12,
    )
    ground_truth = set()
    for query_id in ids[ids % 50 == 0]:
        ranked_ids = ids[
            np.lexsort(
                (
                    ids,
                    -(
                        np.array(list(unit_vectors.values())) * unit_vectors[query_id]
                    ).sum(1),
                )
            )
        ]
        ground_truth.update(
            (query_id, neighbour_id)
            for neighbour_id in ranked_ids[ranked_ids != query_id][:5]
        )
    assert len(results) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def search(vectors_df, **options) -> list:
    return nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), **options
    ).collect()


def test_cells_are_ordered_by_ascending_total_distance():
    row_distances, column_distances = np.random.default_rng(0).random((2, 9))
    cells = list(cells_by_distance(row_distances, column_distances))
    assert [
        row_distances[row] + column_distances[column] for row, column in cells
    ] == sorted(np.add.outer(row_distances, column_distances).ravel())


def test_clustered_search_probes_few_cells_and_splits_skewed_cell(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(40, 16))[rng.integers(40, size=6000)]
        + 0.2 * rng.normal(size=(6000, 16))
    ).astype("f4")
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, VECTORS_SCHEMA, list(vectors.items()))
    index = build_index(vectors_df, max_sample=3000)
    assert (
        index.cell_sizes.sum() == 6000
        and index.cells_to_visit < index.cell_sizes.size / 10
    )
    results = nearest_neighbours(
        index, vectors_df.filter("vec_id % 50 = 0"), min_candidates=0, block_rows=32
    ).collect()
    assert recall(results, vectors) >= 0.9
    assert [row.vec_id for row in sorted(results) if row.query_id == 150] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    valid_rows = [
        (0, [1.0, 0.0, 0.0]),
        (1, [2.0, 2.0, 0.0]),
        (1, [2.0, 2.0, 0.0]),
        (2, [-1.0, 0.0, 0.0]),
        (3, [3e38, 0.0, 0.0]),
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [-math.inf, 1.0, 0.0],
        [1.0, 0.0],
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 0.0, 0.0]),
        *((50 * n, vector) for n, vector in enumerate(edge_cases, start=1)),
    ]
    vectors_df = with_conflicting_columns(table(spark, VECTORS_SCHEMA, rows))
    results = [(*row[:3], round(row.score, 4)) for row in sorted(search(vectors_df))]
    assert results == [(0, 1, 3, 1.0), (0, 2, 1, 0.7071), (0, 3, 2, -1.0)]
    assert search(vectors_df.filter("vec_id = 0")) == search(vectors_df.limit(0)) == []


def test_finds_neighbours_for_vectors_with_less_common_dimension(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 1.0]),
        (50, [1.0, 0.0, 0.0]),
        (51, [0.0, 1.0, 0.0]),
        (52, [1.0, 1.0, 0.0]),
    ]
    assert [row[:3] for row in sorted(search(table(spark, VECTORS_SCHEMA, rows)))] == [
        (0, 1, 1),
        (50, 1, 52),
        (50, 2, 51),
    ]


def test_probed_cell_fraction_decreases_as_table_exceeds_sample_size(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(2).normal(size=(12_000, 8)).astype("f4").tolist()
        )
    )
    vectors_df = table(spark, VECTORS_SCHEMA, list(vectors.items()))
    small_index, large_index = (
        build_index(vectors_df.filter(f"vec_id < {count}"), max_sample=1000)
        for count in (1000, 12_000)
    )
    assert (
        large_index.cells_to_visit / large_index.cell_sizes.size
        < 0.5 * small_index.cells_to_visit / small_index.cell_sizes.size
    )
    assert (
        recall(
            nearest_neighbours(
                large_index, vectors_df.filter("vec_id % 50 = 0")
            ).collect(),
            vectors,
        )
        >= 0.9
    )


def test_query_meets_recall_target_on_sample_vectors(spark, sample_archive):
    vectors = dict(
        queries.read_table(spark, sample_archive, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert (
        recall(queries.nearest_embeddings(spark, sample_archive).collect(), vectors)
        >= 0.9
    )
