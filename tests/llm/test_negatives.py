"""Tests for hard negative mining against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedgate.llm.negatives import (
    NO_ID,
    VectorRows,
    TopKSearch,
    build_tree,
    build_subtree,
    mine_hard_negatives,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
EVERY_TENTH = "vec_id % 10 = 0"


def brute_force_negatives(
    rows: list[tuple], n_positives: int = 5, n_negatives: int = 10
) -> list[tuple]:
    valid_by_id: dict[int, tuple] = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = (label, [math.floor(256 * x) for x in vector])
            valid_by_id[vec_id] = min(row, valid_by_id.get(vec_id, row))
    results = []
    for anchor in (vec_id for vec_id in valid_by_id if vec_id % 10 == 0):
        label, vector = valid_by_id[anchor]
        scores = {
            vec_id: sum(x * y for x, y in zip(vector, valid_by_id[vec_id][1]))
            for vec_id in valid_by_id
            if vec_id != anchor
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [
            vec_id for vec_id in ranked if valid_by_id[vec_id][0] == label
        ][:n_positives]:
            positive_score = scores[positive]
            in_range = [
                vec_id
                for vec_id in ranked
                if 30 * positive_score <= 100 * scores[vec_id] <= 90 * positive_score
            ]
            negatives = [
                vec_id for vec_id in in_range if valid_by_id[vec_id][0] != label
            ]
            results += [
                (anchor, positive, i + 1, negative, positive_score, scores[negative])
                for i, negative in enumerate(negatives[:n_negatives])
            ]
    return results


def make_clustered_vectors(count: int, width: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, width))
    points = centroids[rng.integers(12, size=count)] + rng.normal(
        0, 0.3, (count, width)
    )
    return points * rng.uniform(0.5, 1, (count, 1))


def run_mining(spark, rows: list[tuple], **options):
    vectors = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows).repartition(3)
    )
    return mine_hard_negatives(build_tree(vectors, **options), F.expr(EVERY_TENTH))


@pytest.mark.parametrize(
    "options", [{}, {"max_sample": 40, "leaf_rows": 4, "block_rows": 90}]
)
def test_edge_cases_ties_and_skew_match_brute_force(spark, options):
    rows = [
        (i, vector, i % 3)
        for i, vector in enumerate(make_clustered_vectors(600, 4).tolist())
    ]
    rows += [(1000 + i, rows[0][1], i % 4) for i in range(300)]
    rows += [(2000 + i, [i % 3 / 2, i % 5 / 4, 0.0, -0.5], i % 2) for i in range(60)]
    edge_cases = [
        None,
        [None, 1.0, 1.0, 1.0],
        [math.nan] * 4,
        [math.inf] * 4,
        [0.0] * 4,
        [],
        [1.0],
        [0.5] * 6,
    ]
    rows += [(3000 + 10 * i, vector, 0) for i, vector in enumerate(edge_cases)]
    rows += [
        (None, [1.0] * 4, 0),
        (4000, [1.0] * 4, None),
        (-10, [-1.0] * 4, 9),
        (-20, [1.0] * 4, 9),
        (-30, [1.0], 8),
    ]
    rows += [rows[10], rows[11], (20, [-9.0] * 4, 2)]
    assert to_multiset(run_mining(spark, rows, **options)) == to_multiset(
        brute_force_negatives(rows)
    )


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [
        (i, vector, i % 3)
        for i, vector in enumerate((make_clustered_vectors(120, 3) * 1e6).tolist())
    ]
    expected = brute_force_negatives(rows)
    assert max(row[4] for row in expected) > 2**55
    assert to_multiset(run_mining(spark, rows, leaf_rows=4)) == to_multiset(expected)
    with pytest.raises(ValueError, match="overflow"):
        run_mining(spark, [(0, [1e30], 0)])


def test_empty_input_returns_no_pairs(spark):
    assert run_mining(spark, []).count() == 0


def test_score_bounds_prune_most_leaves_without_missing_results():
    vectors = np.floor(256 * make_clustered_vectors(20_000, 4)).astype(np.int64)
    radius = np.linalg.norm(vectors, axis=1).max()
    ids = np.arange(len(vectors))
    scores = vectors[:50] @ vectors.T
    upper_bounds = scores.max(1) * 9 // 10
    windows = [
        [{"slot": 0, "low": high * 3 // 4, "high": high}]
        for high in upper_bounds.tolist()
    ]
    anchors = pa.table(
        {
            "vec_id": ~ids[:50],
            "label": [1] * 50,
            "vector": vectors[:50].tolist(),
            "windows": windows,
        }
    )

    search = TopKSearch(anchors, 4, radius, same_label=False, k=10)
    search.descend(
        build_subtree(VectorRows(ids, 0 * ids, vectors), radius, leaf_rows=32)
    )
    assert search.scored < 0.1 * scores.size
    for result_ids, anchor_scores, high in zip(
        search.ids, scores, upper_bounds, strict=True
    ):
        in_range = ids[(anchor_scores <= high) & (anchor_scores >= high * 3 // 4)]
        assert (
            result_ids[result_ids != NO_ID].tolist()
            == in_range[np.lexsort((in_range, -anchor_scores[in_range]))][:10].tolist()
        )


def test_anchor_is_scored_once_across_all_windows():
    ids = np.arange(600)
    bounds = [(0, 50), (45, 55), (400, 500), (7, 3)]
    windows = [
        {"slot": slot, "low": low, "high": high}
        for slot, (low, high) in enumerate(bounds)
    ]
    anchors = pa.table(
        {"vec_id": [-1], "label": [1], "vector": [[1]], "windows": [windows]}
    )
    search = TopKSearch(anchors, 1, 600, same_label=False, k=2)
    search.descend(VectorRows(ids, 0 * ids, ids[:, None]))
    assert search.scored == len(ids)
    assert search.ids.tolist() == [[50, 49], [55, 54], [500, 499], [NO_ID, NO_ID]]
