"""Approximate nearest neighbours by cosine similarity, using an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and each pair of centroids defines a cell. A query
probes cells in order of its summed distance to the two centroids, using a heap to avoid sorting all pairs.
The entries in the probed cells are then reranked using the original vectors.

Entries are grouped by their first centroid, and each query is shuffled only to the centroids it probes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.batches import concat_ranges, find_run_starts
from feedgate.llm.sampling import bounded_sample
from feedgate.operators.skew import shuffle_partitions
from feedgate.storage import collect_at_most, materialize

MAX_CENTROIDS = 1024
MAX_LENGTHS = 32
ENTRIES_PER_CELL = 12
KMEANS_ITERATIONS = 12
CALIBRATION_QUERIES = 400
QUERIES_PER_BATCH = 256
CELL_FLAGS_PER_BATCH = 1 << 24
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Quantiser:
    """Product quantiser with one set of centroids for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        halves = np.split(unit_vectors, [self.first.shape[1]], axis=1)
        return [_distances(halves[0], self.first), _distances(halves[1], self.second)]

    def cells(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        return [distances.argmin(1) for distances in self.distances(unit_vectors)]


@dataclass(frozen=True)
class MultiIndex:
    """Inverted multi-index. ``entries`` holds every vector with its cell; ``cell_sizes`` is the count per cell.

    ``cells_to_visit`` is the number of cells a query must probe to reach the target recall, calibrated at build time.
    """

    quantiser: Quantiser
    entries: DataFrame
    cell_sizes: np.ndarray
    cells_to_visit: int
    other_lengths: tuple[MultiIndex, ...] = ()


def build_index(
    df: DataFrame, k: int = 5, recall: float = 0.98, max_sample: int = 20_000
) -> MultiIndex:
    """Build a multi-index over the ``vec_id`` and ``embedding`` columns. Other columns are ignored.

    The driver fits the centroids on at most ``max_sample`` rows, sampled by a hash of the id. Some of these are
    held out as queries. Spark finds their ``k`` nearest neighbours among all rows by brute force to calibrate how
    many cells must be probed to reach ``recall``. The fraction of cells probed therefore falls as the table grows.

    Rows with a null id, a null or all-zero vector, or a null or non-finite component are dropped. Vectors of each
    dimension are indexed and searched separately; more than ``MAX_LENGTHS`` distinct dimensions raise an error.
    Rows that share an id are returned once, with their best score. Empty input gives an index with no matches.
    """
    dimension_counts = collect_at_most(
        _filter_valid_vectors(df).groupBy(F.size("embedding")).count(),
        MAX_LENGTHS,
        "vector lengths",
    )
    primary_index, *other_indexes = (
        _build_index_for_dimension(
            _filter_valid_vectors(df, width), width, n_rows, k, recall, max_sample
        )
        for width, n_rows in sorted(dimension_counts, key=lambda row: (-row[1], row[0]))
        or [(1, 0)]
    )
    return replace(primary_index, other_lengths=tuple(other_indexes))


def _build_index_for_dimension(
    valid_df: DataFrame, width: int, n_rows: int, k: int, recall: float, max_sample: int
) -> MultiIndex:
    sample = (
        bounded_sample(valid_df, n_rows, max_sample, "vec_id")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = _to_matrix(sample, width) if len(sample) else np.ones((1, width))
    sample = np.random.default_rng(0).permutation(
        np.unique(_l2_normalize(sample), axis=0)
    )

    n_holdout = min(CALIBRATION_QUERIES, len(sample) // 4)
    n_centroids = max(
        1, min(math.isqrt(n_rows // ENTRIES_PER_CELL), MAX_CENTROIDS, len(sample) // 2)
    )
    halves = np.split(sample[n_holdout:], [width // 2], axis=1)
    quantiser = Quantiser(*(_kmeans(half, n_centroids) for half in halves))

    schema = f"vec_id long, embedding {valid_df.dtypes[1][1]}, first long, second long"
    entries = materialize(
        valid_df.mapInArrow(partial(_assign_cells, quantiser, width), schema),
        "multi-index",
    )
    cell_sizes = np.zeros((n_centroids, n_centroids), np.int64)
    first, second, count = (
        column.to_numpy()
        for column in entries.groupBy("first", "second").count().toArrow()
    )
    cell_sizes[first, second] = count
    return MultiIndex(
        quantiser,
        entries,
        cell_sizes,
        _calibrate(quantiser, entries, sample[:n_holdout], k, recall),
    )


def nearest_neighbours(
    index: MultiIndex,
    queries_df: DataFrame,
    k: int = 5,
    min_candidates: int = 256,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each query.

    The output columns are ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity.

    Ties are broken by the smaller id. A query never matches its own id, and is compared with at least
    ``min_candidates`` entries if that many exist. Queries are filtered by the same rules as indexed rows.
    Each task compares about ``block_rows`` queries with as many entries, regardless of cell skew.
    """
    results = (
        _search(subindex, queries_df, k, min_candidates, block_rows)
        for subindex in (index, *index.other_lengths)
    )
    return reduce(DataFrame.union, results)


def _search(
    index: MultiIndex,
    queries_df: DataFrame,
    k: int,
    min_candidates: int,
    block_rows: int,
) -> DataFrame:
    spark = queries_df.sparkSession
    width = index.quantiser.first.shape[1] + index.quantiser.second.shape[1]
    valid_df = _filter_valid_vectors(queries_df, width)
    probe = partial(
        _probe_cells,
        index.quantiser,
        index.cell_sizes,
        index.cells_to_visit,
        max(min_candidates, k + 1),
    )
    probes_df = valid_df.mapInArrow(
        probe,
        f"vec_id long, embedding {valid_df.dtypes[1][1]}, first long, seconds binary",
    )
    probes_df = materialize(probes_df, "cell-visits")

    def count_blocks(rows_by_centroid: dict[int, int]):
        counts = [
            rows_by_centroid.get(centroid, 0)
            for centroid in range(len(index.cell_sizes))
        ]
        return F.lit([max(1, -(-int(count) // block_rows)) for count in counts])[
            F.col("first")
        ]

    n_entry_blocks = count_blocks(dict(enumerate(index.cell_sizes.sum(1))))
    n_query_blocks = count_blocks(dict(probes_df.groupBy("first").count().collect()))

    def group_by_tile(
        df: DataFrame, salt_col: str, n_salts, replica_col: str, n_replicas
    ) -> DataFrame:
        salted_df = df.withColumn(salt_col, F.pmod(F.hash("vec_id"), n_salts))
        tile_keys = ("first", "entry_block", "query_block")
        replicated_df = salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        return replicated_df.repartition(shuffle_partitions(spark), *tile_keys).groupBy(
            *tile_keys
        )

    tiles = group_by_tile(
        index.entries, "entry_block", n_entry_blocks, "query_block", n_query_blocks
    ).cogroup(
        group_by_tile(
            probes_df, "query_block", n_query_blocks, "entry_block", n_entry_blocks
        )
    )
    matches_df = tiles.applyInArrow(
        lambda entries, probes: _rerank(entries, probes, width, k),
        "query_id long, vec_id long, score double",
    )
    max_scores_df = (
        matches_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return max_scores_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def cells_by_distance(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield all centroid pairs by ascending summed distance. The heap holds at most one pair per first centroid."""
    rows = np.argsort(first).tolist()
    columns = np.argsort(second).tolist()
    first = first[rows].tolist()
    second = second[columns].tolist()
    heap = [(first[0] + second[0], 0, 0)]
    while heap:
        _, row, column = heapq.heappop(heap)
        yield rows[row], columns[column]
        if column + 1 < len(columns):
            heapq.heappush(heap, (first[row] + second[column + 1], row, column + 1))
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(heap, (first[row + 1] + second[0], row + 1, 0))


def _filter_valid_vectors(df: DataFrame, width: int | None = None) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    valid_df = df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")
    return valid_df if width is None else valid_df.filter(F.size(vector) == width)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, width)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances minus each point's squared norm, which does not affect ranking."""
    return (centroids * centroids).sum(1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = _distances(points, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=n_centroids)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _calibrate(
    quantiser: Quantiser, entries: DataFrame, queries: np.ndarray, k: int, recall: float
) -> int:
    """Return the number of cells to probe to reach ``recall`` on ``queries``, ignoring duplicates of each query."""

    def find_partition_top_k(batches) -> Iterator[pa.RecordBatch]:
        top_k = np.zeros((3, len(queries), 0))
        for chunk in (
            batch.slice(offset, 2048)
            for batch in batches
            for offset in range(0, len(batch), 2048)
        ):
            scores = (
                queries
                @ _l2_normalize(_to_matrix(chunk["embedding"], queries.shape[1])).T
            )
            scores[scores > 1 - ROUNDING_TOLERANCE] = -np.inf
            candidates = np.broadcast_arrays(
                scores, chunk["first"].to_numpy(), chunk["second"].to_numpy()
            )
            top_k = np.concatenate([top_k, candidates], axis=2)
            if top_k.shape[2] > k:
                top_k = np.take_along_axis(
                    top_k, np.argpartition(-top_k[:1], k, axis=2)[:, :, :k], axis=2
                )
        query, position = np.nonzero(np.isfinite(top_k[0]))
        yield pa.record_batch(
            [query, *top_k[:, query, position]], ["query", "score", "first", "second"]
        )

    matches_df = entries.mapInArrow(
        find_partition_top_k, "query long, score double, first double, second double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "first", "second")
    )
    neighbours = np.array(
        matches_df.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .drop("score")
        .collect(),
        int,
    )
    if not len(neighbours):
        return len(quantiser.first) ** 2
    cell_ranks = []
    for query, (first, second) in enumerate(
        zip(*quantiser.distances(queries), strict=True)
    ):
        matches, distances = neighbours[neighbours[:, 0] == query], np.add.outer(
            first, second
        )
        cell_ranks += [
            np.count_nonzero(distances <= distance)
            for distance in distances[matches[:, 1], matches[:, 2]]
        ]
    return math.ceil(np.quantile(cell_ranks, recall))


def _assign_cells(
    quantiser: Quantiser, width: int, batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, second = quantiser.cells(
            _l2_normalize(_to_matrix(batch["embedding"], width))
        )
        yield batch.append_column("first", pa.array(first)).append_column(
            "second", pa.array(second)
        )


def _probe_cells(
    quantiser: Quantiser, cell_sizes: np.ndarray, cells: int, entries: int, batches
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed first centroid, with a bitmask of the second centroids to probe."""
    width = quantiser.first.shape[1] + quantiser.second.shape[1]
    sizes = cell_sizes.tolist()
    chunk_size = min(QUERIES_PER_BATCH, CELL_FLAGS_PER_BATCH // cell_sizes.size)
    for chunk in (
        batch.slice(offset, chunk_size)
        for batch in batches
        for offset in range(0, len(batch), chunk_size)
    ):
        probe_mask = np.zeros((len(chunk), *cell_sizes.shape), bool)
        for query_mask, first, second in zip(
            probe_mask,
            *quantiser.distances(_l2_normalize(_to_matrix(chunk["embedding"], width))),
            strict=True,
        ):
            n_candidates = 0
            for n_probed, (row, column) in enumerate(
                cells_by_distance(first, second), start=1
            ):
                query_mask[row, column] = sizes[row][column] > 0
                n_candidates += sizes[row][column]
                if n_probed >= cells and n_candidates >= entries:
                    break
        query, centroid = np.nonzero(probe_mask.any(2))
        bitmasks = pa.array(
            map(bytes, np.packbits(probe_mask[query, centroid], axis=1)), pa.binary()
        )
        yield chunk.take(query).append_column(
            "first", pa.array(centroid)
        ).append_column("seconds", bitmasks)


def _rerank(entries: pa.Table, probes: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's ``k`` nearest entries from the cells it probes."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(entries) and len(probes):
        ids = entries["vec_id"].to_numpy()
        second_codes = entries["second"].to_numpy()
        unit_vectors = _l2_normalize(
            _to_matrix(entries["embedding"].combine_chunks(), width)
        )
        # Among duplicate vectors, only those with the smallest ids can reach a query's top k.
        group_ids = np.unique(unit_vectors, axis=0, return_inverse=True)[1].ravel()
        distinct = np.unique(
            np.stack([group_ids, ids], axis=1), axis=0, return_index=True
        )[1]
        keep_indices = distinct[
            concat_ranges(
                np.diff(find_run_starts(group_ids[distinct]), append=len(distinct))
            )
            <= k
        ]
        ids = ids[keep_indices]
        second_codes = second_codes[keep_indices]
        unit_vectors = unit_vectors[keep_indices]

        query_ids = probes["vec_id"].to_numpy()
        queries = _l2_normalize(_to_matrix(probes["embedding"].combine_chunks(), width))
        bitmasks = np.frombuffer(
            b"".join(probes["seconds"].to_pylist()), np.uint8
        ).reshape(len(probes), -1)
        probe_mask = np.unpackbits(bitmasks, axis=1)
        scores = np.full((len(queries), len(ids)), -np.inf, np.float64)
        for code in np.unique(second_codes):
            rows = np.flatnonzero(probe_mask[:, code])
            columns = np.flatnonzero(second_codes == code)
            scores[np.ix_(rows, columns)] = queries[rows] @ unit_vectors[columns].T
        for offset in range(0, len(queries), QUERIES_PER_BATCH):
            chunk = slice(offset, offset + QUERIES_PER_BATCH)
            results.append(
                _select_top_k(
                    query_ids[chunk],
                    queries[chunk],
                    ids,
                    unit_vectors,
                    scores[chunk],
                    k,
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))),
        ["query_id", "vec_id", "score"],
    )


def _select_top_k(
    query_ids, queries, ids, unit_vectors, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` matches for each query, excluding its own id.

    Rounding in a matrix product depends on position, so the top candidates are rescored pairwise to preserve ties.
    """
    scores[query_ids[:, None] == ids] = -np.inf
    kth_score = np.partition(scores, -min(k, len(ids)), axis=1)[
        :, -min(k, len(ids)), None
    ]
    query, entry = np.nonzero(
        (scores >= kth_score - ROUNDING_TOLERANCE) & np.isfinite(scores)
    )
    exact_scores = (queries[query] * unit_vectors[entry]).sum(1)
    order = np.lexsort((ids[entry], -exact_scores, query))
    top_k = order[concat_ranges(np.bincount(query)) < k]
    return query_ids[query[top_k]], ids[entry[top_k]], exact_scores[top_k]
