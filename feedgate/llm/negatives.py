"""Exact hard negative mining by integer inner product, using a geometric near-neighbour access tree (Brin, 1995).

Adding one coordinate projects all vectors onto a sphere, where the angle to an anchor decreases as the score
increases. A score range, or window, is therefore an annulus around the anchor. Each tree node assigns its rows to
the nearest of several split points, and each split point stores the range of its angles to the rows of every
subtree. A subtree is pruned when one of those ranges does not intersect the annulus. Leaves are scored exactly,
and the matches found so far tighten the window's lower bound.

Spark handles the root: it partitions the rows into cells, aggregates the angle ranges, and routes each anchor only
to unpruned cells. Each task builds the subtree for one block of a cell and searches it for one block of anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.columns import constant
from feedgate.llm.batches import concat_ranges, with_memory_release, find_run_starts
from feedgate.llm.sampling import bounded_sample
from feedgate.operators.skew import shuffle_partitions
from feedgate.storage import materialize

DEGREE, MAX_ROOT_DEGREE = 8, 256
ROWS_PER_STEP, WINDOWS_PER_STEP = 256, 2048
# Allows for floating-point error in the angles, so that no subtree is pruned incorrectly.
TOLERANCE = 1e-5
# Absolute scores stay below ``SCORE_LIMIT``. Below ``EXACT_IN_DOUBLES``, float64 products are exact.
SCORE_LIMIT, EXACT_IN_DOUBLES = 1 << 62, 1 << 52
NO_ID = np.iinfo(np.int64).max

ROW_SCHEMA = "vec_id long, label long, vector array<long>"
WINDOW_COLUMNS = ["slot", "low", "high"]
MATCH_SCHEMA = "anchor_id long, slot long, vec_id long, score long"


class VectorRows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, width: int) -> VectorRows:
        list_array = pa.table(table)["vector"].combine_chunks()
        vectors = np.zeros((len(table), width), np.int64)
        vectors[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
            list_array.flatten().to_numpy()
        )
        return cls(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors)

    def take(self, indices: np.ndarray | slice) -> VectorRows:
        return VectorRows(*(column[indices] for column in self))


@dataclass(frozen=True)
class Node:
    """Internal tree node. ``least[i, j]`` and ``most[i, j]`` bound the angles from split point i to subtree j."""

    splits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    subtrees: tuple[Node | VectorRows, ...] = ()

    def survivors(
        self, directions: np.ndarray, inner_angles: np.ndarray, outer_angles: np.ndarray
    ) -> np.ndarray:
        """Return, for each annulus, a boolean mask of the subtrees that no split point prunes."""
        mask = np.ones((len(directions), self.least.shape[1]), bool)
        for angle, mins, maxes in zip(
            _pairwise_angles(self.splits, directions),
            self.least,
            self.most,
            strict=True,
        ):
            lower_bound = (
                np.maximum(angle - outer_angles, inner_angles - angle) - TOLERANCE
            )
            upper_bound = (
                np.minimum(angle + outer_angles, 2 * math.pi - angle - inner_angles)
                + TOLERANCE
            )
            mask &= (lower_bound[:, None] <= maxes) & (upper_bound[:, None] >= mins)
        return mask


@dataclass(frozen=True)
class AccessTree:
    """Vector index. ``rows`` holds every row with its ``cell`` under ``root``. ``radius`` is the largest L2 norm."""

    rows: DataFrame
    root: Node
    cell_sizes: list[int]
    sample: VectorRows
    radius: float
    leaf_rows: int
    block_rows: int


def build_tree(
    vectors_df: DataFrame,
    scale: float = 256,
    max_sample: int = 1024,
    leaf_rows: int = 256,
    block_rows: int = 16_384,
) -> AccessTree:
    """Index rows of ``vec_id``, integer ``label`` and ``embedding``, quantising each component to floor(scale * x).

    The driver picks the root's split points from at most ``max_sample`` rows; the sample does not affect results.
    Each task holds about ``block_rows`` rows and as many windows, regardless of cell skew.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the smallest (label, vector). Other columns are
    ignored. Raises ``ValueError`` if a score could overflow a long.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform(embedding, lambda x: F.floor(x * float(scale)))
    valid_df = vectors_df.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
    )
    minimum = F.min(
        F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))
    )
    deduplicated_df = valid_df.groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    ).agg(minimum.alias("row"))
    rows_df = materialize(deduplicated_df.select("vec_id", "row.*"), "integer-vectors")

    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_rows, width, squared_norm = rows_df.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    if (squared_norm or 0) >= SCORE_LIMIT:
        raise ValueError(f"At a scale of {scale}, scores would overflow")
    width, radius = width or 0, max(math.sqrt(squared_norm or 0), 1)
    sample = VectorRows.of(
        bounded_sample(rows_df, n_rows, max_sample, "vec_id").toArrow(), width
    )
    candidates = sample.vectors if len(sample.ids) else np.zeros((1, width))
    splits = _sample_farthest_points(
        _project_to_sphere(candidates, radius),
        min(max(DEGREE, n_rows // block_rows), MAX_ROOT_DEGREE),
    )

    def find_nearest_split(vectors: pa.Array) -> pa.Array:
        zeros = np.zeros(len(vectors), np.int64)
        points = VectorRows.of(
            pa.table({"vec_id": zeros, "label": zeros, "vector": vectors}), width
        ).vectors
        return pa.array(
            _pairwise_angles(splits, _project_to_sphere(points, radius)).argmin(0)
        )

    assigned_df = materialize(
        rows_df.withColumn("cell", F.arrow_udf(find_nearest_split, "long")("vector")),
        "access-tree",
    )
    partial_stats_df = assigned_df.mapInArrow(
        partial(_compute_cell_stats, splits, radius),
        "split long, cell long, least double, most double, size long",
    )
    cell_stats = (
        partial_stats_df.groupBy("split", "cell")
        .agg(F.min("least"), F.max("most"), F.sum("size"))
        .collect()
    )
    minimum, maximum, sizes = *_empty_ranges(len(splits)), [0] * len(splits)
    for split, cell, *values in cell_stats:
        minimum[split, cell], maximum[split, cell], sizes[cell] = values
    return AccessTree(
        assigned_df,
        Node(splits, minimum, maximum),
        sizes,
        sample,
        radius,
        leaf_rows,
        block_rows,
    )


def mine_hard_negatives(
    tree: AccessTree,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Return the top hard negatives for each anchor-positive pair.

    The output columns are ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``.

    ``is_anchor`` is a predicate on ``vec_id`` and ``label``. An anchor's positives are the highest-scoring other
    rows with the same label. A positive's negatives are the highest-scoring rows with a different label whose
    score falls within the inclusive ``percent`` range of the positive's score. A positive that scores below zero
    has no negatives. Ties are broken by the smaller id. The result is empty if there are no rows, no anchors or
    only one label.
    """
    anchors_df = tree.rows.filter(is_anchor).drop("cell")
    full_range = F.array(_window(F.lit(0), F.lit(-SCORE_LIMIT), F.lit(SCORE_LIMIT)))
    positives_df = _search(
        tree, anchors_df.withColumn("windows", full_range), True, n_positives
    )
    positives_df = materialize(
        positives_df.selectExpr(
            "anchor_id",
            "bigint(rank) AS slot",
            "vec_id AS positive_id",
            "score AS positive_score",
        ),
        "positives",
    )

    # Cast to decimal so the products do not overflow. ``div`` rounds down for non-negative scores.
    score = "cast(positive_score AS decimal(19))"
    low = F.expr(f"({score} * {percent[0]:d} + 99) div 100")
    high = F.expr(f"{score} * {percent[1]:d} div 100")
    windows = positives_df.filter("positive_score >= 0").groupBy(
        F.col("anchor_id").alias("vec_id")
    )
    windows = windows.agg(
        F.collect_list(_window(F.col("slot"), low, high)).alias("windows")
    )
    negatives_df = _search(tree, anchors_df.join(windows, "vec_id"), False, n_negatives)
    return negatives_df.join(positives_df, ["anchor_id", "slot"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def build_subtree(rows: VectorRows, radius: float, leaf_rows: int) -> Node | VectorRows:
    """Recursively build a tree over ``rows``. Return a leaf if they fit in one or the split is too unbalanced."""
    if len(rows.ids) <= leaf_rows:
        return rows
    points = _project_to_sphere(rows.vectors, radius)
    splits = _sample_farthest_points(points, DEGREE)
    angles = _pairwise_angles(splits, points)
    nearest = angles.argmin(0)
    groups = [np.flatnonzero(nearest == split) for split in np.unique(nearest)]
    if max(map(len, groups)) > 0.95 * len(points):
        return rows
    mins, maxes = (
        np.stack([agg_fn(angles[:, group], 1) for group in groups], 1)
        for agg_fn in (np.min, np.max)
    )
    return Node(
        splits,
        mins,
        maxes,
        tuple(build_subtree(rows.take(group), radius, leaf_rows) for group in groups),
    )


class TopKSearch:
    """Tracks the top ``k`` rows per score window for a batch of anchors. ``scored`` counts exact scores computed."""

    def __init__(
        self, anchors: pa.Table, width: int, radius: float, same_label: bool, k: int
    ):
        windows = anchors["windows"].combine_chunks()
        self.owners = windows.value_parent_indices().to_numpy()
        self.slots, self.low, self.high = (
            np.array(windows.flatten().field(name)) for name in WINDOW_COLUMNS
        )
        self.anchors = VectorRows.of(anchors, width).take(self.owners)
        self.same_label = same_label
        self.k = k
        self.scored = 0

        norms = np.maximum(np.linalg.norm(self.anchors.vectors, axis=1), 1)
        self.directions = np.pad(
            self.anchors.vectors / norms[:, None], ((0, 0), (0, 1))
        )
        self.greatest = norms * radius
        self.exact_type = np.float64 if radius**2 < EXACT_IN_DOUBLES else np.int64
        self.scores = np.full((len(self.owners), k), -SCORE_LIMIT)
        self.ids = np.full((len(self.owners), k), NO_ID)

    def survivors(self, node: Node, windows: np.ndarray) -> np.ndarray:
        cosines = (
            np.stack([self.high[windows], self.low[windows]]) / self.greatest[windows]
        )
        return node.survivors(self.directions[windows], *np.arccos(cosines.clip(-1, 1)))

    def descend(
        self, tree: Node | VectorRows, windows: np.ndarray | None = None
    ) -> None:
        windows = np.flatnonzero(self.low <= self.high) if windows is None else windows
        if not len(windows):
            return
        if isinstance(tree, VectorRows):
            for offset in range(0, len(tree.ids), ROWS_PER_STEP):
                for window_batch in np.array_split(
                    windows, -(-len(windows) // WINDOWS_PER_STEP)
                ):
                    self._score(
                        tree.take(slice(offset, offset + ROWS_PER_STEP)), window_batch
                    )
            return
        for subtree, mask in zip(
            tree.subtrees, self.survivors(tree, windows).T, strict=True
        ):
            self.descend(subtree, windows[mask])

    def found(self) -> pa.Table:
        window, rank = np.nonzero(self.scores > -SCORE_LIMIT)
        columns = [
            self.anchors.ids[window],
            self.slots[window],
            self.ids[window, rank],
            self.scores[window, rank],
        ]
        return pa.table(columns, ["anchor_id", "slot", "vec_id", "score"])

    def _score(self, leaf: VectorRows, windows: np.ndarray) -> None:
        """Score ``leaf`` once per anchor rather than per window. Each anchor's ``windows`` must be contiguous."""
        starts = find_run_starts(self.owners[windows])
        anchors = self.anchors.take(windows[starts])
        scores = (
            anchors.vectors.astype(self.exact_type)
            @ leaf.vectors.astype(self.exact_type).T
        )
        self.scored += scores.size
        low = np.minimum.reduceat(self.low[windows], starts)
        high = np.maximum.reduceat(self.high[windows], starts)
        anchor, row = np.divmod(
            np.flatnonzero((scores >= low[:, None]) & (scores <= high[:, None])),
            len(leaf.ids),
        )
        eligible = ((anchors.labels[anchor] == leaf.labels[row]) == self.same_label) & (
            anchors.ids[anchor] != leaf.ids[row]
        )

        n_windows = np.diff(starts, append=len(windows))[anchor[eligible]]
        anchor = anchor[eligible].repeat(n_windows)
        row = row[eligible].repeat(n_windows)
        window = windows[starts[anchor] + concat_ranges(n_windows)]
        score = scores[anchor, row].astype(np.int64)
        in_range = (score >= self.low[window]) & (score <= self.high[window])
        self._admit(window[in_range], score[in_range], leaf.ids[row[in_range]])

    def _admit(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into each window's top ``k``, and raise the lower bound of windows with ``k`` matches."""
        updated = np.unique(windows)
        window_ids = np.concatenate([updated.repeat(self.k), windows])
        scores = np.concatenate([self.scores[updated].ravel(), scores])
        ids = np.concatenate([self.ids[updated].ravel(), ids])
        order = np.lexsort((ids, -scores, window_ids))
        top_k = order[find_run_starts(window_ids[order])[:, None] + np.arange(self.k)]
        self.scores[updated], self.ids[updated] = scores[top_k], ids[top_k]
        self.low[updated] = np.maximum(self.low[updated], self.scores[updated, -1])


def _search(
    tree: AccessTree, anchors_df: DataFrame, same_label: bool, k: int
) -> DataFrame:
    """Return the top ``k`` rows in each of the anchors' ``windows``, as ``MATCH_SCHEMA`` columns plus ``rank``."""
    width = tree.sample.vectors.shape[1]
    radius = tree.radius
    leaf_rows = tree.leaf_rows
    create_search = partial(
        TopKSearch, width=width, radius=radius, same_label=same_label, k=k
    )
    route = with_memory_release(
        partial(_route_anchors, create_search, tree.root, tree.sample)
    )
    routed_df = anchors_df.select("vec_id", "label", "vector", "windows").mapInArrow(
        route,
        f"{ROW_SCHEMA}, windows array<struct<slot:long,low:long,high:long>>, cells array<long>",
    )
    probes_df = (
        materialize(routed_df, "routed-anchors")
        .withColumn("cell", F.explode("cells"))
        .drop("cells")
    )
    n_windows = dict(probes_df.groupBy("cell").agg(F.sum(F.size("windows"))).collect())

    def count_blocks(sizes) -> list[int]:
        return [-(-size // tree.block_rows) for size in sizes]

    block_counts = {
        "row_block": count_blocks(tree.cell_sizes),
        "anchor_block": count_blocks(
            n_windows.get(cell, 0) for cell in range(len(tree.cell_sizes))
        ),
    }
    n_partitions = max(
        shuffle_partitions(anchors_df.sparkSession),
        int(np.dot(*block_counts.values())) // DEGREE,
    )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
        n_salts, n_replicas = (
            constant(block_counts[name], "array<int>")[F.col("cell")]
            for name in (salt_col, replica_col)
        )
        salted_df = df.filter(n_replicas > 0).withColumn(
            salt_col, F.pmod(F.hash("vec_id"), n_salts)
        )
        replicated_df = salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        return replicated_df.repartition(n_partitions, "cell", *block_counts).groupBy(
            "cell", *block_counts
        )

    def search_tile(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        search = create_search(anchors)
        search.descend(
            build_subtree(
                _drop_excess_duplicates(VectorRows.of(rows, width), k + 1),
                radius,
                leaf_rows,
            )
        )
        return search.found()

    tiles = group_by_tile(tree.rows, "row_block", "anchor_block").cogroup(
        group_by_tile(probes_df, "anchor_block", "row_block")
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    )
    return (
        tiles.applyInArrow(search_tile, MATCH_SCHEMA)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )


def _route_anchors(
    start, root: Node, sample: VectorRows, batches
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor with the cells it must probe, after searching ``sample`` to narrow its windows."""
    for batch in batches:
        search = start(pa.table(batch))
        search.descend(sample)
        unpruned = (
            search.survivors(root, np.arange(len(search.owners)))
            & (search.low <= search.high)[:, None]
        )
        probe_mask = np.zeros((len(batch), unpruned.shape[1]), bool)
        np.logical_or.at(probe_mask, search.owners, unpruned)
        narrowed = pa.StructArray.from_arrays(
            [search.slots, search.low, search.high], WINDOW_COLUMNS
        )
        windows = _to_list_array(
            np.bincount(search.owners, minlength=len(batch)), narrowed
        )
        cells = _to_list_array(probe_mask.sum(1), pa.array(np.nonzero(probe_mask)[1]))
        yield batch.drop_columns("windows").append_column(
            "windows", windows
        ).append_column("cells", cells)


def _compute_cell_stats(
    splits: np.ndarray, radius: float, batches
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial aggregates of the root's angle ranges and cell sizes."""
    min_angles, max_angles, sizes = *_empty_ranges(len(splits)), np.zeros(
        len(splits), np.int64
    )
    for batch in batches:
        angles = _pairwise_angles(
            splits,
            _project_to_sphere(
                VectorRows.of(batch, splits.shape[1] - 1).vectors, radius
            ),
        )
        cells = batch["cell"].to_numpy()
        np.minimum.at(min_angles.T, cells, angles.T)
        np.maximum.at(max_angles.T, cells, angles.T)
        sizes += np.bincount(cells, minlength=len(splits))
    split, cell = np.nonzero(min_angles <= max_angles)
    columns = [
        split,
        cell,
        min_angles[split, cell],
        max_angles[split, cell],
        sizes[cell],
    ]
    yield pa.record_batch(columns, ["split", "cell", "least", "most", "size"])


def _drop_excess_duplicates(rows: VectorRows, max_copies: int) -> VectorRows:
    """Keep the ``max_copies`` smallest ids per (label, vector), since the rest can never appear in a result."""
    order = np.argsort(rows.ids)
    keys = np.ascontiguousarray(np.column_stack([rows.labels, rows.vectors])[order])
    group_ids = np.unique(
        keys.view(f"V{keys.itemsize * keys.shape[1]}").ravel(), return_inverse=True
    )[1]
    return rows.take(
        order[np.argsort(group_ids, kind="stable")][
            concat_ranges(np.bincount(group_ids)) < max_copies
        ]
    )


def _project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(1), 0))]
    )


def _pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos((left @ right.T).clip(-1, 1))


def _sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` distinct points by greedy farthest-point sampling."""
    selected = [0]
    min_angles = np.full(len(points), np.inf)
    while len(selected) < count:
        min_angles = np.minimum(
            min_angles, _pairwise_angles(points[selected[-1:]], points)[0]
        )
        if min_angles.max() < TOLERANCE:
            break
        selected.append(min_angles.argmax())
    return points[selected]


def _empty_ranges(count: int) -> tuple[np.ndarray, np.ndarray]:
    return np.full((count, count), np.inf), np.full((count, count), -np.inf)


def _window(slot: Column, low: Column, high: Column) -> Column:
    return F.struct(slot, low, high).cast("struct<slot:long,low:long,high:long>")


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), values)
