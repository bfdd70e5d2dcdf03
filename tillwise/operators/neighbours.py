"""Nearest neighbour search by cosine similarity over `(key, factors)` vectors. All-zero vectors are excluded.

Both searches partition the vectors into cells around pivots. Exact search packs the cells into blocks and prunes
those that cannot contain closer neighbours; approximate search probes a calibrated number of the nearest cells.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from tillwise.operators.vector_blocks import BlockSearch
from tillwise.operators.vector_search import (
    BATCH_SCORES,
    find_top_k_matches,
    normalize_rows,
)
from tillwise.runtime.arrays import to_list_column, to_matrix
from tillwise.runtime.ordering import top_k_per_group
from tillwise.runtime.scratch import Workspace, materialize

# Up to this many vectors, a brute-force search takes no longer than building the blocks.
UNPACKED_VECTORS = 32_768
# Pivot refinement iterations for exact search. Better pivots tighten the bounds but never change the results.
KMEANS_ITERATIONS = 3
# Pivots are serialized with each task, so their number is capped.
MAX_CELLS = 16_384
# Number of sampled vectors whose exact neighbours calibrate how many cells approximate search probes.
CALIBRATION_SAMPLE_SIZE = 1_000


def find_nearest_neighbours(
    vectors: DataFrame, key: str, k: int, query_keys: DataFrame | None = None
) -> DataFrame:
    """Return `(key, rank, neighbor_id, cosine)` with each id's exact `k` nearest neighbours, excluding itself.

    If `query_keys` is given, only those ids are queried.
    """
    points = _to_points(vectors, key)
    query_ids = None if query_keys is None else query_keys.selectExpr(f"{key} as id")
    n_points = points.count()
    if n_points <= UNPACKED_VECTORS:
        return _search_neighbours(
            points if query_ids is None else points.join(query_ids, "id", "left_semi"),
            points,
            k,
            key,
        )
    with Workspace(vectors.sparkSession, "vector-blocks") as workspace:
        neighbours = _prepare_block_search(
            points, n_points, query_ids, k, workspace
        ).neighbours()
        return materialize(neighbours.toDF(key, "rank", "neighbor_id", "cosine"))


def measure_search_cost(vectors: DataFrame, key: str, k: int) -> DataFrame:
    """Return `(level, n_pairs, n_visited, share)`, counting the block and vector pairs exact search cannot prune.

    A `share` near 1 means that the vectors are not clustered and only `find_approx_neighbours` will scale.
    """
    points = _to_points(vectors, key)
    with Workspace(vectors.sparkSession, "vector-blocks") as workspace:
        return _prepare_block_search(
            points, points.count(), None, k, workspace
        ).effort()


def find_approx_neighbours(
    vectors: DataFrame, key: str, k: int, target_recall: float = 0.96
) -> DataFrame:
    """Approximate `find_nearest_neighbours`. Some neighbours may be missed, but the returned cosines are exact.

    The search probes enough cells to reach `target_recall` on a bounded, hash-based sample of the vectors.
    Unclustered data therefore increases runtime rather than reducing recall.
    """
    points = _to_points(vectors, key)
    n_cells = min(math.isqrt(points.count()) // 2, MAX_CELLS)
    if n_cells < 2:
        return _search_neighbours(points, points, k, key)
    pivots = _fit_pivots(points, n_cells)
    probes = _assign_nearest_cells(
        points, pivots, _estimate_probe_count(points, pivots, k, target_recall)
    )
    return _search_neighbours(
        probes, _limit_duplicate_vectors(probes.filter("visit = 0"), k), k, key
    )


def drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows whose `factors` are all zero."""
    return vectors.filter("array_max(factors) != 0 or array_min(factors) != 0")


def _to_points(vectors: DataFrame, key: str) -> DataFrame:
    return drop_zero_vectors(vectors).selectExpr(f"{key} as id", "factors")


def _prepare_block_search(
    points: DataFrame,
    n_points: int,
    query_ids: DataFrame | None,
    k: int,
    workspace: Workspace,
) -> BlockSearch:
    pivots = (
        _fit_pivots(points, min(math.isqrt(n_points), MAX_CELLS), KMEANS_ITERATIONS)
        if n_points
        else np.ones((1, 1))
    )
    assigned = _assign_nearest_cells(points, pivots, 1).drop("visit")
    if query_ids is None:
        return BlockSearch.prepare(
            assigned.withColumn("asks", lit(True)), pivots, k, workspace
        )
    flagged = assigned.join(
        query_ids.distinct().withColumn("asks", lit(True)), "id", "left"
    ).fillna({"asks": False})
    return BlockSearch.prepare(workspace.store(flagged), pivots, k, workspace)


def _limit_duplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Keep the `k` + 1 smallest ids among identical vectors; ties break by id, so the rest never reach the top `k`."""
    return materialize(
        top_k_per_group(points, ["cell", "factors"], ["id"], k + 1).drop("rank")
    )


def _search_neighbours(
    queries: DataFrame, points: DataFrame, k: int, key: str
) -> DataFrame:
    return find_top_k_matches(queries, points, k, neighbours=True).toDF(
        key, "rank", "neighbor_id", "cosine"
    )


def _sample_by_hash(points: DataFrame, n: int, salt: str) -> DataFrame:
    """Sample `n` rows deterministically by a salted hash of their ids."""
    return points.orderBy(xxhash64(lit(salt), "id")).limit(n)


def _fit_pivots(points: DataFrame, n_cells: int, n_iterations: int = 1) -> np.ndarray:
    """Fit unit-length pivots with `n_iterations` of spherical k-means, initialized from a hash-based sample."""
    pivots = normalize_rows(
        to_matrix(_sample_by_hash(points, n_cells, "pivot").toArrow()["factors"])
    )
    for _ in range(n_iterations):
        pivots = _compute_centroids(points, pivots)
    return pivots


def _compute_centroids(points: DataFrame, pivots: np.ndarray) -> np.ndarray:
    n_cells = len(pivots)

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(pivots)
        for _, unit_vectors in _iter_normalized_batches(batches, n_cells):
            np.add.at(sums, (unit_vectors @ pivots.T).argmax(axis=1), unit_vectors)
        yield pa.record_batch(
            {"cell": np.arange(n_cells), "sums": to_list_column(sums)}
        )

    sums_sql = ", ".join(f"sum(sums[{dim}])" for dim in range(pivots.shape[1]))
    partial_sums = points.mapInArrow(sum_by_cell, "cell bigint, sums array<double>")
    cell_sums = drop_zero_vectors(
        partial_sums.groupBy("cell").agg(expr(f"array({sums_sql}) as factors"))
    ).toArrow()
    return (
        normalize_rows(to_matrix(cell_sums.sort_by("cell")["factors"]))
        if cell_sums.num_rows
        else pivots
    )


def _iter_normalized_batches(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices small enough to score against all pivots at once, each with its unit vectors."""
    chunk_size = max(BATCH_SCORES // n_cells, 1)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, normalize_rows(to_matrix(chunk["factors"]))


def _assign_nearest_cells(points: DataFrame, pivots: np.ndarray, n: int) -> DataFrame:
    """Return `(id, factors, visit, cell)` for each point's `n` nearest cells, materializing only one row per point."""

    def append_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _iter_normalized_batches(batches, len(pivots)):
            cosines = unit_vectors @ pivots.T
            ranked_cells = (
                cosines.argmax(axis=1)[:, None]
                if n == 1
                else np.argsort(-cosines, axis=1, kind="stable")
            )
            yield batch.select(["id", "factors"]).append_column(
                "cells", to_list_column(ranked_cells[:, :n])
            )

    factors_type = points.schema["factors"].dataType.simpleString()
    assigned = points.mapInArrow(
        append_cells, f"id bigint, factors {factors_type}, cells array<bigint>"
    )
    assigned = materialize(
        assigned.withColumn("cells", col("cells").cast("array<int>"))
    )
    return assigned.selectExpr("id", "factors", "posexplode(cells) as (visit, cell)")


def _estimate_probe_count(
    points: DataFrame, pivots: np.ndarray, k: int, target_recall: float
) -> int:
    """Estimate how many of a vector's nearest cells must be probed to reach `target_recall`."""
    sample = materialize(
        _sample_by_hash(points, CALIBRATION_SAMPLE_SIZE, "calibration")
    )
    ground_truth = _search_neighbours(sample, points, k, "id").join(
        broadcast(sample), "id"
    )
    pairs = points.selectExpr("id as neighbor_id", "factors as neighbor").join(
        broadcast(ground_truth), "neighbor_id"
    )
    probe_counts = []
    for batch, unit_vectors in _iter_normalized_batches(
        pairs.select("factors", "neighbor").toArrow().to_batches(), len(pivots)
    ):
        cosines = unit_vectors @ pivots.T
        neighbour_cells = (to_matrix(batch["neighbor"]) @ pivots.T).argmax(
            axis=1, keepdims=True
        )
        probe_counts.append(
            (cosines >= np.take_along_axis(cosines, neighbour_cells, axis=1)).sum(
                axis=1
            )
        )
    return int(
        np.quantile(np.concatenate(probe_counts), target_recall, method="higher")
    )
