"""Exact nearest-neighbour search over packed vector blocks, using distance bounds to prune block pairs.

A block is one row holding the packed vectors of part of a cell. The distance between two unit vectors is at least the
distance between their projections onto the line through their cells' pivots, which is the sum of their distances to
the hyperplane bisecting those pivots (Ramaswamy and Rose, 2011). For every other cell, a block therefore stores

- `clearance`: the minimum distance from its vectors to that hyperplane;
- `overreach`: the furthest any query's search radius extends past the hyperplane, given the neighbours in its block.

Two blocks are compared only if the query block's overreach is at least the candidate block's clearance, which takes
only a join on scalar columns. Whole blocks are then shuffled to the tiles in which they have a matching block, where
the same bound is applied to each query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    try_divide,
)

from tillwise.operators import vector_search
from tillwise.operators.vector_search import (
    BATCH_SCORES,
    compute_exact_scores,
    normalize_rows,
)
from tillwise.runtime.arrays import (
    to_list_column,
    to_matrix,
    flatten_list_column,
    run_positions,
)
from tillwise.runtime.frames import create_local_table
from tillwise.runtime.joins import lookup_join
from tillwise.runtime.ordering import TIE_DECIMALS, score_desc, top_k_per_group
from tillwise.runtime.scratch import Workspace
from tillwise.runtime.tasks import by_task, task_count

BLOCK_VECTORS = 8_192
# Above this many points, tiles grow with the table to limit block replication. Memory caps the growth at these
# multiples of the default size: a task unpacks its whole band, but its stripe only one block at a time.
STRETCH_POINTS = 65_536
BAND_STRETCH = 2
STRIPE_STRETCH = 8

_LAYOUT_SCHEMA = """cell int, offers boolean, first_block int, n_blocks int,
    band double, bands double, stripe double, stripes double"""
_BLOCK_SCHEMA = """block int, cell int, band int, stripe int, n_queries bigint, n_candidates bigint,
    ids binary, vectors binary, floors binary, overreach array<double>, clearance array<double>"""
_RESULT_SCHEMA = "query_id bigint, neighbor_id bigint, cosine double, n_products bigint"
# Pads every search radius to cover rounding error in the distance to a hyperplane.
_TOLERANCE = 1e-6


@dataclass(frozen=True, eq=False)
class BlockSearch:
    """The persisted `blocks` of a `k`-nearest-neighbour search, and the block `pairs` that remain after pruning."""

    blocks: DataFrame
    pairs: DataFrame
    pivots: np.ndarray
    k: int
    dtype: type

    @classmethod
    def prepare(
        cls, points: DataFrame, pivots: np.ndarray, k: int, workspace: Workspace
    ) -> "BlockSearch":
        """Pack materialized `(id, factors, cell, asks)` rows into blocks and find the block pairs to compare.

        `cell` is the index of the nearest unit vector in `pivots`, and `asks` marks the query points.
        """
        dtype = (
            np.float32
            if points.schema["factors"].dataType.simpleString() == "array<float>"
            else np.float64
        )
        # Each query also matches itself, so search for one extra neighbour.
        pack_block = partial(_pack, pivots=pivots, n_best=k + 1, dtype=dtype)
        blocks = workspace.store(
            _by_block(_with_candidate_flag(points, k + 1), k + 1).applyInArrow(
                lambda rows: pack_block(rows), _BLOCK_SCHEMA
            )
        )

        query_bounds = blocks.filter("n_queries > 0").selectExpr(
            "block as asker",
            "band",
            "n_queries",
            "cell as home",
            "posexplode(overreach) as (away, overreach)",
        )
        candidate_bounds = blocks.filter("n_candidates > 0").selectExpr(
            "block as offerer",
            "stripe",
            "n_candidates",
            "cell as away",
            "posexplode(clearance) as (home, clearance)",
        )
        pair_bounds = query_bounds.filter("overreach >= 0").join(
            candidate_bounds.hint("merge"), ["home", "away"]
        )
        pairs = pair_bounds.filter("overreach >= clearance").drop(
            "home", "away", "overreach", "clearance"
        )
        return cls(blocks, workspace.store(pairs), pivots, k, dtype)

    def neighbours(self) -> DataFrame:
        """Return `(query_id, rank, neighbor_id, cosine)`: each query's `k` nearest neighbours, excluding itself."""
        matches = self._found().filter("query_id != neighbor_id")
        top_k = top_k_per_group(
            matches, ["query_id"], [score_desc("cosine"), "neighbor_id"], self.k
        )
        return top_k.select("query_id", "rank", "neighbor_id", "cosine")

    def effort(self) -> DataFrame:
        """Return pruning statistics `(level, n_pairs, n_visited, share)` at the "blocks" and "vectors" levels."""
        total_exprs = [
            "count_if(n_queries > 0) * count_if(n_candidates > 0)",
            "sum(n_queries) * sum(n_candidates)",
        ]
        visited_counts = [
            self.pairs.count(),
            self._found().selectExpr("zeroifnull(sum(n_products))").first()[0],
        ]
        rows = zip(
            ("blocks", "vectors"),
            self.blocks.selectExpr(
                *(f"zeroifnull({expr})" for expr in total_exprs)
            ).first(),
            visited_counts,
        )
        stats = create_local_table(
            self.blocks.sparkSession,
            rows,
            "level string, n_pairs bigint, n_visited bigint",
        )
        return stats.withColumn("share", try_divide("n_visited", "n_pairs"))

    def _found(self) -> DataFrame:
        """Return each tile's top neighbours per query, plus one row per tile with its dot product count."""
        total_exprs = [
            "max(band) + 1",
            "max(stripe) + 1",
            "sum(n_queries * n_candidates)",
        ]
        n_bands, n_stripes, n_scores = self.pairs.selectExpr(
            *(f"zeroifnull({expr})" for expr in total_exprs)
        ).first()
        task_size_bounds = vector_search.MIN_TASK_SCORES, vector_search.TASK_SCORES
        n_tasks = min(
            task_count(self.pairs.sparkSession, n_scores, *task_size_bounds),
            max(n_bands * n_stripes, 2),
        )

        def group_by_tile(block_column: str, *extra_columns: str) -> GroupedData:
            tile_ids = collect_set(col("band") * n_stripes + col("stripe")).alias(
                "tiles"
            )
            tiles_by_block = (
                self.pairs.groupBy(col(block_column).alias("block"))
                .agg(tile_ids)
                .hint("merge")
            )
            assigned = self.blocks.repartition(n_tasks, "block").join(
                tiles_by_block, "block"
            )
            replicated = assigned.select(
                explode("tiles").alias("tile"), "cell", "ids", "vectors", *extra_columns
            )
            return by_task(replicated.toDF(*replicated.columns), "tile", n_tasks)

        search = partial(
            _search_tile, pivots=self.pivots, n_best=self.k + 1, dtype=self.dtype
        )
        tiles = group_by_tile("asker", "floors").cogroup(
            group_by_tile("offerer", "clearance")
        )
        return tiles.applyInArrow(
            lambda band, stripe: search(band, stripe), _RESULT_SCHEMA
        )


def _with_candidate_flag(points: DataFrame, n_best: int) -> DataFrame:
    """Add the candidate flag `offers`. Among duplicate vectors, only the `n_best` smallest ids can be in a result."""
    ranked = top_k_per_group(
        points.select("factors", "id"), ["factors"], ["id"], n_best + 1
    )
    cutoff_ids = ranked.filter(f"rank > {n_best}").selectExpr(
        "factors", "id as first_surplus"
    )
    joined = lookup_join(points, cutoff_ids, "factors", rereadable=True)
    return joined.withColumn(
        "offers", F.expr("coalesce(id < first_surplus, true)")
    ).drop("first_surplus")


def _by_block(points: DataFrame, n_best: int) -> GroupedData:
    """Hash-partition each cell's points into blocks, and assign each block a query band and a candidate stripe.

    The collected counts and the broadcast layout each have at most two rows per pivot.
    """
    spark = points.sparkSession
    cell_counts = sorted(
        points.groupBy("cell", "offers").agg(count("*"), count_if("asks")).collect()
    )
    n_points, n_queries = (sum(row[i] for row in cell_counts) for i in (2, 3))
    queries_per_core = n_queries / spark.sparkContext.defaultParallelism
    scale_factor = max(n_points / STRETCH_POINTS, 1)
    max_band_size = vector_search.BAND_VECTORS * min(scale_factor, BAND_STRETCH)
    band_size = max(
        min(max_band_size, vector_search.TILE_RESULTS / n_best, queries_per_core), 1
    )
    stripe_size = vector_search.STRIPE_VECTORS * min(scale_factor, STRIPE_STRETCH)

    layout = []
    block_offset = 0
    band_offset = 0.0
    stripe_offset = 0.0
    for cell, is_candidate, n_cell_points, n_cell_queries in cell_counts:
        n_blocks = math.ceil(n_cell_points / BLOCK_VECTORS)
        band_span = n_cell_queries / band_size
        stripe_span = is_candidate * n_cell_points / stripe_size
        layout.append(
            (
                cell,
                is_candidate,
                block_offset,
                n_blocks,
                band_offset,
                band_span,
                stripe_offset,
                stripe_span,
            )
        )
        block_offset = block_offset + n_blocks
        band_offset = band_offset + band_span
        stripe_offset = stripe_offset + stripe_span

    joined = points.join(
        broadcast(create_local_table(spark, layout, _LAYOUT_SCHEMA)), ["cell", "offers"]
    )
    assigned = joined.withColumn("part", F.expr("pmod(hash(id), n_blocks)")).selectExpr(
        *points.columns,
        "first_block + part as block",
        "int(band + bands * part / n_blocks) as band",
        "int(stripe + stripes * part / n_blocks) as stripe",
    )
    return by_task(
        assigned, "block", task_count(spark, n_points, BLOCK_VECTORS, 8 * BLOCK_VECTORS)
    )


def _pack(rows: pa.Table, pivots: np.ndarray, n_best: int, dtype: type) -> pa.Table:
    """Pack a block's points into one `_BLOCK_SCHEMA` row.

    `floors` holds a lower bound on each query's `n_best`-th largest cosine, and NaN for non-query points.
    """
    vectors = to_matrix(rows["factors"], dtype)
    cell = rows["cell"][0].as_py()
    is_candidate = rows["offers"][0].as_py()
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    is_query = rows["asks"].to_numpy()
    unit_vectors_f32 = unit_vectors.astype(np.float32)
    pivot_distances = _pivot_distances(pivots, pivots[cell])
    # A non-candidate point has at least `n_best` duplicates that are candidates, so its bound stays close to 1.
    floors = np.full(len(unit_vectors), 1 - _error(unit_vectors))
    overreach = np.full(len(pivots), -np.inf)
    clearance = np.full(len(pivots), np.inf)
    for batch in _batches(
        np.arange(len(unit_vectors)), max(len(unit_vectors), len(pivots))
    ):
        if is_candidate:
            floors[batch] = _nth_largest(
                unit_vectors_f32[batch] @ unit_vectors_f32.T, n_best
            ) - _error(unit_vectors)
        pivot_cosines = unit_vectors[batch] @ pivots.T
        plane_distances = (pivot_cosines[:, [cell]] - pivot_cosines) / pivot_distances
        query_overreach = (
            _cosine_to_distance(floors[batch])[:, None] - plane_distances
        )[is_query[batch]]
        overreach = np.maximum(overreach, query_overreach.max(axis=0, initial=-np.inf))
        clearance = np.minimum(clearance, plane_distances.min(axis=0))

    arrays = {
        "ids": rows["id"].to_numpy(),
        "vectors": vectors,
        "floors": np.where(is_query, floors, np.nan),
    }
    return pa.table(
        {name: rows[name][:1] for name in ("block", "cell", "band", "stripe")}
        | {
            "n_queries": [int(is_query.sum())],
            "n_candidates": [is_candidate * len(unit_vectors)],
        }
        | {name: [values.tobytes()] for name, values in arrays.items()}
        | {
            "overreach": to_list_column(overreach[None]),
            "clearance": to_list_column(clearance[None]),
        }
    )


def _search_tile(
    band: pa.Table, stripe: pa.Table, pivots: np.ndarray, n_best: int, dtype: type
) -> pa.Table:
    (ids, queries), floors = _unpack_blocks(band, dtype), _decode_binary_column(
        band["floors"], np.float64
    )
    block_idx = np.repeat(
        np.arange(len(band)),
        [packed_ids.as_buffer().size // 8 for packed_ids in band["ids"]],
    )
    ids, queries, block_idx, floors = (
        values[~np.isnan(floors)] for values in (ids, queries, block_idx, floors)
    )
    band_cells = band["cell"].to_numpy()
    queries_f32 = queries.astype(np.float32)
    error_bound = _error(queries)
    own_pivot_cosines = np.einsum("ij,ij->i", queries, pivots[band_cells[block_idx]])

    top_k = _TopKNeighbours(floors, n_best)
    n_products = 0
    for block in (
        stripe.slice(i, 1) for i in np.argsort(stripe["cell"].to_numpy(), kind="stable")
    ):
        (candidate_ids, candidates), pivot = (
            _unpack_blocks(block, dtype),
            pivots[block["cell"][0].as_py()],
        )
        plane_distances = (own_pivot_cosines - queries @ pivot) / _pivot_distances(
            pivots[band_cells], pivot
        )[block_idx]
        min_distances = (
            plane_distances
            + flatten_list_column(block["clearance"])[0][band_cells][block_idx]
        )
        candidates_f32 = candidates.astype(np.float32).T
        for rows in _batches(
            np.flatnonzero(min_distances <= _cosine_to_distance(top_k.floors)),
            len(candidates),
        ):
            scores = queries_f32[rows] @ candidates_f32
            thresholds = top_k.floors[rows] - error_bound
            n_products += scores.size
            meets_threshold = scores.max(axis=1) >= thresholds
            rows = rows[meets_threshold]
            scores = scores[meets_threshold]
            thresholds = np.maximum(
                thresholds[meets_threshold],
                _nth_largest(scores, n_best) - 2 * error_bound,
            )
            row, column = np.nonzero(scores >= thresholds[:, None])
            top_k.add(
                rows[row],
                candidate_ids[column],
                compute_exact_scores(queries[rows], candidates, row, column),
            )

    rows, neighbor_ids, cosines = top_k.settled()
    matches = pa.table(
        {"query_id": ids[rows], "neighbor_id": neighbor_ids, "cosine": cosines}
    )
    return pa.concat_tables(
        [matches, pa.table({"n_products": [n_products]})], promote_options="default"
    )


class _TopKNeighbours:
    """Tracks each query's top `n_best` neighbours, raising the cosine lower bounds in `floors` as results improve."""

    def __init__(self, floors: np.ndarray, n_best: int):
        self.floors = floors
        self._n_best = n_best
        self._n_new = 0
        self._parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def add(self, rows: np.ndarray, ids: np.ndarray, cosines: np.ndarray) -> None:
        self._parts.append((rows, ids, cosines))
        self._n_new += len(rows)
        if self._n_new > self._n_best * len(self.floors):
            self.settled()

    def settled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the top `n_best` per query, update `floors`, and return the query rows, neighbour ids and cosines."""
        rows, ids, cosines = map(np.concatenate, zip(*self._parts))
        order = np.lexsort((ids, -np.round(cosines, TIE_DECIMALS), rows))
        rank = run_positions(rows[order]) + 1
        top_idx = order[rank <= self._n_best]
        cutoff_idx = order[rank == self._n_best]
        self.floors[rows[cutoff_idx]] = np.maximum(
            self.floors[rows[cutoff_idx]], cosines[cutoff_idx] - 2 * 10.0**-TIE_DECIMALS
        )
        self._parts, self._n_new = [(rows[top_idx], ids[top_idx], cosines[top_idx])], 0
        return self._parts[0]


def _unpack_blocks(blocks: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and unit vectors of all points in `blocks`."""
    ids = _decode_binary_column(blocks["ids"], np.int64)
    return ids, normalize_rows(
        _decode_binary_column(blocks["vectors"], dtype)
        .astype(np.float64)
        .reshape(len(ids), -1)
    )


def _decode_binary_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _batches(rows: np.ndarray, n_columns: int) -> Iterator[np.ndarray]:
    batch_size = max(BATCH_SCORES // n_columns, 1)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _nth_largest(scores: np.ndarray, n: int) -> np.ndarray:
    """Return each row's n-th largest cosine, or -2 (below any cosine) if there are fewer than `n` columns."""
    if scores.shape[1] < n:
        return np.full(len(scores), -2.0)
    return np.partition(scores, -n, axis=1)[:, -n].astype(np.float64)


def _cosine_to_distance(floors: np.ndarray) -> np.ndarray:
    """Convert cosine lower bounds to upper bounds on the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * floors, 0)) + _TOLERANCE


def _pivot_distances(pivots: np.ndarray, other_pivot: np.ndarray) -> np.ndarray:
    """Return each pivot's distance to `other_pivot`, slightly overestimated to keep the bounds conservative."""
    return np.linalg.norm(pivots - other_pivot, axis=1) + _TOLERANCE


def _error(unit_vectors: np.ndarray) -> float:
    """Return a bound that exceeds a cosine's float32 rounding error by more than the tie tolerance."""
    return (unit_vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)
