"""Top-k vector search using tiled matrix multiplication.

Queries are hash-partitioned into bands and candidates into stripes, both of bounded size. A task multiplies one
band by one stripe (a tile) and returns only each query's top `k`, so the full cross join is never materialized
as rows, and neither side has to fit on one machine.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr, lit

from tillwise.runtime.arrays import to_matrix, run_positions
from tillwise.runtime.frames import create_local_table
from tillwise.runtime.ordering import TIE_DECIMALS, score_desc, top_k_per_group
from tillwise.runtime.tasks import by_task, task_count

STRIPE_VECTORS = 32_768
BAND_VECTORS = 65_536
TILE_RESULTS = 4_000_000
TILE_SKIPS = 500_000
# Scores per batch within a task, followed by the minimum and maximum number of scores per task.
BATCH_SCORES = 1 << 21
MIN_TASK_SCORES = 1 << 23
TASK_SCORES = 1 << 30

_RESULT_SCHEMA = "query_id bigint, rank int, candidate_id bigint, score double"
_GRID_SCHEMA = "cell int, first_tile int, bands int, stripes int"


class _TileGrid(NamedTuple):
    """The tile layout of one cell. Tiles are numbered from `first_tile`, band by band."""

    cell: int
    first_tile: int
    bands: int
    stripes: int


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    neighbours: bool = False,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Return `(query_id, rank, candidate_id, score)`: each query's top `k` candidates by dot product.

    Both inputs have the columns `id` and `factors`, and are read twice. Scores are doubles and ties are broken by the
    smaller id. With `neighbours`, the score is cosine similarity, vectors must be nonzero and self-matches are excluded.

    The search can be restricted in one of two ways. `skip` holds `(id, skipped_id)` pairs to exclude; it may contain
    duplicates, is also read twice, and counts towards the tile size. Alternatively, both inputs have a low-cardinality
    `cell` column, and a query is compared only with candidates in the same cell; a query may appear once per cell.
    """
    spark = queries.sparkSession
    has_cells = "cell" in queries.columns
    if not has_cells:
        queries, candidates = (
            df.selectExpr("*", "0 as cell") for df in (queries, candidates)
        )
    grids, n_tasks = _plan_tiles(
        queries, candidates, k, 0 if skip is None else skip.count()
    )
    if not grids:
        return create_local_table(spark, [], _RESULT_SCHEMA)

    def assign_tiles(
        df: DataFrame, band_expr: str, stripe_expr: str, value_column: str
    ) -> DataFrame:
        if has_cells:
            df = df.join(
                broadcast(create_local_table(spark, grids, _GRID_SCHEMA)), "cell"
            )
        else:
            df = df.withColumns(
                {name: lit(value) for name, value in grids[0]._asdict().items()}
            )
        assigned = df.selectExpr(
            "*", f"{band_expr} as band", f"{stripe_expr} as stripe"
        )
        return assigned.selectExpr(
            "first_tile + band * stripes + stripe", "id", value_column
        ).toDF("tile", "id", value_column)

    if n_tasks > spark.sparkContext.defaultParallelism:
        # Candidates are replicated to every band; repartition so a single-file catalog is not exploded in one task.
        candidates = candidates.repartition(n_tasks, "id")
    bands = assign_tiles(
        queries, "pmod(hash(id), bands)", "explode(sequence(0, stripes - 1))", "factors"
    )
    stripes = assign_tiles(
        candidates,
        "explode(sequence(0, bands - 1))",
        "pmod(hash(id), stripes)",
        "factors",
    )
    if skip is not None:
        exclusions = assign_tiles(
            skip.distinct(),
            "pmod(hash(id), bands)",
            "pmod(hash(skipped_id), stripes)",
            "skipped_id",
        )
        # Use empty arrays, because long runs of null arrays are much slower to transfer to a task.
        bands = bands.unionByName(
            exclusions.withColumn("factors", array()), allowMissingColumns=True
        )
    matches = (
        by_task(bands, "tile", n_tasks)
        .cogroup(by_task(stripes, "tile", n_tasks))
        .applyInArrow(
            lambda band, stripe: _search_tile(band, stripe, k, neighbours),
            _RESULT_SCHEMA,
        )
    )
    is_final = not has_cells and grids[0].stripes == 1
    return (
        matches
        if is_final
        else top_k_per_group(
            matches, ["query_id"], [score_desc("score"), "candidate_id"], k
        )
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row of a matrix to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _plan_tiles(
    queries: DataFrame, candidates: DataFrame, k: int, n_excluded: int
) -> tuple[list[_TileGrid], int]:
    """Return a tile grid for each cell with both queries and candidates, and the total number of tasks."""
    combined = queries.selectExpr("cell", "true as asks").unionByName(
        candidates.selectExpr("cell", "false as asks")
    )
    cell_counts = (
        combined.groupBy("cell")
        .agg(expr("count_if(asks)"), expr("count_if(not asks)"))
        .collect()
    )
    n_scores = sum(
        n_queries * n_candidates for _, n_queries, n_candidates in cell_counts
    )
    n_tasks = task_count(queries.sparkSession, n_scores, MIN_TASK_SCORES, TASK_SCORES)

    grids, n_tiles = [], 0
    for cell, n_queries, n_candidates in sorted(cell_counts):
        if n_queries and n_candidates:
            n_stripes = math.ceil(n_candidates / STRIPE_VECTORS)
            n_bands = max(
                math.ceil(n_queries / BAND_VECTORS),
                math.ceil(n_queries * min(k, n_candidates) / TILE_RESULTS),
                math.ceil(n_excluded / (n_stripes * TILE_SKIPS)),
                math.ceil(n_tasks * n_queries * n_candidates / (n_scores * n_stripes)),
            )
            grids.append(_TileGrid(cell, n_tiles, n_bands, n_stripes))
            n_tiles += n_bands * n_stripes
    return grids, max(n_tasks, n_tiles // max(len(grids), 1))


def _search_tile(
    band: pa.Table, stripe: pa.Table, k: int, neighbours: bool
) -> pa.Table:
    column_names = ["query_id", "rank", "candidate_id", "score"]
    results = [
        pa.schema(
            zip(column_names, [pa.int64(), pa.int32(), pa.int64(), pa.float64()])
        ).empty_table()
    ]
    queries = band.filter(band["factors"].is_valid())
    if "skipped_id" in band.column_names:
        queries = queries.filter(queries["skipped_id"].is_null())
    if not queries.num_rows or not stripe.num_rows:
        return results[0]

    exclusions = _get_excluded_pairs(band, queries, neighbours)
    candidates = _limit_duplicate_vectors(
        stripe.sort_by("id"), k + np.bincount(exclusions["row"], minlength=1).max()
    )
    exclusions = exclusions.append_column(
        "column", pc.index_in(exclusions["skipped_id"], candidates["id"])
    ).drop_null()
    excluded_rows = exclusions["row"].to_numpy()
    excluded_columns = exclusions["column"].to_numpy()
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_vectors = to_matrix(queries["factors"])
    candidate_vectors = to_matrix(candidates["factors"])
    if neighbours:
        query_vectors = normalize_rows(query_vectors)
        candidate_vectors = normalize_rows(candidate_vectors)

    prefilter = _CandidatePrefilter(candidate_vectors, k)
    batch_size = max(BATCH_SCORES // len(candidate_vectors), 1)
    for start in range(0, len(query_vectors), batch_size):
        batch = query_vectors[start : start + batch_size]
        exclusion_slice = slice(
            *np.searchsorted(excluded_rows, [start, start + batch_size])
        )
        row, column = prefilter.contenders(
            batch,
            (excluded_rows[exclusion_slice] - start, excluded_columns[exclusion_slice]),
        )
        scores = compute_exact_scores(batch, candidate_vectors, row, column)
        order = np.lexsort((column, -np.round(scores, TIE_DECIMALS), row))
        rank = run_positions(row) + 1
        top_idx = order[rank <= k]
        rank = rank[rank <= k].astype(np.int32)
        results.append(
            pa.table(
                [
                    query_ids[start + row[top_idx]],
                    rank,
                    candidate_ids[column[top_idx]],
                    scores[top_idx],
                ],
                column_names,
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _get_excluded_pairs(
    band: pa.Table, queries: pa.Table, neighbours: bool
) -> pa.Table:
    """Return the `(row, skipped_id)` pairs to exclude, sorted by `row`, the query's index in `queries`."""
    if "skipped_id" in band.column_names:
        pairs = pa.table(
            {
                "row": pc.index_in(band["id"], queries["id"]),
                "skipped_id": band["skipped_id"],
            }
        )
        return pairs.drop_null().sort_by("row")
    self_pairs = pa.table(
        {"row": np.arange(queries.num_rows), "skipped_id": queries["id"]}
    )
    return self_pairs if neighbours else self_pairs.slice(0, 0)


def _limit_duplicate_vectors(candidates: pa.Table, n: int) -> pa.Table:
    """Keep the first `n` occurrences of each vector; later duplicates would always lose the tie-break."""
    vectors = to_matrix(candidates["factors"])
    vector_bytes = vectors.view(f"S{vectors[0].nbytes}").ravel()
    order = np.argsort(vector_bytes, kind="stable")
    return candidates.take(np.sort(order[run_positions(vector_bytes[order]) < n]))


def compute_exact_scores(
    vectors: np.ndarray, candidates: np.ndarray, row: np.ndarray, column: np.ndarray
) -> np.ndarray:
    """Compute float64 scores for the given pairs; for many pairs, one full matrix product is cheaper."""
    if len(row) * candidates.shape[1] < len(vectors) * len(candidates):
        return np.einsum("ij,ij->i", vectors[row], candidates[column])
    return (vectors @ candidates.T)[row, column]


class _CandidatePrefilter:
    """Prunes candidates in float32, at half the cost of float64, without dropping any of the true top `k`.

    Candidates are assigned to buckets round-robin. The k-th largest bucket maximum is a cheap lower bound on a query's
    k-th best score, so only scores that reach that bound, less the worst-case rounding error, can be in the top `k`.
    """

    def __init__(self, candidates: np.ndarray, k: int):
        self._n_targets, n_dims = candidates.shape
        self._k = min(k, len(candidates))
        self._n_lanes = min(max(8 * k, 256), len(candidates))
        self._error = 2 * (n_dims + 2) * np.finfo(np.float32).eps
        self._longest = np.linalg.norm(candidates, axis=1).max() or 1.0
        padded = np.pad(
            candidates / self._longest, ((0, -len(candidates) % self._n_lanes), (0, 0))
        )
        self._targets = padded.astype(np.float32).T

    def contenders(
        self, vectors: np.ndarray, excluded_idx: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the scores that could be in each row's top `k`, sorted by row."""
        norms = np.linalg.norm(vectors, axis=1)
        is_zero = norms == 0
        norms[is_zero] = 1
        scores = (vectors / norms[:, None]).astype(np.float32) @ self._targets
        # All candidates tie for a zero vector, so break ties by column order.
        scores[is_zero] = np.linspace(1, -1, scores.shape[1])
        scores[excluded_idx] = scores[:, self._n_targets :] = -np.inf
        buckets = scores.reshape(len(vectors), -1, self._n_lanes)
        bucket_max = buckets.max(axis=1)
        tie_tolerance = 2 * 10.0**-TIE_DECIMALS / (norms * self._longest)
        thresholds = np.maximum(
            np.partition(bucket_max, -self._k, axis=1)[:, -self._k]
            - self._error
            - tie_tolerance,
            -2,
        )
        row, bucket = np.nonzero(bucket_max >= thresholds[:, None])
        match_idx, offset = np.nonzero(buckets[row, :, bucket] >= thresholds[row, None])
        return row[match_idx], offset * self._n_lanes + bucket[match_idx]
