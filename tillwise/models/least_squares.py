"""The least-squares step of implicit ALS for a batch of rows (Hu, Koren and Volinsky, 2008).

A row's vector x minimises the sum over all partner vectors y of c (p - x.y)^2, plus an L2 penalty on x. An observed
pair has confidence c = |weight|, and preference p = 1 if its weight is positive. Unobserved pairs have c = 1, p = 0.
So x solves (G + sum of (c - 1) y y') x = sum of c p y, where G is the partners' regularized Gram matrix.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from tillwise.runtime.arrays import run_starts

_BATCH_ELEMENTS = 1 << 18
# With at least this many factors and pairs per row, CG reaches single precision much faster than a direct solve.
CG_FACTOR_THRESHOLD = 64
CG_PAIR_THRESHOLD = 20
MOST_STEPS = 30
# Relative residual tolerances. CG stops at the first; rows whose true residual exceeds the second are solved directly.
_AIM, _ACCEPTED = 2.0**-22, 2.0**-19


def gram_matrix(vectors: np.ndarray) -> np.ndarray:
    """Compute the sum of y y' over the vectors in double precision."""
    chunks = (
        chunk.astype(np.float64)
        for chunk in np.array_split(vectors, vectors.size // _BATCH_ELEMENTS + 1)
    )
    return sum(chunk.T @ chunk for chunk in chunks)


def merge_partials(partials: Sequence[np.ndarray]) -> np.ndarray:
    """Merge partials covering disjoint subsets of a row's pairs, using the smaller representation.

    A partial holds either raw `(y, weight)` pairs or their aggregated normal equations. Only the latter is square.
    """
    return (
        np.concatenate(partials)
        if sum(map(len, partials)) < partials[0].shape[1]
        else _sum_partials(partials)
    )


def build_partial(partners: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Build the partial for a subset of a row's pairs."""
    raw_pairs = np.column_stack([partners, weights]).astype(np.float64)
    return (
        raw_pairs
        if len(raw_pairs) < raw_pairs.shape[1]
        else _pairs_to_normal_equations(raw_pairs)
    )


def solve_from_partials(
    gram: np.ndarray, partials: Sequence[np.ndarray]
) -> tuple[np.ndarray, float]:
    """Return a row's vector and loss from partials that cover all its pairs."""
    sums = _sum_partials(partials)
    correction = sums[:-1, :-1]
    rhs = sums[-1, :-1]
    cp_sum = sums[-1, -1]
    vector = np.linalg.solve(gram + correction, rhs)
    return vector, cp_sum - rhs @ vector


def accumulate_rhs(
    rhs: np.ndarray,
    partners: np.ndarray,
    row: np.ndarray,
    partner: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add each row's sums of c p y and (in the last column) c p to `rhs` in place. Pairs must be sorted by row."""
    cp = np.maximum(weights, 0).astype(partners.dtype)
    for rows, pairs, mask in _iter_padded_batches(
        row, np.flatnonzero(cp), partners.shape[1]
    ):
        rhs[rows, :-1] += _weighted_sum(
            cp[pairs] * mask, partners.take(partner[pairs], axis=0)
        )
    rhs[:, -1] += np.bincount(row, cp, len(rhs))


def accumulate_upper_triangles(
    triangles: np.ndarray,
    partners: np.ndarray,
    row: np.ndarray,
    partner: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add the upper triangle of each row's sum of (c - 1) y y' to `triangles` in place. Pairs must be sorted by row."""
    n_factors = partners.shape[1]
    c_minus_1 = (np.abs(weights) - 1).astype(partners.dtype)
    upper_idx = np.flatnonzero(np.triu(np.ones((n_factors, n_factors))))
    for rows, pairs, mask in _iter_padded_batches(
        row, np.arange(len(row)), n_factors, least_places=n_factors
    ):
        batch_vectors = partners.take(partner[pairs], axis=0)
        corrections = batch_vectors.mT @ (
            (c_minus_1[pairs] * mask)[:, :, None] * batch_vectors
        )
        triangles[rows] += corrections.reshape(len(rows), -1).take(upper_idx, axis=1)


def solve_normal_equations(
    gram: np.ndarray, triangles: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's vector and loss, given `accumulate_upper_triangles` and `accumulate_rhs` over all its pairs."""
    n_factors = len(gram)
    vectors = np.zeros((len(rhs), len(gram)))
    packed_idx = np.zeros((n_factors, n_factors), np.intp)
    packed_idx[np.triu_indices(n_factors)] = packed_idx.T[
        np.triu_indices(n_factors)
    ] = np.arange(triangles.shape[1])
    batch_size = max(_BATCH_ELEMENTS // n_factors**2, 1)
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(rhs), batch_size)
    ):
        vectors[rows] = np.linalg.solve(
            gram + triangles[rows].take(packed_idx, axis=1), rhs[rows, :-1, None]
        )[:, :, 0]
    return vectors, rhs[:, -1] - np.einsum("ij,ij->i", rhs[:, :-1], vectors)


def solve_rows(
    gram: np.ndarray,
    partners: np.ndarray,
    row: np.ndarray,
    partner: np.ndarray,
    weights: np.ndarray,
    n_rows: int,
    extra_rhs: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact vector and loss of each row, given `(row, partner, weight)` pairs sorted by row.

    After whitening, G is the identity and pairs with confidence 1 reduce to a sum. The others form a low-rank
    correction, so a row with few of them solves a system sized by their count instead of the number of factors.
    `extra_rhs` holds additional pairs with confidence 1, pre-aggregated by `accumulate_rhs`.
    """
    n_factors = partners.shape[1]
    dtype = partners.dtype
    whitening = np.linalg.inv(np.linalg.cholesky(gram)).astype(dtype)
    whitened = partners @ whitening.T
    cp = np.maximum(weights, 0).astype(dtype)
    c_minus_1 = (np.abs(weights) - 1).astype(dtype)

    solution = np.zeros((n_rows, n_factors), dtype)
    for rows, pairs, mask in _iter_padded_batches(
        row, np.flatnonzero(c_minus_1 == 0), n_factors
    ):
        solution[rows] = _weighted_sum(cp[pairs] * mask, whitened[partner[pairs]])
    cp_sum = np.bincount(row, cp, n_rows)
    if extra_rhs is not None:
        solution += extra_rhs[:, :-1] @ whitening.T
        cp_sum = cp_sum + extra_rhs[:, -1]
    rhs = solution.copy()
    for rows, pairs, mask in _iter_padded_batches(
        row, np.flatnonzero(c_minus_1 != 0), n_factors
    ):
        z, batch_cp, batch_c_minus_1 = (
            whitened.take(partner[pairs], axis=0),
            cp[pairs] * mask,
            c_minus_1[pairs] * mask,
        )
        rhs[rows] += _weighted_sum(batch_cp, z)
        if (
            dtype == np.float32
            and n_factors >= CG_FACTOR_THRESHOLD
            and pairs.shape[1] >= CG_PAIR_THRESHOLD
        ):
            cg_solution, converged = _solve_iterative(
                z, batch_cp, batch_c_minus_1, solution[rows], rhs[rows]
            )
            solution[rows[converged]] = cg_solution[converged]
            rows, z, batch_cp, batch_c_minus_1 = (
                values[~converged] for values in (rows, z, batch_cp, batch_c_minus_1)
            )
        if len(rows):
            solution[rows] = _solve_direct(
                z, batch_cp, batch_c_minus_1[:, :, None], solution[rows], rhs[rows]
            )
    loss = cp_sum - np.einsum("ij,ij->i", rhs, solution)
    return solution @ whitening, loss


def _solve_direct(
    z: np.ndarray,
    cp: np.ndarray,
    c_minus_1: np.ndarray,
    plain: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve (I + sum of (c - 1) z z') x = rhs for a batch of rows, where `rhs` is `plain` plus the sum of c p z."""
    if z.shape[1] >= z.shape[2]:
        return _solve_shifted(z.mT @ (c_minus_1 * z), rhs[:, :, None])
    residual = cp[:, :, None] - c_minus_1 * (z @ plain[:, :, None])
    return plain + _weighted_sum(_solve_shifted(c_minus_1 * (z @ z.mT), residual), z)


def _solve_iterative(
    z: np.ndarray,
    cp: np.ndarray,
    c_minus_1: np.ndarray,
    plain: np.ndarray,
    rhs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the same systems as `_solve_direct` with matrix-free CG. Return the solutions and a convergence mask."""
    if z.shape[1] >= z.shape[2]:
        return _conjugate_gradients(
            lambda x: x + _weighted_sum(c_minus_1 * _dot_products(z, x), z), rhs, 1
        )
    # In the dual form (one unknown per pair), high-confidence pairs dominate the diagonal, so apply Jacobi scaling.
    preference = (cp > 0).astype(z.dtype)
    sign = np.where(c_minus_1 < 0, -1, 1).astype(z.dtype)
    diagonal = np.maximum(1 + c_minus_1 * np.vecdot(z, z), _AIM)
    scale = np.sqrt(np.abs(c_minus_1) / diagonal)
    shift = sign / diagonal
    x0 = plain + _weighted_sum(preference, z)
    dual_coefs, converged = _conjugate_gradients(
        lambda v: shift * v + scale * _dot_products(z, _weighted_sum(scale * v, z)),
        scale * (preference - _dot_products(z, x0)),
        sign,
    )
    return x0 + _weighted_sum(scale * dual_coefs, z), converged


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, sign: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve a batch of symmetric systems matvec(x) = rhs with diagonal signs `sign`, and check each for convergence."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    rhs_norm_sq = np.vecdot(rhs, rhs)
    direction = sign * residual
    rho = np.vecdot(residual, direction)
    with np.errstate(all="ignore"):
        for _ in range(MOST_STEPS):
            active = np.vecdot(residual, residual) > _AIM**2 * rhs_norm_sq
            if not active.any():
                break
            product = matvec(direction)
            alpha = np.where(active, rho / np.vecdot(direction, product), 0)[:, None]
            solution += alpha * direction
            residual -= alpha * product
            signed_residual = sign * residual
            rho, rho_prev = np.vecdot(residual, signed_residual), rho
            direction = (
                signed_residual
                + np.where(active, rho / rho_prev, 0)[:, None] * direction
            )
        residual = rhs - matvec(solution)
        converged = (
            np.vecdot(residual, residual) < _ACCEPTED**2 * rhs_norm_sq
        ) & np.isfinite(rhs_norm_sq)
    return np.where(converged[:, None], solution, 0), converged


def _sum_partials(partials: Sequence[np.ndarray]) -> np.ndarray:
    return sum(
        part if len(part) == part.shape[1] else _pairs_to_normal_equations(part)
        for part in partials
    )


def _pairs_to_normal_equations(raw_pairs: np.ndarray) -> np.ndarray:
    """Return a square matrix holding the sum of (c - 1) y y', with the sums of c p y and c p in its last row."""
    partners = raw_pairs[:, :-1]
    cp = np.maximum(raw_pairs[:, -1], 0)
    sums = np.pad((partners.T * (np.abs(raw_pairs[:, -1]) - 1)) @ partners, (0, 1))
    sums[-1] = [*(cp @ partners), cp.sum()]
    return sums


def _weighted_sum(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (weights[:, None, :] @ vectors)[:, 0]


def _dot_products(vectors: np.ndarray, x: np.ndarray) -> np.ndarray:
    return (vectors @ x[:, :, None])[:, :, 0]


def _solve_shifted(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve (I + A) x = rhs for each matrix A in a batch."""
    return np.linalg.solve(
        matrices + np.eye(matrices.shape[1], dtype=matrices.dtype), rhs
    )[:, :, 0]


def _iter_padded_batches(
    row: np.ndarray, selected: np.ndarray, n_factors: int, least_places: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket rows by their number of `selected` pairs and yield `(rows, padded pair indices, validity mask)` batches.

    When computing the batch size, each row counts as at least `least_places` pairs.
    """
    starts = run_starts(row[selected])
    counts = np.diff(starts, append=len(selected))
    buckets = np.ceil(2 * np.log2(counts))
    for bucket in np.unique(buckets):
        bucket_rows = np.flatnonzero(buckets == bucket)
        offsets = np.arange(counts[bucket_rows].max())
        batch_size = max(
            _BATCH_ELEMENTS // (max(len(offsets), least_places) * n_factors), 1
        )
        for i in range(0, len(bucket_rows), batch_size):
            batch = bucket_rows[i : i + batch_size]
            mask = offsets < counts[batch, None]
            pairs = selected[starts[batch, None] + offsets * mask]
            yield row[pairs[:, 0]], pairs, mask
