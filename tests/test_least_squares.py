import numpy as np
import pytest

from tillwise.models import least_squares

N_FACTORS = 100


def make_problem(n_pairs: int, weight_choices: list[float]) -> tuple:
    """Build a 50-row least-squares problem with `n_pairs` pairs per row and fixed factors of widely varying norms."""
    rng = np.random.default_rng(8)
    fixed_factors = rng.normal(size=(600, N_FACTORS)) * rng.lognormal(size=(600, 1))
    col_idx = np.concatenate(
        [rng.choice(600, n_pairs, replace=False) for _ in range(50)]
    )
    gram = least_squares.gram_matrix(fixed_factors) + 0.001 * np.eye(N_FACTORS)
    return (
        gram,
        fixed_factors,
        np.repeat(np.arange(50), n_pairs),
        col_idx,
        rng.choice(weight_choices, len(col_idx)),
        50,
    )


def assert_single_precision_agrees(
    gram: np.ndarray, fixed_factors: np.ndarray, *solver_args
) -> None:
    vectors, loss = least_squares.solve_rows(
        gram, fixed_factors.astype(np.float32), *solver_args
    )
    expected, expected_loss = least_squares.solve_rows(
        gram, fixed_factors, *solver_args
    )
    assert (
        np.linalg.norm(vectors - expected, axis=1)
        < 2e-5 * np.linalg.norm(expected, axis=1)
    ).all()
    np.testing.assert_allclose(loss, expected_loss, rtol=1e-4)


@pytest.mark.parametrize("n_pairs", [30, 200])
def test_large_systems_are_solved_without_a_factorization(monkeypatch, n_pairs):
    gram, fixed_factors, *solver_args = make_problem(n_pairs, [0.7, 2, 9])
    monkeypatch.delattr(np.linalg, "solve")
    assert np.isfinite(
        least_squares.solve_rows(gram, fixed_factors.astype(np.float32), *solver_args)[
            0
        ]
    ).all()


@pytest.mark.parametrize("most_steps", [2, 30])
@pytest.mark.parametrize("n_pairs", [30, 200])
def test_solutions_are_accurate_regardless_of_iterative_convergence(
    monkeypatch, n_pairs, most_steps
):
    monkeypatch.setattr(least_squares, "MOST_STEPS", most_steps)
    assert_single_precision_agrees(*make_problem(n_pairs, [1, 0.3, 4, 250, 0, -2]))
