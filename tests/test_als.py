import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import rows_of
from tillwise.models import als, als_blocks
from tillwise.models.als import FactorSpec
from tillwise.operators.interactions import compute_count_weights
from tillwise.runtime.frames import create_local_table
from tillwise.sources.tables import Tables

REG_PARAM = 0.0001


def solve_dense(weights: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
    """Solve the dense implicit ALS normal equations for each row. NaN marks an unobserved pair."""
    confidence = np.nan_to_num(np.abs(weights), nan=1)
    preference = weights > 0
    ridge = REG_PARAM * np.eye(fixed_factors.shape[1])
    systems = (
        (fixed_factors.T * c @ fixed_factors + ridge, c * p @ fixed_factors)
        for c, p in zip(confidence, preference)
    )
    return np.array([np.linalg.solve(*system) for system in systems])


def dense_loss(weights: np.ndarray, users: np.ndarray, items: np.ndarray) -> float:
    weighted_errors = (
        np.nan_to_num(np.abs(weights), nan=1) * ((weights > 0) - users @ items.T) ** 2
    )
    return weighted_errors.sum() + REG_PARAM * ((users**2).sum() + (items**2).sum())


def train_dense(
    weights: np.ndarray, items: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray, list]:
    losses = []
    for _ in range(iterations):
        users = solve_dense(weights, items)
        items = solve_dense(weights.T, users)
        losses.append(dense_loss(weights, users, items))
    return users, items, losses


def as_matrix(vectors_df) -> np.ndarray:
    id_col = next(name for name in vectors_df.columns if name.endswith("id"))
    return np.array([factors for _, factors in rows_of(vectors_df, id_col, "factors")])


@pytest.fixture(scope="module")
def weights() -> np.ndarray:
    """Positive, zero, negative and missing weights, with two users who bought every item and an item all users bought."""
    rng = np.random.default_rng(2)
    dense = np.where(
        rng.random((50, 40)) < 0.15,
        rng.choice([1, 1, 1, 0.3, 4, 250, 0, -2], (50, 40)),
        np.nan,
    )
    dense[:2], dense[:, 5] = 2, 3
    return dense


@pytest.fixture
def interactions(spark, weights):
    rows = [
        (int(user) + 2**40, int(item), weights[user, item])
        for user, item in zip(*np.where(~np.isnan(weights)))
    ]
    return create_local_table(
        spark, rows, "user_id bigint, item_id bigint, weight double"
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"BLOCK_NUMBERS": 300}, {"BLOCK_NUMBERS": 300, "FAN_IN": 3}],
    ids=["plain", "heavy_rows", "heavy_rows_summed_in_a_tree"],
)
def test_training_matches_dense_reference(
    spark, monkeypatch, interactions, weights, limits
):
    for name, size in limits.items():
        monkeypatch.setattr(als, name, size)
    # The last item has a vector but no purchases.
    initial_factors = np.random.default_rng(4).normal(size=(41, 6))
    vectors_df = create_local_table(
        spark,
        enumerate(initial_factors.tolist()),
        "item_id bigint, factors array<double>",
    )
    model, losses = als.refit(interactions, vectors_df, REG_PARAM, iterations=2)
    users, items, expected_losses = train_dense(
        np.column_stack([weights, np.full(50, np.nan)]), initial_factors, 2
    )
    np.testing.assert_allclose(losses, expected_losses, rtol=1e-9)
    np.testing.assert_allclose(as_matrix(model.user_vectors), users, atol=1e-8)
    np.testing.assert_allclose(as_matrix(model.item_vectors), items, atol=1e-8)


def test_jointly_trained_models_use_their_own_weight_columns(interactions, weights):
    specs = [FactorSpec(3, REG_PARAM), FactorSpec(5, REG_PARAM, "halved")]
    problem = als.AlsProblem(
        interactions.selectExpr("*", "weight / 2 as halved"), specs
    )
    initial_df = problem.random_items()
    trained_df = problem.iterate(initial_df, 6)
    for model, model_weights in enumerate([weights, weights / 2]):
        before, after = (
            as_matrix(df.where(f"model = {model}")) for df in (initial_df, trained_df)
        )
        assert after.shape == (40, specs[model].factors)
        np.testing.assert_allclose(
            after, train_dense(model_weights, before, 6)[1], atol=1e-3
        )


def load_als_inputs(tables: Tables) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the IDs of users who bought items with stored vectors, their dense count matrix and the item vectors."""
    counts = (
        compute_count_weights(tables.purchases)
        .toPandas()
        .pivot(index="user_id", columns="item_id", values="weight")
    )
    counts = counts.reindex(
        columns=[item for item, _ in rows_of(tables.item_vectors)]
    ).dropna(how="all")
    return list(counts.index), counts.to_numpy(float), as_matrix(tables.item_vectors)


def test_block_message_size_is_bounded_by_pair_count_when_all_partners_are_heavy():
    n_factors, n_pairs = 100, 2000
    solver = als_blocks.BlockSolver(
        [FactorSpec(n_factors)], n_blocks=50, direct=False, dtype=np.float32
    )
    pair_idx = np.arange(n_pairs)
    columns = {
        "block": np.zeros(n_pairs, np.int32),
        "id": pair_idx // 20,
        "partner": pair_idx % 700,
        "weight": np.ones(n_pairs),
    }
    block = solver.pack(
        pa.table(
            columns
            | {
                "partner_block": (pair_idx % 50).astype(np.int32),
                "partner_heavy": pair_idx >= 0,
            }
        )
    )
    vectors = pa.table(
        {"id": np.arange(100), "factors": np.ones((100, n_factors)).tolist()}
    )
    assert solver.announce(0, block, vectors).nbytes < 1.1 * 8 * n_factors * n_pairs


@pytest.fixture
def pools(monkeypatch):
    """Lower the thresholds so small inputs use pooling: each pool has several parts, and blocking would need many blocks."""
    for name, size in {
        "POOLING_PAIRS": 1,
        "PART_PAIRS": 600,
        "BLOCK_NUMBERS": 3000,
    }.items():
        monkeypatch.setattr(als, name, size)


@pytest.fixture(scope="module")
def crowd(weights) -> np.ndarray:
    """A weight matrix with many more users than items and a few items that many users buy repeatedly."""
    rng = np.random.default_rng(6)
    dense = np.vstack([weights, *(rng.permuted(weights[2:], axis=0) for _ in range(5))])
    dense[50:, 20:] = np.where(np.isnan(dense[50:, 20:]), np.nan, 1)
    return dense


def to_interactions_df(spark, dense: np.ndarray):
    user, item = np.where(~np.isnan(dense))
    return spark.createDataFrame(
        pa.table(
            {"user_id": user + 2**40, "item_id": item, "weight": dense[user, item]}
        )
    )


def test_pooled_training_matches_dense_reference(spark, monkeypatch, pools, crowd):
    monkeypatch.delattr(als.AlsProblem, "_pack")
    initial_factors = np.random.default_rng(4).normal(size=(41, 6))
    vectors_df = create_local_table(
        spark,
        enumerate(initial_factors.tolist()),
        "item_id bigint, factors array<double>",
    )
    model, losses = als.refit(
        to_interactions_df(spark, crowd), vectors_df, REG_PARAM, iterations=2
    )
    users, items, expected_losses = train_dense(
        np.column_stack([crowd, np.full(len(crowd), np.nan)]), initial_factors, 2
    )
    np.testing.assert_allclose(losses, expected_losses, rtol=1e-9)
    np.testing.assert_allclose(as_matrix(model.user_vectors), users, atol=1e-8)
    np.testing.assert_allclose(as_matrix(model.item_vectors), items, atol=1e-8)


def test_models_sharing_pools_use_their_own_weight_columns(
    spark, monkeypatch, pools, crowd
):
    monkeypatch.delattr(als.AlsProblem, "_pack")
    specs = [FactorSpec(3, REG_PARAM), FactorSpec(5, REG_PARAM, "halved")]
    problem = als.AlsProblem(
        to_interactions_df(spark, crowd).selectExpr("*", "weight / 2 as halved"), specs
    )
    initial_df = problem.random_items()
    trained_df = problem.iterate(initial_df, 3)
    for model, model_weights in enumerate([crowd, crowd / 2]):
        before, after = (
            as_matrix(df.where(f"model = {model}")) for df in (initial_df, trained_df)
        )
        np.testing.assert_allclose(
            after, train_dense(model_weights, before, 3)[1], atol=1e-5
        )


def test_half_step_message_size_grows_sublinearly_with_user_count(spark, pools, crowd):
    def measure_message_bytes(n_copies: int) -> int:
        problem = als.AlsProblem(
            to_interactions_df(spark, np.tile(crowd, (n_copies, 1))), [FactorSpec(6)]
        )
        messages_df = problem._step(
            "user_id", problem._announce(problem.random_items())
        )
        return messages_df.selectExpr("sum(length(numbers))").first()[0]

    assert measure_message_bytes(4) < 1.5 * measure_message_bytes(1)


def test_concurrent_training_reduces_vector_replication_without_changing_results(
    monkeypatch, interactions
):
    monkeypatch.setattr(als, "task_count", lambda *_: 6)
    message_bytes, trained_factors = [], []
    for n_trainings in (1, 3):
        problem = als.AlsProblem(
            interactions,
            [FactorSpec(4)],
            double_precision=True,
            n_trainings=n_trainings,
        )
        initial_df = problem.random_items()
        message_bytes.append(
            problem._announce(initial_df).selectExpr("sum(length(numbers))").first()[0]
        )
        trained_factors.append(as_matrix(problem.iterate(initial_df, 1)))
    assert message_bytes[1] < message_bytes[0] / 2
    np.testing.assert_allclose(*trained_factors, atol=1e-10)


def test_fold_in_processes_users_in_bounded_chunks(spark, monkeypatch, crowd):
    monkeypatch.setattr(als, "FOLD_IN_PART_PAIRS", 200)
    original_by_task = als.by_task
    max_group_sizes = []

    def by_task_spy(df, column, n_tasks):
        max_group_sizes.append(
            df.groupBy(column).count().selectExpr("max(count)").first()[0]
        )
        return original_by_task(df, column, n_tasks)

    monkeypatch.setattr(als, "by_task", by_task_spy)
    items = np.random.default_rng(4).normal(size=(40, 6))
    vectors_df = create_local_table(
        spark, enumerate(items.tolist()), "item_id bigint, factors array<double>"
    )
    user_factors = as_matrix(
        als.fold_in(to_interactions_df(spark, crowd), vectors_df, REG_PARAM)
    )
    np.testing.assert_allclose(user_factors, solve_dense(crowd, items), atol=1e-10)
    assert max(max_group_sizes) < 400
