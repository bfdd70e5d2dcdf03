import numpy as np
import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_ranked_lists,
    rows_of,
    brute_force_top_k,
)
from tillwise.operators import neighbours, vector_blocks, vector_search
from tillwise.plans import stored_model, stored_model_sql
from tillwise.runtime.frames import create_local_table


def table(spark, vectors: np.ndarray):
    return create_local_table(
        spark, enumerate(vectors.tolist()), "id bigint, factors array<double>"
    )


def make_edge_case_vectors(n: int, spread: float, seed: int = 5) -> np.ndarray:
    """Generate vectors around twelve centroids. A third are identical, two are zero and some are near-duplicates."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(12, 16))[rng.integers(12, size=n)] + spread * rng.normal(
        size=(n, 16)
    )
    vectors[::3], vectors[[1, 2]] = vectors[0], 0
    vectors[4:40:3] = vectors[4] * (1 + 1e-8 * rng.normal(size=(12, 16)))
    return vectors


def cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        unit_vectors = vector_search.normalize_rows(vectors)
    return np.where(np.eye(len(vectors)), np.nan, unit_vectors @ unit_vectors.T)


@pytest.mark.parametrize(
    ("k", "stripe_vectors"), [(5, 10_000), (5, 130), (40, 300), (1000, 10_000)]
)
def test_top_k_search_matches_brute_force(spark, monkeypatch, k, stripe_vectors):
    monkeypatch.setattr(vector_search, "STRIPE_VECTORS", stripe_vectors)
    monkeypatch.setattr(vector_search, "BAND_VECTORS", 25)
    queries = make_edge_case_vectors(60, 1, seed=6)
    candidates = make_edge_case_vectors(700, 1)
    matches_df = vector_search.find_top_k_matches(
        table(spark, queries), table(spark, candidates), k
    )
    assert_same_rows(rows_of(matches_df), brute_force_top_k(queries @ candidates.T, k))


@pytest.mark.parametrize("scale", [1e-6, 1e30])
def test_top_k_search_is_exact_at_extreme_magnitudes(spark, scale):
    queries = scale * make_edge_case_vectors(45, 1, seed=6)
    candidates = scale * make_edge_case_vectors(600, 1)
    matches_df = vector_search.find_top_k_matches(
        table(spark, queries), table(spark, candidates), 3
    )
    assert_same_rows(rows_of(matches_df), brute_force_top_k(queries @ candidates.T, 3))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(neighbours, "UNPACKED_VECTORS", 0)
    monkeypatch.setattr(vector_blocks, "BLOCK_VECTORS", 25)
    monkeypatch.setattr(vector_search, "STRIPE_VECTORS", 250)


def test_small_input_is_searched_without_blocks(spark):
    vectors = make_edge_case_vectors(900, 0.2)
    assert_same_rows(
        rows_of(neighbours.find_nearest_neighbours(table(spark, vectors), "id", 5)),
        brute_force_top_k(cosine_similarities(vectors), 5),
    )


@pytest.mark.parametrize(
    ("spread", "k", "step"),
    [(0.2, 5, 1), (5.0, 40, 7)],
    ids=["clusters", "few_queries"],
)
def test_block_search_matches_brute_force(spark, small_blocks, spread, k, step):
    vectors = make_edge_case_vectors(900, spread)
    query_ids_df = spark.range(0, 2000, step) if step > 1 else None
    expected = [
        row
        for row in brute_force_top_k(cosine_similarities(vectors), k)
        if row[0] % step == 0
    ]
    assert_same_rows(
        rows_of(
            neighbours.find_nearest_neighbours(
                table(spark, vectors), "id", k, query_ids_df
            )
        ),
        expected,
    )


def test_similar_users_with_block_search_matches_sql(spark, small_blocks, medium_dir):
    assert_matches_sql(
        stored_model.similar_users(spark, medium_dir),
        stored_model_sql.SIMILAR_USERS,
        medium_dir,
    )


def test_search_prunes_most_block_and_vector_pairs_on_clustered_data(spark):
    cost_df = neighbours.measure_search_cost(
        table(spark, make_edge_case_vectors(6000, 0.2)), "id", 5
    )
    shares = dict(rows_of(cost_df, "level", "share"))
    assert 0 < shares["blocks"] < 0.2 and 0 < shares["vectors"] < 0.1


def test_search_cost_is_zero_for_empty_input(spark, empty_dir):
    cost_df = stored_model.user_search_effort(spark, empty_dir)
    assert rows_of(cost_df) == [("blocks", 0, 0, None), ("vectors", 0, 0, None)]


@pytest.mark.parametrize("spread", [0.2, 50.0])
def test_approx_neighbours_meet_recall_target_with_and_without_clusters(spark, spread):
    vectors = make_edge_case_vectors(3000, spread)
    similarities = cosine_similarities(vectors)
    approx = rows_of(neighbours.find_approx_neighbours(table(spark, vectors), "id", 5))
    exact = brute_force_top_k(similarities, 5)
    kth_similarity = {user: cosine for user, _, _, cosine in exact}
    assert all(
        abs(cosine - similarities[user, neighbor]) < 1e-12
        for user, _, neighbor, cosine in approx
    )
    assert sum(
        cosine >= kth_similarity[user] - 1e-6 for user, _, _, cosine in approx
    ) >= 0.9 * len(exact)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir", "empty_dir"])
def test_approx_similar_users_meets_recall_target(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = collect_ranked_lists(
        stored_model.similar_users(spark, data_dir), entry="neighbor_id"
    )
    approx = collect_ranked_lists(
        stored_model.approx_similar_users(spark, data_dir), entry="neighbor_id"
    )
    assert approx.keys() == exact.keys()
    assert sum(
        len(set(approx[user]) & set(exact[user])) for user in exact
    ) >= 0.9 * 5 * len(exact)


def test_skipped_pairs_count_towards_tile_size(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_SKIPS", 1000)
    original_by_task = vector_search.by_task
    max_group_sizes = []

    def by_task_spy(df, column, n_tasks):
        max_group_sizes.append(
            df.groupBy(column).count().selectExpr("max(count)").first()[0]
        )
        return original_by_task(df, column, n_tasks)

    monkeypatch.setattr(vector_search, "by_task", by_task_spy)
    queries = make_edge_case_vectors(300, 1, seed=6)
    candidates = make_edge_case_vectors(60, 1)
    skip_df = spark.range(300 * 40).selectExpr(
        "id div 40 as id", "id % 30 as skipped_id"
    )
    matches_df = vector_search.find_top_k_matches(
        table(spark, queries), table(spark, candidates), 5, skip=skip_df
    )
    assert_same_rows(
        rows_of(matches_df),
        brute_force_top_k(
            np.where(np.arange(60) < 30, np.nan, queries @ candidates.T), 5
        ),
    )
    assert max(max_group_sizes) < 1500


def test_stripe_count_stays_bounded_as_table_grows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "UNPACKED_VECTORS", 0)
    monkeypatch.setattr(vector_search, "STRIPE_VECTORS", 100)
    monkeypatch.setattr(vector_blocks, "STRETCH_POINTS", 200)
    original_neighbours = vector_blocks.BlockSearch.neighbours
    stripe_counts = []

    def neighbours_spy(block_search):
        stripe_counts.append(block_search.pairs.select("stripe").distinct().count())
        return original_neighbours(block_search)

    monkeypatch.setattr(vector_blocks.BlockSearch, "neighbours", neighbours_spy)
    vectors = np.random.default_rng(7).normal(size=(800, 16))
    assert_same_rows(
        rows_of(neighbours.find_nearest_neighbours(table(spark, vectors), "id", 5)),
        brute_force_top_k(cosine_similarities(vectors), 5),
    )
    assert stripe_counts == [2]
