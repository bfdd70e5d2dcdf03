from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tests.helpers import collect_ranked_lists, run_query, rows_of
from tillwise.operators.baselines import UniformItemSampler, sample_weighted_items
from tillwise.plans import baselines, matrices
from tillwise.plans.shared_sql import rank_user_items_sql, rank_items_by_units_sql
from tillwise.runtime.frames import create_single_column_table, create_local_table


def assert_counts_match_distribution(counts: Counter, probabilities: dict) -> None:
    """Assert that each outcome's count is within five standard deviations of its expected value."""
    n = sum(counts.values())
    assert counts.keys() <= probabilities.keys()
    for outcome, p in probabilities.items():
        assert abs(counts[outcome] - n * p) <= 5 * (n * p * (1 - p)) ** 0.5


def values(data_dir: str, sql: str) -> set:
    return {value for (value,) in run_query(data_dir, sql)}


def test_sample_permutations_are_equally_likely(spark):
    sampler = UniformItemSampler(
        create_single_column_table(spark, [3, 5, 8, 2**40], "item_id bigint")
    )
    samples = collect_ranked_lists(sampler.sample(spark.range(6000).toDF("user_id"), 3))
    permutation_counts = Counter(map(tuple, samples.values()))
    assert len(permutation_counts) == 24 and all(
        len(set(permutation)) == 3 for permutation in permutation_counts
    )
    assert_counts_match_distribution(
        permutation_counts, dict.fromkeys(permutation_counts, 1 / 24)
    )


def test_pairs_from_large_pool_are_equally_likely(spark):
    samples = collect_ranked_lists(
        UniformItemSampler(spark.range(16).toDF("item_id")).sample(
            spark.range(48_000).toDF("user_id"), 2
        )
    )
    assert_counts_match_distribution(
        Counter(map(tuple, samples.values())),
        dict.fromkeys(permutations(range(16), 2), 1 / 240),
    )


@pytest.mark.parametrize("items", [[], [4, 9]])
def test_sample_returns_all_items_when_pool_is_smaller_than_k(spark, items):
    samples = collect_ranked_lists(
        UniformItemSampler(
            create_single_column_table(spark, items, "item_id bigint")
        ).sample(spark.range(1).toDF("user_id"), 5)
    )
    assert sorted(samples.get(0, [])) == items


def test_weighted_sampling_matches_weights_regardless_of_row_order(spark):
    weights = {1: 0.5, 2: 60.0, 3: 1.5, 4: 8.0, 5: 30.0, 6: 0.0, 7: -3.0}
    pool_df = create_local_table(
        spark, weights.items(), "item_id bigint, weight double"
    )
    users_df = spark.range(5000).toDF("user_id")
    samples = rows_of(sample_weighted_items(users_df, pool_df, 4))
    assert len(samples) == 20_000
    assert_counts_match_distribution(
        Counter(item for *_, item in samples),
        {item: max(w, 0) / 100 for item, w in weights.items()},
    )
    assert (
        rows_of(
            sample_weighted_items(users_df.repartition(3), pool_df.repartition(5), 4)
        )
        == samples
    )
    assert rows_of(sample_weighted_items(users_df, pool_df, 4, seed=1)) != samples
    assert sample_weighted_items(users_df, pool_df.where("weight < 0"), 4).isEmpty()


def test_rec_random_samples_best_sellers_for_holdout_users(spark, medium_dir):
    recs_by_user = collect_ranked_lists(baselines.rec_random(spark, medium_dir))
    decile_by_item = dict(
        run_query(
            medium_dir,
            f"SELECT item_id, (rank - 1) // 500 FROM ({rank_items_by_units_sql('train')})",
        )
    )
    assert recs_by_user.keys() == values(medium_dir, "SELECT user_id FROM holdout")
    assert all(len(set(items)) == 5 for items in recs_by_user.values())
    assert_counts_match_distribution(
        Counter(
            decile_by_item[item] for items in recs_by_user.values() for item in items
        ),
        dict.fromkeys(range(10), 0.1),
    )


def test_rec_weighted_random_samples_from_both_pools(spark, medium_dir):
    samples = rows_of(
        baselines.rec_weighted_random(spark, medium_dir), "pool", "item_id"
    )
    revenue_sql = (
        "SELECT item_id, sum(sales_value) AS revenue FROM train GROUP BY item_id"
    )
    weights = run_query(
        medium_dir,
        f"SELECT item_id, ln(revenue) FROM ({revenue_sql}) WHERE revenue > 1 ORDER BY 2 DESC, 1",
    )
    for name, pool in {"all": weights, "top": weights[:5000]}.items():
        decile_by_item = {
            item: 10 * idx // len(pool) for idx, (item, _) in enumerate(pool)
        }
        decile_weights = np.bincount(
            list(decile_by_item.values()), [weight for _, weight in pool]
        )
        counts = Counter(
            decile_by_item[item] for source, item in samples if source == name
        )
        assert counts.total() == 5 * len(
            values(medium_dir, "SELECT user_id FROM holdout")
        )
        assert_counts_match_distribution(
            counts, dict(enumerate(decile_weights / decile_weights.sum()))
        )


def test_cold_start_random_samples_only_for_users_without_history(spark, odd_dir):
    result_df = baselines.cold_start_random(spark, odd_dir)
    own_items_sql = f"FROM ({rank_user_items_sql('history')}) WHERE rank <= 7 AND user_id IN (SELECT user_id FROM label_window)"
    assert rows_of(result_df.where("source = 'own'").drop("source")) == sorted(
        row[:3] for row in run_query(odd_dir, own_items_sql)
    )
    samples = collect_ranked_lists(result_df.where("source = 'random'"))
    assert list(samples) == [32] and len(samples[32]) == 7
    assert set(samples[32]) <= values(odd_dir, "SELECT item_id FROM history") - {999999}


def test_padding_keeps_existing_candidates_first(spark, odd_dir):
    padded_df = baselines.pad_candidates(spark, odd_dir)
    candidates_sql = "SELECT DISTINCT * FROM candidate_pairs"
    candidates_by_user = dict(
        run_query(
            odd_dir,
            f"SELECT user_id, list(item_id ORDER BY slot) FROM ({candidates_sql}) GROUP BY user_id",
        )
    )
    assert collect_ranked_lists(padded_df.where("not is_padding")) == candidates_by_user
    assert {
        user: len(items) for user, items in collect_ranked_lists(padded_df).items()
    } == {user: max(len(items), 50) for user, items in candidates_by_user.items()}
    catalog = values(odd_dir, "SELECT item_id FROM history") - {999999}
    padding_counts = Counter(
        item for (item,) in rows_of(padded_df.where("is_padding"), "item_id")
    )
    assert_counts_match_distribution(
        padding_counts, dict.fromkeys(catalog, 1 / len(catalog))
    )


def test_random_weights_scale_each_count_by_a_uniform_draw(spark, medium_dir):
    weights = matrices.weight_random_log(spark, medium_dir).toPandas()
    draws = weights.random_weight / weights.n_lines
    assert_counts_match_distribution(
        Counter((10 * draws).astype(int)), dict.fromkeys(range(10), 0.1)
    )
    np.testing.assert_allclose(weights.log_weight, np.log(1 + weights.n_lines))
    np.testing.assert_allclose(weights.random_log_weight, np.log(weights.random_weight))
