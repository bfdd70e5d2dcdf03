"""Recommendation jobs that need no trained model: the baselines that every model must beat."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from tillwise.functions.draws import DEFAULT_SEED
from tillwise.operators import baselines, evaluation
from tillwise.operators.baselines import UniformItemSampler
from tillwise.operators.interactions import (
    PAIR_KEYS,
    get_distinct_pairs,
    compute_count_weights,
)
from tillwise.operators.item_stats import best_sellers
from tillwise.operators.masking import get_catalog_items, drop_placeholder
from tillwise.operators.ranked_lists import LIST_COLUMNS
from tillwise.operators.splits import get_distinct_users, split_by_week
from tillwise.plans.sizes import CURVE_LENGTHS, LIST_LENGTH, OWN_CANDIDATES
from tillwise.runtime.frames import union_tables
from tillwise.runtime.ordering import top_n
from tillwise.runtime.scratch import materialize
from tillwise.runtime.tasks import map_values_concurrently
from tillwise.sources.tables import Tables

POOL_SIZE = 5000


def rec_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five best sellers of the training weeks to every holdout user."""
    split = split_by_week(Tables(spark, data_dir).purchases)
    return baselines.popular(
        get_distinct_users(split.holdout), drop_placeholder(split.train), LIST_LENGTH
    )


def untrained_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean holdout precision@5 and recall@5 for the best-seller and repeat-purchase baselines."""
    split = split_by_week(Tables(spark, data_dir).purchases)
    users = get_distinct_users(split.holdout)
    train = drop_placeholder(split.train)
    recommendations = {
        "popular": baselines.popular(users, train, LIST_LENGTH).select(*LIST_COLUMNS),
        "own": baselines.recommend_repeat_purchases(
            compute_count_weights(train), LIST_LENGTH, users
        ).select(*LIST_COLUMNS),
    }
    return evaluation.compute_mean_metrics(recommendations, split.holdout).toDF(
        "model", "n_users", "precision_at_5", "recall_at_5"
    )


def user_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five most frequently purchased items: the repeat-purchase baseline."""
    counts = compute_count_weights(drop_placeholder(Tables(spark, data_dir).purchases))
    return baselines.recommend_repeat_purchases(counts, LIST_LENGTH).selectExpr(
        *LIST_COLUMNS, "weight as n_lines"
    )


def rec_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five distinct items per holdout user, uniformly from the 5,000 best sellers."""
    split = split_by_week(Tables(spark, data_dir).purchases)
    return sample_uniform_lists(get_distinct_users(split.holdout), split.train)


def rec_weighted_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five items per holdout user, weighted by log revenue, from all items and from the top 5,000."""
    split = split_by_week(Tables(spark, data_dir).purchases)
    return union_tables(
        sample_weighted_lists(get_distinct_users(split.holdout), split.train), "pool"
    )


def cold_start_random(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Recommend repeat purchases to label-window users with history, and random catalog items to cold-start users."""
    split = split_by_week(Tables(spark, data_dir).purchases)
    users = get_distinct_users(split.label)
    cold_users = users.join(get_distinct_users(split.history), "user_id", "left_anti")
    recommendations = {
        "own": baselines.recommend_repeat_purchases(
            compute_count_weights(split.history), k, users
        ).select(*LIST_COLUMNS),
        "random": UniformItemSampler(get_catalog_items(split.history)).draw(
            cold_users, k
        ),
    }
    return union_tables(recommendations, "source").select(*LIST_COLUMNS, "source")


def pad_candidates(
    spark: SparkSession, data_dir: str, length: int = OWN_CANDIDATES
) -> DataFrame:
    """Pad every candidate list to `length` entries (default 50) with random catalog items from the history window."""
    tables = Tables(spark, data_dir)
    return UniformItemSampler(
        get_catalog_items(split_by_week(tables.purchases).history)
    ).pad(tables.candidate_pairs, length)


def own_plus_popular_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate recall for repeat purchases, best sellers, and repeat purchases followed by best sellers."""
    split = split_by_week(Tables(spark, data_dir).purchases)
    max_k = max(CURVE_LENGTHS)
    repeat_recs = materialize(
        baselines.recommend_repeat_purchases(
            compute_count_weights(split.history), max_k, get_distinct_users(split.label)
        )
    )
    popular_items = broadcast(
        best_sellers(split.history, max_k).selectExpr("item_id", "rank as popularity")
    )

    # Only purchased items affect recall, so compute their ranks directly instead of generating 1,000 rows per user.
    popular_hits = get_distinct_pairs(split.label).join(popular_items, "item_id")
    repeat_stats = repeat_recs.join(popular_items, "item_id", "left").groupBy("user_id")
    repeat_stats = repeat_stats.agg(
        expr("count(*) as n_own"), expr("collect_list(popularity) as taken")
    )
    shifted_rank_expr = "popularity + zeroifnull(n_own - array_size(filter(taken, place -> place < popularity)))"
    repeat_recs = repeat_recs.select(*PAIR_KEYS, "rank")
    recommendations = {
        "own": repeat_recs,
        "popular": popular_hits.selectExpr(*PAIR_KEYS, "popularity as rank"),
        "own_plus_popular": repeat_recs.union(
            popular_hits.join(repeat_stats, "user_id", "left").selectExpr(
                *PAIR_KEYS, shifted_rank_expr
            )
        ),
    }
    return evaluation.compute_recall_curves(
        recommendations, split.label, list(product(recommendations, CURVE_LENGTHS))
    )


def sample_uniform_lists(users: DataFrame, train: DataFrame) -> DataFrame:
    """Sample five distinct items per user, uniformly from the best sellers of `train`."""
    return UniformItemSampler(best_sellers(train, POOL_SIZE)).sample(users, LIST_LENGTH)


def sample_weighted_lists(users: DataFrame, train: DataFrame) -> dict[str, DataFrame]:
    """Sample five items per user, weighted by log revenue, from each of the `all` and `top` item pools."""
    weights = materialize(baselines.compute_log_revenue_weights(train))
    top_items = top_n(weights, [desc("revenue"), "item_id"], POOL_SIZE)
    pools = {"all": (weights, DEFAULT_SEED), "top": (top_items, DEFAULT_SEED + 1)}
    return map_values_concurrently(
        users.sparkSession,
        pools,
        lambda pool: baselines.sample_weighted_items(
            users, pool[0], LIST_LENGTH, pool[1]
        ),
    )
