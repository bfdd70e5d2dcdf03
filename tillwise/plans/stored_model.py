"""Serving jobs for the factor model stored in the `user_vectors` and `item_vectors` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.models.factor_model import FactorModel
from tillwise.operators import baselines, neighbours, ranked_lists
from tillwise.operators.interactions import compute_count_weights
from tillwise.operators.item_stats import best_sellers
from tillwise.operators.masking import drop_placeholder
from tillwise.operators.ranked_lists import LIST_COLUMNS, to_arrays
from tillwise.operators.splits import get_distinct_users, split_by_week
from tillwise.plans.sizes import FACTOR_CANDIDATES, LIST_LENGTH
from tillwise.runtime.frames import union_tables
from tillwise.sources.tables import Tables


def rec_from_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five highest-scoring items for each user in the model."""
    return _model(Tables(spark, data_dir)).recommend(LIST_LENGTH)


def rec_unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five highest-scoring items for each user in the model, excluding past purchases."""
    tables = Tables(spark, data_dir)
    return _model(tables).recommend(LIST_LENGTH, seen=tables.purchases)


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's five nearest neighbours by cosine similarity."""
    return _model(Tables(spark, data_dir)).similar_items(LIST_LENGTH)


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's five nearest neighbours by cosine similarity, using exact search."""
    return _model(Tables(spark, data_dir)).similar_users(LIST_LENGTH)


def user_search_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of user pairs that exact search must compare, to help choose exact or approximate search."""
    return neighbours.measure_search_cost(
        Tables(spark, data_dir).user_vectors, "user_id", LIST_LENGTH
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `similar_users` by comparing only nearby users. Recall is above 90%."""
    return _model(Tables(spark, data_dir)).approx_similar_users(LIST_LENGTH)


def rec_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the nearest neighbour of each of a user's five most frequently purchased items."""
    tables = Tables(spark, data_dir)
    recs = _model(tables).recommend_by_similar_items(
        compute_count_weights(tables.purchases), LIST_LENGTH
    )
    return recs.drop("seed_rank")


def rec_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the highest-scoring item of each of a user's five nearest neighbours."""
    return _model(Tables(spark, data_dir)).recommend_by_similar_users(LIST_LENGTH)


def cold_start_popular(
    spark: SparkSession, data_dir: str, k: int = FACTOR_CANDIDATES
) -> DataFrame:
    """Generate `k` model candidates per holdout user, falling back to best sellers for cold-start users."""
    tables = Tables(spark, data_dir)
    users = get_distinct_users(split_by_week(tables.purchases).holdout)
    cold_users = users.join(tables.user_vectors, "user_id", "left_anti")
    candidates_by_source = {
        "als": _model(tables).recommend(k, users).drop("score"),
        "popular": baselines.popular(
            cold_users, drop_placeholder(tables.purchases), k
        ).drop("n_sold"),
    }
    return union_tables(candidates_by_source, "source").select(*LIST_COLUMNS, "source")


def fallback_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend re-ranked items, backfilled to five, per holdout user; fall back to the model, then best sellers."""
    tables = Tables(spark, data_dir)
    split = split_by_week(tables.purchases)
    users = get_distinct_users(split.holdout)
    above_threshold = ranked_lists.filter_by_probability(
        ranked_lists.deduplicate_scores(tables.score_log)
    )
    reranked_recs = to_arrays(
        above_threshold.withColumnRenamed("slot", "rank"), "reranked"
    )
    als_recs = to_arrays(_model(tables).recommend(LIST_LENGTH, users), "als")
    tiers = {
        "reranked": col("reranked"),
        "als": col("als"),
        "popular": ranked_lists.to_array_subquery(
            best_sellers(split.history, LIST_LENGTH)
        ),
    }
    candidates = users.join(reranked_recs, "user_id", "left").join(
        als_recs, "user_id", "left"
    )
    return ranked_lists.apply_fallback_tiers(candidates, tiers, LIST_LENGTH)


def _model(tables: Tables) -> FactorModel:
    return FactorModel(tables.user_vectors, tables.item_vectors)
