"""Jobs that build the first-stage model inputs: interactions, weights, ID indexes and one-hot features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log

from tillwise.operators import encoding, interactions
from tillwise.operators.interactions import PAIR_KEYS, compute_count_weights
from tillwise.operators.masking import PLACEHOLDER_ITEM_ID
from tillwise.runtime.frames import create_local_table, union_tables
from tillwise.runtime.tasks import map_values_concurrently
from tillwise.sources.tables import Tables


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, binary and quantity weights for each purchased user-item pair."""
    return interactions.aggregate_pairs(Tables(spark, data_dir).purchases).selectExpr(
        *PAIR_KEYS,
        "n_lines as count_weight",
        "1 as binary_weight",
        "quantity as quantity_weight",
    )


def weight_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight user-item pairs by TF-IDF, which downweights users who buy many distinct items."""
    return interactions.compute_tfidf_weights(
        compute_count_weights(Tables(spark, data_dir).purchases)
    )


def weight_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight user-item pairs by BM25, which downweights both heavy users and popular items."""
    return interactions.compute_bm25_weights(
        compute_count_weights(Tables(spark, data_dir).purchases)
    )


def weight_random_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logarithmic and random weights per user-item pair, as baselines for comparing weighting schemes."""
    weights = compute_count_weights(Tables(spark, data_dir).purchases).select(
        *PAIR_KEYS,
        col("weight").alias("n_lines"),
        interactions.log_weight().alias("log_weight"),
        interactions.random_weight().alias("random_weight"),
    )
    return weights.withColumn("random_log_weight", log("random_weight"))


def id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map user IDs and item IDs to zero-based indexes, for tools that need contiguous matrix positions."""
    purchases = Tables(spark, data_dir).purchases
    id_columns = {"user": "user_id", "item": "item_id"}
    indexes = map_values_concurrently(
        spark,
        id_columns,
        lambda column: encoding.index_ids(purchases, column).toDF("id", "idx"),
    )
    return union_tables(indexes, "entity")


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the attributes of all buyers, sold items and the placeholder item as sparse one-hot features."""
    tables = Tables(spark, data_dir)
    items = tables.purchases.select("item_id").union(
        create_local_table(spark, [(PLACEHOLDER_ITEM_ID,)], "item_id bigint")
    )
    args_by_entity = {
        "user": (tables.purchases, tables.households, "user_id"),
        "item": (items, tables.products, "item_id"),
    }
    return union_tables(
        map_values_concurrently(
            spark, args_by_entity, lambda args: encoding.one_hot_encode(*args)
        ),
        "entity",
    )
