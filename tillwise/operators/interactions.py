"""The sparse user-item interaction matrix in long format `(user_id, item_id, weight)`; missing pairs are zero."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, log, log1p

from tillwise.functions import draws
from tillwise.runtime.joins import lookup_join
from tillwise.runtime.scratch import materialize

PAIR_KEYS = ["user_id", "item_id"]


def aggregate_pairs(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases to `n_lines`, total `quantity` and `last_week` per user-item pair."""
    return purchases.groupBy(*PAIR_KEYS).agg(
        expr("count(*) as n_lines"),
        expr("sum(quantity) as quantity"),
        expr("max(week_no) as last_week"),
    )


def get_distinct_pairs(purchases: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs."""
    return purchases.select(*PAIR_KEYS).distinct()


def compute_count_weights(purchases: DataFrame) -> DataFrame:
    """Weight each pair by its number of purchase lines, regardless of quantity."""
    return purchases.groupBy(*PAIR_KEYS).agg(expr("count(*) as weight"))


def compute_binary_weights(purchases: DataFrame) -> DataFrame:
    """Assign a weight of 1 to each pair with at least one purchase line."""
    return get_distinct_pairs(purchases).selectExpr("*", "1L as weight")


def compute_quantity_weights(purchases: DataFrame) -> DataFrame:
    """Weight each pair by its total quantity, which can be zero or negative because of refunds."""
    return purchases.groupBy(*PAIR_KEYS).agg(expr("sum(quantity) as weight"))


def log_weight() -> Column:
    """Return ln(1 + weight), which gives repeat purchases diminishing weight."""
    return log1p("weight")


def random_weight(seed: int = draws.DEFAULT_SEED) -> Column:
    """Scale each pair's weight by a uniform random value, as a baseline that any real weighting should beat."""
    return col("weight") * draws.uniform(seed, *PAIR_KEYS)


def with_retrieval_weights(
    counts: DataFrame, k1: float = 100.0, b: float = 0.8
) -> DataFrame:
    """Add `tfidf` and `bm25` columns, treating items as documents and users as terms.

    Both down-weight users who buy many different items. BM25 also down-weights popular items: `b` controls this
    length normalization, and `k1` controls term frequency saturation for repeat purchases.
    """
    counts = materialize(counts)
    doc_lengths = counts.groupBy("item_id").agg(expr("sum(weight) as length"))
    relative_length = col("length") / doc_lengths.selectExpr("avg(length)").scalar()
    length_norms = doc_lengths.select(
        "item_id", (k1 * (1 - b + b * relative_length)).alias("damping")
    )
    return lookup_join(_with_idf(counts), length_norms, "item_id").selectExpr(
        *counts.columns,
        "tfidf",
        f"idf * weight * {k1 + 1} / (damping + weight) as bm25",
    )


def compute_tfidf_weights(counts: DataFrame) -> DataFrame:
    """Weight each pair by TF-IDF, as defined in `with_retrieval_weights`."""
    return _with_idf(materialize(counts)).selectExpr(*PAIR_KEYS, "tfidf as weight")


def compute_bm25_weights(
    counts: DataFrame, k1: float = 100.0, b: float = 0.8
) -> DataFrame:
    """Weight each pair by BM25, as defined in `with_retrieval_weights`."""
    return with_retrieval_weights(counts, k1, b).selectExpr(
        *PAIR_KEYS, "bm25 as weight"
    )


def _with_idf(counts: DataFrame) -> DataFrame:
    n_items = counts.selectExpr("count(distinct item_id)").scalar()
    idf = (
        counts.groupBy("user_id")
        .count()
        .select("user_id", (log(n_items) - expr("ln(1 + count)")).alias("idf"))
    )
    return lookup_join(counts, idf, "user_id").withColumn(
        "tfidf", expr("sqrt(weight) * idf")
    )
