"""Baseline recommenders that need no training: best sellers, repeat purchases and random sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, desc, expr

from tillwise.functions import draws
from tillwise.operators.encoding import index_ids
from tillwise.operators.item_stats import best_sellers, compute_item_totals
from tillwise.operators.ranked_lists import (
    LIST_COLUMNS,
    assign_to_all_users,
    from_arrays,
)
from tillwise.runtime.joins import lookup_join
from tillwise.runtime.ordering import (
    rank_within_groups,
    top_k_per_group,
    with_exclusive_cumsum,
)
from tillwise.runtime.scratch import materialize

# Weighted sampling quantizes weights to integer units; an item of average weight gets this many.
_SAMPLING_UNITS_PER_ITEM = 1 << 24


def popular(users: DataFrame, history: DataFrame, k: int) -> DataFrame:
    """Recommend the `k` best sellers in `history` to every user, with their `n_sold`."""
    return assign_to_all_users(users, best_sellers(history, k))


def recommend_repeat_purchases(
    interactions: DataFrame, k: int, users: DataFrame | None = None
) -> DataFrame:
    """Return each user's top `k` rows by `weight` with their `rank`, restricted to `users` if given."""
    if users is not None:
        interactions = interactions.join(users, "user_id", "left_semi")
    return top_k_per_group(interactions, ["user_id"], [desc("weight"), "item_id"], k)


class UniformItemSampler:
    """Samples uniformly from the distinct items of a DataFrame. Results are deterministic per seed and user."""

    def __init__(self, items: DataFrame, seed: int = draws.DEFAULT_SEED):
        self._items = materialize(index_ids(items, "item_id"))
        self._size = self._items.count()
        self._seed = seed

    def sample(self, users: DataFrame, k: int) -> DataFrame:
        """Sample `k` items per user without replacement, or all items if there are fewer than `k`."""
        samples = users.select(
            "user_id",
            draws.sample_distinct_integers(self._size, k, self._seed, "user_id").alias(
                "items"
            ),
        )
        return self._resolve(from_arrays(samples).withColumnRenamed("item_id", "idx"))

    def draw(self, users: DataFrame, k: int) -> DataFrame:
        """Sample `k` items per user with replacement."""
        return self._fill(_explode_ranks(users, k))

    def pad(self, candidates: DataFrame, length: int) -> DataFrame:
        """Pad `(user_id, slot, item_id)` lists to `length` with items sampled with replacement, marked `is_padding`."""
        entries = materialize(
            candidates.select("user_id", "slot", "item_id").distinct()
        )
        users_to_pad = entries.groupBy("user_id").count().filter(f"count < {length}")
        missing_ranks = users_to_pad.selectExpr(
            "user_id", f"explode(sequence(int(count) + 1, {length})) as rank"
        )
        ranked = rank_within_groups(
            entries, ["user_id"], ["slot", "item_id"]
        ).selectExpr(*LIST_COLUMNS, "false as is_padding")
        return ranked.unionByName(
            self._fill(missing_ranks).selectExpr("*", "true as is_padding")
        )

    def _fill(self, ranks: DataFrame) -> DataFrame:
        return self._resolve(
            ranks.withColumn(
                "idx", draws.below(max(self._size, 1), self._seed, "user_id", "rank")
            )
        )

    def _resolve(self, samples: DataFrame) -> DataFrame:
        return lookup_join(samples, self._items, "idx", "inner").select(*LIST_COLUMNS)


def compute_log_revenue_weights(purchases: DataFrame) -> DataFrame:
    """Return `(item_id, revenue, weight)` with log revenue as the weight, keeping only positive weights."""
    return (
        compute_item_totals(purchases)
        .filter("revenue > 1")
        .selectExpr("item_id", "revenue", "ln(revenue) as weight")
    )


def sample_weighted_items(
    users: DataFrame, weights: DataFrame, k: int, seed: int = draws.DEFAULT_SEED
) -> DataFrame:
    """Sample `k` items per user with replacement from `(item_id, weight)`, with probability proportional to weight.

    Each item covers a range of the cumulative weights and each sample is a random integer. Both are assigned to
    fixed-width buckets, which turns the range join into an equi-join with two ranges per bucket on average.
    """
    weights = materialize(weights.select("item_id", "weight").filter("weight > 0"))
    n_items, mean_weight = weights.selectExpr(
        "count(*)", "coalesce(double(avg(weight)), 1)"
    ).first()
    quantized = weights.select(
        "item_id",
        ceil(col("weight") * (_SAMPLING_UNITS_PER_ITEM / mean_weight)).alias("n"),
    )
    buckets = (
        with_exclusive_cumsum(quantized, [], ["item_id"], col("n"), "first")
        .selectExpr(
            "struct(first, item_id) as run",
            f"explode(sequence(first div {_SAMPLING_UNITS_PER_ITEM}, (first + n - 1) div {_SAMPLING_UNITS_PER_ITEM})) as stretch",
        )
        .groupBy("stretch")
        .agg(expr("collect_list(run) as runs"))
    )
    samples = _explode_ranks(users, k).withColumn(
        "ticket",
        draws.below(
            max(n_items, 1) * _SAMPLING_UNITS_PER_ITEM, seed, "user_id", "rank"
        ),
    )
    joined = lookup_join(
        samples.selectExpr("*", f"ticket div {_SAMPLING_UNITS_PER_ITEM} as stretch"),
        buckets,
        "stretch",
        "inner",
    )
    return joined.selectExpr(
        "user_id",
        "rank",
        "array_max(filter(runs, run -> run.first <= ticket)).item_id as item_id",
    )


def _explode_ranks(users: DataFrame, k: int) -> DataFrame:
    return users.selectExpr("user_id", f"explode(sequence(1, {k}, 1)) as rank")
