"""Generate recommendations from newly trained or saved user and item vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillwise.operators import neighbours
from tillwise.operators.baselines import recommend_repeat_purchases
from tillwise.operators.masking import PLACEHOLDER_ITEM_ID
from tillwise.operators.ranked_lists import LIST_COLUMNS, concat_lists, to_arrays
from tillwise.operators.vector_search import find_top_k_matches
from tillwise.runtime.joins import lookup_join
from tillwise.runtime.ordering import top_k_per_group
from tillwise.runtime.scratch import materialize


@dataclass(frozen=True)
class FactorModel:
    """A model that scores pairs by the dot product of `(user_id, factors)` and `(item_id, factors)` vectors.

    Methods cover all users in the model, or only `users` if given. Items in `excluded_items` are
    never returned, and ties are broken by ascending id.
    """

    user_vectors: DataFrame
    item_vectors: DataFrame
    excluded_items: Sequence[int] = (PLACEHOLDER_ITEM_ID,)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load the model saved under `path`."""
        return cls(
            *(
                spark.read.parquet(f"{path}/{side}_vectors.parquet")
                for side in ("user", "item")
            )
        )

    def save(self, path: str) -> None:
        """Write both tables as Parquet, using the names that scoring jobs expect."""
        self.user_vectors.write.parquet(f"{path}/user_vectors.parquet")
        self.item_vectors.write.parquet(f"{path}/item_vectors.parquet")

    def recommend(
        self, k: int, users: DataFrame | None = None, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top `k` items as `(user_id, rank, item_id, score)`, excluding the pairs in `seen`."""
        queries = self.user_vectors
        if users is not None:
            queries = materialize(queries.join(users, "user_id", "left_semi"))
        excluded_pairs = (
            None
            if seen is None
            else seen.selectExpr("user_id as id", "item_id as skipped_id")
        )
        queries = queries.selectExpr("user_id as id", "factors")
        items = self._items().selectExpr("item_id as id", "factors")
        return find_top_k_matches(queries, items, k, skip=excluded_pairs).toDF(
            *LIST_COLUMNS, "score"
        )

    def similar_items(self, k: int) -> DataFrame:
        """Return each item's `k` nearest other items as `(item_id, rank, neighbor_id, cosine)`."""
        return neighbours.find_nearest_neighbours(self._items(), "item_id", k)

    def similar_users(self, k: int, users: DataFrame | None = None) -> DataFrame:
        """Return each user's `k` nearest neighbours among all other users as `(user_id, rank, neighbor_id, cosine)`."""
        return neighbours.find_nearest_neighbours(
            self.user_vectors, "user_id", k, users
        )

    def approx_similar_users(self, k: int) -> DataFrame:
        """Approximate `similar_users` when exact search is too expensive. May miss a few neighbours."""
        return neighbours.find_approx_neighbours(self.user_vectors, "user_id", k)

    def recommend_by_similar_items(
        self, interactions: DataFrame, k: int, users: DataFrame | None = None
    ) -> DataFrame:
        """Recommend the nearest neighbour of each of a user's top `k` items by weight, deduplicated.

        `seed_item_id` and `seed_rank` identify the highest-ranked purchased item that produced each recommendation.
        """
        nearest_items = self.similar_items(1).select("item_id", "neighbor_id")
        seeds = recommend_repeat_purchases(
            lookup_join(interactions, nearest_items, "item_id", "inner"), k, users
        )
        deduped = seeds.groupBy("user_id", "neighbor_id").agg(
            expr("min_by(item_id, rank) as seed_item_id"),
            expr("min(rank) as seed_rank"),
        )
        ranked = top_k_per_group(
            deduped.withColumnRenamed("neighbor_id", "item_id"),
            ["user_id"],
            ["seed_rank"],
            k,
        )
        return ranked.select(*LIST_COLUMNS, "seed_item_id", "seed_rank")

    def recommend_by_similar_users(
        self, k: int, users: DataFrame | None = None
    ) -> DataFrame:
        """Recommend the top item of each of a user's `k` nearest neighbours, deduplicated, with its `neighbor_id`.

        If deduplication shortens the list, it is backfilled with the second-nearest neighbour's remaining items.
        """
        return self.recommend_by_neighbours(
            materialize(self.similar_users(k, users)), k
        )

    def recommend_by_neighbours(self, nearest_users: DataFrame, k: int) -> DataFrame:
        """Compute `recommend_by_similar_users` from a materialized `similar_users` result for `k` or more."""
        top_items = to_arrays(self.recommend(k)).withColumnRenamed(
            "user_id", "neighbor_id"
        )
        nearest_users = nearest_users.filter(f"rank <= {k}").drop("cosine")
        candidates = lookup_join(
            nearest_users, top_items, "neighbor_id", "inner", rereadable=True
        ).selectExpr(
            "user_id",
            "rank",
            "neighbor_id",
            "posexplode(if(rank = 2, items, slice(items, 1, 1))) as (at, item_id)",
        )
        ranked = candidates.selectExpr(
            "user_id", f"if(at = 0, rank, {k} + at) as rank", "item_id", "neighbor_id"
        )
        return concat_lists({"neighbours": ranked}, k).drop("source")

    def _items(self) -> DataFrame:
        return self.item_vectors.filter(~col("item_id").isin(list(self.excluded_items)))
