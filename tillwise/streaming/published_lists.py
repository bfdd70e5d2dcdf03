"""Publish per-user recommendations and refresh them incrementally as purchase files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tillwise.functions.lists import empty_if_null
from tillwise.models import als
from tillwise.models.factor_model import FactorModel
from tillwise.operators.interactions import PAIR_KEYS, compute_count_weights
from tillwise.operators.item_stats import best_sellers
from tillwise.operators.masking import drop_placeholder
from tillwise.operators.ranked_lists import to_array_subquery, to_arrays
from tillwise.operators.splits import get_distinct_users
from tillwise.runtime.scratch import materialize
from tillwise.sources.commits import CommitFolder
from tillwise.sources.deliveries import PurchaseStore
from tillwise.sources.tables import LINE_COLUMNS

_RECOMMENDATIONS_SCHEMA = (
    "user_id bigint, source string, items array<bigint>, n_new_lines bigint"
)


class RecommendationPublisher:
    """Publishes top-`k` recommendations to `folder` from `purchases`, ingested deliveries and fixed item vectors.

    Version n includes the first n loads, so if a run stops between loading and publishing, the next run completes it
    without counting any file twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        purchases: DataFrame,
        item_vectors: DataFrame,
        k: int = 5,
    ):
        self.deliveries = PurchaseStore(spark, f"{folder}/deliveries")
        self._versions = CommitFolder(spark, f"{folder}/lists", _RECOMMENDATIONS_SCHEMA)
        self._purchases = purchases.select(*LINE_COLUMNS)
        self._item_vectors = item_vectors
        self._k = k

    def update(self, files: DataFrame) -> None:
        """Bootstrap from the base purchases if nothing is published, then load `files` and refresh affected users."""
        if not self._versions.numbers():
            self._publish(
                0,
                self._purchases,
                get_distinct_users(self._purchases).selectExpr(
                    "*", "0L as n_new_lines"
                ),
            )
        self.deliveries.load(files)
        published_version = self._versions.numbers()[-1]
        n_loads = self.deliveries.n_loads()
        if published_version < n_loads:
            delivered_lines = self.deliveries.lines().select(*LINE_COLUMNS)
            affected_user_lines = delivered_lines.join(
                get_distinct_users(
                    self.deliveries.lines(range(published_version, n_loads))
                ),
                "user_id",
                "left_semi",
            )
            users = affected_user_lines.groupBy("user_id").agg(
                expr("count(*) as n_new_lines")
            )
            self._publish(n_loads, self._purchases.union(delivered_lines), users)
            self._versions.discard_before(published_version)

    def result(self) -> DataFrame:
        """Return the latest published `(user_id, source, items, n_new_lines)` rows.

        `source` is "als" for users who bought an item that has a vector. All others fall back to "popular" items.
        """
        return self._versions.latest()

    def _publish(self, version: int, lines: DataFrame, users: DataFrame) -> None:
        """Fold in only `users` and commit `version`. Other ALS lists are kept; all "popular" lists are refreshed."""
        users = materialize(users)
        counts = compute_count_weights(lines.select(*PAIR_KEYS)).join(
            users, "user_id", "left_semi"
        )
        user_vectors = materialize(als.fold_in(counts, self._item_vectors))
        als_recs = to_arrays(
            FactorModel(user_vectors, self._item_vectors).recommend(self._k)
        )
        users_with_source = users.join(
            user_vectors.selectExpr("user_id", "'als' as source"), "user_id", "left"
        )
        updated_recs = users_with_source.join(als_recs, "user_id", "left").fillna(
            {"source": "popular"}
        )
        all_recs = (
            self.result().join(users, "user_id", "left_anti").unionByName(updated_recs)
        )
        popular_items = to_array_subquery(
            best_sellers(drop_placeholder(lines), self._k)
        )
        items = when(col("source") == "als", empty_if_null("items")).otherwise(
            popular_items
        )
        self._versions.commit(version, all_recs.withColumn("items", items))
