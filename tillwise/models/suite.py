"""A single interface to all first-stage recommenders."""

from functools import cached_property

from pyspark.sql import DataFrame

from tillwise.models import als, hybrid
from tillwise.models.als import FactorSpec
from tillwise.models.factor_model import FactorModel
from tillwise.operators import baselines
from tillwise.operators.interactions import (
    compute_count_weights,
    with_retrieval_weights,
)
from tillwise.operators.masking import drop_placeholder
from tillwise.operators.ranked_lists import LIST_COLUMNS
from tillwise.operators.splits import get_distinct_users
from tillwise.runtime.scratch import materialize
from tillwise.runtime.tasks import run_concurrently

# Maps each factor model to the weight column it is trained on.
FACTOR_WEIGHTS = {"als": "weight", "als_tfidf": "tfidf", "als_bm25": "bm25"}
METHODS = (*FACTOR_WEIGHTS, "hybrid", "own", "similar_items", "similar_users")


class RecommenderSuite:
    """First-stage models that share one masked purchase history. Models are trained lazily on first use."""

    def __init__(
        self,
        history: DataFrame,
        products: DataFrame,
        households: DataFrame,
        factors: int = 50,
        regularization: float = 0.0001,
        iterations: int = als.DEFAULT_ITERATIONS,
        hybrid_settings: hybrid.HybridSettings = hybrid.HybridSettings(),
    ):
        self.counts = materialize(compute_count_weights(history))
        self._products = products
        self._households = households
        self._specs = [
            FactorSpec(factors, regularization, weight_col)
            for weight_col in FACTOR_WEIGHTS.values()
        ]
        self._iterations = iterations
        self._hybrid_settings = hybrid_settings

    @cached_property
    def factor_models(self) -> dict[str, FactorModel]:
        """The count, TF-IDF and BM25 factor models, keyed by method name."""
        models = als.fit_models(
            with_retrieval_weights(self.counts), self._specs, self._iterations
        )
        return dict(zip(FACTOR_WEIGHTS, models))

    @cached_property
    def hybrid_model(self) -> hybrid.HybridModel:
        return hybrid.fit(
            self.counts, self._products, self._households, self._hybrid_settings
        )

    def fit_all(self) -> "RecommenderSuite":
        """Eagerly train all models concurrently."""
        run_concurrently(
            self.counts.sparkSession,
            lambda: self.factor_models,
            lambda: self.hybrid_model,
        )
        return self

    def recommend(
        self, method: str, k: int = 5, users: DataFrame | None = None
    ) -> DataFrame:
        """Return up to `k` non-placeholder items per user as `(user_id, rank, item_id)`.

        `users` defaults to all users in the history. Only `hybrid` supports cold-start users.
        """
        if method in FACTOR_WEIGHTS:
            recommendations = self.factor_models[method].recommend(k, users)
        elif method == "hybrid":
            recommendations = self.hybrid_model.recommend(
                k, get_distinct_users(self.counts) if users is None else users
            )
        elif method == "own":
            recommendations = baselines.recommend_repeat_purchases(
                drop_placeholder(self.counts), k, users
            )
        elif method == "similar_items":
            recommendations = self.factor_models["als"].recommend_by_similar_items(
                self.counts, k, users
            )
        elif method == "similar_users":
            recommendations = self.factor_models["als"].recommend_by_similar_users(
                k, users
            )
        else:
            raise ValueError(
                f"Unknown method {method!r}; choose one of {', '.join(METHODS)}"
            )
        return recommendations.select(*LIST_COLUMNS)
