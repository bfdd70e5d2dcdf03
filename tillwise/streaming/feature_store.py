"""Update user features incrementally with each load, without rescanning historical purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillwise.operators.user_features import compute_user_totals, with_rates
from tillwise.sources.commits import CommitFolder

_STORAGE_SCHEMA = (
    "user_id bigint, change_type string, n_lines bigint, revenue decimal(38,2), week_oldest_bill int, "
    "week_last_bill int, loaded_until timestamp_ntz"
)


class UserFeatureStore:
    """Stores mergeable per-user aggregates in `folder`, with the latest load timestamp as a high-water mark."""

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = CommitFolder(spark, folder, _STORAGE_SCHEMA)

    def merge(self, purchases: DataFrame) -> None:
        """Merge rows loaded after the high-water mark. Loads must be complete and passed in order.

        Earlier loads are already in the table and are skipped, so reruns are idempotent.
        """
        stored = self._versions.latest()
        high_water_mark = stored.selectExpr("string(max(loaded_until))").first()[0]
        if high_water_mark is not None:
            purchases = purchases.filter(
                f"loaded_at > timestamp_ntz '{high_water_mark}'"
            )
        if purchases.isEmpty():
            return
        new_totals = compute_user_totals(
            purchases, expr("max(loaded_at) as loaded_until")
        ).selectExpr("*", "true as is_new")
        existing_totals = stored.drop("change_type").selectExpr("*", "false as is_new")
        change_type_expr = "case when every(is_new) then 'inserted' when any(is_new) then 'updated' else 'unchanged' end"
        merged = (
            existing_totals.unionByName(new_totals)
            .groupBy("user_id")
            .agg(
                expr(f"{change_type_expr} as change_type"),
                expr("sum(n_lines) as n_lines"),
                expr("sum(revenue) as revenue"),
                expr("min(week_oldest_bill) as week_oldest_bill"),
                expr("max(week_last_bill) as week_last_bill"),
                expr("max(loaded_until) as loaded_until"),
            )
        )
        # Retain the previous version for in-flight readers.
        self._versions.discard_before(self._versions.append(merged) - 1)

    def features(self) -> DataFrame:
        """Return each user's features as of the latest stored week. `change_type` reflects the most recent merge."""
        stored = self._versions.latest()
        return with_rates(
            stored, stored.selectExpr("max(week_last_bill)").scalar()
        ).select(
            "user_id",
            "change_type",
            "n_lines",
            "bill_avg",
            "week_oldest_bill",
            "week_last_bill",
            "items_per_week",
        )
