"""Maintain weekly best sellers, the fallback for cold-start users, from a purchase stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc
from pyspark.sql.streaming import StreamingQuery

from tillwise.runtime.ordering import top_k_per_group
from tillwise.sources.commits import CommitFolder
from tillwise.streaming import source
from tillwise.streaming.totals import AggregateTable

_UNITS_SOLD_SCHEMA = "week_no int, item_id bigint, n_sold bigint"
_BEST_SELLERS_SCHEMA = "week_no int, rank int, item_id bigint, n_sold bigint"


class WeeklyBestSellers:
    """Publishes each week's top `k` items by units sold to `folder` after every micro-batch.

    Totals are stored for every week and item, since a refund can move any item into the top `k` and late-arriving rows
    can change any week. Only the weeks present in a batch are re-ranked; other weeks keep their rankings.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 40):
        self._folder = folder
        self._k = k
        self._units = AggregateTable(
            spark, f"{folder}/units", _UNITS_SOLD_SCHEMA, {"n_sold": "sum"}
        )
        self._published = CommitFolder(spark, f"{folder}/lists", _BEST_SELLERS_SCHEMA)

    def start(
        self, purchases: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return source.start(purchases, self.process, self._folder, trigger_interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = self._units.upsert(
            batch_id, batch_df.selectExpr("week_no", "item_id", "quantity as n_sold")
        )
        is_affected_week = col("week_no").isin(
            batch_totals.agg(collect_set("week_no")).first()[0]
        )
        rankings = top_k_per_group(
            self._units.read().filter(is_affected_week),
            ["week_no"],
            [desc("n_sold"), "item_id"],
            self._k,
        )
        self._published.commit(
            batch_id,
            self._published.latest(before=batch_id)
            .filter(~is_affected_week)
            .unionByName(rankings),
        )
        self._published.discard_before(batch_id - 1)

    def result(self) -> DataFrame:
        """Return the latest published `(week_no, rank, item_id, n_sold)` rows."""
        return self._published.latest()
