"""Maintain the user-item interaction table from a purchase stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.interactions import aggregate_pairs
from tillwise.streaming import source
from tillwise.streaming.totals import AggregateTable

_SCHEMA = (
    "user_id bigint, item_id bigint, n_lines bigint, quantity bigint, last_week int"
)
_MERGE_AGGREGATES = {"n_lines": "sum", "quantity": "sum", "last_week": "max"}


class InteractionStream:
    """Upserts each micro-batch, including late-arriving rows, into a table in `folder` exactly once across restarts."""

    def __init__(self, spark: SparkSession, folder: str, snapshot_interval: int = 20):
        self._folder = folder
        self._table = AggregateTable(
            spark,
            f"{folder}/interactions",
            _SCHEMA,
            _MERGE_AGGREGATES,
            snapshot_interval,
        )

    def start(
        self, purchases: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return source.start(purchases, self.process, self._folder, trigger_interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_id, aggregate_pairs(batch_df))

    def result(self) -> DataFrame:
        """Return `(user_id, item_id, n_lines, quantity, last_week)` aggregated over all processed batches."""
        return self._table.read()
