"""A persistent table of per-key aggregates, updated by micro-batch upserts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillwise.sources.commits import CommitFolder


class AggregateTable:
    """Per-key aggregates. `aggregations` maps value columns to functions such as `sum`; other columns form the key.

    An upsert writes only the batch's partial aggregates under its batch ID, so its cost does not grow with the table
    and replays are idempotent. Reads merge the latest snapshot with the few batches committed after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        aggregations: Mapping[str, str],
        snapshot_interval: int = 20,
    ):
        self._batches = CommitFolder(spark, f"{folder}/batches", schema)
        self._snapshots = CommitFolder(spark, f"{folder}/snapshots", schema)
        self._key = [
            name
            for name in StructType.fromDDL(schema).names
            if name not in aggregations
        ]
        self._merges = [
            expr(f"{agg_func}({name}) as {name}")
            for name, agg_func in aggregations.items()
        ]
        self._snapshot_every = snapshot_interval

    def upsert(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Merge `batch_df` into the table unless `batch_id` is already committed. Return the batch's stored aggregates."""
        if batch_id not in self._batches.numbers():
            self._batches.commit(batch_id, self._merged(batch_df))
        last_snapshot_id = max(self._snapshots.numbers(), default=-1)
        if batch_id - last_snapshot_id >= self._snapshot_every:
            # Sorting enables data skipping for readers that filter on the key.
            self._snapshots.commit(
                batch_id, self.read().sortWithinPartitions(*self._key)
            )
            # Retain the previous snapshot and subsequent batches for in-flight readers.
            self._snapshots.discard_before(last_snapshot_id)
            self._batches.discard_before(last_snapshot_id)
        return self._batches.read([batch_id])

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        snapshot_ids = self._snapshots.numbers()[-1:]
        newer_batch_ids = [
            batch_id
            for batch_id in self._batches.numbers()
            if batch_id > max(snapshot_ids, default=-1)
        ]
        snapshot_df = self._snapshots.read(snapshot_ids)
        return (
            self._merged(snapshot_df.unionByName(self._batches.read(newer_batch_ids)))
            if newer_batch_ids
            else snapshot_df
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._key).agg(*self._merges)
