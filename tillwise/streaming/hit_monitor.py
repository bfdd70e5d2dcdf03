"""Track the weekly precision and hit rate of served recommendations from a purchase stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.ranked_lists import get_top_candidates, to_arrays
from tillwise.runtime.scratch import materialize
from tillwise.sources.commits import CommitFolder
from tillwise.streaming import source
from tillwise.streaming.totals import AggregateTable

_BUYERS_SCHEMA = "week_no int, user_id bigint, n_listed int, hit_places bigint"
_MERGE_AGGREGATES = {"n_listed": "max", "hit_places": "bit_or"}
_REPORT_SCHEMA = "week_no int, n_buyers bigint, n_served bigint, n_hits bigint, precision double, hit_rate double"
_MASK_BITS = 63


class HitMonitor:
    """Compares purchases with each user's top `k` candidates and publishes weekly metrics to `folder`.

    Stores a bitmask of the purchased list positions per week and buyer. Masks are merged with bitwise OR, so a
    user-item pair counts once per week even if it spans batches. Only the weeks present in a batch are recomputed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, candidates: DataFrame, k: int = 5
    ):
        if not 1 <= k <= _MASK_BITS:
            raise ValueError(f"k must be between 1 and {_MASK_BITS}, not {k}")
        self._folder = folder
        self._served = materialize(to_arrays(get_top_candidates(candidates, k)))
        self._buyers = AggregateTable(
            spark, f"{folder}/buyers", _BUYERS_SCHEMA, _MERGE_AGGREGATES
        )
        self._published = CommitFolder(spark, f"{folder}/report", _REPORT_SCHEMA)

    def start(
        self, purchases: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return source.start(purchases, self.process, self._folder, trigger_interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        distinct_purchases = batch_df.select("week_no", "user_id", "item_id").distinct()
        position_bit = "shiftleft(1L, int(array_position(items, item_id)) - 1)"
        hit_masks = distinct_purchases.join(self._served, "user_id", "left").selectExpr(
            "week_no",
            "user_id",
            "array_size(items) as n_listed",
            f"if(array_contains(items, item_id), {position_bit}, 0) as hit_places",
        )
        batch_buyers = self._buyers.upsert(batch_id, hit_masks)
        is_affected_week = col("week_no").isin(
            batch_buyers.agg(collect_set("week_no")).first()[0]
        )
        previous_report = self._published.latest(before=batch_id)
        report = previous_report.filter(~is_affected_week).unionByName(
            _compute_weekly_metrics(self._buyers.read().filter(is_affected_week))
        )
        self._published.commit(batch_id, report.repartition(1))
        self._published.discard_before(batch_id - 1)

    def result(self) -> DataFrame:
        """Return the latest published `(week_no, n_buyers, n_served, n_hits, precision, hit_rate)` rows."""
        return self._published.latest()


def _compute_weekly_metrics(buyers: DataFrame) -> DataFrame:
    return buyers.groupBy("week_no").agg(
        expr("count(*) as n_buyers"),
        expr("count(n_listed) as n_served"),
        expr("sum(bit_count(hit_places)) as n_hits"),
        expr("avg(bit_count(hit_places) / n_listed) as precision"),
        expr("try_divide(count_if(hit_places != 0), count(n_listed)) as hit_rate"),
    )
