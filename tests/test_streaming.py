import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, rows_of
from tests.shops import CSV_HEADER, line
from tests.test_als import solve_dense
from tillwise.operators.interactions import aggregate_pairs
from tillwise.runtime.frames import create_local_table
from tillwise.sources.tables import (
    CANDIDATE_PAIRS_SCHEMA,
    ITEM_VECTORS_SCHEMA,
    PURCHASE_FILES_SCHEMA,
    PURCHASES_SCHEMA,
    Tables,
)
from tillwise.streaming.best_sellers import WeeklyBestSellers
from tillwise.streaming.feature_store import UserFeatureStore
from tillwise.streaming.hit_monitor import HitMonitor
from tillwise.streaming.interactions import InteractionStream
from tillwise.streaming.published_lists import RecommendationPublisher
from tillwise.streaming.source import read_purchase_stream


def run_with_crash_and_restart(spark, base_dir, batches, make_job):
    """Stream one file per micro-batch, crash after the second is written, then restart and return the result rows."""
    for idx, batch_df in enumerate(batches):
        batch_df.coalesce(1).write.parquet(f"{base_dir}/in/{idx}")
    stream_df = read_purchase_stream(spark, f"{base_dir}/in", files_per_batch=1)
    failing_job = make_job(f"{base_dir}/job")
    original_process = failing_job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        assert batch_id < 1, "the machine is gone"

    failing_job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="the machine is gone"):
        failing_job.start(stream_df).awaitTermination()
    assert not failing_job.result().isEmpty()
    restarted_job = make_job(f"{base_dir}/job")
    restarted_job.start(stream_df).awaitTermination()
    return rows_of(restarted_job.result())


@pytest.mark.parametrize("snapshot_every", [1, 2, 20])
def test_interaction_stream_counts_each_row_exactly_once(
    spark, odd_dir, tmp_path, snapshot_every
):
    purchases_df = Tables(spark, odd_dir).purchases
    batches = [
        purchases_df.filter(col("basket_id") % 5 == bucket) for bucket in range(5)
    ]
    actual = run_with_crash_and_restart(
        spark,
        tmp_path,
        batches,
        lambda job_dir: InteractionStream(spark, job_dir, snapshot_every),
    )
    assert actual == rows_of(aggregate_pairs(purchases_df))


def test_late_arriving_refund_reranks_past_week(spark, tmp_path):
    batches = [
        [
            line(1, 1, 10, 9, "1", 1),
            line(1, 1, 20, 5, "1", 1),
            line(1, 1, 30, 2, "1", 1),
        ],
        [
            line(1, 2, 30, 1, "1", 1),
            line(1, 2, 50, 4, "1", 60),
            line(1, 2, 40, 4, "1", 60),
        ],
        [line(1, 3, 10, -8, "-1", 1)],
    ]
    batches = [create_local_table(spark, rows, PURCHASES_SCHEMA) for rows in batches]
    actual = run_with_crash_and_restart(
        spark, tmp_path, batches, lambda job_dir: WeeklyBestSellers(spark, job_dir, k=2)
    )
    assert actual == [(1, 1, 20, 5), (1, 2, 30, 3), (60, 1, 40, 4), (60, 2, 50, 4)]


def test_hits_are_deduplicated_per_week_across_batches(spark, tmp_path):
    served_df = create_local_table(
        spark,
        [(1, 10, 1), (1, 10, 2), (1, 20, 3), (1, 30, 4), (2, 10, 7)],
        CANDIDATE_PAIRS_SCHEMA,
    )
    batches = [
        [
            line(1, 1, 10, 1, "1", 1),
            line(2, 2, 20, 1, "1", 1),
            line(3, 3, 10, 1, "1", 3),
        ],
        [
            line(1, 4, 10, 0, "0", 1),
            line(1, 4, 30, 1, "1", 1),
            line(1, 5, 10, 1, "1", 2),
        ],
        [line(3, 6, 10, 1, "1", 1), line(1, 7, 20, 1, "1", 2)],
    ]
    batches = [create_local_table(spark, rows, PURCHASES_SCHEMA) for rows in batches]
    actual = run_with_crash_and_restart(
        spark,
        tmp_path,
        batches,
        lambda job_dir: HitMonitor(spark, job_dir, served_df, k=2),
    )
    assert_same_rows(
        actual,
        [(1, 3, 2, 1, 0.25, 0.5), (2, 1, 1, 2, 1.0, 1.0), (3, 1, 0, 0, None, None)],
    )


def test_feature_merge_is_incremental_and_idempotent(spark, tmp_path):
    store = UserFeatureStore(spark, str(tmp_path))
    store.merge(
        create_local_table(
            spark,
            [line(1, 1, 10, 1, "2.00", 4), line(2, 2, 10, 1, "6.00", 5)],
            PURCHASES_SCHEMA,
        )
    )
    incremental_df = create_local_table(
        spark,
        [line(1, 3, 10, 1, "4.00", 1, weeks_late=8), line(3, 4, 10, 1, "1.00", 9)],
        PURCHASES_SCHEMA,
    )
    expected = [
        (1, "updated", 2, 3.0, 1, 4, 0.25),
        (2, "unchanged", 1, 6.0, 5, 5, 0.25),
        (3, "inserted", 1, 1.0, 9, 9, None),
    ]
    for _ in range(2):
        store.merge(incremental_df)
        assert rows_of(store.features()) == expected


def test_published_recommendations_match_full_recompute_after_interruption(
    spark, tmp_path
):
    items = [*range(1, 8), 999999]
    factors = np.random.default_rng(1).normal(size=(8, 3)).astype(np.float32)
    vectors_df = create_local_table(
        spark, zip(items, factors.tolist()), ITEM_VECTORS_SCHEMA
    )
    history = [(1, 1, 1), (1, 1, 1), (2, 999999, 9), (3, 50, 3), (4, 51, 1)]
    purchases_df = create_local_table(
        spark,
        [line(user, user, item, units, "1", 1) for user, item, units in history],
        PURCHASES_SCHEMA,
    )
    # The last line is intentionally malformed.
    file_contents = {
        "a.csv": f"{CSV_HEADER}\n1,5,2,1,1,96\n4,6,3,1,1,96",
        "b.csv": f"{CSV_HEADER}\n5,7,60,8,1,96\n1,8,2,4,1,96\nbad",
    }
    files_df = create_local_table(spark, file_contents.items(), PURCHASE_FILES_SCHEMA)

    def make_publisher():
        return RecommendationPublisher(
            spark, str(tmp_path), purchases_df, vectors_df, k=2
        )

    def compute_top_items(counts: dict) -> list[int]:
        weights = np.array([[counts.get(item, np.nan) for item in items]])
        scores = factors[:-1] @ solve_dense(weights, factors.astype(float))[0]
        return [items[idx] for idx in np.argsort(-scores)[:2]]

    make_publisher().update(files_df.filter("file_name = 'a.csv'"))
    assert rows_of(make_publisher().result().filter("source = 'popular'")) == [
        (3, "popular", [50, 1], 0)
    ]
    make_publisher().deliveries.load(files_df)
    for _ in range(2):
        make_publisher().update(files_df)
        assert rows_of(make_publisher().result()) == [
            (1, "als", compute_top_items({1: 2, 2: 2}), 2),
            (2, "als", compute_top_items({999999: 1}), 0),
            (3, "popular", [60, 2], 0),
            (4, "als", compute_top_items({3: 1}), 1),
            (5, "popular", [60, 2], 1),
        ]
    assert rows_of(make_publisher().deliveries.quarantine(), "file_name", "reason") == [
        ("b.csv", "field_count")
    ]
