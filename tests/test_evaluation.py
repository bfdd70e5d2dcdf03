import pytest
from pyspark.sql.functions import col, expr

from tests.helpers import rows_of
from tillwise.operators import evaluation
from tillwise.operators.interactions import PAIR_KEYS


def test_recall_curves_prefilter_long_lists_before_join(spark, monkeypatch):
    users_df = spark.range(100).toDF("user_id")
    recs_df = users_df.withColumn(
        "rank", expr("explode(sequence(1, 1000))")
    ).withColumn("item_id", col("rank"))
    actuals_df = users_df.withColumn(
        "item_id", expr("explode(array(3L, 3L, 700L, 5000L, null))")
    )
    original_join = type(recs_df).join
    left_row_counts = []

    def join_spy(left, right, on=None, how=None):
        if on == PAIR_KEYS:
            left_row_counts.append(left.count())
        return original_join(left, right, on, how)

    monkeypatch.setattr(type(recs_df), "join", join_spy)
    curves_df = evaluation.compute_recall_curves(
        {"long": recs_df}, actuals_df, [("long", k) for k in (2, 3, 1000)]
    )
    assert rows_of(curves_df, "k", "n_users") == [(2, 100), (3, 100), (1000, 100)]
    assert [recall for _, recall in rows_of(curves_df, "k", "recall")] == pytest.approx(
        [0, 0.25, 0.5]
    )
    assert 200 <= max(left_row_counts) < 2000
