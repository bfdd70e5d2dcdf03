import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, rows_of
from tillwise.functions import lists, metrics
from tillwise.runtime.frames import create_local_table

ITEMS = [2, 5, 7, 4, 11, 9, 8, 10, 12, 3]
BOUGHT = [1, 3, 5, 7, 9, 11]


def evaluate(spark, expression, items=ITEMS, bought=BOUGHT):
    df = create_local_table(
        spark, [(items, bought)], "items array<bigint>, bought array<bigint>"
    )
    return df.select(expression).first()[0]


@pytest.mark.parametrize(
    ("metric", "k", "expected"),
    [
        (metrics.precision, None, 0.5),
        (metrics.precision, 8, 0.5),
        (metrics.hit_rate, None, 1),
        (metrics.hit_rate, 1, 0),
        (metrics.recall, None, 0.833333),
        (metrics.recall, 8, 0.666667),
        (metrics.average_precision, 8, 0.405556),
        (metrics.legacy_average_precision, 8, 0.32),
        (metrics.reciprocal_rank, None, 0.5),
        (metrics.legacy_reciprocal_rank, None, 0.145),
        (metrics.legacy_reciprocal_rank, 8, 0.11875),
        (metrics.ndcg, 8, 0.567074),
        (metrics.legacy_ndcg, 8, 0.565314),
    ],
)
def test_metrics_match_known_values(spark, metric, k, expected):
    assert evaluate(spark, metric("items", "bought", k)) == pytest.approx(
        expected, abs=1e-6
    )


def test_expected_reciprocal_rank(spark):
    assert evaluate(
        spark, metrics.expected_reciprocal_rank("items", 8)
    ) == pytest.approx(0.214129, abs=1e-6)
    assert (
        evaluate(spark, metrics.expected_reciprocal_rank("items", 8), items=[0, 50_000])
        == 0.5
    )
    assert (
        evaluate(spark, metrics.expected_reciprocal_rank("items", 8, lit(2)), items=[1])
        == 0.25
    )


@pytest.mark.parametrize(
    ("items", "bought", "precision", "recall"),
    [
        ([1, 2], [1], 0.5, 1),
        ([1, 1, 2], [1], 1 / 3, 1),
        ([], [1], None, 0),
        ([1], [], 0, None),
    ],
)
def test_precision_and_recall_handle_duplicates_and_short_or_empty_lists(
    spark, items, bought, precision, recall
):
    assert (
        evaluate(spark, metrics.precision("items", "bought", 5), items, bought)
        == precision
    )
    assert (
        evaluate(spark, metrics.recall("items", "bought", 5), items, bought) == recall
    )


def test_rejects_cutoff_below_one():
    with pytest.raises(ValueError, match="at least 1"):
        metrics.ndcg("items", "bought", 0)


def test_pad_items_fills_short_lists_without_truncating_long_lists(spark):
    assert evaluate(
        spark, lists.pad_items("items", "bought", 3), [3], [1, 3, 5, 7]
    ) == [3, 1, 5]
    assert evaluate(
        spark, lists.pad_items("items", "bought", 3, keep_repeats=True), [3], [1, 3, 5]
    ) == [3, 1, 3]
    assert evaluate(spark, lists.pad_items("items", "bought", 3)) == ITEMS


def reference_metrics(items: list[int], bought: set[int], k: int) -> tuple:
    hit_ranks = [
        r
        for r, item in enumerate(items[:k], 1)
        if item in bought and item not in items[: r - 1]
    ]
    ideal_ranks = range(1, min(k, len(bought)) + 1)
    return (
        1 / hit_ranks[0] if hit_ranks else 0.0,
        (
            sum(n / r for n, r in enumerate(hit_ranks, 1)) / len(ideal_ranks)
            if bought
            else None
        ),
        (
            sum(1 / math.log2(r + 1) for r in hit_ranks)
            / sum(1 / math.log2(r + 1) for r in ideal_ranks)
            if bought
            else None
        ),
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 9)), st.sets(st.integers(0, 9))), min_size=20
    ),
    st.integers(1, 9),
)
def test_ranking_metrics_match_reference_implementation(spark, cases, k):
    rows = [(n, items, sorted(bought)) for n, (items, bought) in enumerate(cases)]
    df = create_local_table(
        spark, rows, "n int, items array<bigint>, bought array<bigint>"
    )
    metric_fns = (metrics.reciprocal_rank, metrics.average_precision, metrics.ndcg)
    result_df = df.select(
        "n",
        *(metric("items", "bought", k).alias(metric.__name__) for metric in metric_fns),
    )
    assert_same_rows(
        rows_of(result_df),
        [(n, *reference_metrics(*case, k)) for n, case in enumerate(cases)],
    )
