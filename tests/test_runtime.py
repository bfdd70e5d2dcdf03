from contextlib import ExitStack
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.helpers import rows_of
from tillwise.runtime import joins, ordering, scratch, tasks
from tillwise.runtime.frames import create_local_table


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame of 900 rows, a third of them with key 0."""
    return spark.range(0, 900, 1, 15).selectExpr(
        "if(id % 3 = 0, 0, id % 50) as key", "id"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_above_broadcast_threshold_matches_regular_join(
    spark, monkeypatch, skewed, how
):
    lookup_df = spark.range(40).selectExpr(
        "id as key", "array(struct(string(id) as text)) as payload"
    )
    expected = rows_of(skewed.join(lookup_df, "key", how), "key", "id", "payload.text")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "SALT_ROWS", 20)
    assert (
        rows_of(
            joins.lookup_join(skewed, lookup_df, "key", how),
            "key",
            "id",
            "payload.text",
        )
        == expected
    )


@pytest.mark.parametrize("arrival", ["spread", "in_one_partition", "as_identical_rows"])
def test_salting_spreads_hot_key_across_partitions(
    spark, monkeypatch, skewed, many_partitions, arrival
):
    input_dfs = {
        "spread": skewed,
        "in_one_partition": skewed.repartition("key"),
        "as_identical_rows": skewed.drop("id"),
    }
    skewed = input_dfs[arrival]
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SALT_ROWS", 20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined_df = joins.lookup_join(
            skewed, spark.range(50).toDF("key"), "key"
        ).withColumn("task", spark_partition_id())
        assert (
            len(
                {
                    partition_id
                    for key, partition_id in rows_of(joined_df, "key", "task")
                    if key == 0
                }
            )
            > 4
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_exclusive_cumsum_spans_partitions(skewed, many_partitions):
    cumsum_df = ordering.with_exclusive_cumsum(skewed, [], ["id"], col("id"), "before")
    assert rows_of(cumsum_df, "id", "before") == list(
        zip(range(900), accumulate(range(899), initial=0))
    )


def test_oversized_group_ranks_match_window_function(
    monkeypatch, skewed, many_partitions
):
    expected = rows_of(ordering.rank_within_groups(skewed, ["key"], [desc("id")]))
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 100)
    assert (
        rows_of(ordering.rank_within_groups(skewed, ["key"], [desc("id")])) == expected
    )


def test_top_k_applies_group_limit_before_shuffle(skewed, capsys):
    ordering.top_k_per_group(skewed, ["key"], ["id"], 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_materialize_is_idempotent(spark):
    materialized_df = scratch.materialize(create_local_table(spark, [(1,)], "n int"))
    assert scratch.materialize(materialized_df) is materialized_df


def test_workspace_cleans_up_only_its_own_tables(spark):
    external_df = scratch.store(spark.range(3), "kept")
    with scratch.Workspace(spark, "trial") as workspace:
        first_df = workspace.store(spark.range(1))
        second_df = workspace.store(spark.range(2))
        first_path, second_path = (
            Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
        )
        workspace.discard(first_df)
        assert not first_path.exists() and second_path.exists()
    assert not second_path.parents[1].exists() and external_df.count() == 3


def stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.new_scratch_path(session, "model").startswith(
        "hdfs:///shared/model-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(stub_session(master, {}))


@pytest.mark.parametrize(
    ("work", "expected"), [(0, 2), (35, 4), (500, 8), (900, 16), (100_000, 1000)]
)
def test_task_count_uses_available_cores_and_bounds_task_size(work, expected):
    session = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=8))
    assert tasks.task_count(session, work, least=10, most=100) == expected


def test_overlapping_writes_restore_shuffle_cleanup_config(spark):
    original_value = spark.conf.get(scratch._SHUFFLE_CLEANUP_KEY)
    first = ExitStack()
    second = ExitStack()
    for stack in (first, second):
        stack.enter_context(scratch._shuffle_cleanup_enabled(spark))
    first.close()
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP_KEY) == "true"
    second.close()
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP_KEY) == original_value == "false"


@pytest.mark.parametrize(
    ("most_bytes", "most_passed"), [(joins.BROADCAST_BYTES, 2000), (0, 100_000)]
)
def test_prefilter_by_keys_keeps_all_matching_rows(
    spark, monkeypatch, most_bytes, most_passed
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", most_bytes)
    fact_df = spark.range(100_000).selectExpr(
        "id", "int(id % 500 - 250) as a", "nullif(id div 1000, 7) as b"
    )
    keys_df = scratch.materialize(
        fact_df.filter("id % 199 = 0").selectExpr("bigint(a) as a", "b")
    )
    filtered_df = scratch.materialize(
        joins.prefilter_by_keys(fact_df, keys_df, ["a", "b"])
    )
    assert filtered_df.columns == fact_df.columns and filtered_df.count() <= most_passed
    assert rows_of(filtered_df.join(keys_df, ["a", "b"])) == rows_of(
        fact_df.join(keys_df, ["a", "b"])
    )
    assert joins.prefilter_by_keys(fact_df, keys_df.limit(0), ["a", "b"]).isEmpty()
    assert (
        joins.prefilter_by_keys(fact_df, keys_df.selectExpr("string(a) as a"), "a")
        is fact_df
    )
