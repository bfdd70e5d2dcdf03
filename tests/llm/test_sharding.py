import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count_distinct, lit

from tests.helpers import assert_same_rows, rows_of
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_clashing_columns,
    assert_native_plan,
    corpus,
    corpus_from_texts,
    edge_case_corpus,
    generate_text,
)
from tillwise.llm import queries
from tillwise.llm.corpus import read_documents
from tillwise.llm.sharding import (
    assign_shards,
    shard_documents,
    stored_size,
    write_shards,
)


def shard_sizes(sharded_df, size_col):
    """Assert that slots are contiguous within each shard, and return the total size of each shard."""
    sizes_by_shard = defaultdict(list)
    for shard, slot, row_size in rows_of(sharded_df.select("shard", "slot", size_col)):
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(row_size)
    return [sum(row_sizes) for row_sizes in sizes_by_shard.values()]


def test_sharding_query_balances_shards_by_bytes(spark, medium_dir):
    sharded_df = queries.balanced_shards(spark, medium_dir)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in rows_of(read_documents(spark, medium_dir), "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows(
        rows_of(sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"),
        expected,
    )
    sizes = shard_sizes(sharded_df, "size")
    assert sizes == pytest.approx(
        [sum(sizes) / 8] * 8, abs=max(row[1] for row in expected)
    )
    assert_native_plan(sharded_df)


def test_sharding_splits_only_hot_keys_and_is_independent_of_partitioning(spark):
    texts = [generate_text(0, 20)] * 6000 + [
        generate_text(seed % 4000, 5 + seed % 4000 % 30) for seed in range(1, 8000)
    ]
    sharded_df = shard_documents(corpus_from_texts(spark, texts), 5)
    sizes = shard_sizes(sharded_df, stored_size())
    assert sizes == pytest.approx([sum(sizes) / 5] * 5, rel=0.01)
    split_keys_df = (
        sharded_df.groupBy("text")
        .agg(count_distinct("shard").alias("n"))
        .filter("n > 1")
    )
    assert rows_of(split_keys_df, "text") == [(generate_text(0, 20),)]
    assert rows_of(sharded_df) == rows_of(
        shard_documents(corpus_from_texts(spark, texts).repartition(11), 5)
    )


def test_written_shards_are_balanced_and_ordered_by_custom_key(spark, tmp_path):
    input_df = spark.range(3000).selectExpr(
        "id", "if(id % 7 = 0, null, concat('host', id % 3 * (id % 50))) as host"
    )
    write_shards(
        assign_shards(input_df, 4, col("host"), col("id"), lit(1)),
        str(tmp_path / "shards"),
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert [
        row[2:] for row in rows_of(stored_df, "shard", "slot", "host", "id")
    ] == rows_of(input_df, "host", "id")
    assert shard_sizes(stored_df, lit(1)) == pytest.approx([750] * 4, rel=0.01)


def test_sampled_boundaries_match_exact_quantiles_within_tolerance(spark):
    input_df = spark.range(5000).selectExpr(
        "xxhash64(id) as key", "id", "1 + id * id % 97 as size"
    )
    sharded_df = assign_shards(
        input_df, 6, col("key"), col("id"), col("size"), tolerance=0.02
    )
    rows = rows_of(sharded_df, "key", "size", "shard")
    target_size = sum(size for _, size, _ in rows) / 6
    offset = 0
    for _, size, shard in rows:
        assert (
            int(max(offset / target_size - 0.01, 0))
            <= shard
            <= int((offset + size) / target_size + 0.01)
        )
        offset += size


def test_handles_edge_case_rows_and_empty_input(spark):
    sharded_df = shard_documents(edge_case_corpus(spark), 3)
    assert_same_rows(rows_of(sharded_df, "doc_id", "text"), EDGE_CASE_ROWS)
    assert sum(shard_sizes(sharded_df, lit(1))) == len(EDGE_CASE_ROWS)
    assert_keeps_clashing_columns(sharded_df, replaced=("shard",))
    assert shard_documents(corpus(spark, []), 3).isEmpty()
