import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_matches_sql, assert_same_rows, rows_of
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_clashing_columns,
    corpus,
    corpus_from_texts,
    generate_text,
    with_clashing_columns,
)
from tillwise.llm import near_duplicates, queries, queries_sql
from tillwise.llm.components import connected_components
from tillwise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillwise.runtime import joins
from tillwise.runtime.frames import create_local_table


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_components(edges):
    parent = {}

    def find_root(node):
        while parent.get(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return find_root


def brute_force_groups(rows, threshold_percent):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    valid_sets = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if doc_id is not None and shingle_set
    ]
    pairs = combinations(valid_sets, 2)
    find_root = reference_components(
        (a, b)
        for (a, x), (b, y) in pairs
        if 100 * len(x & y) >= threshold_percent * len(x | y)
    )
    return [
        (doc_id, len(shingle_set), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def mutate_text(text, n_edits, rng, spelling=10**9):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(spelling)}"
    return " ".join(words)


def test_job_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, medium_dir),
        queries_sql.NEAR_DUPLICATES,
        medium_dir,
    )


def test_transitive_groups_match_brute_force_with_small_tiles_and_salted_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "TILE_SHINGLES", 20 * near_duplicates.SET_WEIGHT
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "SALT_ROWS", 25)
    rng = random.Random(3)
    words = generate_text(2, 700).split()
    variants = [
        mutate_text(generate_text(1, 160), rng.randint(1, 4), rng, spelling=2)
        for _ in range(120)
    ]
    revisions = [generate_text(3, 100)]
    for _ in range(80):
        revisions.append(mutate_text(rng.choice(revisions), rng.randint(1, 2), rng))
    sliding_windows = [
        " ".join(words[start : start + 200]) for start in range(0, 200, 13)
    ]
    texts = variants + revisions + sliding_windows
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        corpus_from_texts(spark, texts), SimilarityConfig(threshold=0.85)
    )
    assert_same_rows(rows_of(groups_df), brute_force_groups(enumerate(texts), 85))


def test_large_variant_group_and_shared_boilerplate_need_few_tiled_comparisons(
    spark, monkeypatch
):
    rng = random.Random(5)
    counts_outside_largest_group = []
    original_links_in_tiles = near_duplicates._links_in_tiles

    def spy_links_in_tiles(candidates_df, *args):
        group_sizes = (
            candidates_df.select("set_id", "group").distinct().groupBy("group").count()
        )
        counts_outside_largest_group.append(
            group_sizes.selectExpr("zeroifnull(sum(count) - max(count))").first()[0]
        )
        return original_links_in_tiles(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", spy_links_in_tiles)
    texts = [
        mutate_text(generate_text(1, 150), rng.randint(0, 5), rng) for _ in range(400)
    ]
    texts += [
        f"{generate_text(2, 100)} {generate_text(seed, 30)}" for seed in range(10, 310)
    ]
    assert_same_rows(
        rows_of(near_duplicate_groups(corpus_from_texts(spark, texts))),
        brute_force_groups(enumerate(texts), 80),
    )
    assert counts_outside_largest_group[0] < 10


def test_handles_edge_case_rows_and_pair_at_exact_threshold(spark):
    words = [f"w{i}" for i in range(24)]
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ONE"),
        (21, ""),
        (0, "and another text under that id"),
        (22, "ü"),
        (23, "Ü"),
    ]
    rows += [
        (30, " ".join(words)),
        (31, " ".join(words[:21])),
        (32, " ".join(words[4:])),
    ]
    actual = rows_of(
        near_duplicate_groups(
            with_clashing_columns(corpus(spark, rows)), SimilarityConfig(threshold=0.85)
        )
    )
    assert_same_rows(actual, brute_force_groups(rows, 85))
    assert {
        (31, 17, 30, False),
        (32, 16, 32, True),
        (20, 1, 4, False),
        (21, 0, 21, True),
    } <= set(actual)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(
            corpus(spark, [*EDGE_CASE_ROWS, (20, "one"), (None, None)])
        )
    )
    assert_same_rows(rows_of(deduplicated_df, "doc_id", "text"), set(EDGE_CASE_ROWS))
    assert_keeps_clashing_columns(deduplicated_df)


def test_empty_table(spark):
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()


def test_connected_components_on_long_path_and_star_graph(spark):
    path = random.Random(1).sample(range(1000), 120)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7000, 7000),
        (5000, 2000),
    ]
    find_root = reference_components(edges)
    components_df = connected_components(
        create_local_table(spark, [*edges, (None, 1)], "a bigint, b bigint")
    )
    assert_same_rows(
        rows_of(components_df),
        {
            (node, find_root(node))
            for edge in edges
            for node in edge
            if find_root(node) != node
        },
    )


def test_minhash_collision_rate_and_independence_match_lsh_banding_assumptions():
    config = SimilarityConfig()
    word_lists = [[f"{pair}-{i}" for i in range(104)] for pair in range(400)]
    full_texts, truncated_texts = (
        pa.array([" ".join(words[:length]) for words in word_lists])
        for length in (104, 84)
    )
    signatures = [
        config.minima(*config.shingle_sets(texts))
        for texts in (full_texts, truncated_texts)
    ]
    collision_rates = (signatures[0] == signatures[1]).mean(axis=1)
    assert (
        collision_rates.mean() == pytest.approx(0.8, abs=0.01)
        and collision_rates.std() < 0.04
    )
    assert np.equal(*map(config.buckets, signatures)).mean() == pytest.approx(
        0.8**5, abs=0.02
    )
