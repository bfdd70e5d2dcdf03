import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, rows_of, connect_duckdb
from tests.llm.texts import EDGE_CASE_ROWS, generate_text, with_clashing_columns
from tillwise.llm import collocations, queries, queries_sql
from tillwise.llm.collocations import MiningConfig, mine_phrases, select_top_phrases
from tillwise.llm.corpus import read_documents
from tillwise.llm.kernels.occurrences import Occurrences, aggregate_group_counts
from tillwise.runtime.frames import create_local_table


def reference_phrases(docs: list[tuple], config: MiningConfig) -> list[tuple]:
    """Count all n-grams in the `(lang, text)` rows and check each candidate against the longer ones containing it."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            totals[lang] += len(words)
            for size in range(1, config.max_words + 1):
                counts.update(
                    (lang, ngram)
                    for ngram in zip(*(words[offset:] for offset in range(size)))
                )
    candidates = {
        key: a for key, a in counts.items() if len(key[1]) > 1 and a >= config.min_count
    }
    subsumed, rows = set(), []
    for (lang, ngram), a in candidates.items():
        subphrases = {
            ngram[start:end] for end in range(len(ngram) + 1) for start in range(end)
        } - {ngram}
        subsumed |= {
            (lang, part)
            for part in subphrases
            if 100 * a >= config.absorbing_percent * counts[lang, part]
        }
    for (lang, ngram), a in candidates.items():
        split_counts = [
            (counts[lang, ngram[:k]], counts[lang, ngram[k:]])
            for k in range(1, len(ngram))
        ]
        left, right = min(
            split_counts, key=lambda split: 10**6 * a * a // (split[0] * split[1])
        )
        score = 10**6 * a * a // (left * right)
        rows.append(
            (
                lang,
                " ".join(ngram),
                len(ngram),
                a,
                left,
                right,
                totals[lang],
                score,
                (lang, ngram) in subsumed,
            )
        )
    return rows


def reference_top_phrases(phrases: list[tuple], n_best: int) -> list[tuple]:
    ranked = sorted(
        (row for row in phrases if not row[8]),
        key=lambda row: (row[0], -row[7], -row[3], row[1].encode()),
    )
    by_lang = [list(rows)[:n_best] for _, rows in groupby(ranked, lambda row: row[0])]
    return [
        (row[0], rank, row[1], *row[3:8])
        for rows in by_lang
        for rank, row in enumerate(rows, 1)
    ]


def table(spark, docs: list[tuple]):
    return with_clashing_columns(
        create_local_table(spark, docs, "lang string, text string").selectExpr(
            "*", "1 as piece"
        )
    )


@pytest.mark.parametrize(
    ("mining", "block_bytes"),
    [(MiningConfig(4, 2, 70), 500), (MiningConfig(2, 1), 1 << 20)],
)
def test_phrases_match_reference_on_edge_case_rows(
    spark, monkeypatch, mining, block_bytes
):
    monkeypatch.setattr(collocations, "BLOCK_TEXT_BYTES", block_bytes)
    docs = [(None if doc_id is None else "aa", text) for doc_id, text in EDGE_CASE_ROWS]
    docs += [
        (
            ("aa", "und", None, "")[n % 4],
            generate_text(n, 80, 12).replace("ra ", "ra; "),
        )
        for n in range(40)
    ]
    docs += [
        (
            "bb",
            f"ha HA ha\tha  ha. New York,new\x0byork É É é {'y' * 300} z! New York City",
        )
    ] * 3
    phrases_df = mine_phrases(table(spark, docs), mining)
    expected = reference_phrases(docs, mining)
    assert_same_rows(rows_of(phrases_df), expected)
    assert_same_rows(
        rows_of(select_top_phrases(phrases_df, 30)), reference_top_phrases(expected, 30)
    )


@pytest.mark.parametrize(
    "docs",
    [[], [("aa", None), ("aa", "each word only once")]],
    ids=["empty", "nothing_frequent"],
)
def test_returns_no_rows_without_candidates(spark, docs):
    assert select_top_phrases(mine_phrases(table(spark, docs)), 5).isEmpty()


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    a = 10**15 + 1
    counts = {
        "p": a + 1,
        "q": a,
        "p q": a,
        "x": 3 * a,
        "x y": 2 * a,
        "x y z": a,
        "y z": 2 * a,
        "z": 3 * a + 1,
    }
    frequent_df = create_local_table(
        spark, counts.items(), "phrase string, a bigint"
    ).selectExpr("*", "'aa' as lang")
    scored_df = collocations._score_phrases(frequent_df, MiningConfig()).filter(
        f"a = {a}"
    )
    assert rows_of(scored_df, "l", "r", "score") == [
        (a + 1, a, 999_999),
        (3 * a, 2 * a, 166_666),
    ]


def test_only_occurrences_of_frequent_groups_are_extended():
    unigrams = Occurrences.of_words(
        pa.array(["aa"] * 2), pa.array(["a b rare b. a a", "b"]), ".", " "
    )
    packed = unigrams.packed(block=0, n_shards=3)
    block = packed[:1]
    aggregated = aggregate_group_counts(packed[1:], 2)
    bigrams = Occurrences.of_frequent(
        block, aggregated.filter(aggregated["block"].is_valid())
    ).extended()
    assert unigrams.places.tolist() == [
        0,
        1,
        2,
        3,
        5,
        6,
        8,
    ] and bigrams.places.tolist() == [0, 5]
    assert [group[3:] for group in bigrams.groups.take(bigrams.slots).to_pylist()] == [
        b" a b",
        b" a a",
    ]


def test_job_matches_reference_and_sql(spark, medium_dir):
    expected = reference_phrases(
        rows_of(read_documents(spark, medium_dir), "lang", "text"), MiningConfig()
    )
    actual = rows_of(queries.collocations(spark, medium_dir))
    assert_same_rows(actual, reference_top_phrases(expected, 2000))
    assert_same_rows(
        actual, connect_duckdb(medium_dir).sql(queries_sql.COLLOCATIONS).fetchall()
    )
