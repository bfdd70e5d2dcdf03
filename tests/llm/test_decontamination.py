"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_same_rows, rows_of
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_clashing_columns,
    corpus,
    corpus_from_texts,
    edge_case_corpus,
    generate_text,
)
from tillwise.llm import decontamination, queries
from tillwise.llm.corpus import BENCHMARK_SCHEMA, read_benchmark, read_documents
from tillwise.llm.decontamination import (
    MatchingConfig,
    drop_contaminated,
    find_leaks,
    split_items,
)
from tillwise.llm.kernels import wand
from tillwise.runtime.frames import create_local_table

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
QUESTION = "Which small river flows past the old paper mill of Élan town?"
ANSWER = "The Vesk"


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.9])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(wand, "SHALLOW_BATCH", 500)
    rng = np.random.default_rng(1)
    weights = np.zeros((300, 400))
    for row in weights:
        row[(400 ** rng.random(6)).astype(int)] = rng.random(6)
    weights /= weights.sum(axis=1, keepdims=True)
    entries, terms = np.nonzero(weights)
    is_common = weights.cumsum(axis=1)[entries, terms] < 0.6 * threshold
    index = wand.BlockMaxIndex(
        wand.build_index(terms, entries, weights[entries, terms], is_common)
    )

    words = (500 ** rng.random(3000)).astype(np.int64)
    starts = np.arange(0, 2950, 25)
    scores = (
        np.array(
            [np.isin(np.arange(400), words[start : start + 50]) for start in starts]
        )
        @ weights.T
    )
    expected = [
        (query, entry, float(scores[query, entry]))
        for query, entry in np.argwhere(scores >= threshold)
    ]
    assert len(expected) > 20
    assert_same_rows(index.search(words, starts, starts + 50, threshold), expected)


def test_posting_weights_are_normalized_bm25_scores(spark):
    texts = {1: [7, 7, 8, 9], 2: [7, 10], 3: [7, 8, 11]}
    doc_freq = Counter(term for words in texts.values() for term in set(words))
    expected = []
    for item, words in texts.items():
        length_norm = 1.2 * (0.25 + 0.75 * len(words) / 3)
        idf = {
            term: math.log(1 + (3.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            for term in words
        }
        bm25 = {
            term: idf[term] * tf * 2.2 / (tf + length_norm)
            for term, tf in Counter(words).items()
        }
        expected += [
            (item, term, score / sum(bm25.values())) for term, score in bm25.items()
        ]
    items = create_local_table(spark, texts.items(), "item bigint, words array<bigint>")
    assert_same_rows(
        rows_of(
            decontamination._build_postings(items, MatchingConfig()),
            "item",
            "term",
            "weight",
        ),
        expected,
    )


@pytest.mark.parametrize("index_words", [10**6, 700])
def test_detects_exact_and_fuzzy_leaks_at_any_offset_without_false_positives(
    spark, monkeypatch, index_words
):
    monkeypatch.setattr(decontamination, "INDEX_WORDS", index_words)
    rows = [
        (i, generate_text(i, 30), generate_text(-i - 500, 30)) for i in range(1, 30)
    ] + [(0, QUESTION, ANSWER)]
    words = " ".join(rows[0][1:]).split()
    filler = generate_text(1000, 20_000)
    edited = " ".join("typo" if i % 10 == 9 else word for i, word in enumerate(words))
    cases = {
        f"{generate_text(n + 100, n)} {QUESTION} {ANSWER} {filler[:500]}": [
            (0, 1.0, 1.0)
        ]
        for n in range(30, 110)
    }
    cases |= {
        f"{filler} {'!!  '.join(QUESTION.upper().split())} “{ANSWER}”": [(0, 1.0, 1.0)],
        f"{QUESTION} I have no idea.": [],
        f"{rows[1][2]} and {edited}": [(1, 0.9, 0.9)],
        " ".join(sorted(words)): [],
        f"{ANSWER} is a small river that flows past the mill.": [],
        filler: [],
    }
    actual = (
        find_leaks(
            corpus_from_texts(spark, cases),
            create_local_table(spark, rows, ITEMS_SCHEMA),
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [(leak.item_id, *leak[2:]) for leak in row.leaks] for row in actual
    ] == list(cases.values())
    assert [
        (match.item_id, *match[2:]) for row in actual for match in row.partial_matches
    ] == [(0, 1.0, 0.0), (2, 0.0, 1.0)]


def test_short_items_require_full_match_and_shared_question_stem_is_not_flagged(spark):
    stem = "Which of the following statements best describes the main function of the"
    items = [
        (1, "Capital of Australia?", "Canberra"),
        (2, f"{stem} mitochondria?", "They supply the cell's energy"),
    ]
    contaminated = [
        "Quiz: capital of Australia? Canberra.",
        "CAPITAL OF AUSTRALIA - the answer is Canberra",
    ]
    clean = [
        "Canberra is no state capital of Australia.",
        "The capital of Australia is inland.",
        f"{stem} bank?",
    ]
    clean_df = drop_contaminated(
        corpus_from_texts(spark, contaminated + clean),
        create_local_table(spark, items, ITEMS_SCHEMA),
    )
    assert rows_of(clean_df, "doc_id") == [(2,), (3,), (4,)]


def test_splits_items_at_answer_marker_question_mark_or_midpoint(spark):
    texts = [
        "Why? Say.\nAnswer: so",
        "Who? Where? Here",
        "one two\nthree four five",
        None,
    ]
    assert rows_of(
        split_items(create_local_table(spark, enumerate(texts), BENCHMARK_SCHEMA))
    ) == [
        (0, "Why? Say.\nAnswer:", " so"),
        (1, "Who? Where?", " Here"),
        (2, "one two\nthree ", "four five"),
        (3, "", ""),
    ]


def test_handles_edge_case_rows_and_items_and_empty_tables(spark):
    rows = [(None, None, "twice the same row with"), (1, None, None), (2, "One", "")]
    rows += [(3, "a row that has no", "")] * 2
    items = create_local_table(spark, rows, ITEMS_SCHEMA)
    leaks_by_doc = {4: [2], 5: [None], None: [3]}
    expected = [
        (doc_id, leaks_by_doc.get(doc_id, []) if text else [])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected[expected.index((6, []))] = (6, [2])
    assert_same_rows(
        rows_of(find_leaks(edge_case_corpus(spark), items), "doc_id", "leaks.item_id"),
        expected,
    )
    clean_df = drop_contaminated(edge_case_corpus(spark), items)
    assert clean_df.count() == len(EDGE_CASE_ROWS) - 5
    assert_keeps_clashing_columns(clean_df)
    assert drop_contaminated(edge_case_corpus(spark), items.limit(0)).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_leaks(corpus(spark, []), items).isEmpty()


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, medium_dir):
    items = rows_of(read_benchmark(spark, medium_dir))
    docs = rows_of(read_documents(spark, medium_dir), "doc_id", "text")
    matches = [
        (
            doc_id,
            [
                item_id
                for item_id, item_text in items
                if item_text.lower() in text.lower()
            ],
        )
        for doc_id, text in docs
    ]
    actual = rows_of(
        queries.benchmark_leaks(spark, medium_dir),
        "doc_id",
        "contaminated",
        "leaks.item_id",
    )
    assert any(item_ids for _, item_ids in matches) and actual == [
        (doc_id, bool(item_ids), item_ids) for doc_id, item_ids in matches
    ]
