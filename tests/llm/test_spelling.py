"""Tests for spelling variant detection. All misspellings are synthetic."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, rows_of
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    corpus,
    edge_case_corpus,
    with_clashing_columns,
)
from tillwise.llm import queries
from tillwise.llm.corpus import read_documents
from tillwise.llm.kernels import permuterm
from tillwise.llm.spelling import sorted_rotations, spelling_variants, word_occurrences
from tillwise.runtime import joins
from tillwise.runtime.frames import create_local_table


def reference_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode())


def is_one_edit_apart(word: str, other: str) -> bool:
    if abs(len(word) - len(other)) > 1 or word == other:
        return False
    prefix_len = len(commonprefix([word, other]))
    return (
        word[prefix_len + (len(word) >= len(other)) :]
        == other[prefix_len + (len(other) >= len(word)) :]
    )


def reference_variants(
    counts: dict[str, int], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Compute the expected spelling variants by brute-force comparison of all word pairs."""
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in vocab if is_one_edit_apart(word, other)]
        for word in vocab
    }
    corrections = {}
    rows = []
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-vocab[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            best if candidates and vocab[best] >= 2 * vocab[word] else None
        )
    for word, correction in corrections.items():
        root = word
        while corrections[root] is not None:
            root = corrections[root]
        rows.append(
            (
                word,
                correction,
                root,
                vocab[word],
                len(neighbors[word]),
                vocab.get(correction),
            )
        )
    return rows


def occurrences(spark, counts: dict):
    counts_df = create_local_table(spark, counts.items(), "word string, n int")
    return with_clashing_columns(
        counts_df.selectExpr(
            "explode(array_repeat(word, n)) as word", "n", "word as stem"
        )
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    *[st.integers(0, 2 * permuterm.BLOCK_CHARS + 1)] * 2,
    *[st.text("ab$ÿ", max_size=3)] * 2,
)
def test_words_share_a_rotation_stem_iff_within_one_edit(
    prefix_len, suffix_len, middle, other_middle
):
    word, other = (
        "a" * prefix_len + part + "b" * suffix_len for part in (middle, other_middle)
    )
    word_stems, other_stems = (
        {stem for stem, _, _ in permuterm.generate_rotations(text)}
        for text in (word, other)
    )
    assert bool(word_stems & other_stems) == (
        word == other or is_one_edit_apart(word, other)
    )


def test_sorted_rotations_returns_all_rotations_in_order(spark):
    rows = sorted_rotations(
        create_local_table(spark, [("cat", 0), ("at", 1)], "word string, rank bigint")
    ).collect()
    assert [row[:2] for row in rows] == sorted(row[:2] for row in rows)
    rotations = {
        (row.stem + row.skipped.encode()).replace(permuterm.TERMINATOR, b"$").decode()
        for row in rows
    }
    assert rotations == {"cat$", "at$c", "t$ca", "$cat", "at$", "t$a", "$at"}


def test_dense_vocabulary_with_salting_ties_and_chains_matches_reference(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SALT_ROWS", 4)
    rng = random.Random(5)
    counts = {
        "".join(rng.choices("aaé$🙂", k=rng.randint(0, 6))): 2 ** rng.randint(0, 6)
        for _ in range(900)
    }
    counts |= {"z" * length: 2**length for length in range(2, 13)}
    expected = reference_variants(counts, 0, 2)
    assert ("zz", "zzz", "z" * 12, 4, 1, 8) in expected
    assert_same_rows(
        rows_of(spelling_variants(occurrences(spark, counts | {None: 9}), 0, 2)),
        expected,
    )


def test_finds_variants_of_very_long_words(spark):
    word = "".join(random.Random(1).choices("abc", k=20_000))
    counts = {
        word: 12,
        word[1:]: 3,
        f"{word[:9000]}x{word[9001:]}": 6,
        f"{word[:9000]}xy{word[9001:]}": 3,
    }
    counts |= {
        word[: permuterm.BLOCK_CHARS + offset]: 3 << offset + 2
        for offset in range(-2, 2)
    }
    assert_same_rows(
        rows_of(spelling_variants(occurrences(spark, counts))),
        reference_variants(counts),
    )


def test_handles_edge_case_rows_and_empty_input_and_rejects_invalid_ratio(spark):
    expected = Counter(
        word for _, text in EDGE_CASE_ROWS for word in reference_words(text)
    )
    assert (
        dict(rows_of(word_occurrences(edge_case_corpus(spark)).groupBy("word").count()))
        == expected
    )
    assert spelling_variants(word_occurrences(corpus(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="above 1"):
        spelling_variants(word_occurrences(edge_case_corpus(spark)), ratio=1)


def test_spelling_query_matches_reference(spark, small_dir):
    texts = rows_of(read_documents(spark, small_dir), "text")
    counts = Counter(word for (text,) in texts for word in reference_words(text))
    assert_same_rows(
        rows_of(queries.spelling_variants(spark, small_dir)), reference_variants(counts)
    )
