from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_same_rows, rows_of
from tests.llm.texts import EDGE_CASE_ROWS, corpus, corpus_from_texts, edge_case_corpus
from tillwise.llm import queries
from tillwise.llm.corpus import read_documents, resolve_tokenizer_path
from tillwise.llm.kernels import prefix_table, segments
from tillwise.llm.token_counts import (
    max_prefix_length,
    prefix_token_counts,
    token_count,
    truncate_to_budget,
)

FRAGMENTS = [
    *" ▁\n\r\t=-.aeé0漢🙂",
    "   ",
    " " * 17,
    "the",
    "ing",
    "tion",
    "inter",
    "aaaa",
    "====",
    "<s>",
    ");",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def count(path):
    tokenizer = SentencePieceProcessor(model_file=path)
    return lambda text: len(tokenizer.encode(text or ""))


@pytest.fixture(scope="module")
def counter(path):
    return prefix_table.PrefixCounter(Path(path).read_bytes())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_prefix_counts_match_reference_tokenizer(counter, count, texts):
    expected = [[count(text[:end]) for end in range(len(text) + 1)] for text in texts]
    assert counter.counts(pa.array(texts)).to_pylist() == expected


def test_source_code_counts_are_correct_when_caches_overflow(
    counter, count, monkeypatch
):
    monkeypatch.setattr(segments, "CACHE_BYTES", 5_000)
    monkeypatch.setattr(prefix_table, "REMEMBERED", 200)
    for line in Path(prefix_table.__file__).read_text().splitlines(keepends=True):
        assert counter.counts(pa.array([line]))[0].as_py() == [
            count(line[:end]) for end in range(len(line) + 1)
        ]


def test_stored_prefix_counts_support_token_budget_queries(
    spark, path, count, tmp_path
):
    text = "An internationalization 🙂 problem"
    prefix_token_counts(corpus_from_texts(spark, [text]), path).write.parquet(
        str(tmp_path / "tables")
    )
    df = spark.read.parquet(str(tmp_path / "tables")).selectExpr(
        "*", "explode(sequence(0, 40)) as n"
    )
    result_df = df.select(
        "n", token_count(df.n), max_prefix_length(df.n), truncate_to_budget(df.n)
    )
    for n, n_tokens, prefix_len, truncated in result_df.collect():
        assert n_tokens == count(text[:n]) and truncated == text[:prefix_len]
        assert prefix_len == max(
            end for end in range(len(text) + 1) if count(text[:end]) <= n
        )


def test_handles_edge_case_rows_invalid_utf8_and_empty_input(spark, path, count):
    counts_df = prefix_token_counts(edge_case_corpus(spark), path).select(
        "doc_id", token_count()
    )
    assert_same_rows(
        rows_of(counts_df), [(doc_id, count(text)) for doc_id, text in EDGE_CASE_ROWS]
    )
    # These bytes are intentionally invalid UTF-8.
    malformed_df = spark.sql("select 1L as doc_id, cast(X'61FF62' as string) as text")
    assert prefix_token_counts(malformed_df, path).select(token_count()).first()[
        0
    ] == count("a�b")
    assert prefix_token_counts(corpus(spark, []), path).isEmpty()


def test_token_budgets_query_matches_reference_tokenizer(spark, medium_dir, count):
    texts = dict(rows_of(read_documents(spark, medium_dir), "doc_id", "text"))
    rows = rows_of(queries.token_budgets(spark, medium_dir))
    expected = [
        (doc_id, len(text.encode()), count(text), count(text) > 4096)
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(
        count(texts[doc_id][:prefix_len]) == 4096
        for doc_id, _, _, over_limit, prefix_len in rows
        if over_limit
    )
