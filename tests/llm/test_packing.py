import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, rows_of
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_clashing_columns,
    corpus,
    edge_case_corpus,
    with_clashing_columns,
)
from tillwise.llm import queries
from tillwise.llm.corpus import read_documents, resolve_tokenizer_path
from tillwise.llm.kernels.best_two_fit import pack_bins
from tillwise.llm.kernels.byte_bpe import Encoder
from tillwise.llm.packing import assemble_sequences, tokenize_and_chunk, pack

FRAGMENTS = [
    *" \n\r\t\x0b\x1c\x85  '.,<|>_aZé7£🙂",
    "  ",
    "\n\n",
    "it",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_path = resolve_tokenizer_path(request.param)
    return Encoder(Path(tokenizer_path).read_bytes()), Tokenizer.from_file(
        tokenizer_path
    )


def reference_bin_packing(lengths, capacity):
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        bin_items = []
        for length in list(unpacked):
            if sum(bin_items) + length <= capacity:
                bin_items.append(unpacked.pop(unpacked.index(length)))
        available = capacity - sum(bin_items[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if bin_items[-1] < sum(pair) <= available
        ]
        if pairs and len(bin_items) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            unpacked = sorted(
                (Counter([*unpacked, bin_items.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            bin_items += best_pair
        bins.append(Counter(bin_items))
    return bins


def reference_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def checked_sequence_lengths(packed_df, capacity):
    """Assert that the sequences are contiguous and within capacity, and return their lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=10))
def test_histogram_packing_matches_per_item_reference(histogram):
    bins = [
        bin_items
        for bin_items, n_bins in pack_bins(histogram, 30)
        for _ in range(n_bins)
    ]
    assert bins == reference_bin_packing(Counter(histogram).elements(), 30)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert list(pack_bins({4: 2, 3: 4}, 10)) == [(Counter({4: 1, 3: 2}), 1)] * 2


def test_packing_query_matches_reference_chunks_with_little_padding(
    spark, medium_dir, path
):
    packed_df = queries.packed_sequences(spark, medium_dir)
    chunks = reference_chunks(
        rows_of(read_documents(spark, medium_dir), "doc_id", "text"), path, 2048
    )
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks]
    assert_same_rows(
        rows_of(packed_df, "doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    lengths = checked_sequence_lengths(packed_df, 2048)
    assert len(lengths) <= sum(lengths) / 2048 + 2


def test_edge_case_rows_round_trip_through_packed_sequences(spark, path):
    packed_df = pack(
        with_clashing_columns(
            tokenize_and_chunk(edge_case_corpus(spark), path, 500, end_id=0)
        ),
        500,
    )
    expected = list(reference_chunks(EDGE_CASE_ROWS, path, 500))
    assert_same_rows(
        rows_of(packed_df, "doc_id", "piece", "start", "length", "ids"), expected
    )
    assert_keeps_clashing_columns(packed_df)
    unpacked_chunks = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 500])
    ]
    assert_same_rows(unpacked_chunks, [(doc_id, ids) for doc_id, *_, ids in expected])


def test_packing_skewed_lengths_and_duplicates_is_independent_of_partitioning(spark):
    chunks_df = spark.range(9000).selectExpr(
        "if(id < 3000, 1, id) as doc_id", "0 as piece"
    )
    chunks_df = chunks_df.selectExpr(
        "*", "if(doc_id < 6000, 7, doc_id % 64 + 1) as length"
    )
    packed_df = pack(chunks_df, 64)
    assert rows_of(packed_df) == rows_of(pack(chunks_df.repartition(3), 64))
    assert np.mean(checked_sequence_lengths(packed_df, 64)) > 63


def test_handles_empty_input_and_rejects_oversized_chunk(spark, path):
    assert pack(tokenize_and_chunk(corpus(spark, []), path, 8, end_id=0), 8).isEmpty()
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack(spark.sql("select 1L as doc_id, 0 as piece, 9L as length"), 8)
