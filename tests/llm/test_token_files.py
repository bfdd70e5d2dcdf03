from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, rows_of
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    corpus,
    corpus_from_texts,
    edge_case_corpus,
    generate_text,
)
from tillwise.llm import queries
from tillwise.llm.corpus import read_documents, resolve_tokenizer_path
from tillwise.llm.kernels.word_bpe import WordEncoder
from tillwise.llm.token_files import FileLayout, write_token_files

TOKENIZER_PATH = resolve_tokenizer_path(queries.EXPORT_TOKENIZER)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = WordEncoder(Path(TOKENIZER_PATH).read_bytes())
TEXTS = [generate_text(seed, 20 + seed % 90, 60) for seed in range(1500)]
FRAGMENTS = [
    *"aZ'sſ.<|=7 \t\n\r\x0b\x1c\x85\xa0 ̸́ΣİÅ漢🙂",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "가",
]


def plain_ids(text: str | None, end_id: int = 2) -> list[int]:
    return [*LIBRARY.encode(text or "", add_special_tokens=False).ids, end_id]


def parquet_files(token_files) -> list[Path]:
    return sorted(Path(token_files.folder).glob("tokens/*"))


def rows_scanned(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def layout(request):
    return FileLayout(
        request.param,
        file_tokens=40_000,
        row_group_tokens=8_000,
        page_rows=16,
        compression="none",
    )


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory, layout):
    return write_token_files(
        corpus_from_texts(spark, TEXTS),
        f"{tmp_path_factory.mktemp('tokens')}/ids",
        TOKENIZER_PATH,
        2,
        layout,
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=4)
)
def test_word_encoder_matches_reference_tokenizer(texts):
    ids, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    assert [[*ids[start:end], 2] for start, end in zip(offsets, offsets[1:])] == list(
        map(plain_ids, texts)
    )


def test_pyarrow_reads_all_token_ids_in_order(files):
    table = pa.concat_tables(map(pq.read_table, parquet_files(files)))
    expected = list(map(plain_ids, TEXTS))
    assert (
        table["doc_id"].to_pylist() == list(range(len(TEXTS)))
        and table["ids"].to_pylist() == expected
    )
    assert [0, *table["end"].to_pylist()] == list(
        accumulate(map(len, expected), initial=0)
    )
    assert table["start"].to_pylist() == [0, *table["end"].to_pylist()[:-1]]


def test_manifest_and_raw_rows_match_stored_rows_and_overwrite_is_rejected(
    spark, files
):
    decoded_rows = [
        (*row[:-1], np.frombuffer(row[-1], "<u4").tolist())
        for row in rows_of(files.raw_rows())
    ]
    assert decoded_rows == rows_of(files.rows())
    for _, n_documents, first_id, last_id, start, end in rows_of(files.manifest()):
        assert (n_documents, start, end) == (
            last_id - first_id + 1,
            decoded_rows[first_id][1],
            decoded_rows[last_id][2],
        )
    with pytest.raises(FileExistsError):
        write_token_files(corpus(spark, []), files.folder, TOKENIZER_PATH, 2)


def test_files_row_groups_encodings_and_page_indexes_match_layout(files, layout):
    for path in parquet_files(files):
        footer = pq.read_metadata(path)
        row_groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
        assert (
            len(row_groups) > 1
            and sum(group.column(4).num_values for group in row_groups)
            < layout.file_tokens + 500
        )
        for group in row_groups:
            assert group.column(4).num_values < layout.row_group_tokens + 500
            assert all(
                group.column(i).has_column_index and group.column(i).has_offset_index
                for i in range(5)
            )
            assert "DELTA_BINARY_PACKED" in group.column(0).encodings
        expected_encoding = {
            "dictionary": "RLE_DICTIONARY",
            "delta": "DELTA_BINARY_PACKED",
        }[layout.encoding]
        assert expected_encoding in row_groups[0].column(4).encodings


def test_selective_reads_skip_pages_and_prune_columns(files, layout, capsys):
    all_tokens = [token for text in TEXTS for token in plain_ids(text)]
    for start, end in [
        (0, 1),
        (50_000, 50_400),
        (77, 77),
        (len(all_tokens) - 3, len(all_tokens) + 9),
    ]:
        span_rows = rows_of(files.span(start, end), "start", "ids")
        assert [token for _, ids in span_rows for token in ids] == all_tokens[start:end]
    assert rows_of(files.documents(700, 702), "doc_id", "ids") == [
        (n, plain_ids(TEXTS[n])) for n in (700, 701, 702)
    ]
    assert 0 < rows_scanned(files.span(50_000, 50_400)) <= 2 * layout.page_rows
    assert 0 < rows_scanned(files.documents(700, 702)) <= 2 * layout.page_rows
    files.metadata().explain("formatted")
    assert (
        "ReadSchema: struct<doc_id:bigint,start:bigint,end:bigint,n_tokens:bigint>"
        in capsys.readouterr().out
    )


def test_handles_edge_case_rows_large_end_id_and_empty_input(spark, tmp_path):
    rows = (
        write_token_files(
            edge_case_corpus(spark), f"{tmp_path}/odd", TOKENIZER_PATH, 70_000
        )
        .rows()
        .orderBy("start")
        .collect()
    )
    expected = [(doc_id, plain_ids(text, 70_000)) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(n for n, _ in EDGE_CASE_ROWS if n is not None),
    ]
    assert [row.end for row in rows] == list(accumulate(len(row.ids) for row in rows))
    assert (
        write_token_files(corpus(spark, []), f"{tmp_path}/empty", TOKENIZER_PATH, 2)
        .rows()
        .isEmpty()
    )


def test_heavily_duplicated_rows_are_split_across_files(spark, tmp_path):
    docs_df = corpus(spark, [(7, "same")] * 3000)
    token_files = write_token_files(
        docs_df, f"{tmp_path}/ids", TOKENIZER_PATH, 2, FileLayout(file_tokens=1000)
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in parquet_files(token_files))
        <= 501
    )
    assert rows_of(token_files.metadata(), "start") == [
        (start,) for start in range(0, 6000, 2)
    ]


def test_token_export_query_matches_reference_tokenizer(spark, medium_dir):
    expected, start = [], 0
    for doc_id, text in rows_of(read_documents(spark, medium_dir), "doc_id", "text"):
        ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert rows_of(queries.exported_tokens(spark, medium_dir)) == expected
