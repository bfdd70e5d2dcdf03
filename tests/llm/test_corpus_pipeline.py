import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.helpers import assert_same_rows, rows_of
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_clashing_columns,
    edge_case_corpus,
    generate_text,
    with_clashing_columns,
)
from tillwise.llm import language_id
from tillwise.llm.corpus import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA, read_documents
from tillwise.runtime.frames import create_local_table
from tillwise.runtime.scratch import store

# Synthetic test data.
CARD = "4111 1111 1111 1111"
ITEM = generate_text(777, 40)


def write_tables(spark, data_dir, docs, items):
    create_local_table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_table(spark, items, BENCHMARK_SCHEMA).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(100, 140)] + [
        (5, generate_text(5, 50))
    ] * 2
    texts += [
        *EDGE_CASE_ROWS[:3],
        *EDGE_CASE_ROWS[-2:],
        (None, None),
        (0, "Words which no labelled text would ever contain. " * 9),
    ]
    texts += [
        (200, generate_text(100, 295)),
        (201, f"{generate_text(1, 100)} {ITEM}"),
        (202, f"{generate_text(2, 100)} {CARD}"),
    ]
    docs = [
        (doc_id, text, "aa" if doc_id else None, None, len(text or ""))
        for doc_id, text in texts
    ]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), docs, [(1, ITEM), (None, None)]
    )


def test_stages_change_expected_rows_and_match_end_to_end_run(spark, folder):
    docs = with_clashing_columns(read_documents(spark, folder))
    changes_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = store(stage(spark, docs, folder), name)
        assert result.dtypes == docs.dtypes
        before, after = rows_of(docs, "doc_id", "text"), rows_of(
            result, "doc_id", "text"
        )
        changes_by_stage[name] = {
            doc_id for doc_id, _ in set(before) - set(after)
        }, len(before) - len(after)
        docs = result
    assert changes_by_stage == {
        "language_id": ({0, 1, 2, 3, 10, None}, 6),
        "near_dedup": ({200}, 2),
        "decontamination": ({201}, 1),
        "pii": ({202}, 0),
    }
    assert_keeps_clashing_columns(docs)
    assert docs.filter(f"n_chars != length(text) or contains(text, '{CARD}')").isEmpty()
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert rows_of(packed_df.filter("piece = 0"), "doc_id") == rows_of(docs, "doc_id")
    content_columns = ["doc_id", "piece", "length", "ids_crc32"]
    assert rows_of(corpus_pipeline.run(spark, folder), *content_columns) == rows_of(
        packed_df, *content_columns
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_without_labels_or_n_chars(
    spark, folder, name, stage
):
    docs = edge_case_corpus(spark).withColumn("lang", lit(None).cast("string"))
    result = stage(spark, docs, folder)
    if name == "packing":
        assert_same_rows(
            rows_of(result.filter("piece = 0"), "doc_id"),
            [row[:1] for row in EDGE_CASE_ROWS],
        )
        return
    rows_with_letters = [
        row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
    ]
    expected = {
        "language_id": rows_with_letters,
        "near_dedup": set(EDGE_CASE_ROWS),
    }.get(name, EDGE_CASE_ROWS)
    assert_same_rows(rows_of(result, "doc_id", "text"), expected)
    assert result.columns == docs.columns


def test_saved_model_filters_unlabelled_documents(spark, folder, tmp_path):
    docs = read_documents(spark, folder)
    model_path = f"{tmp_path}/languages.arrow"
    language_id.train(docs).save(model_path)
    spark.conf.set(corpus_pipeline.LANGUAGE_MODEL_SETTING, model_path)
    try:
        filtered_df = corpus_pipeline.keep_known_languages(
            spark, docs.drop("lang").filter("doc_id in (0, 100)"), folder
        )
    finally:
        spark.conf.unset(corpus_pipeline.LANGUAGE_MODEL_SETTING)
    assert rows_of(filtered_df, "doc_id") == [(100,)]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
