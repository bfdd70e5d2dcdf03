import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.helpers import rows_of
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_clashing_columns,
    corpus,
    corpus_from_texts,
    edge_case_corpus,
)
from tillwise.llm import language_id, queries
from tillwise.llm.kernels import subwords
from tillwise.llm.language_id import LanguageModel, TrainingConfig, train
from tillwise.runtime.frames import create_local_table

# Three synthetic languages.
SYLLABLES = {"aa": "ka lo mi nu pe", "bb": "str sch ung eit ka", "cc": "да но ви ру ше"}
# Synthetic sentences in Swahili, Indonesian and Finnish, languages absent from the training data.
UNKNOWN_LANGUAGE_TEXTS = [
    "Habari ya asubuhi rafiki yangu, leo tunakwenda sokoni kununua matunda na mboga kwa chakula cha jioni.",
    "Selamat pagi teman-teman, hari ini kita akan pergi ke pasar untuk membeli buah dan sayuran.",
    "Hyvää huomenta ystäväni, tänään menemme torille ostamaan hedelmiä ja vihanneksia illallista varten.",
]


def generate_language_text(lang, seed, n_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    sizes = {"aa": 2000, "bb": 200, "cc": 20}
    rows = [
        (lang, generate_language_text(lang, seed))
        for lang, size in sizes.items()
        for seed in range(size)
    ]
    rows += [("aa", generate_language_text("aa", 0))] * 1000 + [
        (None, "unlabelled"),
        ("aa", None),
        ("dd", "123"),
    ]
    return create_local_table(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(labelled):
    return train(labelled, TrainingConfig(max_examples=400))


def test_job_has_high_accuracy_and_low_rejection_rate_on_holdout(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    rows = (
        queries.predicted_languages(spark, medium_dir)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    accuracy = np.mean([row.lang == row.lang_pred for row in rows])
    assert accuracy > 0.99 and np.mean([row.rejected for row in rows]) < 0.01
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.03)


def test_identifies_rare_language_rejects_unknown_script_and_uses_full_text(
    spark, model
):
    mixed_text = f"{generate_language_text('aa', 1, 5_000)} {generate_language_text('bb', 1, 20_000)}"
    texts = [
        generate_language_text("cc", 999).upper(),
        "αυτό είναι ένα κείμενο σε άλλη γλώσσα",
        mixed_text,
    ]
    rare, unknown, mixed = rows_of(
        model.identify(corpus_from_texts(spark, texts)),
        "doc_id",
        "lang_pred",
        "lang_rejected",
    )
    assert rare == (0, "cc", False) and unknown[2] and mixed[1] == "bb"


def test_sample_is_bounded_and_model_is_independent_of_partitioning(labelled, model):
    assert (
        language_id._sample_training_data(labelled, TrainingConfig(max_examples=400))[
            0
        ].count()
        <= 400
    )
    retrained = train(labelled.repartition(7), TrainingConfig(max_examples=400))
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.temperature == model.temperature
    )


@pytest.mark.parametrize(
    "filler",
    [generate_language_text("bb", 0), "404", None],
    ids=["copies", "no_letters", "null"],
)
def test_sample_stays_balanced_with_many_duplicate_or_unusable_rows(spark, filler):
    rows = [
        (lang, generate_language_text(lang, seed))
        for lang in ("aa", "bb")
        for seed in range(60)
    ] + [("bb", filler)] * 20_000
    sample, _ = language_id._sample_training_data(
        create_local_table(spark, rows, "lang string, text string"),
        TrainingConfig(max_examples=100),
    )
    assert rows_of(sample.groupBy("lang").count()) == [("aa", 50), ("bb", 50)]


def reference_bucket_frequencies(text: str, bits: int) -> dict[int, float]:
    words = [f" {word} ".encode() for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = [
        word[i : i + n]
        for word in words
        for n in subwords.SUBWORD_BYTES
        for i in range(len(word) - n + 1)
    ]
    hashes = (
        int.from_bytes(ngram, "little") * 0x9E3779B97F4A7C15 % 2**64 >> 64 - bits
        for ngram in ngrams
    )
    return {bucket: count / len(ngrams) for bucket, count in Counter(hashes).items()}


def test_subword_frequencies_mean_embeddings_and_coverage_match_reference():
    texts = [
        generate_language_text("bb", 1, 3000),
        "",
        "Ab, c4 ÉTÉ!",
        "12",
        generate_language_text("cc", 2),
    ]
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(1024, 3))
    masks = rng.random((3, 1024)) < 0.5
    labels = np.array([2, 0, 0, 2, 2])
    batch = subwords.SubwordBatch(pa.array(texts), 10)
    (buckets, frequencies, offsets), means = batch.shares(), batch.mean_rows(embeddings)
    coverage = batch.marked_shares(np.packbits(masks, axis=1), labels)
    for i, expected in enumerate(
        reference_bucket_frequencies(text, 10) for text in texts
    ):
        text_slice = slice(offsets[i], offsets[i + 1])
        assert dict(
            zip(buckets[text_slice].tolist(), frequencies[text_slice].tolist())
        ) == pytest.approx(expected)
        assert means[i] == pytest.approx(
            sum(freq * embeddings[bucket] for bucket, freq in expected.items())
        )
        assert coverage[i] == pytest.approx(
            sum(freq * masks[labels[i], bucket] for bucket, freq in expected.items())
        )


def test_sgd_step_matches_numerical_gradient_over_full_text():
    rng = np.random.default_rng(1)
    frequencies = reference_bucket_frequencies(generate_language_text("aa", 3, 2000), 5)
    example = subwords.Example(
        np.array(list(frequencies)), np.array(list(frequencies.values())), 1
    )
    layers = [rng.normal(size=(32, 4)), rng.normal(size=(4, 3))]

    def compute_loss() -> float:
        logits = example.shares @ layers[0][example.buckets] @ layers[1]
        return np.log(np.exp(logits).sum()) - logits[1]

    gradients = [np.zeros_like(layer) for layer in layers]
    initial_loss = compute_loss()
    for layer, gradient in zip(layers, gradients):
        for index in np.ndindex(layer.shape):
            layer[index] += 1e-7
            gradient[index] = (compute_loss() - initial_loss) / 1e-7
            layer[index] -= 1e-7
    hidden = example.shares @ layers[0][example.buckets]
    updated_layers = [layer.copy() for layer in layers]
    subwords.sgd_step(*updated_layers, example, 0.5)
    learning_rates = 0.5 / (
        example.shares @ example.shares
    ), 0.5 * subwords.WEIGHT_LEARNING_RATE / (1 + hidden @ hidden)
    for before, after, rate, gradient in zip(
        layers, updated_layers, learning_rates, gradients
    ):
        assert (before - after) / rate == pytest.approx(gradient, abs=1e-5)


@pytest.mark.parametrize("n_held_out", [5, 60, 2000])
def test_threshold_meets_target_rejection_rate_across_sample_sizes(n_held_out):
    samples = np.random.default_rng(2).uniform(0.25, 1, (3000, n_held_out))
    thresholds = [
        subwords.fit_confidence_threshold(sample, 0.25, 0.01) for sample in samples
    ]
    assert (np.mean(thresholds) - 0.25) / 0.75 == pytest.approx(0.01, rel=0.1)


def test_saved_model_rejects_unknown_languages_in_known_script(
    spark, medium_dir, tmp_path
):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    model_path = f"{tmp_path}/languages.arrow"
    trained = train(docs)
    trained.save(model_path)
    texts = corpus_from_texts(
        spark, [*UNKNOWN_LANGUAGE_TEXTS, docs.filter("n_chars > 500").first().text]
    )
    predictions = rows_of(LanguageModel.load(model_path).identify(texts))
    assert [row[-1] for row in predictions] == [
        True,
        True,
        True,
        False,
    ] and predictions == rows_of(trained.identify(texts))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=(5000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert subwords.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows(spark, model):
    result = model.identify(edge_case_corpus(spark))
    rows = result.select("text", "lang_pred", "lang_score", "lang_rejected").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, *prediction in rows:
        if any(map(str.isalpha, text or "")):
            assert prediction[0] in SYLLABLES and 0 < prediction[1] <= 1
        else:
            assert prediction == ["und", 0.0, True]
    filtered_df = model.keep_identified(edge_case_corpus(spark))
    assert filtered_df.columns == edge_case_corpus(
        spark
    ).columns and filtered_df.count() == sum(not row.lang_rejected for row in rows)
    assert_keeps_clashing_columns(result)


def test_predicts_undetermined_without_training_labels(spark, model):
    untrained = train(corpus(spark, []).withColumn("lang", lit("aa")))
    assert rows_of(
        untrained.identify(corpus_from_texts(spark, ["words"])),
        "lang_pred",
        "lang_rejected",
    ) == [("und", True)]
    assert model.identify(corpus(spark, [])).isEmpty()
