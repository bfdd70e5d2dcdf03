"""Language identification using averaged hashed subword embeddings and a linear softmax, with calibrated rejection.

Softmax only compares the known languages, so it can be overconfident on text in an unknown language. A prediction is
therefore rejected if its probability is too low or if too few subwords are typical of the predicted language. Both
thresholds are calibrated on held-out data.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillwise.llm.corpus import text_or_empty, unique_column_name
from tillwise.llm.kernels import subwords
from tillwise.llm.kernels.array_files import mmap_arrays, write_arrays
from tillwise.llm.kernels.subwords import Example, SubwordBatch
from tillwise.llm.kernels.text import split_batches, slice_by_bytes
from tillwise.runtime.arrays import to_matrix
from tillwise.runtime.frames import create_local_table
from tillwise.runtime.ordering import top_k_per_group
from tillwise.runtime.scratch import materialize
from tillwise.runtime.tasks import run_concurrently

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1_000
# One in this many sampled texts is held out for calibration.
CALIBRATION_FOLDS = 5
# Target texts per shard and maximum shard count for hash-partitioning the sample, independent of cluster size.
SHARD_TEXTS, MAX_SHARDS = 1_000, 8
_BATCH_BYTES = 1 << 17


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    `max_examples` caps the labelled sample and is split evenly across languages. Texts are never truncated. The model
    has 2 ** `bucket_bits` embeddings. `rate` is the initial learning rate, which decays each epoch. `false_rejections`
    is the target fraction of correct predictions rejected by the confidence threshold.
    """

    max_examples: int = 20_000
    bucket_bits: int = 17
    dimensions: int = 16
    epochs: int = 2
    rate: float = 1.0
    false_rejections: float = 0.001
    seed: int = 7


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted language classifier. Its size is bounded by `TrainingConfig` and `MAX_LANGUAGES`, so it is broadcast.

    `typical` holds one packed bitmap per language, flagging buckets with above-average frequency in that language.
    A text's familiarity is the fraction of its subwords in those buckets; `min_familiarity` holds the threshold for
    each language.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    typical: np.ndarray
    min_familiarity: tuple[float, ...]
    temperature: float = 1.0
    min_confidence: float = 0.0

    @classmethod
    def load(cls, path: str) -> "LanguageModel":
        """Load a model written by `save`."""
        arrays = mmap_arrays(path)
        languages, min_familiarity, shapes, params = json.loads(
            arrays.pop("header").tobytes()
        )
        layers = {
            name: np.array(values).reshape(shapes[name])
            for name, values in arrays.items()
        }
        return cls(
            tuple(languages), min_familiarity=tuple(min_familiarity), **layers, **params
        )

    def save(self, path: str) -> None:
        """Save the model to a single file so it can be applied to unlabelled corpora."""
        layers = {
            "embeddings": self.embeddings,
            "weights": self.weights,
            "typical": self.typical,
        }
        shapes = {name: layer.shape for name, layer in layers.items()}
        params = {
            "temperature": self.temperature,
            "min_confidence": self.min_confidence,
        }
        header = np.frombuffer(
            json.dumps([self.languages, self.min_familiarity, shapes, params]).encode(),
            np.uint8,
        )
        write_arrays(
            path,
            {name: layer.ravel() for name, layer in layers.items()}
            | {"header": header},
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its calibrated probability `lang_score`, and `lang_rejected`, based only on the full `text`.

        Texts that are null or contain no letters get "und" with score 0, as do all texts if the model has no languages.
        These are rejected, along with predictions below `min_confidence` and texts below `min_familiarity` by more than
        a length-dependent margin. Ties go to the language that sorts first. All rows and other columns are preserved;
        existing columns with these three names are overwritten. Empty input gives empty output. No shuffle is needed.
        """
        # The model is linear, so with few languages it is cheaper to apply the weights before averaging.
        layers = self.embeddings, self.weights
        if len(self.languages) < len(self.weights):
            layers = self.embeddings @ self.weights, np.eye(len(self.languages))
        model_bc = docs.sparkSession.sparkContext.broadcast((*layers, self.typical))
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        bits = self._bucket_bits
        temperature = self.temperature
        min_confidence = self.min_confidence
        thresholds = np.array(self.min_familiarity)

        @arrow_udf("lang_pred string, lang_score double, lang_rejected boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            pred = np.zeros(len(texts), np.int64)
            score = np.zeros(len(texts))
            accepted = np.zeros(len(texts), bool)
            embeddings, weights, typical = model_bc.value
            for batch in slice_by_bytes(texts, _BATCH_BYTES) if len(typical) else []:
                features = SubwordBatch(texts[batch], bits)
                probabilities = subwords.softmax(
                    features.mean_rows(embeddings) @ weights / temperature
                )
                pred[batch], score[batch] = probabilities.argmax(
                    axis=1
                ), probabilities.max(axis=1)
                # Upper bound on two standard errors of a proportion, given the subword count.
                margin = np.maximum(features.counts, 1) ** -0.5
                accepted[batch] = (
                    features.marked_shares(typical, pred[batch]) + margin
                    >= thresholds[pred[batch]]
                )
            no_letters = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            pred[no_letters], score[no_letters] = len(labels) - 1, 0
            outputs = [
                labels.take(pred),
                pa.array(score),
                pa.array(no_letters | ~accepted | (score < min_confidence)),
            ]
            return pa.StructArray.from_arrays(
                outputs, ["lang_pred", "lang_score", "lang_rejected"]
            )

        temp_col = unique_column_name(docs, "guess")
        output_cols = {
            column: col(temp_col)[column]
            for column in ("lang_pred", "lang_score", "lang_rejected")
        }
        return (
            docs.withColumn(temp_col, predict_language(text_or_empty()))
            .withColumns(output_cols)
            .drop(temp_col)
        )

    def keep_identified(self, docs: DataFrame) -> DataFrame:
        """Filter out rows rejected by `identify`, preserving the input schema."""
        predictions = self.identify(docs.select("text", struct("*").alias("row")))
        return predictions.filter("not lang_rejected").select("row.*")

    def calibrated(
        self, holdout_df: DataFrame, false_rejection_rate: float
    ) -> "LanguageModel":
        """Return the model with its temperature and thresholds fitted on a bounded `(lang, text)` holdout set."""
        model_bc = holdout_df.sparkSession.sparkContext.broadcast(
            (self.embeddings, self.weights, self.typical)
        )
        languages = self.languages
        bits = self._bucket_bits

        def score_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (embeddings, weights, typical), rows = model_bc.value, []
            for buckets, freqs, label in _iter_examples(batches, languages, bits):
                logits = freqs @ embeddings[buckets] @ weights
                mask = typical[:, buckets >> 3] >> (~buckets & 7) & 1
                rows.append(
                    {
                        "label": label,
                        "logits": logits.tolist(),
                        "familiarity": (mask @ freqs).tolist(),
                    }
                )
            yield from [pa.RecordBatch.from_pylist(rows)] if rows else []

        known_df = holdout_df.filter(col("lang").isin(*languages)).select(
            "lang", text_or_empty().alias("text")
        )
        scored = known_df.mapInArrow(
            score_rows, "label bigint, logits array<double>, familiarity array<double>"
        ).toArrow()
        model_bc.destroy()
        if not len(scored):
            return self
        logits = to_matrix(scored["logits"])
        labels = scored["label"].to_numpy()
        temperature = subwords.fit_temperature(logits, labels)
        confidences = subwords.softmax(logits / temperature).max(axis=1)[
            logits.argmax(axis=1) == labels
        ]
        return replace(
            self,
            temperature=temperature,
            min_confidence=subwords.fit_confidence_threshold(
                confidences, 1 / len(languages), false_rejection_rate
            ),
            min_familiarity=tuple(
                subwords.fit_familiarity_thresholds(
                    to_matrix(scored["familiarity"]), labels
                ).tolist()
            ),
        )

    @property
    def _bucket_bits(self) -> int:
        return len(self.embeddings).bit_length() - 1


def train(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Train a model on `text` and `lang`, sampling by text hash so the sample is independent of partitioning.

    In each epoch, every shard runs one SGD step per text and the shards' parameter deltas are averaged. Only the deltas
    are collected to the driver, never the texts. Rows with a null `lang` or no letters are ignored, and texts are
    deduplicated. If no rows remain, the model has no languages.
    """
    sample, languages = _sample_training_data(docs, config)
    is_holdout = col("rank") % CALIBRATION_FOLDS == 0
    dim = config.dimensions
    # Embeddings are zero-initialized and there is no bias, so unseen subwords do not contribute to any logit.
    embeddings = np.zeros((1 << config.bucket_bits, dim), np.float32)
    weights = (
        np.random.default_rng(config.seed)
        .normal(0, dim**-0.5, (dim, len(languages)))
        .astype(np.float32)
    )
    if not languages:
        return LanguageModel(
            (), embeddings, weights, np.zeros((0, len(embeddings) // 8), np.uint8), ()
        )

    def fit() -> tuple[np.ndarray, np.ndarray]:
        layers = embeddings, weights
        for epoch in range(config.epochs):
            layers = _train_epoch(
                sample.filter(~is_holdout),
                languages,
                *layers,
                config.rate * (1 - epoch / config.epochs),
            )
        return layers

    layers, typical = run_concurrently(
        docs.sparkSession,
        fit,
        lambda: _typical_buckets(
            sample.filter(~is_holdout), languages, config.bucket_bits
        ),
    )
    model = LanguageModel(languages, *layers, typical, (0.0,) * len(languages))
    return model.calibrated(sample.filter(is_holdout), config.false_rejections)


def _sample_training_data(
    docs: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, tuple[str, ...]]:
    """Sample the distinct texts with the smallest hashes in each language.

    Return the `(lang, text, rank, shard, turn)` sample and the languages. Each shard is one partition sorted by `turn`.
    """
    labelled = docs.filter("lang is not null").select(
        "lang", text_or_empty().alias("text")
    )
    with_letters = labelled.filter(col("text").rlike(r"\p{L}"))
    hashed = with_letters.withColumn(
        "hash", shiftrightunsigned(xxhash64("text", lit(config.seed)), 1)
    )
    lang_counts = (
        hashed.groupBy("lang")
        .agg(approx_count_distinct("hash"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > min(MAX_LANGUAGES, config.max_examples):
        raise ValueError("`lang` has too many values to be a language label.")
    quota = config.max_examples // max(len(lang_counts), 1)
    # Downsample by hash first to keep the shuffle close to the sample size. The margin allows for approximate counts.
    rates = [(lang, 1.5 * quota / count) for lang, count in lang_counts]
    with_rates = hashed.join(
        broadcast(
            create_local_table(docs.sparkSession, rates, "lang string, rate double")
        ),
        "lang",
    )
    deduped = with_rates.filter(
        col("hash") / float(1 << 63) <= col("rate")
    ).dropDuplicates(["lang", "hash"])

    n_shards = (
        min(
            math.ceil(sum(min(count, quota) for _, count in lang_counts) / SHARD_TEXTS),
            MAX_SHARDS,
        )
        or 1
    )
    sharded = top_k_per_group(deduped, ["lang"], ["hash"], quota).selectExpr(
        "lang",
        "text",
        "rank",
        f"int(hash % {n_shards}) as shard",
        "xxhash64(hash, lang) as turn",
    )
    sample = materialize(
        sharded.repartitionById(n_shards, "shard").sortWithinPartitions("turn")
    )
    return sample, tuple(sorted(lang for lang, _ in lang_counts))


def _iter_examples(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...], bucket_bits: int
) -> Iterator[Example]:
    """Yield an `Example` for each `(lang, text)` row that has at least one subword."""
    for batch in split_batches(batches, _BATCH_BYTES):
        buckets, freqs, offsets = SubwordBatch(batch["text"], bucket_bits).shares()
        for lang, start, end in zip(batch["lang"].to_pylist(), offsets, offsets[1:]):
            if end > start:
                yield Example(
                    buckets[start:end], freqs[start:end], languages.index(lang)
                )


def _train_epoch(
    sample: DataFrame,
    languages: tuple[str, ...],
    embeddings: np.ndarray,
    weights: np.ndarray,
    learning_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one SGD pass per shard and return the embeddings and weights with the averaged deltas applied."""
    model_bc = sample.sparkSession.sparkContext.broadcast((embeddings, weights))
    bits = len(embeddings).bit_length() - 1

    def run_sgd(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layers = [layer.copy() for layer in model_bc.value]
        for example in _iter_examples(batches, languages, bits):
            subwords.sgd_step(*layers, example, learning_rate)
        embedding_deltas, weight_deltas = (
            after - before for after, before in zip(layers, model_bc.value)
        )
        updated_buckets = np.flatnonzero(embedding_deltas.any(axis=1))
        arrays = {
            "moved": updated_buckets,
            "moves": embedding_deltas[updated_buckets],
            "turn": weight_deltas,
        }
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in arrays.items()}
        )

    updates = (
        sample.select("lang", "text")
        .mapInArrow(run_sgd, "moved binary, moves binary, turn binary")
        .toArrow()
    )
    model_bc.destroy()
    embeddings = embeddings.copy()
    weights = weights.copy()
    for updated_buckets, embedding_deltas, weight_deltas in zip(
        *(column.to_pylist() for column in updates.columns)
    ):
        embedding_deltas = np.frombuffer(embedding_deltas, np.float32).reshape(
            -1, len(weights)
        )
        embeddings[np.frombuffer(updated_buckets, np.int64)] += embedding_deltas / len(
            updates
        )
        weights += np.frombuffer(weight_deltas, np.float32).reshape(
            weights.shape
        ) / len(updates)
    return embeddings, weights


def _typical_buckets(
    sample: DataFrame, languages: tuple[str, ...], bucket_bits: int
) -> np.ndarray:
    """Compute the `LanguageModel.typical` bitmaps. Texts in a language are weighted equally, regardless of length."""

    def sum_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, examples in groupby(
            _iter_examples(batches, languages, bucket_bits),
            lambda example: example.label,
        ):
            total = np.zeros(1 << bucket_bits, np.float32)
            for buckets, freqs, _ in examples:
                total[buckets] += freqs
            yield pa.record_batch({"label": [label], "total": [total.tobytes()]})

    def build_bitmap(totals: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(partial, np.float32).astype(np.float64)
            for partial in totals["total"].to_pylist()
        )
        return pa.table(
            {
                "label": totals["label"][:1],
                "bits": [np.packbits(total > total.mean()).tobytes()],
            }
        )

    totals = sample.sortWithinPartitions("lang", "turn").mapInArrow(
        sum_frequencies, "label bigint, total binary"
    )
    typical = np.zeros((len(languages), (1 << bucket_bits) // 8), np.uint8)
    for label, bitmap in (
        totals.groupBy("label")
        .applyInArrow(build_bitmap, "label bigint, bits binary")
        .collect()
    ):
        typical[label] = np.frombuffer(bitmap, np.uint8)
    return typical
