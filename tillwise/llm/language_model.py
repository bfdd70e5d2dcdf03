"""Text scoring with a word n-gram model stored in a sharded Elias-Fano trie.

The model stores every training n-gram and uses interpolated absolute discounting:

    P(w | context) = (max(count(context w) - D, 0) + D * successors(context) * P(w | shorter)) / count(context)

The base case is P(w) = (count(w) + 0.5) / (N + 0.5 * (V + 1)), with one extra type for all out-of-vocabulary words.
Each n-gram order has its own D = n1 / (n1 + 2 * n2), where n1 and n2 count the n-grams seen once and twice.

N-grams are range-partitioned into shards at sampled splitters, so a frequent context spans many shards and shard size
does not grow with the corpus. The model is never broadcast or collected: each block of texts looks up its distinct
n-grams in the memory-mapped shard files and receives one-byte quantized codes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillwise.llm.corpus import arrow_type
from tillwise.llm.kernels import ngram_trie, ngrams, varints
from tillwise.llm.kernels.array_files import mmap_arrays, write_arrays
from tillwise.llm.kernels.ngram_trie import Quantizer, TrieShard
from tillwise.llm.kernels.text import (
    binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from tillwise.llm.vocabulary import (
    Vocabulary,
    lookup_by_shard,
    flat_map_rows,
    build_word_blocks,
)
from tillwise.runtime.arrays import to_list_column, flatten_list_column, concat_ranges
from tillwise.runtime.joins import lookup_join
from tillwise.runtime.ordering import with_exclusive_cumsum
from tillwise.runtime.scratch import Workspace, materialize, store

# Past this limit, shards grow in size instead of number. This bounds the splitters, the only data collected.
MAX_SHARDS = 1 << 20
SAMPLES_PER_SHARD = 64

SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)
_EDGES_TYPE = "array<struct<node: bigint, context: array<bigint>, count: bigint, children: bigint>>"
_RARE_COUNTS_TYPE = "array<struct<length: bigint, count: bigint, n_grams: bigint>>"


@dataclass(frozen=True)
class Trie:
    """Executor-side handle to the shard files in `folder`. `n_types` is the number of distinct training tokens."""

    folder: str
    n_tokens: int
    n_types: int
    discounts: tuple[float, ...]

    @property
    def order(self) -> int:
        return len(self.discounts) + 1

    @property
    def quantizer(self) -> Quantizer:
        return Quantizer(
            math.log10(self.n_tokens + 1)
            - math.log10(min(min(d, 1 - d) for d in self.discounts))
        )

    def write_shard(
        self, shard: int, gaps: np.ndarray, counts: np.ndarray, edges: list[dict]
    ) -> None:
        arrays = ngram_trie.build_shard_arrays(
            gaps, counts, edges, self.discounts, self.quantizer
        )
        write_arrays(_shard_path(self.folder, shard), arrays)

    def open_shard(self, shard: int) -> Callable[[pa.RecordBatch], dict]:
        """Return a function that looks up node counts and quantized codes for a batch of n-gram rows."""
        trie = TrieShard(mmap_arrays(_shard_path(self.folder, shard)))

        def lookup_ngrams(requests: pa.RecordBatch) -> dict:
            gaps, offsets = _unpack_gaps(requests, self.order)
            nodes = trie.find(gaps, offsets)
            bounds = [
                np.searchsorted(node_starts, offsets)
                for node_starts in ngrams.find_node_starts(gaps)
            ]
            columns = {"counts": varints.pack(trie.counts(nodes[0]), bounds[0])}
            for context, level in enumerate(range(1, self.order)):
                columns[f"backoffs{context}"] = binary_column(
                    trie.backoffs(context, nodes[context]), bounds[context]
                )
                columns[f"probabilities{level}"] = binary_column(
                    trie.probabilities(level, nodes[level]), bounds[level]
                )
            return columns

        return lookup_ngrams

    def add_up(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Interpolate token probabilities from a block's lookup responses and sum their logs per document."""
        gaps, inverse, _, _ = _sorted_runs(block, self.folder, self.order)
        responses, codebook = responses.sort_by("shard"), self.quantizer.codebook()
        n_tokens = varints.unpack(block["lengths"])[0] + 1
        starts = lengths_to_offsets(n_tokens)[:-1]
        positions = concat_ranges(n_tokens)

        def map_to_windows(values: np.ndarray, level: int) -> np.ndarray:
            return values[np.cumsum(gaps[level] > 0) - 1][inverse]

        def dequantize(name: str, level: int, lag: int) -> np.ndarray:
            return codebook[
                np.roll(
                    map_to_windows(
                        get_bytes_and_offsets(responses[f"{name}{level}"])[0], level
                    ),
                    lag,
                )
            ]

        # Position i predicts the first token of the next window. Higher-order contexts start at earlier windows.
        counts = np.roll(map_to_windows(varints.unpack(responses["counts"])[0], 0), -1)
        probability = (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_types + 1))
        unigram_score = np.add.reduceat(np.log10(probability), starts)
        for lag in range(self.order - 1):
            interpolated = (
                dequantize("probabilities", lag + 1, lag)
                + dequantize("backoffs", lag, lag) * probability
            )
            probability = np.where(
                positions >= lag, np.minimum(interpolated, 1.0), probability
            )
        return pa.table(
            {
                "doc_id": block["doc_ids"].combine_chunks().flatten(),
                "n_tokens": n_tokens,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "unigram_score": unigram_score,
                "score": np.add.reduceat(np.log10(probability), starts),
            }
        )


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model. Texts are tokenized into ASCII-lowercased words plus one end-of-text token."""

    vocabulary: Vocabulary
    trie: Trie

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load the model that `train` wrote to `folder`."""
        folder = _resolve_folder(spark, folder)[0]
        metadata = mmap_arrays(f"{folder}/model.arrow")
        n_word_shards, *sizes = metadata["sizes"].tolist()
        return cls(
            Vocabulary(folder, n_word_shards),
            Trie(folder, *sizes, tuple(metadata["discounts"].tolist())),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one `SCORES_SCHEMA` row per document with its n-gram and unigram log10 probabilities.

        `n_known` counts the tokens seen in training. A null or blank text has only the end-of-text token. Rows with
        null or duplicate IDs are scored normally, and other columns are dropped. Scores are independent of partitioning
        and shard count. A model trained on no rows scores every text as 0.
        """
        trie = self.trie
        codes_ddl = ", ".join(
            f"backoffs{level} binary, probabilities{level + 1} binary"
            for level in range(trie.order - 1)
        )
        with Workspace(docs.sparkSession, "scoring") as workspace:
            blocks = build_word_blocks(docs, workspace)
            encoded = self.vocabulary.encode(blocks, workspace)
            workspace.discard(blocks)
            requests = _runs_by_shard(
                encoded, trie.folder, trie.order, with_counts=False
            )
            responses = workspace.store(
                lookup_by_shard(
                    requests, trie.open_shard, f"counts binary, {codes_ddl}"
                )
            )
            cogrouped = encoded.groupBy("block").cogroup(responses.groupBy("block"))
            return store(
                cogrouped.applyInArrow(
                    lambda block, rows: trie.add_up(block, rows), SCORES_SCHEMA
                ),
                "scores",
            )


def train(
    docs: DataFrame, folder: str, order: int = 3, shard_tokens: int = 1_000_000
) -> NgramModel:
    """Count all n-grams of up to `order` words in `docs` and write the model to a new `folder`.

    Rows are not deduplicated, and null text is treated as empty. Executors must be able to access `folder` through
    PyArrow: a mounted file system, HDFS or an object store. Each shard covers about `shard_tokens` tokens and is built
    by a single task.
    """
    if order < 2:
        raise ValueError("The order must be at least 2.")
    folder, exists = _resolve_folder(docs.sparkSession, folder)
    if exists:
        raise FileExistsError(folder)
    with Workspace(docs.sparkSession, "counting") as workspace:
        blocks = build_word_blocks(docs, workspace)
        n_tokens, n_block_types = blocks.selectExpr(
            "zeroifnull(sum(n_tokens))", "zeroifnull(sum(n_distinct))"
        ).first()
        shard_tokens = max(shard_tokens, n_tokens // MAX_SHARDS)
        vocabulary = Vocabulary(folder, n_block_types // shard_tokens + 1)
        n_types = vocabulary.learn(blocks) + (n_tokens > 0)
        encoded = vocabulary.encode(blocks, workspace)
        workspace.discard(blocks)

        write_arrays(
            f"{folder}/splitters.arrow",
            {"ngrams": _sample_splitters(encoded, order, shard_tokens)},
        )
        merged = workspace.store(
            _merge_runs(
                _runs_by_shard(encoded, folder, order, with_counts=True), folder, order
            )
        )
        workspace.discard(encoded)
        edges = _edge_totals(merged)
        trie = Trie(
            folder, n_tokens, n_types, _estimate_discounts(merged, edges, order)
        )
        _write_shards(merged, edges, trie)
    sizes = np.array([vocabulary.n_shards, n_tokens, n_types])
    write_arrays(
        f"{folder}/model.arrow", {"sizes": sizes, "discounts": np.array(trie.discounts)}
    )
    return NgramModel(vocabulary, trie)


def _sample_splitters(encoded: DataFrame, order: int, shard_tokens: int) -> np.ndarray:
    """Return the lower-bound n-gram of each shard after the first, flattened. Sampling only affects shard sizes."""
    per_shard = min(SAMPLES_PER_SHARD, shard_tokens)

    def sample_block(block: pa.RecordBatch) -> dict:
        grams = _extract_block_ngrams(block, order)
        mask = (
            np.random.default_rng(block["block"][0].as_py()).random(grams.shape[1])
            < per_shard / shard_tokens
        )
        return {"ngram": to_list_column(grams[:, mask].T)}

    sample = materialize(
        flat_map_rows(encoded, sample_block, "ngram array<bigint>")
        .groupBy("ngram")
        .count()
    )
    ranked = with_exclusive_cumsum(sample, [], ["ngram"], col("count"), "before")
    splitters = ranked.filter(
        f"before > 0 and (before + count) div {per_shard} > before div {per_shard}"
    )
    return ngrams.distinct(
        flatten_list_column(splitters.select("ngram").toArrow()["ngram"])[0]
        .reshape(-1, order)
        .T
    )[0].ravel()


def _read_splitters(folder: str, order: int) -> np.ndarray:
    return mmap_arrays(f"{folder}/splitters.arrow")["ngrams"].reshape(order, -1)


def _runs_by_shard(
    encoded: DataFrame, folder: str, order: int, with_counts: bool
) -> DataFrame:
    """Return one row per (block, shard) containing the block's distinct n-grams in that shard."""

    def partition_block(block: pa.RecordBatch) -> dict:
        gaps, inverse, shards, offsets = _sorted_runs(block, folder, order)
        columns = {
            "block": pa.repeat(block["block"][0], len(shards)),
            "shard": shards,
            **_pack_gaps(gaps, offsets),
        }
        return columns | (
            {"counts": varints.pack(np.bincount(inverse), offsets)}
            if with_counts
            else {}
        )

    schema = f"block bigint, shard bigint, {_gap_columns_ddl(order)}" + (
        ", counts binary" if with_counts else ""
    )
    return flat_map_rows(encoded.drop("doc_ids"), partition_block, schema)


def _merge_runs(runs: DataFrame, folder: str, order: int) -> DataFrame:
    """Merge runs into one row per shard with its n-grams, total counts, boundary contexts and rare n-gram counts."""
    edges_type = arrow_type(_EDGES_TYPE)
    rare_type = arrow_type(_RARE_COUNTS_TYPE)

    def merge_shard(shard_runs: pa.Table) -> pa.Table:
        # Lookups for unseen n-grams just below the next splitter are routed here, so include that splitter's contexts.
        next_splitter = _read_splitters(folder, order)[
            :, shard_runs["shard"][0].as_py() :
        ][:, :1]
        grams, inverse = ngrams.distinct(
            np.hstack(
                [ngrams.decode_gaps(*_unpack_gaps(shard_runs, order)), next_splitter]
            )
        )
        partial_counts = varints.unpack(shard_runs["counts"])[0]
        counts = np.bincount(
            inverse[: len(partial_counts)], partial_counts, grams.shape[1]
        ).astype(np.int64)
        offsets = np.array([0, len(counts)])
        gaps = ngrams.encode_gaps(grams, offsets)
        edges, rare_counts = ngram_trie.summarize_shard(gaps, counts)
        columns = {
            "shard": shard_runs["shard"][:1],
            **_pack_gaps(gaps, offsets),
            "counts": varints.pack(counts),
        }
        return pa.table(
            columns
            | {
                "edges": pa.array([edges], edges_type),
                "rare": pa.array([rare_counts], rare_type),
            }
        )

    schema = f"shard bigint, {_gap_columns_ddl(order)}, counts binary, edges {_EDGES_TYPE}, rare {_RARE_COUNTS_TYPE}"
    return runs.groupBy("shard").applyInArrow(merge_shard, schema)


def _edge_totals(merged: DataFrame) -> DataFrame:
    """Return global `(context, count, children)` totals for contexts that may span a shard boundary."""

    def sum_by_context(df: DataFrame) -> DataFrame:
        return df.groupBy("context").agg(
            F.sum("count").alias("count"), F.sum("children").alias("children")
        )

    edges = sum_by_context(merged.selectExpr("inline(edges)"))
    child_counts = edges.filter("size(context) > 1").selectExpr(
        "slice(context, 1, size(context) - 1)", "0L", "1L"
    )
    return materialize(sum_by_context(edges.union(child_counts)))


def _estimate_discounts(
    merged: DataFrame, edges: DataFrame, order: int
) -> tuple[float, ...]:
    rare_df = merged.selectExpr("inline(rare)").union(
        edges.filter("count <= 2").selectExpr("size(context)", "count", "1L")
    )
    histogram = {
        (length, count): n
        for length, count, n in rare_df.groupBy("length", "count")
        .sum("n_grams")
        .collect()
    }
    counts_of_counts = [
        (histogram.get((length, 1)), histogram.get((length, 2)))
        for length in range(2, order + 1)
    ]
    # The discount cannot be estimated if no n-grams occur exactly once, or none exactly twice; fall back to 0.5.
    return tuple(
        n1 / (n1 + 2 * n2) if n1 and n2 else 0.5 for n1, n2 in counts_of_counts
    )


def _write_shards(merged: DataFrame, edges: DataFrame, trie: Trie) -> None:
    def write_row(row: pa.RecordBatch) -> dict:
        gaps = _unpack_gaps(row, trie.order)[0]
        counts = varints.unpack(row["counts"])[0]
        trie.write_shard(
            row["shard"][0].as_py(), gaps, counts, row["totals"][0].as_py()
        )
        return {"shard": row["shard"]}

    if not trie.n_tokens:
        trie.write_shard(
            0, np.zeros((trie.order, 0), np.int64), np.zeros(0, np.int64), []
        )
    shard_edges = merged.selectExpr("shard", "inline(edges)").select(
        "shard", "node", "context"
    )
    totals = expr(
        "collect_list(struct(size(context) - 1 as level, node, count, children))"
    )
    by_shard = (
        lookup_join(shard_edges, edges, "context", rereadable=True)
        .groupBy("shard")
        .agg(totals.alias("totals"))
    )
    shards = lookup_join(
        merged.drop("edges", "rare"), by_shard, "shard", rereadable=True
    )
    flat_map_rows(shards, write_row, "shard bigint").count()


def _extract_block_ngrams(block: pa.RecordBatch | pa.Table, order: int) -> np.ndarray:
    return ngrams.extract_ngrams(
        varints.unpack(block["ids"])[0], varints.unpack(block["lengths"])[0], order
    )


def _sorted_runs(
    block: pa.RecordBatch | pa.Table, folder: str, order: int
) -> tuple[np.ndarray, ...]:
    """Return a block's gap-encoded distinct n-grams, each window's index into them, shard IDs and run offsets."""
    grams, inverse = ngrams.distinct(_extract_block_ngrams(block, order))
    shards, offsets = ngrams.cut(grams, _read_splitters(folder, order))
    return ngrams.encode_gaps(grams, offsets), inverse, shards, offsets


def _gap_columns_ddl(order: int) -> str:
    return ", ".join(f"gaps{level} binary" for level in range(order))


def _pack_gaps(gaps: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    return {
        f"gaps{level}": varints.pack(level_gaps, offsets)
        for level, level_gaps in enumerate(gaps)
    }


def _unpack_gaps(
    rows: pa.RecordBatch | pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray]:
    levels, offsets = zip(
        *(varints.unpack(rows[f"gaps{level}"]) for level in range(order))
    )
    return np.stack(levels), offsets[0]


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/trie-{shard:07d}.arrow"


def _resolve_folder(spark: SparkSession, folder: str) -> tuple[str, bool]:
    """Return the fully qualified URI of `folder`, as resolved by Spark, and whether it exists."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString(), fs.exists(path)
