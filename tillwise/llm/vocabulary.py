"""Build a vocabulary of any size in hash-sharded files, and encode texts as blocks of word ids.

Texts are processed in blocks of a few megabytes. Each block emits one row per shard with its distinct words for that
shard, so a frequent word costs one entry per block and there are no hot keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from tillwise.llm.corpus import select_id_and_text
from tillwise.llm.kernels import varints
from tillwise.llm.kernels.array_files import mmap_arrays, write_arrays
from tillwise.llm.kernels.ngrams import FIRST_WORD, UNKNOWN
from tillwise.llm.kernels.text import (
    WHITESPACE_TABLE,
    binary_column,
    get_bytes_and_offsets,
    split_batches,
    hash_words,
)
from tillwise.runtime.arrays import slice_by_weight, run_starts
from tillwise.runtime.scratch import Workspace

BLOCK_BYTES = 6 << 20
# Bytes of lookup requests that a task processes at a time.
LOOKUP_REQUEST_BYTES = 1 << 20

_TEXTS_SCHEMA = "doc_ids array<bigint>, lengths binary"


def build_word_blocks(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Dictionary-encode documents into numbered blocks: the hashes of a block's distinct `words`, their `counts`, and
    the texts as `codes` that index into them. Words are split on ASCII whitespace, with A-Z lowercased.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BLOCK_BYTES):
            hashes, lengths = hash_words(batch["text"], WHITESPACE_TABLE)
            encoded = pa.array(hashes).dictionary_encode()
            words = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy()
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": varints.pack(lengths),
                    "words": binary_column(words, np.array([0, len(words)])),
                    "counts": varints.pack(np.bincount(codes)),
                    "codes": varints.pack(codes),
                    "n_tokens": [len(codes) + len(batch)],
                    "n_distinct": [len(words)],
                }
            )

    schema = f"{_TEXTS_SCHEMA}, words binary, counts binary, codes binary, n_tokens bigint, n_distinct bigint"
    blocks = select_id_and_text(docs).mapInArrow(build_blocks, schema)
    return workspace.store(blocks.withColumn("block", monotonically_increasing_id()))


def lookup_by_shard(
    requests: DataFrame, open_shard: Callable[[int], Callable], schema: str
) -> DataFrame:
    """Look up request rows `(block, shard, binary columns...)` in their shards.

    `open_shard(shard)` returns a function that maps a batch of requests to the result columns. The shuffle only limits
    how many files each task opens, so Spark is free to split a hot shard across tasks.
    """

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, lookup = None, None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            sizes = sum(
                pc.binary_length(column).to_numpy() for column in batch.columns[2:]
            )
            starts = run_starts(shards)
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                if shards[start] != current_shard:
                    current_shard = shards[start]
                    lookup = open_shard(int(shards[start]))
                for chunk in slice_by_weight(sizes[start:stop], LOOKUP_REQUEST_BYTES):
                    request_batch = batch[start:stop][chunk]
                    yield pa.record_batch(
                        {
                            "block": request_batch["block"],
                            "shard": request_batch["shard"],
                            **lookup(request_batch),
                        }
                    )

    rebalanced = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
    return rebalanced.mapInArrow(
        process_requests, f"block bigint, shard bigint, {schema}"
    )


def flat_map_rows(
    df: DataFrame, convert: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Flat-map large rows: `convert` takes a single-row batch and returns the columns of any number of output rows."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(convert(batch.slice(i, 1)))
            for batch in batches
            for i in range(len(batch))
        ),
        schema,
    )


@dataclass(frozen=True)
class Vocabulary:
    """A sharded mapping from 64-bit word hashes to ids, where frequent words get small ids."""

    folder: str
    n_shards: int

    def learn(self, blocks: DataFrame) -> int:
        """Write the shards for the output of `build_word_blocks` and return the vocabulary size."""
        folder, n_shards = self.folder, self.n_shards

        def write_shard(key: tuple[pa.Scalar], word_counts: pa.Table) -> pa.Table:
            words, inverse = np.unique(
                _decode_hashes(word_counts["words"]), return_inverse=True
            )
            counts = np.bincount(inverse, varints.unpack(word_counts["counts"])[0])
            # Interleave the per-shard frequency ranks to assign ids without a global sort.
            ids = np.empty(len(words), np.int64)
            ids[np.argsort(-counts, kind="stable")] = np.arange(len(words)) * n_shards
            write_arrays(
                _shard_path(folder, key[0].as_py()),
                {"words": words, "ids": ids + key[0].as_py() + FIRST_WORD},
            )
            return pa.table({"n_words": [len(words)]})

        shard_placeholders = blocks.sparkSession.range(n_shards).selectExpr(
            "0L", "id", "X''", "X''"
        )
        word_counts = self._mentions(blocks).union(shard_placeholders)
        return (
            word_counts.groupBy("shard")
            .applyInArrow(write_shard, "n_words bigint")
            .agg(F.sum("n_words"))
            .first()[0]
        )

    def encode(self, blocks: DataFrame, workspace: Workspace) -> DataFrame:
        """Encode the output of `build_word_blocks` as a stored table `(block, doc_ids, lengths, ids)`."""
        folder = self.folder

        def open_shard(shard: int) -> Callable[[pa.RecordBatch], dict]:
            shard_vocab = mmap_arrays(_shard_path(folder, shard))

            def lookup_ids(request_batch: pa.RecordBatch) -> dict:
                words = _decode_hashes(request_batch["words"])
                positions = np.searchsorted(shard_vocab["words"], words)
                found = np.flatnonzero(positions < len(shard_vocab["words"]))
                found = found[shard_vocab["words"][positions[found]] == words[found]]
                ids = np.full(len(words), UNKNOWN)
                ids[found] = shard_vocab["ids"][positions[found]]
                return {
                    "ids": varints.pack(
                        ids, get_bytes_and_offsets(request_batch["words"])[1] // 8
                    )
                }

            return lookup_ids

        def encode_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
            words = _decode_hashes(block["words"])
            ids = np.empty(len(words), np.int64)
            ids[np.argsort(words)] = varints.unpack(
                lookup_results.sort_by("shard")["ids"]
            )[0]
            texts = block.select(["block", "doc_ids", "lengths"])
            return texts.append_column(
                "ids", varints.pack(ids[varints.unpack(block["codes"])[0]])
            )

        lookup_results = workspace.store(
            lookup_by_shard(
                self._mentions(blocks).drop("counts"), open_shard, "ids binary"
            )
        )
        cogrouped = (
            blocks.drop("counts")
            .groupBy("block")
            .cogroup(lookup_results.groupBy("block"))
        )
        encoded = workspace.store(
            cogrouped.applyInArrow(
                encode_block, f"block bigint, {_TEXTS_SCHEMA}, ids binary"
            )
        )
        workspace.discard(lookup_results)
        return encoded

    def _mentions(self, blocks: DataFrame) -> DataFrame:
        """Return each block's words and counts, sorted by hash and split into one row per shard."""
        n_shards = self.n_shards

        def split_by_shard(block: pa.RecordBatch) -> dict:
            words = _decode_hashes(block["words"])
            order = np.argsort(words)
            shards = ((words[order] >> 32) * np.uint64(n_shards) >> 32).view(np.int64)
            starts = run_starts(shards)
            offsets = np.append(starts, len(words))
            return {
                "block": pa.repeat(block["block"][0], len(starts)),
                "shard": shards[starts],
                "words": binary_column(words[order], offsets),
                "counts": varints.pack(
                    varints.unpack(block["counts"])[0][order], offsets
                ),
            }

        schema = "block bigint, shard bigint, words binary, counts binary"
        return flat_map_rows(
            blocks.select("block", "words", "counts"), split_by_shard, schema
        )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/words-{shard:07d}.arrow"


def _decode_hashes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return get_bytes_and_offsets(column)[0].copy().view(np.uint64)
