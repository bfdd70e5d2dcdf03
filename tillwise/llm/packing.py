"""Pack tokenised documents into fixed-length training sequences using best-two-fit bin packing."""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.corpus import select_id_and_text, unique_column_name
from tillwise.llm.kernels.best_two_fit import pack_bins
from tillwise.llm.kernels.byte_bpe import Encoder
from tillwise.llm.kernels.segments import SEGMENT_BATCH_BYTES, cache_per_worker
from tillwise.llm.kernels.text import binary_column, lengths_to_offsets, split_batches
from tillwise.runtime.arrays import concat_ranges
from tillwise.runtime.frames import create_local_table
from tillwise.runtime.ordering import with_exclusive_cumsum
from tillwise.runtime.scratch import store

CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, copies bigint, first_offset bigint"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into chunks if it is longer than `capacity`.

    The result follows `CHUNKS_SCHEMA`: `start` is the chunk's token offset in the document, and `ids` holds its token
    ids as little-endian uint32 values. Only a document's first chunk can be shorter than `capacity`. A null or empty
    text yields one chunk containing only `end_id`. Duplicate rows yield duplicate chunks; other columns are dropped.
    """
    get_encoder = cache_per_worker(docs.sparkSession, tokenizer_path, Encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SEGMENT_BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_index = concat_ranges(n_chunks)
            end = (
                doc_lengths[doc_index]
                - (n_chunks[doc_index] - 1 - chunk_index) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": binary_column(
                        np.insert(ids, offsets[1:], end_id).astype("<u4"),
                        lengths_to_offsets(length),
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(chunk_batches, CHUNKS_SCHEMA)


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each `(doc_id, piece, length, ...)` row a `sequence_id` and an `offset`, both contiguous from 0.

    Chunks of equal length are interchangeable, so packing is planned on the length histogram, which has at most
    `capacity` rows regardless of corpus size. Each chunk is then placed by its rank among chunks of the same length.
    The result matches a single best-two-fit pass over the whole corpus, regardless of partitioning. Other columns,
    such as the token ids, are excluded from the ranking and shuffled once.

    Chunks of equal length are ordered by a hash of `doc_id` and `piece` to spread out adjacent documents. Duplicate
    rows and null ids are placed like any other. Existing `sequence_id` and `offset` columns are overwritten, and empty
    input returns no rows. Raises ValueError if a length is null or outside 1 to `capacity`.
    """
    # A unique row id lets even a very large number of identical rows be ranked across multiple tasks.
    row_id_col = unique_column_name(chunks, "serial")
    chunks = chunks.drop("sequence_id", "offset")
    indexed = store(
        chunks.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    metadata = indexed.select("doc_id", "piece", "length", row_id_col)
    histogram = dict(
        metadata.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    sort_keys = [xxhash64("doc_id", "piece"), "doc_id", "piece", row_id_col]
    ranked = with_exclusive_cumsum(metadata, ["length"], sort_keys, lit(1), "rank")
    placements = create_local_table(
        chunks.sparkSession, _plan_placements(histogram, capacity), _PLACEMENTS_SCHEMA
    )
    matched = ranked.join(broadcast(placements), "length").filter(
        "rank >= first_rank and rank < end_rank"
    )
    assignments = matched.selectExpr(
        row_id_col,
        "first_sequence + (rank - first_rank) div copies as sequence_id",
        "first_offset + (rank - first_rank) % copies * length as offset",
    )
    return indexed.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed chunks into one row per sequence: its `ids`, plus `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) as ids",
            "parts.doc_id as doc_ids",
            "parts.offset as offsets",
        )
    )


def _plan_placements(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield the rank range and placement for each chunk length in each run of identically packed sequences."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in pack_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_sequences, first_sequence, count, offset
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
