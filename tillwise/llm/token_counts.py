"""Exact token counts for every prefix, precomputed so that truncation and token budget queries need no tokenizer."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    greatest,
    least,
    left,
    lit,
    nullifzero,
    reverse,
    transform,
    when,
    zeroifnull,
)

from tillwise.llm.corpus import select_id_and_text
from tillwise.llm.kernels.prefix_table import PrefixCounter
from tillwise.llm.kernels.segments import SEGMENT_BATCH_BYTES, cache_per_worker
from tillwise.llm.kernels.text import split_batches


def prefix_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return `(doc_id, text, prefix_counts)`; entry i is the token count of the first i code points encoded alone.

    `model_path` must point to a SentencePiece BPE model with byte fallback and no normalisation; any other model raises
    ValueError. BOS and EOS tokens are not counted, and strings such as "<s>" are treated as plain text. A null or empty
    text yields [0]. Rows are counted independently, including duplicates, and other columns are dropped. Empty input
    produces empty output. No shuffle is required.
    """
    get_counter = cache_per_worker(docs.sparkSession, model_path, PrefixCounter)
    # Fail fast on the driver, rather than in a task, if the model is unsupported.
    get_counter()

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SEGMENT_BATCH_BYTES):
            yield batch.append_column(
                "prefix_counts", get_counter().counts(batch["text"])
            )

    return select_id_and_text(docs).mapInArrow(
        count_tokens, "doc_id bigint, text string, prefix_counts array<int>"
    )


def token_count(n_chars: Column | int | None = None) -> Column:
    """Return the token count of the full text, or of its first `n_chars` code points, from `prefix_counts`."""
    if n_chars is None:
        return element_at("prefix_counts", -1).cast("bigint")
    clamped_index = greatest(least(lit(n_chars), F.size("prefix_counts") - 1), lit(0))
    return get("prefix_counts", clamped_index.cast("int")).cast("bigint")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens, from `prefix_counts`.

    A longer prefix can have fewer tokens than a shorter one, so this finds the last prefix within budget instead of
    stopping at the first that exceeds it.
    """
    size = F.size("prefix_counts")
    position_from_end = array_position(
        reverse(transform("prefix_counts", lambda count: count <= budget)), True
    )
    last_valid_index = zeroifnull(size - nullifzero(position_from_end))
    return (
        when(token_count() <= budget, size - 1)
        .otherwise(last_valid_index)
        .cast("bigint")
    )


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest prefix of `text` with at most `budget` tokens."""
    return left("text", max_prefix_length(budget).cast("int"))
