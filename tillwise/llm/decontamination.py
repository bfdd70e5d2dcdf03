"""Detect benchmark contamination in training documents using per-passage BM25 retrieval and an n-gram overlap check.

Test items are indexed as short chunks (entries). Documents are split into passages that overlap by the entry length,
so every leaked entry is fully contained in some passage. Case, punctuation and whitespace are ignored. The index is
broadcast to avoid shuffling the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    log1p,
    pmod,
    regexp_substr,
    sha2,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from tillwise.llm.corpus import arrow_type, text_or_empty, unique_column_name
from tillwise.llm.kernels.text import (
    ALPHANUMERIC_TABLE,
    lengths_to_offsets,
    slice_by_bytes,
    normalize_case_and_symbols,
    hash_words,
)
from tillwise.llm.kernels.wand import BlockMaxIndex, build_index
from tillwise.runtime.arrays import to_list_column, flatten_list_column, concat_ranges
from tillwise.runtime.joins import lookup_join
from tillwise.runtime.scratch import materialize

# An index uses about 100 bytes per word. Larger test sets are sharded, and the shards are searched sequentially.
INDEX_WORDS = 1_000_000
BM25_K1, BM25_B = 1.2, 0.75

_MATCHES_TYPE = """array<struct<
    item_id: bigint, score: double, question_overlap: double, answer_overlap: double, leaked: boolean>>"""


@dataclass(frozen=True)
class MatchingConfig:
    """Window sizes and thresholds for leak detection.

    An entry of up to `entry_words` words is retrieved if a passage's BM25 score, normalized by the score of the entry's
    own text, reaches `min_score`. A word of an item matches if it is part of an n-gram of length `run_words` that also
    occurs in or near that passage. The item is leaked if its question and answer both reach `min_overlap` and at least
    `min_matched_words` words match in total. If only one of the two reaches `min_overlap`, as can happen with
    boilerplate text, it is a partial match.

    An item shorter than `min_matched_words` is leaked only if its full answer follows its full question within
    `run_words` words.
    """

    passage_words: int = 64
    entry_words: int = 16
    min_score: float = 0.5
    run_words: int = 3
    min_overlap: float = 0.5
    min_matched_words: int = 10

    def __post_init__(self) -> None:
        if (
            not 0 < self.entry_words < self.passage_words
            or self.min_score <= 0
            or self.run_words < 1
        ):
            raise ValueError(
                "Entries must be shorter than passages, and the least score and a run positive."
            )


def split_items(items: DataFrame) -> DataFrame:
    """Split `(item_id, text)` rows into `(item_id, question, answer)`.

    The answer is the text after the last "Answer:", falling back to the last question mark. An item with neither is
    treated as a completion task: the first half of its words is the question and the second half is the answer.
    """
    text = text_or_empty()
    prefixes = [
        regexp_substr(text, lit(pattern))
        for pattern in (r"(?is)^.*\banswer:", r"(?s)^.*\?")
    ]
    words = split(text, r"(?<=\s)(?=\S)")
    first_half = array_join(F.slice(words, 1, ceil(size(words) / 2).cast("int")), "")
    with_question = items.select(
        "item_id", text.alias("text"), coalesce(*prefixes, first_half).alias("question")
    )
    return with_question.selectExpr(
        "item_id", "question", "substr(text, length(question) + 1) as answer"
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Add `leaks` and `partial_matches` columns listing the `items` `(item_id, question, answer)` found in `text`.

    Matches are sorted by item id and hold the id, the retrieval score and the question and answer overlap ratios (null
    for a part with no words). If an item matches in several places, leaks take precedence over partial matches, and
    then the match with the most words is kept.

    Null texts, questions and answers are treated as empty. Items are deduplicated, and items with no words never match.
    All rows and columns are preserved, except that the two output columns are overwritten. Either input may be empty.
    """
    name = unique_column_name(docs, "found")

    def filter_matches(leaked: bool) -> Column:
        return transform(
            F.filter(name, lambda x: x["leaked"] == leaked),
            lambda x: x.dropFields("leaked"),
        )

    with_matches = _with_matches(docs, name, items, config)
    return with_matches.withColumns(
        {"leaks": filter_matches(True), "partial_matches": filter_matches(False)}
    ).drop(name)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Drop rows in which `find_leaks` detects a leak, preserving the schema. Partial matches do not drop a row."""
    name = unique_column_name(docs, "found")
    return (
        _with_matches(docs, name, items, config)
        .filter(~array_contains(col(name)["leaked"], True))
        .drop(name)
    )


def _with_matches(
    docs: DataFrame, name: str, items: DataFrame, config: MatchingConfig
) -> DataFrame:
    tokenize_udf = arrow_udf(
        lambda texts: to_list_column(*_words(texts)), "array<bigint>"
    )
    token_cols = [
        tokenize_udf(text_or_empty(part)).alias(part) for part in ("question", "answer")
    ]
    tokenized = items.select(col("item_id").cast("bigint"), *token_cols).distinct()
    concatenated = tokenized.selectExpr(
        "item_id", "concat(question, answer) as words", "size(question) as n_asking"
    )
    # Key items by a content hash, since ids may be null or duplicated.
    keyed = concatenated.withColumn("item", xxhash64("words", "n_asking", "item_id"))
    valid_items = materialize(keyed).filter(size("words") > 0)

    n_words = valid_items.agg(F.sum(size("words"))).first()[0]
    empty_matches = array().cast(_MATCHES_TYPE)
    if not n_words:
        return docs.withColumn(name, empty_matches)
    postings = _build_postings(valid_items, config)
    n_shards = -(-n_words // INDEX_WORDS)
    shard_filters = (
        pmod("item", lit(n_shards)) == shard_id for shard_id in range(n_shards)
    )
    searches = (
        _build_search_column(valid_items.filter(cond), postings.filter(cond), config)
        for cond in shard_filters
    )
    if n_shards == 1:
        return docs.withColumn(name, sort_array(next(searches)[0]))

    # Keep only one index shard in memory at a time. Each pass over the documents materializes only its matches.
    join_key = unique_column_name(docs, "digest")
    digest = sha2(text_or_empty(), 256)
    shard_matches = []
    for search_col, index_broadcast in searches:
        shard_matches.append(
            materialize(
                docs.select(digest.alias(join_key), explode(search_col).alias("leak"))
            )
        )
        index_broadcast.destroy()
    matches = (
        reduce(DataFrame.union, shard_matches)
        .groupBy(join_key)
        .agg(sort_array(collect_set("leak")).alias(name))
    )
    joined = lookup_join(
        docs.withColumn(join_key, digest), matches, join_key, rereadable=True
    )
    return joined.withColumn(name, coalesce(name, empty_matches)).drop(join_key)


def _build_postings(items: DataFrame, config: MatchingConfig) -> DataFrame:
    """Build `(item, entry, term, weight, common)` postings: BM25 weights over all items, summing to 1 per entry."""
    with_n_entries = items.withColumn("n", ceil(size("words") / config.entry_words))
    words = with_n_entries.selectExpr(
        "item", "n", "size(words) as n_words", "posexplode(words) as (at, term)"
    )
    term_counts = materialize(
        words.groupBy("item", expr("at * n div n_words").alias("entry"), "term").count()
    )
    n_entries, n_words = term_counts.agg(
        count_distinct("item", "entry"), F.sum("count")
    ).first()
    term_counts = lookup_join(
        term_counts,
        term_counts.groupBy("term").agg(F.count("*").alias("spread")),
        "term",
    )

    entry_window = Window.partitionBy("item", "entry")
    idf = log1p((n_entries - col("spread") + 0.5) / (col("spread") + 0.5))
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.sum("count").over(entry_window) * n_entries / n_words
    )
    scored = term_counts.withColumn(
        "bm25", idf * col("count") * (BM25_K1 + 1) / (col("count") + length_norm)
    )
    weighted = scored.withColumn(
        "weight", col("bm25") / F.sum("bm25").over(entry_window)
    )
    # Flag an entry's terms as common, in descending order of document frequency, while their cumulative weight
    # remains a small fraction of the score threshold.
    is_common = (
        F.sum("weight").over(entry_window.orderBy(desc("spread"), "term"))
        < 0.4 * config.min_score
    )
    return materialize(
        weighted.select("item", "entry", "term", "weight", is_common.alias("common"))
    )


def _build_search_column(
    items: DataFrame, postings: DataFrame, config: MatchingConfig
) -> tuple[Column, Broadcast]:
    """Build and broadcast one size-bounded index. Return a column of its matches in `text` and the broadcast."""
    items_table = (
        items.select("item", "item_id", "n_asking", "words").toArrow().sort_by("item")
    )
    postings_table = postings.toArrow()
    words, lengths = flatten_list_column(items_table["words"])
    entry_offsets = lengths_to_offsets(-(-lengths // config.entry_words))
    item_indices = np.searchsorted(
        items_table["item"].to_numpy(), postings_table["item"].to_numpy()
    )
    terms, entries, weights, is_common = (
        postings_table[name].to_numpy()
        for name in ("term", "entry", "weight", "common")
    )
    index_broadcast = items.sparkSession.sparkContext.broadcast(
        {
            "index": build_index(
                terms, entry_offsets[item_indices] + entries, weights, is_common
            ),
            "entry_items": np.repeat(
                np.arange(len(items_table)), np.diff(entry_offsets)
            ),
            "item_ids": items_table["item_id"].to_pylist(),
            "n_asking": items_table["n_asking"].to_numpy(),
            "words": words,
            "offsets": lengths_to_offsets(lengths),
        }
    )
    matches_type = arrow_type(_MATCHES_TYPE)

    @arrow_udf(_MATCHES_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = BlockMaxIndex(index_broadcast.value["index"])
        for texts in batches:
            results = [
                _find_matches(texts[part], index, index_broadcast.value, config)
                for part in slice_by_bytes(texts)
            ]
            yield pa.array(
                [matches for part in results for matches in part], matches_type
            )

    return search(text_or_empty()), index_broadcast


def _find_matches(
    texts: pa.Array, index: BlockMaxIndex, items: dict, config: MatchingConfig
) -> list[list[tuple]]:
    words, lengths = _words(texts)
    offsets = lengths_to_offsets(lengths)
    stride = config.passage_words - config.entry_words
    n_passages = np.maximum(-(-(lengths - config.entry_words) // stride), 1)
    doc_indices = np.repeat(np.arange(len(texts)), n_passages)
    starts = offsets[doc_indices] + concat_ranges(n_passages) * stride
    ends = np.minimum(starts + config.passage_words, offsets[doc_indices + 1])

    best_matches: list[dict] = [{} for _ in range(len(texts))]
    for passage, entry, score in index.search(words, starts, ends, config.min_score):
        doc = doc_indices[passage]
        item = items["entry_items"][entry]
        item_words = items["words"][
            items["offsets"][item] : items["offsets"][item + 1]
        ].tolist()
        margin = len(item_words) + config.run_words
        context = words[
            max(starts[passage] - margin, offsets[doc]) : min(
                ends[passage] + margin, offsets[doc + 1]
            )
        ]
        parts = (
            item_words[: items["n_asking"][item]],
            item_words[items["n_asking"][item] :],
        )
        n_matched = _count_overlaps(*parts, context.tolist(), config)
        overlaps = [
            count / len(part) if part else None for count, part in zip(n_matched, parts)
        ]
        is_match = [
            overlap >= config.min_overlap for overlap in overlaps if overlap is not None
        ]
        if any(is_match) and sum(n_matched) >= min(
            config.min_matched_words, len(item_words)
        ):
            match = (
                all(is_match),
                sum(n_matched),
                (items["item_ids"][item], round(score, 9), *overlaps, all(is_match)),
            )
            best_matches[doc][item] = max(best_matches[doc].get(item, match), match)
    return [
        [match for *_, match in doc_matches.values()] for doc_matches in best_matches
    ]


def _count_overlaps(
    question: list[int], answer: list[int], context: list[int], config: MatchingConfig
) -> list[int]:
    """Count the question words and answer words matched in `context`. Short items match in full or not at all."""
    if len(question) + len(answer) >= config.min_matched_words:
        return [
            _count_matched_words(part, context, config.run_words)
            for part in (question, answer)
        ]
    question_ends = (
        i + len(question)
        for i in range(len(context))
        if context[i : i + len(question)] == question
    )
    answer_starts = (
        end + gap for end in question_ends for gap in range(config.run_words + 1)
    )
    is_full_match = any(context[i : i + len(answer)] == answer for i in answer_starts)
    return [is_full_match * len(question), is_full_match * len(answer)]


def _count_matched_words(part: list[int], context: list[int], ngram_size: int) -> int:
    """Count the words of `part` covered by n-grams in `context`. Parts shorter than `ngram_size` must match in full."""
    n = min(ngram_size, len(part))
    context_ngrams = set(zip(*(context[offset:] for offset in range(n))))
    ngrams = zip(*(part[offset:] for offset in range(n)))
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in context_ngrams
            for offset in range(n)
        }
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return alphanumeric word hashes and per-text word counts. In scripts without spaces, each character is a word."""
    segmented = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    hashes, lengths = hash_words(
        normalize_case_and_symbols(segmented), ALPHANUMERIC_TABLE
    )
    return hashes.view(np.int64), lengths
