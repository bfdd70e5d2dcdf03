"""Collocation mining with relational operations, based on SETM (Houtsma and Swami, 1995).

For each n-gram length, candidate occurrences are materialized as a relation sorted by segment and position. They are
grouped and counted, and a semi-join keeps the occurrences of frequent groups. A self merge join on adjacent positions
then produces the relation for the next length. Phrases are compared as text, never by hash, so counts are exact.

Relations are stored in blocks of whole documents, one row of arrays per block, so merge joins are local to a block.
For counting, a block sends each distinct group to that group's shard only once, even for hot keys, and the shard
returns the frequent groups for the semi-join. No data is collected to the driver, and broadcast sizes are bounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, make_valid_utf8

from tillwise.llm.corpus import text_or_empty
from tillwise.llm.kernels.occurrences import (
    OCCURRENCES_SCHEMA,
    GROUP_COUNTS_SCHEMA,
    Occurrences,
    aggregate_group_counts,
)
from tillwise.llm.kernels.text import split_batches
from tillwise.runtime.joins import lookup_join, salted_join
from tillwise.runtime.ordering import with_exclusive_cumsum
from tillwise.runtime.scratch import Workspace, store
from tillwise.runtime.tasks import by_task, task_count

UNDETERMINED_LANGUAGE = "und"
BLOCK_TEXT_BYTES = 4 << 20
# The maximum number of occurrences counted per shard, and the minimum that justifies a separate shard.
MAX_SHARD_OCCURRENCES = 1_000_000
MIN_SHARD_OCCURRENCES = 50_000
# Used to estimate the word count from the text size before tokenization. Only affects task sizing.
BYTES_PER_WORD = 8
# A unigram block id holds the partition id in its upper 32 bits and the batch index in its lower 32 bits.
_MAKER = "(block >> 32)"
_TURN = "(block & 4294967295)"


@dataclass(frozen=True)
class MiningConfig:
    """Phrase mining settings. Text is split into segments on the ASCII `breaks`, then into words on `blanks`.

    A phrase is 2 to `max_words` consecutive words in one segment. It is a candidate if it occurs at least `min_count`
    times, and is marked `absorbed` if a longer candidate containing it has at least `absorbing_percent` of its count.
    """

    max_words: int = 3
    min_count: int = 10
    absorbing_percent: int = 50
    breaks: str = ".,;:!?\n\v\f\r"
    blanks: str = " \t"

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("Phrases have at least two words and occur at least once.")
        if " " not in self.blanks or not (self.breaks + self.blanks).isascii():
            raise ValueError(
                "Breaks and blanks must be ASCII, and the space is a blank."
            )


def mine_phrases(docs: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Return `(lang, phrase, n_words, a, l, r, n, score, absorbed)` per candidate and `lang`, with A-Z lowercased.

    `a` is the phrase count, including overlaps, and `n` is the language's total word count. For a split of the phrase
    in two, `l` and `r` are the counts of the left and right parts, and `score` is exactly floor(10^6 a^2 / (l r)).
    The lowest-scoring split is used, with ties broken by the earliest position.

    A null `lang` is treated as "und" and null text as empty. Text is not truncated, rows are not deduplicated, ids and
    other columns are ignored, and empty input produces no rows. `docs` is scanned twice.
    """
    with Workspace(docs.sparkSession, "occurrences") as workspace:
        levels = [
            _Level.counted(
                workspace.store(_words(docs, config)), config.min_count, workspace
            )
        ]
        while len(levels) < config.max_words:
            relation = workspace.store(levels[-1].extended())
            workspace.discard(levels[-1].relation)
            levels.append(_Level.counted(relation, config.min_count, workspace))

        word_totals = (
            levels[0]
            .counts.filter("phrase is null")
            .groupBy("lang")
            .agg(F.sum("a").alias("n"))
        )
        frequent_ngrams = reduce(
            DataFrame.union, [level.counts for level in levels]
        ).filter("phrase is not null")
        scored = lookup_join(
            _score_phrases(frequent_ngrams, config), word_totals, "lang"
        )
        return store(
            scored.select(
                "lang", "phrase", "n_words", "a", "l", "r", "n", "score", "absorbed"
            ),
            "phrases",
        )


def select_top_phrases(phrases: DataFrame, n_best: int) -> DataFrame:
    """Return the top `n_best` rows of `mine_phrases` per language with a 1-based `rank`, excluding `absorbed` rows.

    Rows are ordered by score descending, then count descending, then the phrase's UTF-8 bytes.
    """
    order_by = [desc("score"), desc("a"), "phrase"]
    ranked = with_exclusive_cumsum(
        phrases.filter("not absorbed"), ["lang"], order_by, lit(1), "before"
    )
    top_phrases = ranked.filter(col("before") < n_best)
    return top_phrases.selectExpr(
        "lang", "before + 1 as rank", "phrase", "a", "l", "r", "n", "score"
    )


@dataclass(frozen=True)
class _Level:
    """Materialized occurrences (`relation`) and per-shard aggregation results (`verdicts`) for one n-gram length."""

    relation: DataFrame
    verdicts: DataFrame

    @classmethod
    def counted(
        cls, relation: DataFrame, min_count: int, workspace: Workspace
    ) -> "_Level":
        n_shards = relation.selectExpr("zeroifnull(max(shard)) + 1").first()[0]
        shards = by_task(
            relation.filter("shard is not null").drop("gaps", "slots"),
            "shard",
            n_shards,
        )
        group_counts = shards.applyInArrow(
            lambda shard: aggregate_group_counts(shard, min_count), GROUP_COUNTS_SCHEMA
        )
        return cls(relation, workspace.store(group_counts))

    @property
    def counts(self) -> DataFrame:
        """`(lang, phrase, a)` for each frequent group. Rows with a null phrase hold partial totals per language."""
        return self.verdicts.filter("a is not null").select("lang", "phrase", "a")

    def extended(self) -> DataFrame:
        """Build the occurrence relation for (n + 1)-grams, each of which starts with a frequent n-gram."""
        n_frequent = (
            self.counts.filter("phrase is not null")
            .selectExpr("zeroifnull(sum(a))")
            .first()[0]
        )
        n_shards = _shard_count(self.relation, n_frequent)

        def extend_block(
            key: tuple[pa.Scalar], block: pa.Table, frequent_groups: pa.Table
        ) -> pa.Table:
            return (
                Occurrences.of_frequent(block, frequent_groups)
                .extended()
                .packed(key[0].as_py(), n_shards)
            )

        blocks = self.relation.filter("shard is null").select("block", "gaps", "slots")
        frequent = self.verdicts.filter("block is not null").select(
            "block", "slots", "groups"
        )
        # Renumber by batch index, then partition, so each block gets its own task unless partitions are heavily skewed.
        extent_exprs = (
            f"zeroifnull(max({id_part})) + 1" for id_part in (_MAKER, _TURN)
        )
        n_blocks, n_partitions, n_batches = blocks.selectExpr(
            "count(*)", *extent_exprs
        ).first()
        block_id = expr(f"int({_TURN} * {n_partitions} + {_MAKER})")
        n_tasks = max(min(n_partitions * n_batches, 2 * n_blocks), 2)
        blocks, frequent = (
            by_task(df.withColumn("block", block_id), "block", n_tasks)
            for df in (blocks, frequent)
        )
        return blocks.cogroup(frequent).applyInArrow(extend_block, OCCURRENCES_SCHEMA)


def _words(docs: DataFrame, config: MiningConfig) -> DataFrame:
    """Build the occurrence relation for all unigrams."""
    n_bytes = docs.selectExpr("zeroifnull(sum(octet_length(text)))").first()[0]
    n_shards = _shard_count(docs, n_bytes // BYTES_PER_WORD)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            split_batches(batches, BLOCK_TEXT_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            words = Occurrences.of_words(
                batch["lang"], batch["text"], config.breaks, config.blanks
            )
            yield from words.packed(block_id, n_shards).to_batches()

    lang = coalesce(make_valid_utf8("lang"), lit(UNDETERMINED_LANGUAGE))
    return docs.select(lang.alias("lang"), text_or_empty().alias("text")).mapInArrow(
        tokenize, OCCURRENCES_SCHEMA
    )


def _shard_count(source: DataFrame, n_occurrences: int) -> int:
    return task_count(
        source.sparkSession, n_occurrences, MIN_SHARD_OCCURRENCES, MAX_SHARD_OCCURRENCES
    )


def _score_phrases(frequent_ngrams: DataFrame, config: MiningConfig) -> DataFrame:
    """Score the phrases in `frequent_ngrams` `(lang, phrase, a)`, which must also contain all their subphrases."""
    phrases = frequent_ngrams.withColumn(
        "n_words", expr("size(split(phrase, ' '))")
    ).filter("n_words > 1")
    splits = phrases.selectExpr("*", "explode(sequence(1, n_words - 1)) as k")
    parts_expr = "array(substring_index(phrase, ' ', k), substring_index(phrase, ' ', k - n_words))"
    parts = splits.selectExpr("*", f"posexplode({parts_expr}) as (side, part)")
    part_counts = frequent_ngrams.selectExpr("lang", "phrase as part", "a as f").hint(
        "merge"
    )

    a, left, right = (
        f"cast({count} as decimal(19, 0))"
        for count in ("a", "sides[2 * k - 2].f", "sides[2 * k - 1].f")
    )
    split_expr = f"struct(1000000 * {a} * {a} div ({left} * {right}) as score, k, bigint({left}) as l, bigint({right}) as r)"
    min_scores = (
        salted_join(parts, part_counts, ["lang", "part"], "inner")
        .groupBy("lang", "phrase", "n_words", "a")
        .agg(expr("sort_array(collect_list(struct(k, side, f))) as sides"))
        .withColumn(
            "cut",
            expr(f"array_min(transform(sequence(1, n_words - 1), k -> {split_expr}))"),
        )
    )
    # A phrase is never more frequent than its subphrases, so only superphrases one word longer need to be checked.
    subphrases = parts.filter("n_words > 2 and k = if(side = 0, n_words - 1, 1)")
    superphrase_counts = (
        subphrases.groupBy("lang", col("part").alias("phrase"))
        .agg(F.max("a").alias("most"))
        .hint("merge")
    )
    absorbed_expr = (
        f"coalesce(100 * most >= {config.absorbing_percent} * a, false) as absorbed"
    )
    joined = min_scores.join(superphrase_counts, ["lang", "phrase"], "left")
    return joined.selectExpr(
        "lang", "phrase", "n_words", "a", "cut.l", "cut.r", "cut.score", absorbed_expr
    )
