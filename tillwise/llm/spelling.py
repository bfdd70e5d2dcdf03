"""Group spelling variants by finding words at edit distance 1 in a sorted permuterm index.

Each word gets a terminator and is rotated so that each character in turn comes last. Words that differ by one
substitution then have rotations that match except for that last character, and the word with the character deleted
has the shared prefix as one of its rotations. Sorting makes each prefix range contiguous, so a single scan finds every
word's neighbours without pairwise comparisons. A range has at most one row per character of the alphabet plus one, so
there are no hot keys. Only the first step reads the corpus; the rest operates on its vocabulary.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

from tillwise.llm.corpus import arrow_type, select_id_and_text, lower_ascii
from tillwise.llm.kernels import permuterm
from tillwise.runtime.joins import salted_join
from tillwise.runtime.ordering import with_exclusive_cumsum
from tillwise.runtime.scratch import Workspace, store
from tillwise.runtime.tasks import task_count

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"
_ROTATIONS_SCHEMA = "stem binary, skipped string, repeats boolean, rank bigint"
_BATCH_ROTATIONS = 50_000
_WORDS_PER_TASK = (10_000, 500_000)


def word_occurrences(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return `(doc_id, word)` for every match of `pattern` in each full text, with A-Z lowercased.

    Null or empty texts produce no rows, duplicate rows are not deduplicated, and other columns are dropped.
    """
    words = regexp_extract_all("text", lit(pattern), 0)
    # With a plain explode, Spark adds a non-empty filter that would run the regex twice per text.
    matches = (
        select_id_and_text(docs)
        .select("doc_id", explode_outer(words).alias("word"))
        .filter("word is not null")
    )
    return matches.withColumn("word", lower_ascii("word"))


def spelling_variants(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2
) -> DataFrame:
    """Return `(word, form, root, n, n_near, form_n)` for each distinct `word`, given one input row per occurrence.

    Only words with at least `min_length` code points and a count `n` >= `min_count` are included. `n_near` counts those
    that differ from the word by one inserted, deleted or substituted code point. The most frequent such neighbour (ties
    broken by code-point order) is the word's `form` if its count `form_n` is at least `ratio` times `n`; otherwise both
    are null. The chain of forms ends at the `root`, which identifies the variant group.

    Null words and other columns are ignored, word length is unlimited, and empty input produces empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "The ratio must be above 1, or two words could be each other's form."
        )
    counts = occurrences.groupBy(make_valid_utf8("word").alias("word")).agg(
        count("*").alias("n")
    )
    with Workspace(occurrences.sparkSession, "spelling") as workspace:
        counts = workspace.store(
            counts.filter((length("word") >= min_length) & (col("n") >= min_count))
        )
        # The frequency rank serves as the word id from here on; the lowest-ranked neighbour is the best candidate.
        words = workspace.store(
            with_exclusive_cumsum(counts, [], [desc("n"), "word"], lit(1), "rank")
        )
        # Each word expands to about twenty rotations, so partitioning by input size would give too few tasks.
        partitioned = words.repartition(
            task_count(words.sparkSession, words.count(), *_WORDS_PER_TASK), "rank"
        )
        neighbours = workspace.store(
            words.join(
                _find_neighbours(sorted_rotations(partitioned)).hint("merge"),
                "rank",
                "left",
            )
        )

        candidates = words.selectExpr(
            "rank as best", "word as form", "n as form_n"
        ).hint("merge")
        forms = salted_join(
            neighbours.filter("best is not null"), candidates, "best"
        ).filter(col("form_n") >= ratio * col("n"))
        forms = workspace.store(forms.select("word", "form", "form_n"))
        variants = neighbours.join(
            forms.join(_resolve_roots(forms, workspace).hint("merge"), "word").hint(
                "merge"
            ),
            "word",
            "left",
        )
        columns = [
            "word",
            "form",
            "coalesce(root, word) as root",
            "n",
            "zeroifnull(n_near) as n_near",
            "form_n",
        ]
        return store(variants.selectExpr(*columns), "spelling-variants")


def sorted_rotations(words: DataFrame) -> DataFrame:
    """Build the permuterm index `(stem, skipped, repeats, rank)` from distinct `(word, rank)` rows.

    The result is sorted by `stem` and `skipped`. Rotations are computed with column expressions; only words long
    enough to need hashed stems are processed in Python.
    """
    row_type = arrow_type(_ROTATIONS_SCHEMA)

    def rotate_long_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for entry in zip(batch["word"].to_pylist(), batch["rank"].to_pylist())
        )
        rows = (
            (*rotation, rank)
            for word, rank in entries
            for rotation in permuterm.generate_rotations(word)
        )
        while chunk := list(islice(rows, _BATCH_ROTATIONS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    is_short = length("word") < permuterm.BLOCK_CHARS
    exploded = words.filter(is_short).selectExpr(
        "word", "rank", "explode(sequence(0, 2 * length(word))) as turn"
    )
    short_rotations = exploded.selectExpr(
        "*", "int(turn div 2) as place", "turn % 2 as n_skipped"
    ).select(
        concat(
            expr("binary(substr(word, place + n_skipped + 1))"),
            lit(permuterm.TERMINATOR),
            expr("binary(left(word, place))"),
        ).alias("stem"),
        expr("substr(word, place + 1, n_skipped) as skipped"),
        expr(
            "place > 0 and substr(word, place, 1) = substr(word, place + 1, n_skipped) as repeats"
        ),
        "rank",
    )
    rotations = short_rotations.union(
        words.filter(~is_short)
        .select("word", "rank")
        .mapInArrow(rotate_long_words, _ROTATIONS_SCHEMA)
    )
    return rotations.repartitionByRange("stem").sortWithinPartitions("stem", "skipped")


def _find_neighbours(rotations: DataFrame) -> DataFrame:
    """Scan the prefix ranges and return `(rank, n_near, best)`. `best` is null unless a neighbour outranks the word.

    Within a range, words that skip a character are substitutions of one another, and the word that skips none is a
    deletion from each. Deleting any character of a repeated run gives the same word, so only the first is counted.
    """
    stem_window = Window.partitionBy("stem")
    range_stats = rotations.select(
        "*",
        count_if(expr("skipped != ''")).over(stem_window).alias("n_longer"),
        count_if(expr("skipped != '' and not repeats"))
        .over(stem_window)
        .alias("n_insertions"),
        count_if(expr("skipped = ''")).over(stem_window).alias("n_shorter"),
        F.min("rank").over(stem_window).alias("first"),
    )
    n_near = "if(skipped = '', n_insertions, n_longer - 1 + if(repeats, 0, n_shorter))"
    matches_by_rank = range_stats.filter("n_longer + n_shorter > 1").groupBy("rank")
    return matches_by_rank.agg(
        expr(f"sum({n_near}) as n_near"), expr("min(nullif(first, rank)) as best")
    )


def _resolve_roots(forms: DataFrame, workspace: Workspace) -> DataFrame:
    """Return `(word, root)` for each word that has a form, using pointer jumping.

    Counts grow by the ratio along a chain and each iteration halves the chain, so a ratio of 2 needs at most six
    iterations.
    """
    roots = forms.selectExpr("word", "form as root")
    while True:
        next_hops = roots.selectExpr("word as root", "root as further").hint("merge")
        joined = salted_join(roots.select("word", "root"), next_hops, "root")
        roots = workspace.store(
            joined.selectExpr(
                "word", "coalesce(further, root) as root", "further is null as settled"
            )
        )
        if roots.filter("not settled").isEmpty():
            return roots.drop("settled")
