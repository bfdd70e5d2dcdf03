"""Small test corpora and shared assertions. All content is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.runtime.frames import create_local_table

_CLASHING_NAMES = "row count range seat change guess listed block shard size rank serial position hash a.b".split()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("ka lo mi nu pe ra si tu ve zo".split()[int(d)] for d in str(n))
        for n in word_ids
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "twice the SAME row with the same id"),
    (5, "twice the SAME row with the same id"),
    (6, "one id with two texts: the first"),
    (6, "and another text under that id"),
    (None, "a row that has no id at all"),
    (None, None),
    (-7, "Ünïcödé İstanbul 漢字かな 🙂 a b c \x00 ▁x <s> <|endoftext|> it's"),
    (1 << 62, "x" * 70_000),
    (9, generate_text(9, 60_000)),
    (10, "12 345 !?"),
]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text)` rows."""
    return create_local_table(spark, rows, "doc_id bigint, text string").repartition(3)


def corpus_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return corpus(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit("mine").alias(name) for name in _CLASHING_NAMES))


def edge_case_corpus(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(corpus(spark, EDGE_CASE_ROWS))


def assert_keeps_clashing_columns(
    df: DataFrame, replaced: tuple[str, ...] = ()
) -> None:
    columns = [f"`{name}`" for name in _CLASHING_NAMES if name not in replaced]
    assert {value for row in df.select(*columns).collect() for value in row} == {"mine"}


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
