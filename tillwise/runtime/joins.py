"""Many-to-one joins that tolerate hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from tillwise.runtime.scratch import materialize

BROADCAST_BYTES = 64 << 20
# Above the broadcast threshold, each hot key gets one salt bucket per this many rows.
SALT_ROWS = 1_000_000
# Only the most frequent keys are salted; any other key accounts for under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
# Expected number of sampled rows per salt bucket when detecting hot keys.
SAMPLED_SALT_ROWS = 200
# Per-row overhead of a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 64
# Keys per 64-bit Bloom filter word. Each key sets four bits, and each filter row holds several words.
KEYS_PER_WORD = 4
_ROW_WORDS = 16


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    rereadable: bool = False,
) -> DataFrame:
    """Join `facts` to the lookup `table`, which must be unique on `keys`. `how` is left or inner.

    The lookup table is materialized and its size measured. A small table is broadcast to avoid shuffling
    `facts`. Otherwise, hot keys are salted across several tasks. Salting reads `facts` twice, so it is
    materialized first unless `rereadable` indicates that recomputing it costs little more than a scan.
    """
    table = materialize(table)
    if fits_broadcast(table):
        return facts.join(broadcast(table), _normalize_keys(keys), how)
    return salted_join(facts if rereadable else materialize(facts), table, keys, how)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether `table` is small enough to broadcast, based on a full scan."""
    row_bytes = " + ".join(
        _size_in_bytes_sql(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return (
        table.selectExpr(
            f"zeroifnull(sum({row_bytes} + {_ROW_OVERHEAD_BYTES}))"
        ).first()[0]
        <= BROADCAST_BYTES
    )


def salted_join(
    facts: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run the salted shuffle variant of `lookup_join`, for a table known to be large. Reads `facts` twice."""
    keys = _normalize_keys(keys)
    hot_keys = _find_hot_keys(facts, keys)
    n_salts = coalesce("_salts", lit(1))
    # The row hash spreads a key concentrated in one partition, and the partition ID spreads identical rows.
    # Unlike a random salt, both are deterministic across task retries.
    hash_cols = [
        f"`{field.name}`"
        for field in facts.schema
        if isinstance(field.dataType, AtomicType)
    ]
    row_salt = (pmod(xxhash64(*hash_cols), n_salts) + spark_partition_id()) % n_salts
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted = (
        facts.join(broadcast(hot_keys), keys, "left")
        .withColumn("_salt", row_salt)
        .drop("_salts")
    )
    replicated = (
        table.join(broadcast(hot_keys), keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    facts: DataFrame, table: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Filter `facts`, without shuffling it, to rows whose keys may occur in the materialized `table`.

    Use before a selective join. The blocked Bloom filter (Putze, Sanders and Singler, 2007) keeps every match
    and a few false positives. Its size is capped at `BROADCAST_BYTES`, beyond which the false positive rate rises.
    If any key column is not an integer type, `facts` is returned unchanged.
    """
    keys = _normalize_keys(keys)
    if not all(
        isinstance(field.dataType, IntegralType)
        for side in (facts, table)
        for field in side[keys].schema
    ):
        return facts
    max_rows = BROADCAST_BYTES // (8 * _ROW_WORDS + _ROW_OVERHEAD_BYTES)
    n_rows = min(table.count() // (KEYS_PER_WORD * _ROW_WORDS), max_rows) + 1
    hash_expr = f"xxhash64({', '.join(f'bigint(`{key}`)' for key in keys)}) as _hash"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    index_exprs = (
        f"pmod(shiftright(_hash, 32), {n_rows}) as _row",
        f"int(shiftright(_hash, 24) & {_ROW_WORDS - 1}) as _word",
    )

    def with_bloom_columns(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", hash_expr).selectExpr(
            "*", *index_exprs, f"{bitmask_expr} as _bits"
        )

    words_sql = ", ".join(
        f"bit_or(if(_word = {word}, _bits, 0L))" for word in range(_ROW_WORDS)
    )
    bloom_filter = (
        with_bloom_columns(table[keys])
        .groupBy("_row")
        .agg(F.expr(f"array({words_sql}) as _words"))
    )
    filtered = (
        with_bloom_columns(facts)
        .join(broadcast(bloom_filter), "_row")
        .filter("_words[_word] & _bits = _bits")
    )
    return filtered.drop("_hash", "_row", "_word", "_bits", "_words")


def with_group_aggregates(
    facts: DataFrame, keys: str | Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to every row. Keys must not be null. Reads `facts` several times.

    When most keys are rare, a window takes one shuffle instead of the three needed to aggregate and join back.
    Hot keys bypass the window: they are aggregated separately and the small result is broadcast.
    """
    keys = _normalize_keys(keys)
    hot_keys = broadcast(_find_hot_keys(facts, keys).select(*keys))
    window_aggs = {
        name: agg.over(Window.partitionBy(*keys)) for name, agg in aggregates.items()
    }
    hot_aggs = (
        facts.join(hot_keys, keys)
        .groupBy(*keys)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    return (
        facts.join(hot_keys, keys, "left_anti")
        .withColumns(window_aggs)
        .unionByName(facts.join(broadcast(hot_aggs), keys))
    )


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return keys estimated to exceed `SALT_ROWS` rows, with their `_salts` count. Sampling only affects balance."""
    fraction = min(1.0, SAMPLED_SALT_ROWS / SALT_ROWS)
    key_counts = facts.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys = key_counts.filter(f"count > {fraction * SALT_ROWS}").orderBy(
        desc("count"), *keys
    )
    n_salts = ceil(col("count") / (fraction * SALT_ROWS))
    return materialize(
        hot_keys.limit(MAX_HOT_KEYS).select(*keys, n_salts.alias("_salts"))
    )


def _normalize_keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _size_in_bytes_sql(expr: str, kind: DataType) -> str:
    """Return SQL that estimates the size of `expr` in a broadcast row, in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"8L + zeroifnull(octet_length({expr}))"
    if isinstance(kind, ArrayType):
        element_size = _size_in_bytes_sql("element", kind.elementType)
        return f"16L + zeroifnull(aggregate({expr}, 0L, (total, element) -> total + {element_size}))"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_in_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in kind
                ),
            ]
        )
    return "8L"
