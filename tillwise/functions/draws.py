"""Deterministic random values generated by hashing a seed and key columns.

Unlike `rand(seed)`, they do not depend on partitioning or row order, so task retries produce the same values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

DEFAULT_SEED = 42

_UNIFORM_STEPS = 1 << 52


def below(n: Column | int, seed: int, *keys: Column | str) -> Column:
    """Return a uniform random integer in [0, `n`)."""
    return pmod(xxhash64(lit(seed), *keys), n)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform random number in the open interval (0, 1)."""
    return (below(_UNIFORM_STEPS, seed, *keys) + 0.5) / _UNIFORM_STEPS


def sample_distinct_integers(
    n: int, sample_size: int, seed: int, *keys: Column | str
) -> Column:
    """Sample an array of `min(sample_size, n)` integers from [0, `n`) without replacement, in uniformly random order.

    Independent samples are drawn and deduplicated. Oversampling keeps the probability of too few distinct values
    below 10^-12; in that case the result is padded with the smallest unused integers. If `n` is not much larger than
    `sample_size`, the full range is shuffled instead.
    """

    def range_array(end: int) -> Column:
        return expr(f"slice(sequence(0L, {end}), 1, {end})")

    if n < 8 * sample_size:
        keyed = transform(
            range_array(n),
            lambda value: struct(uniform(seed, *keys, value), value.alias("value")),
        )
        return F.slice(sort_array(keyed)["value"], 1, sample_size)
    samples = transform(
        range_array(2 * sample_size + 20),
        lambda attempt: below(n, seed, *keys, attempt),
    )
    return F.slice(
        array_distinct(concat(samples, range_array(sample_size))), 1, sample_size
    )
