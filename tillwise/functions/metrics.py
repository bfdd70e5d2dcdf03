"""Column expressions that compute ranking metrics for a single recommendation list.

`items` holds the recommendations in rank order and may contain duplicates. `bought` holds the distinct purchased
items. A metric is null if its denominator is zero. The `legacy_` variants implement the non-standard definitions
used in older reports, so that new results can be compared with them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_intersect,
    array_max,
    array_min,
    array_position,
    arrays_overlap,
    greatest,
    least,
    lit,
    log,
    log2,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tillwise.functions.lists import cut

Items = Column | str

# Clip probabilities to this minimum so that a confident wrong prediction has a large but finite loss.
MIN_PROBABILITY = 1e-15


def hits(items: Items, bought: Items, k: int | None = None) -> Column:
    """Count the distinct purchased items in the top `k`."""
    return size(array_intersect(cut(items, k), bought))


def precision(items: Items, bought: Items, k: int | None = None) -> Column:
    """Compute precision@k: hits divided by the length of the truncated list, which may be less than `k`."""
    return try_divide(hits(items, bought, k), size(cut(items, k)))


def recall(items: Items, bought: Items, k: int | None = None) -> Column:
    """Compute recall@k: hits divided by the number of purchased items."""
    return try_divide(hits(items, bought, k), size(bought))


def hit_rate(items: Items, bought: Items, k: int | None = None) -> Column:
    """Return 1 if any of the top `k` items was purchased, otherwise 0."""
    return arrays_overlap(cut(items, k), bought).cast("int")


def average_precision(items: Items, bought: Items, k: int) -> Column:
    """Compute AP@k: the sum of the precision at each distinct hit, divided by `min(k, size(bought))`."""
    precisions = transform(
        _hit_positions(items, bought, k), lambda position, i: (i + 1) / position
    )
    return try_divide(_array_sum(precisions), size(cut(bought, k)))


def legacy_average_precision(items: Items, bought: Items, k: int) -> Column:
    """Sum the precision just before each hit and divide by the hits in the full list, including duplicates."""
    precisions = transform(
        F.slice(items, 2, k),
        lambda item, i: _binary_relevance(item, bought)
        * precision(F.slice(items, 1, i + 1), bought),
    )
    n_hits = _array_sum(transform(items, lambda item: _binary_relevance(item, bought)))
    return zeroifnull(try_divide(_array_sum(precisions), n_hits))


def reciprocal_rank(items: Items, bought: Items, k: int | None = None) -> Column:
    """Return the reciprocal rank of the first hit, or 0 if there are no hits."""
    return zeroifnull(1 / array_min(_hit_positions(items, bought, k)))


def legacy_reciprocal_rank(items: Items, bought: Items, k: int | None = None) -> Column:
    """Average the reciprocal of each recommended item's position in `bought`, scoring misses as 0."""
    reciprocal_ranks = transform(
        cut(items, k),
        lambda item: zeroifnull(try_divide(lit(1), array_position(bought, item))),
    )
    return try_divide(_array_sum(reciprocal_ranks), size(cut(items, k)))


def discount(position: Column) -> Column:
    """Return the DCG discount factor for a 1-based position."""
    return 1 / log2(position + 1)


def ideal_dcg(n_relevant: Column, k: int) -> Column:
    """Compute DCG@k with all relevant items ranked first. Return null if there are none."""
    positions = sequence(lit(1), least(n_relevant, lit(k)))
    return when(n_relevant > 0, _array_sum(transform(positions, discount)))


def ndcg(items: Items, bought: Items, k: int) -> Column:
    """Compute normalized discounted cumulative gain (NDCG@k), with a gain of 1 for each distinct hit."""
    return _array_sum(
        transform(_hit_positions(items, bought, k), discount)
    ) / ideal_dcg(size(bought), k)


def legacy_ndcg(items: Items, bought: Items, k: int) -> Column:
    """Compute NDCG with a discount of 1 at rank 1 and 1 / ln r at rank r > 1, normalized by a list of all hits."""

    def legacy_discount(i: Column) -> Column:
        return when(i == 0, 1.0).otherwise(1 / log(i + 1))

    gains = transform(
        cut(items, k),
        lambda item, i: _binary_relevance(item, bought) * legacy_discount(i),
    )
    ideal_gains = transform(cut(items, k), lambda _, i: legacy_discount(i))
    return try_divide(_array_sum(gains), _array_sum(ideal_gains))


def expected_reciprocal_rank(
    grades: Items, k: int, max_grade: Column | None = None
) -> Column:
    """Compute the expected reciprocal of the rank at which a user stops (ERR; Chapelle et al., 2009).

    The user stops at an item of relevance grade g with probability (2^g - 1) / 2^max_grade. `max_grade` defaults to
    the highest grade in the top `k`.
    """
    g_max = array_max(cut(grades, k)) if max_grade is None else max_grade
    # Compute the probability as a difference of powers that are at most 1, so that no grade can cause an overflow.
    stop_probs = transform(
        cut(grades, k),
        lambda grade, i: struct(
            (2 ** (grade - g_max) - 2**-g_max).alias("chance"),
            (i + 1).alias("position"),
        ),
    )
    return aggregate(
        reverse(stop_probs),
        lit(0.0),
        lambda acc, x: x.chance / x.position + (1 - x.chance) * acc,
    )


def log_loss(target: Column, probability: Column) -> Column:
    """Compute the binary log loss of a single prediction. `target` is 0 or 1."""
    likelihood = when(target == 1, probability).otherwise(1 - probability)
    return -log(greatest(likelihood, lit(MIN_PROBABILITY)))


def _binary_relevance(item: Column, bought: Items) -> Column:
    return array_contains(bought, item).cast("int")


def _hit_positions(items: Items, bought: Items, k: int | None) -> Column:
    """Return the 1-based position of each purchased item's first occurrence in the top `k`, in ascending order."""
    hit_items = array_intersect(cut(items, k), bought)
    return sort_array(transform(hit_items, lambda item: array_position(items, item)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
