"""Column expressions for ordered arrays of item ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
)


def empty_if_null(items: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(items, expr("cast(array() as array<bigint>)"))


def parse_items(text: Column | str) -> Column:
    """Parse item ids from a string, treating any non-digit as a delimiter. Null returns an empty array."""
    return empty_if_null(
        regexp_extract_all(text, lit("[0-9]+"), 0).cast("array<bigint>")
    )


def cut(items: Column | str, k: int | None) -> Column | str:
    """Return the first `k` elements, or the whole array if `k` is None."""
    if k is None:
        return items
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    return F.slice(items, 1, k)


def blend(
    first: Column | str, second: Column | str, keep_repeats: bool = False
) -> Column:
    """Concatenate two arrays. By default, deduplicate the result, keeping each item's first occurrence."""
    concatenated = concat(first, second)
    return concatenated if keep_repeats else array_distinct(concatenated)


def pad_items(
    items: Column | str,
    fallback_items: Column | str,
    k: int,
    keep_repeats: bool = False,
) -> Column:
    """Pad an array to `k` elements from the start of `fallback_items`. Longer arrays are not truncated."""
    padding = fallback_items if keep_repeats else array_except(fallback_items, items)
    return concat(items, F.slice(padding, 1, greatest(k - size(items), lit(0))))


def collect_ordered(*order_by: Column | str) -> Column:
    """Collect a group's `item_id`s into an array in ascending `order_by` order, breaking ties by smallest id."""
    return sort_array(collect_list(struct(*order_by, "item_id")))["item_id"]
