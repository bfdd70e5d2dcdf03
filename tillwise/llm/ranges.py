"""Column expression that finds a value's range among sorted splitters (range boundaries)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    from_json,
    lit,
    size,
    sort_array,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def range_index(value: Column, splitters: DataFrame) -> Column:
    """Count the distinct `splitters` less than or equal to `value` using binary search. A null value returns 0.

    `splitters` must have one column. It is embedded in the query plan as a literal, so the caller must bound its size.
    """
    sorted_splitters = sort_array(collect_list(splitters.columns[0]))
    bounds_json, count = (
        splitters.distinct()
        .agg(
            to_json(sorted_splitters, _LOSSLESS_TIMESTAMP_OPTIONS),
            size(sorted_splitters),
        )
        .first()
    )
    bounds = from_json(
        lit(bounds_json),
        ArrayType(splitters.schema[0].dataType),
        _LOSSLESS_TIMESTAMP_OPTIONS,
    )
    strides = lit([1 << bit for bit in range(count.bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            try_element_at(bounds, index + stride) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
