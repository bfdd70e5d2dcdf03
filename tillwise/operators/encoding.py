"""Encode ids and categorical attributes as contiguous integer indices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import IntegralType

from tillwise.runtime.joins import lookup_join
from tillwise.runtime.ordering import with_exclusive_cumsum


def index_ids(df: DataFrame, key: str) -> DataFrame:
    """Return `(key, idx)`, assigning contiguous zero-based indices to the distinct ids in ascending order."""
    return with_exclusive_cumsum(df.select(key).distinct(), [], [key], lit(1), "idx")


def align_attributes(ids: DataFrame, attributes: DataFrame, key: str) -> DataFrame:
    """Left join the distinct ids to their attributes, cast to strings. Nulls and missing rows become empty strings."""
    string_exprs = [
        f"coalesce(string(`{name}`), '') as `{name}`"
        for name in _attribute_columns(attributes, key)
    ]
    return (
        ids.select(key)
        .distinct()
        .join(attributes, key, "left")
        .selectExpr(key, *string_exprs)
    )


def unpivot_attributes(attributes: DataFrame, key: str) -> DataFrame:
    """Unpivot the non-key columns to `(id, position, attribute, value)`, casting values to strings."""
    structs = [
        f"struct('{name}' as attribute, string(`{name}`) as value)"
        for name in _attribute_columns(attributes, key)
    ]
    exploded = attributes.selectExpr(
        f"{key} as id", f"posexplode(array({', '.join(structs)})) as (position, cell)"
    )
    return exploded.select("id", "position", "cell.*")


def one_hot_encode(ids: DataFrame, attributes: DataFrame, key: str) -> DataFrame:
    """Return the nonzero entries of a sparse one-hot encoding as `(id, attribute, value, feature_index)`.

    Features are indexed from 0 by attribute, then by string value. Missing values are encoded as a regular category.
    """
    unpivoted = unpivot_attributes(align_attributes(ids, attributes, key), key)
    join_keys = ["position", "value"]
    features = with_exclusive_cumsum(
        unpivoted.select(*join_keys).distinct(), [], join_keys, lit(1), "index"
    )
    return lookup_join(unpivoted, features, join_keys).selectExpr(
        "id", "attribute", "value", "int(index) as feature_index"
    )


def ordinal_encode(ids: DataFrame, attributes: DataFrame, key: str) -> DataFrame:
    """Return `(key, codes)` per distinct id, with one code per attribute. Nulls and missing rows are encoded as 0.

    Values observed for these ids are indexed from 1, with integers sorted numerically and strings by code point.
    """
    columns = _attribute_columns(attributes, key)
    unpivoted = unpivot_attributes(
        ids.select(key).distinct().join(attributes, key, "left"), key
    )
    integer_columns = [
        name
        for name in columns
        if isinstance(attributes.schema[name].dataType, IntegralType)
    ]
    int_value = when(
        col("attribute").isin(integer_columns), expr("try_cast(value as bigint)")
    )
    categories = (
        unpivoted.filter("value is not null")
        .select("position", int_value.alias("number"), "value")
        .distinct()
    )
    indexed_categories = with_exclusive_cumsum(
        categories, ["position"], ["number", "value"], lit(1), "before"
    )
    code_exprs = [
        f"int(zeroifnull(max(if(position = {i}, before + 1, null))))"
        for i in range(len(columns))
    ]
    return (
        lookup_join(unpivoted, indexed_categories.drop("number"), ["position", "value"])
        .groupBy(col("id").alias(key))
        .agg(expr(f"array({', '.join(code_exprs)}) as codes"))
    )


def _attribute_columns(attributes: DataFrame, key: str) -> Sequence[str]:
    return [name for name in attributes.columns if name != key]
