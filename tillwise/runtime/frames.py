"""Helpers for creating small constant DataFrames and unioning labelled DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few constant rows. Reading it does not trigger a Spark job."""
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct)


def create_single_column_table(
    spark: SparkSession, values: Iterable, column_ddl: str
) -> DataFrame:
    """Create a single-column DataFrame, e.g. for the keys that a report must always include."""
    return create_local_table(spark, [(value,) for value in values], column_ddl)


def union_tables(tables: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending `label_col` with each one's key in `tables`."""
    labelled = [
        df.select(lit(label).alias(label_col), "*") for label, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled)
