"""Corpus table readers and text helpers shared by the operators."""

import os
import string
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: one row per document, with its language label and length in code points."""
    return ensure_parallelism(
        spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark: one row per test item that must be excluded from training data."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(f"{data_dir}/benchmark.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Ensure a scan uses most cores. Only inputs with few files and few row groups are repartitioned."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= n_cores:
        return df
    # Files are split by byte range, but each row group is read by a single split, so some partitions may be empty.
    n_nonempty_partitions = df.select(spark_partition_id()).distinct().count()
    return df if 2 * n_nonempty_partitions > n_cores else df.repartition(n_cores)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged. ASCII-only text takes a fast path."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns: `doc_id` as a bigint and `text` as non-null, valid UTF-8."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL type string to the Arrow type that a UDF must return."""
    return to_arrow_type(DataType.fromDDL(ddl))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
