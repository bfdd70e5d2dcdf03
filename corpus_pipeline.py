"""Clean raw documents and pack them into training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --conf spark.tillwise.pseudonyms.secret=<key>
        corpus_pipeline.py <data folder> <new result folder>

Each stage consumes the output of the previous one. All stages except the last preserve the input columns,
regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tillwise.llm import (
    decontamination,
    language_id,
    near_duplicates,
    packing,
    pseudonyms,
    queries,
)
from tillwise.llm.corpus import ensure_parallelism, read_benchmark, read_documents
from tillwise.runtime.scratch import Workspace, store
from tillwise.session import build_session

logger = logging.getLogger(__name__)

# Config key for the path of a model written by `LanguageModel.save`, for corpora without language labels.
LANGUAGE_MODEL_SETTING = "spark.tillwise.languages.model"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the saved language ID model or, if none is set, one trained on their labels.

    Null texts and texts without letters are dropped. A null label only excludes a row from training, and duplicate
    rows are kept or dropped together. With no saved model and no labels, log a warning and keep all texts with letters.
    """
    model_path = spark.conf.get(LANGUAGE_MODEL_SETTING, None)
    model = (
        language_id.LanguageModel.load(model_path)
        if model_path
        else language_id.train(docs)
    )
    if model.languages:
        return model.keep_identified(docs)
    logger.warning(
        "No text has a language label and %s is not set, so all languages stay.",
        LANGUAGE_MODEL_SETTING,
    )
    return docs.filter(col("text").rlike(r"\p{L}"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with null or blank text or a null ID are never grouped. Rows with the same ID and text are deduplicated.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain both the question and the answer of a benchmark item in `sf_dir`.

    Null and empty texts are kept, IDs are ignored, and duplicate rows are kept or dropped together. If the benchmark
    is empty, all rows are kept.
    """
    return decontamination.drop_contaminated(
        docs, decontamination.split_items(read_benchmark(spark, sf_dir))
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute `n_chars`, if present, for the modified texts.

    All rows are kept, including duplicates. Null texts and texts without PII are unchanged.
    """
    wrapped_df = docs.select("text", struct("*").alias("row"))
    pseudonymized_df = pseudonyms.pseudonymize(
        wrapped_df, queries.resolve_pseudonym_key(docs)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(size("pii_spans") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token IDs and assign each chunk a position in a training sequence.

    A null or empty text yields only the end token, and long texts span several chunks. Duplicate rows and null IDs
    are packed normally. Chunks of equal length are ordered by a hash of their IDs. Other columns are dropped.
    """
    return packing.pack(queries.chunk_with_checksums(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymize),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next.

    The first stage drops documents without letters, including null texts, and the second removes duplicate rows.
    An empty corpus produces an empty result.
    """
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark, "corpus-stages") as workspace:
        for _, stage in cleaning_stages:
            docs = ensure_parallelism(workspace.store(stage(spark, docs, sf_dir)))
        return store(final_stage(spark, docs, sf_dir), "packed-corpus")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("result", help="new Parquet folder for the packed pieces")
    args = parser.parse_args(argv)
    spark = build_session()
    queries.require_pseudonym_key(spark)
    run(spark, args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
