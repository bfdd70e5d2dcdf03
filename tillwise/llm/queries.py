"""Predefined jobs that each apply one operator to all documents in a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, octet_length, size, zeroifnull

from tillwise.llm import (
    decontamination,
    language_id,
    language_model,
    packing,
    sharding,
    spelling,
    token_counts,
)
from tillwise.llm.collocations import mine_phrases, select_top_phrases
from tillwise.llm.corpus import read_benchmark, read_documents, resolve_tokenizer_path
from tillwise.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tillwise.llm.pseudonyms import derive_key_from_texts, pseudonymize
from tillwise.llm.secret_scan import scan_secrets
from tillwise.llm.token_files import write_token_files
from tillwise.runtime.scratch import Workspace, new_scratch_path

logger = logging.getLogger(__name__)

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
EXPORT_TOKENIZER = "word_bpe_49k.json"
EXPORT_END_ID = 2
N_SHARDS = 8
PHRASES_PER_LANGUAGE = 2000
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tillwise.pseudonyms.secret"


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability under trigram and unigram models trained on 80% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=5)
    with Workspace(spark, "language-model") as workspace:
        model = language_model.train(docs.filter(~held_out), workspace.new_path())
        scores = model.score(docs)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.trie.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        expr("pow(10, -score / n_tokens)").alias("perplexity"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at a similarity threshold of 0.85 and flag the document to keep in each group."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the spans of the replaced identifiers."""
    docs = read_documents(spark, data_dir)
    pseudonymized = pseudonymize(docs, resolve_pseudonym_key(docs))
    return pseudonymized.select(
        "doc_id",
        "text",
        size("pii_spans").cast("bigint").alias("n_replaced"),
        "pii_spans",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on the labels of 75% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = (
        language_id.train(docs.filter(~held_out))
        .identify(docs)
        .withColumn("held_out", held_out)
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "lang_score as score",
        "lang_rejected as rejected",
    )


def token_budgets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, whether it exceeds the context limit, and how many characters fit."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return token_counts.prefix_token_counts(
        read_documents(spark, data_dir), tokenizer_path
    ).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        token_counts.token_count().alias("n_tokens"),
        (token_counts.token_count() > TOKEN_LIMIT).alias("over_limit"),
        token_counts.max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of near-equal byte size, with a checksum of its text."""
    records = read_documents(spark, data_dir).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        sharding.content_key().alias("key"),
    )
    sharded = sharding.assign_shards(
        records, N_SHARDS, col("key"), col("doc_id"), col("size")
    )
    # Ranges are recomputed when the shard count changes, so there is no guaranteed assignment if a shard is added.
    return sharded.drop("key").withColumn("grown_shard", lit(None).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark contamination in each document: full matches (question and answer) and partial (only one)."""
    items = decontamination.split_items(read_benchmark(spark, data_dir))
    matches = decontamination.find_leaks(read_documents(spark, data_dir), items)
    summary_exprs = [
        "size(leaks) > 0 as contaminated",
        "bigint(size(leaks)) as n_items",
    ]
    return matches.selectExpr("doc_id", *summary_exprs, "leaks", "partial_matches")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every document chunk a position in a 2048-token training sequence."""
    chunks = chunk_with_checksums(read_documents(spark, data_dir), tokenizer_dir)
    return packing.pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word to a more common spelling at edit distance 1 and to the root of its variant group."""
    return spelling.spelling_variants(
        spelling.word_occurrences(read_documents(spark, data_dir))
    )


def exported_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as Parquet lists, and read back each document's offset, length and checksum."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(EXPORT_TOKENIZER, tokenizer_dir)
    files = write_token_files(
        read_documents(spark, data_dir), output_path, tokenizer_path, EXPORT_END_ID
    )
    return files.raw_rows().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 bigrams and trigrams per language, ranked by association score."""
    return select_top_phrases(
        mine_phrases(read_documents(spark, data_dir)), PHRASES_PER_LANGUAGE
    )


def chunk_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise and chunk `docs` for sequence packing, adding an `ids_crc32` checksum of each chunk's token ids."""
    chunks = packing.tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def resolve_pseudonym_key(docs: DataFrame) -> str:
    """Return the key from the session config. If it is unset, log a warning and derive one from the original texts."""
    key = docs.sparkSession.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set, so these pseudonyms match those of no other corpus.",
            PSEUDONYM_KEY_SETTING,
        )
    return key or derive_key_from_texts(docs)


def require_pseudonym_key(spark: SparkSession) -> None:
    """Exit if no key is configured, since the stored pseudonyms could not be matched or reversed later."""
    if not spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        raise SystemExit(f"Set {PSEUDONYM_KEY_SETTING} to the key of the pseudonyms.")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, where `of` is the number of folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
