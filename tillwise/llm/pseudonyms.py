"""Keyed, format-preserving pseudonymisation of personal identifiers (PII).

Card numbers, IBANs, US social security numbers, phone numbers, IP addresses, dates and e-mail addresses are
validated and then permuted among the valid values of their format. The mapping is one-to-one and consistent across
documents, and needs no lookup table or shuffle. Names and street addresses have no fixed format and are not detected.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, sha2

from tillwise.llm.corpus import arrow_type, text_or_empty, unique_column_name
from tillwise.llm.kernels.feistel import Permutation
from tillwise.llm.kernels.identifiers import PREFILTER_PATTERN, replace_identifiers

_REPLACEMENT_TYPE = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace the identifiers in `text` and add `pii_spans` with their kind, start and end in the new text.

    Offsets are in code points, with exclusive ends. Values that fail validation, such as a card number with a wrong
    check digit, are left unchanged. Null texts and texts without identifiers are returned unchanged, with no spans.
    All rows and other columns are preserved, but an existing `pii_spans` column is overwritten. Empty input returns no
    rows. Anyone who has `key` can recover the original values with `depseudonymize`.
    """
    return _permute_identifiers(docs, key, backwards=False)


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Reverse `pseudonymize`. Date values are restored, but leading zeros and month abbreviations may differ."""
    return _permute_identifiers(docs, key, backwards=True)


def derive_key_from_texts(docs: DataFrame) -> str:
    """Derive a fallback key from an order-independent digest of all original texts.

    Computing the key requires every identifier in the corpus, so it is as hard to guess as all of them combined. Any
    change to the corpus changes the key, so pseudonyms cannot be linked across corpora.
    """
    sum_exprs = (
        f"sum(cast(conv(substr(digest, {start}, 16), 16, 10) as decimal(28)))"
        for start in (1, 17, 33, 49)
    )
    return ":".join(
        map(
            str,
            docs.select(sha2("text", 256).alias("digest"))
            .selectExpr(*sum_exprs)
            .first(),
        )
    )


def _permute_identifiers(docs: DataFrame, key: str, backwards: bool) -> DataFrame:
    if not key:
        raise ValueError("The key must not be empty.")
    permutation = Permutation(key.encode(), backwards)
    replacement_type = arrow_type(_REPLACEMENT_TYPE)

    @arrow_udf(_REPLACEMENT_TYPE)
    def replace_in_batch(texts: pa.Array) -> pa.Array:
        replacements = [(None, [])] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            text, spans = replace_identifiers(texts[i].as_py(), permutation)
            if spans:
                replacements[i] = text, spans
        return pa.array(replacements, replacement_type)

    result_col = unique_column_name(docs, "change")
    output_columns = {
        "text": coalesce(col(result_col)["text"], "text"),
        "pii_spans": col(result_col)["spans"],
    }
    return (
        docs.withColumn(result_col, replace_in_batch(text_or_empty()))
        .withColumns(output_columns)
        .drop(result_col)
    )
