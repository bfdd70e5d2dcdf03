"""Detect credentials in code, configuration and prose based on the names they are assigned to."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillwise.llm.corpus import arrow_type, text_or_empty
from tillwise.llm.kernels.secret_rules import HINT, find_secrets

_FINDINGS_TYPE = (
    "array<struct<kind: string, start: int, end: int, name: string, score: double>>"
)


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Scan `text` and add a `secrets` array of `(kind, start, end, name, score)` findings, sorted by start offset.

    Each literal is scored by the sensitivity of the `name` it flows into and by how closely that name's value resembles
    a secret. Literals scoring at least `min_score` are reported with kind "literal" if assigned directly, or "constant"
    if propagated through other variables, concatenation or interpolation. The kinds "assign", "access" and "hex" come
    from pattern matching alone, may overlap, and have a name and score only when the lexer also detects them.

    An "assign" span runs from the trigger keyword to the end of the value. Other spans cover only the value, without
    its name or quotes. Offsets are in code points, with exclusive ends. Null or empty texts have no findings. All rows
    and other columns are preserved, but an existing `secrets` column is overwritten. Empty input returns no rows. No
    shuffle is needed.
    """
    findings_type = arrow_type(_FINDINGS_TYPE)

    @arrow_udf(_FINDINGS_TYPE)
    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        for i in pc.indices_nonzero(pc.match_substring_regex(texts, HINT)).to_pylist():
            findings[i] = [
                tuple(finding) for finding in find_secrets(texts[i].as_py(), min_score)
            ]
        return pa.array(findings, findings_type)

    return docs.withColumn("secrets", scan_batch(text_or_empty()))
