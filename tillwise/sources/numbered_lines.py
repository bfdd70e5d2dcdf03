"""Read text files of any size in parallel splits, with line numbers relative to the whole file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillwise.runtime.joins import lookup_join
from tillwise.runtime.ordering import with_exclusive_cumsum
from tillwise.runtime.scratch import Workspace, materialize

_BYTE_ORDER_MARK_BYTES = 3


def read_numbered_lines(
    spark: SparkSession, path: str, workspace: Workspace, skip: DataFrame | None = None
) -> DataFrame:
    """Return `(file_name, line_no, line)` for the files at `path`, excluding any whose `file_name` is in `skip`.

    Lines end in LF or CRLF and are numbered from 1. Files with the same name are deduplicated, keeping the first by
    path. The files are read once and staged in `workspace`. A line number is the position within the split plus the
    line count of the preceding splits, so only one count per split is shuffled and split boundaries do not matter.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start as split",
        "monotonically_increasing_id() as serial",
        "value as line",
    )
    if skip is not None:
        skipped_files = skip.selectExpr("file_name", "true as taken").distinct()
        lines = (
            lookup_join(lines, skipped_files, "file_name", rereadable=True)
            .filter("taken is null")
            .drop("taken")
        )
    lines = workspace.store(lines)

    splits = materialize(
        lines.groupBy("file_name", "file_path", "file_size", "split").agg(
            expr("count(*) as n_lines"),
            expr("min(serial) as first_serial"),
            expr("sum(octet_length(line) + 1) as n_bytes"),
        )
    )
    # Counting one newline per line exceeds the file size (excluding any BOM) only if there is no trailing newline.
    is_unterminated = f"sum(n_bytes) - file_size in (1, 1 - {_BYTE_ORDER_MARK_BYTES})"
    files = splits.groupBy("file_name", "file_path", "file_size").agg(
        expr(f"if({is_unterminated}, sum(n_lines), 0) as open")
    )
    files = (
        files.groupBy("file_name")
        .agg(expr("min(struct(file_path, open)) as first"))
        .select("first.*")
    )
    cumulative_counts = with_exclusive_cumsum(
        splits.join(files, "file_path"),
        ["file_path"],
        ["split"],
        col("n_lines"),
        "before",
    )
    offsets = cumulative_counts.selectExpr(
        "file_path", "split", "before + 1 - first_serial as shift", "open"
    )
    return lookup_join(
        lines, offsets, ["file_path", "split"], "inner", rereadable=True
    ).selectExpr(
        "file_name",
        "serial + shift as line_no",
        r"if(endswith(line, '\r') and serial + shift != open, left(line, length(line) - 1), line) as line",
    )
