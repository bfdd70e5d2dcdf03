"""Store token ids as Parquet list columns, laid out for random access by document or token range.

Each row is a document: its `ids`, and its `start` and `end` offsets in the global token stream. Rows are sorted by
`doc_id` within and across files, so row group statistics and page indexes prune a lookup by id or token offset to a
few pages. Lengths and offsets are separate columns and can be read without scanning any tokens.

A folder contains the data files in `tokens` and, once all are written, a `manifest`. Spark's Parquet writer and reader
process lists one element at a time, so tasks use PyArrow for writes and bulk reads. The folder must therefore be
accessible to the executors through PyArrow.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tillwise.llm.corpus import arrow_type, select_id_and_text
from tillwise.llm.kernels.array_files import resolve_filesystem
from tillwise.llm.kernels.segments import cache_per_worker
from tillwise.llm.kernels.text import (
    binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
    split_batches,
)
from tillwise.llm.kernels.word_bpe import WordEncoder
from tillwise.llm.ranges import range_index
from tillwise.runtime.arrays import to_list_column, slice_by_weight, flatten_list_column
from tillwise.runtime.ordering import with_exclusive_cumsum
from tillwise.runtime.scratch import Workspace, materialize
from tillwise.runtime.tasks import by_task, task_count

TOKENS_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, n_tokens bigint, ids array<int>"
)
MANIFEST_SCHEMA = "file int, n_documents bigint, first_id bigint, last_id bigint, start bigint, end bigint"
_RAW_TOKENS_SCHEMA = TOKENS_SCHEMA.replace("array<int>", "binary")
_BATCH_BYTES = 4 << 20
MIN_FILE_TOKENS = 1 << 19
# File boundaries are embedded in the query plan as a literal. A corpus that would exceed this limit gets larger files.
MAX_FILES = 1 << 18


@dataclass(frozen=True)
class FileLayout:
    """Parquet file, row group and page sizes, and the token id encoding (`dictionary` or `delta`).

    Dictionary encoding suits text, where ids repeat; delta encoding suits mostly increasing ids. A page is the smallest
    unit a selective read decodes. Documents are never split, so a long one produces a larger page, row group or file.
    """

    encoding: str = "dictionary"
    file_tokens: int = 1 << 24
    row_group_tokens: int = 1 << 20
    page_bytes: int = 64 << 10
    page_rows: int = 64
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding is dictionary or delta, not {self.encoding!r}."
            )

    @property
    def writer_options(self) -> dict:
        dictionary_columns = (
            ["ids.list.element"] if self.encoding == "dictionary" else []
        )
        delta_columns = {
            "doc_id",
            "start",
            "end",
            "n_tokens",
            "ids.list.element",
        }.difference(dictionary_columns)
        return {
            "compression": self.compression,
            "use_dictionary": dictionary_columns,
            "column_encoding": dict.fromkeys(delta_columns, "DELTA_BINARY_PACKED"),
            "data_page_size": self.page_bytes,
            "max_rows_per_page": self.page_rows,
            "write_page_index": True,
            "sorting_columns": [
                pq.SortingColumn(0, nulls_first=True),
                pq.SortingColumn(1),
            ],
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder written by `write_token_files`."""

    spark: SparkSession
    folder: str

    def rows(self) -> DataFrame:
        """Return all documents, with schema `TOKENS_SCHEMA`."""
        return self.spark.read.schema(TOKENS_SCHEMA).parquet(f"{self.folder}/tokens")

    def manifest(self) -> DataFrame:
        """Return one summary row per file, with schema `MANIFEST_SCHEMA`."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def raw_rows(self) -> DataFrame:
        """Return `rows` with `ids` as little-endian uint32 bytes for data loaders. This is the fastest full scan."""
        folder = self.folder
        files = self.manifest().select("file")

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_index in (
                file_index
                for batch in batches
                for file_index in batch["file"].to_pylist()
            ):
                filesystem, path = resolve_filesystem(
                    _token_file_path(folder, file_index)
                )
                with pq.ParquetFile(path, filesystem=filesystem) as file:
                    for row_group in range(file.num_row_groups):
                        rows = file.read_row_group(row_group, use_threads=False)
                        ids, lengths = flatten_list_column(rows["ids"])
                        raw_ids = binary_column(
                            ids.view("<u4"), lengths_to_offsets(lengths)
                        )
                        yield from rows.drop_columns("ids").append_column(
                            "ids", raw_ids
                        ).to_batches()

        return files.repartitionById(max(files.count(), 1), "file").mapInArrow(
            read_files, _RAW_TOKENS_SCHEMA
        )

    def metadata(self) -> DataFrame:
        """Return each document's offsets and length without reading its tokens."""
        return self.rows().drop("ids")

    def documents(self, first_id: int, last_id: int) -> DataFrame:
        """Return the rows with `doc_id` between `first_id` and `last_id`, inclusive."""
        return self.rows().filter(col("doc_id").between(first_id, last_id))

    def span(self, start: int, end: int) -> DataFrame:
        """Return the rows that overlap the token range `[start, end)`, clipped to that range."""
        overlapping = self.rows().filter(
            (col("end") > start) & (col("start") < end) & lit(start < end)
        )
        clip_start = greatest("start", lit(start))
        clip_end = least("end", lit(end))
        ids = F.slice(
            "ids",
            (clip_start - col("start") + 1).cast("int"),
            (clip_end - clip_start).cast("int"),
        )
        return overlapping.withColumns(
            {
                "start": clip_start,
                "end": clip_end,
                "n_tokens": clip_end - clip_start,
                "ids": ids,
            }
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    layout: FileLayout = FileLayout(),
) -> TokenFiles:
    """Tokenize each full text with a `tokenizers` file, append `eos_id`, and write the ids to a new `folder`.

    Texts are tokenized once, in their input partitions. File boundaries are computed from the lengths alone, so files
    have roughly equal token counts regardless of the id distribution. The tokens are then shuffled once.

    A null or empty text is encoded as just `eos_id`. Null document ids sort first. Rows with duplicate ids are all kept,
    ordered by a hash of their tokens, and may span several files. Other columns are dropped, and empty input produces
    a folder with no rows.
    """
    spark, (filesystem, path) = docs.sparkSession, resolve_filesystem(folder)
    if filesystem.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    max_token_id = max(
        eos_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    if eos_id < 0 or max_token_id >= 1 << 31:
        raise ValueError("Token ids must lie between 0 and 2^31 - 1.")
    shuffle_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    filesystem.create_dir(f"{path}/tokens")

    with Workspace(spark, "token-ids") as workspace:
        encoded = _encode_documents(docs, tokenizer_path, eos_id, shuffle_dtype)
        sort_key = struct(
            "doc_id",
            xxhash64("ids").alias("hash"),
            monotonically_increasing_id().alias("serial"),
        )
        encoded = workspace.store(
            encoded.select(sort_key.alias("place"), "n_tokens", "ids")
        )
        boundaries = _compute_file_boundaries(encoded.drop("ids"), layout)
        file_index = range_index(col("place"), boundaries.select("place")) - 1
        file_offsets, rows = (
            df.withColumn("file", file_index) for df in (boundaries, encoded)
        )
        n_files = max(boundaries.count(), 2)
        by_file = by_task(file_offsets, "file", n_files).cogroup(
            by_task(rows, "file", n_files)
        )
        by_file.applyInArrow(
            _make_file_writer(folder, layout, shuffle_dtype), MANIFEST_SCHEMA
        ).write.parquet(f"{folder}/manifest")
    return TokenFiles(spark, folder)


def _encode_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, dtype: np.dtype
) -> DataFrame:
    get_encoder = cache_per_worker(docs.sparkSession, tokenizer_path, WordEncoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(dtype)
            lengths = np.diff(offsets) + 1
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "ids": binary_column(ids_with_eos, lengths_to_offsets(lengths)),
            }
            yield pa.record_batch(columns)

    return select_id_and_text(docs).mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, ids binary"
    )


def _compute_file_boundaries(lengths: DataFrame, layout: FileLayout) -> DataFrame:
    """Return each file's first sort key (`place`) and starting token offset (`base`), for at most `MAX_FILES` files."""
    n_tokens = lengths.selectExpr("coalesce(sum(n_tokens), 1)").first()[0]
    n_files = min(
        task_count(lengths.sparkSession, n_tokens, MIN_FILE_TOKENS, layout.file_tokens),
        MAX_FILES,
    )
    with_offsets = with_exclusive_cumsum(
        lengths, [], ["place"], col("n_tokens"), "start"
    )
    by_file = with_offsets.groupBy(expr(f"start div {math.ceil(n_tokens / n_files)}"))
    return materialize(
        by_file.agg(F.min("place").alias("place"), F.min("start").alias("base")).select(
            "place", "base"
        )
    )


def _token_file_path(folder: str, file_index: int) -> str:
    return f"{folder}/tokens/part-{file_index:06d}.parquet"


def _make_file_writer(
    folder: str, layout: FileLayout, dtype: np.dtype
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a writer that renames a hidden temp file into place, so failed or retried tasks expose no partial files."""
    schema = pa.schema(arrow_type(TOKENS_SCHEMA))
    entry_type = arrow_type(MANIFEST_SCHEMA)

    def write_file(boundary: pa.Table, rows: pa.Table) -> pa.Table:
        file_index = boundary["file"][0].as_py()
        base_offset = boundary["base"][0].as_py()
        sort_keys = [
            (f"place.{name}", "ascending") for name in ("doc_id", "hash", "serial")
        ]
        rows = rows.flatten().sort_by(sort_keys, null_placement="at_start")
        doc_ids = rows["place.doc_id"]
        lengths = rows["n_tokens"].to_numpy()
        offsets, (filesystem, path) = base_offset + lengths_to_offsets(
            lengths
        ), resolve_filesystem(_token_file_path(folder, file_index))

        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        with pq.ParquetWriter(
            temp_path, schema, filesystem=filesystem, **layout.writer_options
        ) as writer:
            for chunk in slice_by_weight(lengths, layout.row_group_tokens):
                ids = to_list_column(
                    get_bytes_and_offsets(rows["ids"][chunk])[0]
                    .view(dtype)
                    .astype(np.int32),
                    lengths[chunk],
                )
                columns = [
                    doc_ids[chunk],
                    offsets[:-1][chunk],
                    offsets[1:][chunk],
                    lengths[chunk],
                    ids,
                ]
                writer.write_table(
                    pa.table(columns, schema=schema), row_group_size=len(ids)
                )
        filesystem.move(temp_path, path)
        entry = (
            file_index,
            len(rows),
            doc_ids[0].as_py(),
            doc_ids[-1].as_py(),
            base_offset,
            int(offsets[-1]),
        )
        return pa.Table.from_struct_array(pa.array([entry], entry_type))

    return write_file
