"""Exactly-once ingestion of point-of-sale CSV files, with a quarantine for invalid lines."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, split, when

from tillwise.runtime.joins import lookup_join
from tillwise.runtime.scratch import Workspace, materialize
from tillwise.sources.commits import CommitFolder
from tillwise.sources.numbered_lines import read_numbered_lines
from tillwise.sources.tables import KEY_ALIASES, LINE_COLUMNS, LINE_TYPES, LINE_SCHEMA

# Large files delivered as table rows are split into chunks of this many lines and shuffled across tasks for parsing.
PIECE_LINES = 5_000

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_MONEY_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
_STORAGE_SCHEMA = (
    f"file_name string, {LINE_SCHEMA}, line_no bigint, line string, reason string"
)


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse `(file_name, csv_text)` into one row per non-empty data line, deduplicating redelivered files.

    A valid line has six typed values and a null `reason`. An invalid line keeps its raw text in `line`, and
    `reason` is `bad_header`, `field_count` or `bad_<column>`.
    """
    return _parse_and_validate_lines(_extract_data_lines(deliveries))


class PurchaseStore:
    """Storage for ingested deliveries: typed purchase lines, quarantined lines and a manifest of loaded files.

    Each load commits all three in one atomic write, so an interruption never leaves a file partially loaded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._loads = CommitFolder(spark, folder, _STORAGE_SCHEMA)

    def load(self, deliveries: DataFrame) -> None:
        """Load the files in `deliveries`, skipping any that were already loaded."""
        new_deliveries = deliveries.join(self.files(), "file_name", "left_anti")
        if not new_deliveries.isEmpty():
            self._commit(new_deliveries, parse_deliveries(new_deliveries))

    def load_files(self, path: str) -> None:
        """Load new files from a file path or landing directory. Files are split across tasks and can be any size."""
        with Workspace(self._spark, "deliveries") as workspace:
            lines = read_numbered_lines(self._spark, path, workspace, skip=self.files())
            headers = materialize(
                _parse_header(
                    lines.filter("line_no = 1").selectExpr(
                        "file_name", "line as header"
                    )
                )
            )
            if not headers.isEmpty():
                data_lines = lines.filter("line_no > 1 and line != ''")
                self._commit(
                    headers,
                    _parse_and_validate_lines(
                        lookup_join(
                            data_lines, headers, "file_name", "inner", rereadable=True
                        )
                    ),
                )

    def files(self) -> DataFrame:
        """Return the names of all loaded files, including empty and rejected ones."""
        return self._loads.read(partition="part=files").select("file_name")

    def n_loads(self) -> int:
        """Return the number of committed loads. Load IDs start at 0."""
        return len(self._loads.numbers())

    def lines(self, load_ids: Iterable[int] | None = None) -> DataFrame:
        """Return the valid lines of the given loads (all by default), with their source file names."""
        return self._loads.read(load_ids, partition="part=lines").select(
            "file_name", *LINE_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their file name, line number, raw text and rejection reason."""
        return self._loads.read(partition="part=quarantine").select(
            "file_name", "line_no", "line", "reason"
        )

    def ledger(self) -> DataFrame:
        """Return every line with its `line_no`: typed values if valid, `reason` and `raw_line` if rejected."""
        valid = self._loads.read(partition="part=lines").select(
            "file_name", "line_no", *LINE_COLUMNS
        )
        rejected = self.quarantine().selectExpr(
            "file_name", "line_no", "reason", "line as raw_line"
        )
        return valid.unionByName(rejected, allowMissingColumns=True)

    def _commit(self, files: DataFrame, parsed_lines: DataFrame) -> None:
        manifest = files.selectExpr("file_name", "'files' as part").distinct()
        lines = parsed_lines.selectExpr(
            "*", "if(reason is null, 'lines', 'quarantine') as part"
        )
        self._loads.append(
            lines.unionByName(manifest, allowMissingColumns=True), partition_by=["part"]
        )


def _extract_data_lines(deliveries: DataFrame) -> DataFrame:
    """Return each non-empty data line with its file's parsed header metadata."""
    chunks = (
        deliveries.select("file_name", split("csv_text", r"\r?\n").alias("lines"))
        .selectExpr(
            "file_name",
            "lines[0] as header",
            f"""posexplode(transform(
                    sequence(0, size(lines) div {PIECE_LINES}),
                    piece -> slice(lines, int(2 + piece * {PIECE_LINES}), {PIECE_LINES})
                )) as (piece, piece_lines)""",
        )
        .dropDuplicates(["file_name", "piece"])
    )
    return (
        _parse_header(chunks)
        .selectExpr("*", "posexplode(piece_lines) as (position, line)")
        .filter("line != ''")
        .withColumn("line_no", expr(f"2 + piece * {PIECE_LINES}L + position"))
    )


def _parse_header(df: DataFrame) -> DataFrame:
    """Replace `header` with a validity flag, the field count and the index of each required column."""
    alias_cases = " ".join(
        f"when '{source}' then '{name}'" for source, name in KEY_ALIASES.items()
    )
    names_expr = f"transform(split(lower(header), ','), name -> case name {alias_cases} else name end)"
    is_valid_expr = " and ".join(
        f"size(filter(names, name -> name = '{name}')) = 1" for name in LINE_COLUMNS
    )
    return df.withColumn("names", expr(names_expr)).selectExpr(
        *df.drop("header").columns,
        f"{is_valid_expr} as header_ok",
        "size(names) as width",
        *(
            f"int(array_position(names, '{name}')) - 1 as {name}_at"
            for name in LINE_COLUMNS
        ),
    )


def _parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into typed values and a rejection `reason`. Requires `line_no` and the header metadata."""
    fields = lines.withColumn("fields", split("line", ","))
    typed = fields.withColumns({name: _cast_field(name) for name in LINE_COLUMNS})
    reason = when(~col("header_ok"), "bad_header").when(
        expr("size(fields) != width"), "field_count"
    )
    for name in LINE_COLUMNS:
        reason = reason.when(isnull(name), f"bad_{name}")
    return typed.withColumn("reason", reason).selectExpr(
        "file_name",
        *LINE_COLUMNS,
        "line_no",
        "if(reason is null, null, line) as line",
        "reason",
    )


def _cast_field(name: str) -> Column:
    """Cast a field to its column type, returning null if it is not a plain number or overflows."""
    raw_value = expr(f"get(fields, {name}_at)")
    pattern = _MONEY_PATTERN if name == "sales_value" else _INTEGER_PATTERN
    return when(raw_value.rlike(pattern), raw_value.try_cast(LINE_TYPES[name]))
