"""Test helpers for comparing results and running SQL against a directory of Parquet tables."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from tillwise.plans.shared_sql import SPLIT_CTES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query and return its rows. The `train`, `holdout`, `history` and `label_window` CTEs are in scope."""
    return connect_duckdb(data_dir).sql(f"WITH {SPLIT_CTES} {sql}").fetchall()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_ranked_lists(
    df: DataFrame, key: str = "user_id", entry: str = "item_id"
) -> dict[int, list]:
    """Return each key's entries in rank order, asserting that ranks are consecutive and start at 1."""
    ranked_lists: dict[int, list] = {}
    for group_key, rank, value in rows_of(df, key, "rank", entry):
        ranked_lists.setdefault(group_key, []).append(value)
        assert rank == len(ranked_lists[group_key])
    return ranked_lists


def brute_force_top_k(scores: np.ndarray, k: int) -> list[tuple]:
    """Return `(row, rank, column, score)` for each row's top `k` scores by brute force. NaN marks excluded entries."""
    top_columns = np.argsort(-np.round(scores, 9), axis=1, kind="stable")[
        :, :k
    ].tolist()
    return [
        (row, rank, column, float(scores[row, column]))
        for row, columns in enumerate(top_columns)
        for rank, column in enumerate(columns, 1)
        if not np.isnan(scores[row, column])
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order. Floats are compared with a tolerance, all other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(rows_of(df), expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_float_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return [non_float_key, [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)
