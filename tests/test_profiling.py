import numpy as np
import pytest

from tillwise.operators.profiling import summarize_numeric_columns
from tillwise.runtime.frames import create_local_table


def test_quartiles_are_exact_regardless_of_value_distribution(spark):
    rng, n_rows = np.random.default_rng(3), 20_002
    columns = {
        "even": rng.uniform(-5, 5, n_rows),
        "one_outlier": np.append(rng.normal(size=n_rows - 1), 1e15),
        "median_in_a_gap": np.repeat([-1e6, 3e6], n_rows // 2) + rng.random(n_rows),
        "hot_value": np.where(
            rng.random(n_rows) < 1 / 3, 7, rng.integers(0, 50, n_rows)
        ),
        "constant": np.full(n_rows, 2),
    }
    rows = np.column_stack(list(columns.values())).tolist() + [[None] * len(columns)]
    df = create_local_table(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    ).repartition(3)
    stats_by_column = {
        row.column_name: row[2:]
        for row in summarize_numeric_columns({"table": df}).collect()
    }
    for name, values in columns.items():
        expected = (
            n_rows,
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        )
        assert stats_by_column[name] == pytest.approx(expected, rel=1e-9)
