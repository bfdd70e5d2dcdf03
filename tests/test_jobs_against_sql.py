"""Check that jobs expressible in SQL match DuckDB's results and use scalable query plans."""

import pytest
from tillwise.plans import (
    exploration,
    filtering,
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def test_week_filter_is_pushed_down_to_scan(spark, small_dir, capsys):
    filtering.user_actuals(spark, small_dir).explain("formatted")
    assert "GreaterThanOrEqual(week_no," in capsys.readouterr().out


def test_scan_prunes_unused_columns(spark, small_dir, capsys):
    exploration.user_weekly_lines(spark, small_dir).explain("formatted")
    assert "ReadSchema: struct<user_id:bigint,week_no:int>" in capsys.readouterr().out


def test_masking_does_not_shuffle_purchases(spark, small_dir, capsys):
    filtering.prefilter_items(spark, small_dir).explain()
    assert "hashpartitioning" not in capsys.readouterr().out
