"""Ranks and running totals that never sort an unbounded group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tillwise.runtime.scratch import materialize

SortOrder = Sequence[Column | str]

# The largest group that a single task may sort.
WINDOW_ROWS = 1_000_000
# Scores equal to this many decimal places are ties, so floating-point noise does not affect the sort order.
TIE_DECIMALS = 9


def score_desc(score: str) -> Column:
    """Return a descending sort expression for `score` rounded to `TIE_DECIMALS`, with nulls last."""
    return F.round(score, TIE_DECIMALS).desc()


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank`.

    Spark limits each input partition to `k` rows per group before the shuffle, so skewed groups stay small.
    This applies for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the global top `n` rows with a 1-based `rank`. Only those rows are ranked in a single task."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a 1-based `rank` within each group. Oversized groups are split across tasks."""
    if df.groupBy(*group_cols).count().filter(f"count > {WINDOW_ROWS}").isEmpty():
        return df.withColumn(
            "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        )
    indexed = with_exclusive_cumsum(df, group_cols, order, lit(1), "_before")
    return indexed.withColumn("rank", expr("cast(_before + 1 as int)")).drop("_before")


def with_exclusive_cumsum(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    amount: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the exclusive cumulative sum of `amount` per group, for groups of any size.

    The input is range-partitioned and each partition is summed independently, then offset by the group's total
    in preceding partitions. Only a partition's first group can start in an earlier one, so there is at most
    one offset per partition, which bounds the broadcast size.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_slice", *group_cols)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            "_slice", *group_cols, F.sum("_amount").over(offset_window).alias("_carry")
        )
        .filter("_carry is not null")
    )
    cumsum_window = (
        Window.partitionBy("_slice", *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumsum = F.sum(amount).over(cumsum_window) - amount + zeroifnull("_carry")
    with_offsets = partitioned.join(broadcast(offsets), ["_slice", *group_cols], "left")
    return with_offsets.select(*df.columns, cumsum.alias(name))
