"""Size-balanced sharding with sampled splitters, using only DataFrame operations.

Records are range-partitioned by key into many more ranges than shards. The ranges are then measured exactly and
assigned to shards in order, so sampling error does not affect the balance and no task sorts a whole shard.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.corpus import text_or_empty, unique_column_name
from tillwise.llm.ranges import range_index
from tillwise.runtime.scratch import materialize

# Each range is sorted by a single task, so ranges larger than RANGE_BYTES are also split. This cap is raised if the
# table would otherwise need more than MAX_RANGES ranges.
RANGE_BYTES = 1 << 30
MAX_RANGES = 1 << 15
# Oversized ranges are split into parts of PART_FRACTION times the size limit, using SAMPLES_PER_PART samples each.
PART_FRACTION = 1 / 3
SAMPLES_PER_PART = 16


def shard_documents(
    docs: DataFrame, n_shards: int, tolerance: float = 0.01
) -> DataFrame:
    """Shard by `content_key` and `stored_size`, giving a deterministic shuffle that keeps identical texts adjacent.

    Null texts are treated as empty. Duplicates share a shard unless their total size exceeds `tolerance` times the
    mean shard size. See `assign_shards` for details.
    """
    return assign_shards(
        docs, n_shards, content_key(), col("doc_id"), stored_size(), tolerance
    )


def content_key() -> Column:
    """Return a hash of `text`."""
    return xxhash64(text_or_empty())


def stored_size() -> Column:
    """Return the size of `text` in UTF-8 bytes, plus one byte for a separator."""
    return zeroifnull(octet_length("text")).cast("bigint") + 1


def assign_shards(
    records: DataFrame,
    n_shards: int,
    key: Column,
    tiebreak: Column,
    size: Column,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add `shard` (0 to `n_shards` - 1) and `slot` (contiguous from 0 per shard), both ordered by `key`, `tiebreak`.

    A shard's total `size` differs from the mean by at most `tolerance` times the mean, or by the largest record if that
    is greater. Keys whose total size exceeds this bound are split by `tiebreak`; records with the same key and tiebreak
    stay together and count as one. Nulls sort first, and a size that is null or below 1 counts as 1. With few records,
    some shards may be empty. `records` is read twice and shuffled once, and the result does not depend on its
    partitioning. Existing `shard` and `slot` columns are overwritten, and empty input returns no rows.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("n_shards and tolerance must be positive.")
    position = _sort_position(key, tiebreak)
    record_sizes = records.select(
        position.alias("position"), greatest(size.cast("bigint"), lit(1)).alias("size")
    )
    position_stats = materialize(
        record_sizes.groupBy("position").agg(
            F.sum("size").alias("size"), count("*").alias("n_rows")
        )
    )
    total_size = position_stats.agg(F.sum("size")).first()[0] or 1
    size_limit = min(
        tolerance * total_size / n_shards, max(RANGE_BYTES, total_size / MAX_RANGES)
    )

    # Each pass adds a few splitters per `size_limit` of oversized data, which bounds the plan literal and broadcasts.
    splitters = position_stats.select("position").limit(0)
    for seed in itertools.count():
        bucketed_positions = position_stats.withColumn(
            "range", range_index(col("position"), splitters)
        )
        range_stats = materialize(_compute_range_stats(bucketed_positions))
        oversized_ranges = range_stats.filter(
            (col("size") > size_limit) & col("divisible")
        ).select("range", "one_key")
        if oversized_ranges.isEmpty():
            break
        positions_to_split = bucketed_positions.join(
            broadcast(oversized_ranges), "range"
        )
        splitters = materialize(
            splitters.union(
                _sample_splitters(positions_to_split, size_limit * PART_FRACTION, seed)
            )
        )

    range_col = unique_column_name(records, "range")
    assignment_col = unique_column_name(records, "seat")
    assignments = _assign_ranges_to_shards(range_stats, n_shards, total_size).select(
        struct("*").alias(assignment_col)
    )
    bucketed_records = records.withColumn(range_col, range_index(position, splitters))
    assigned = bucketed_records.join(
        broadcast(assignments), col(range_col) == col(assignment_col)["range"], "left"
    )
    rank_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(key, tiebreak)) - 1
    )
    output_columns = {
        "shard": col(assignment_col)["shard"],
        "slot": col(assignment_col)["first_slot"] + rank_in_range,
    }
    return assigned.withColumns(output_columns).drop(range_col, assignment_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet files to a new directory, partitioned by `shard`, with each file sorted by `slot`."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _sort_position(
    key: Column,
    tiebreak: Column,
    key_side: Column | int = 0,
    record_side: Column | int = 0,
) -> Column:
    """Build a composite sort key for a record or splitter.

    A `key_side` of -1 or 1 sorts just before or after all records with that key. `record_side` does the same for a
    single record.
    """
    return struct(
        key.alias("key"),
        lit(key_side).alias("key_side"),
        tiebreak.alias("tiebreak"),
        lit(record_side).alias("record_side"),
    )


def _compute_range_stats(positions: DataFrame) -> DataFrame:
    min_position = F.min("position")
    max_position = F.max("position")
    return positions.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.sum("n_rows").alias("n_rows"),
        (count("*") > 1).alias("divisible"),
        min_position["key"].eqNullSafe(max_position["key"]).alias("one_key"),
    )


def _sample_splitters(positions: DataFrame, part_size: float, seed: int) -> DataFrame:
    """Choose splitters at the size quantiles of each range, estimated from a size-weighted sample.

    Splitters are placed on both sides of each quantile's key, which isolates a skewed key in one pass. In a range with
    only one key, they are placed around individual records instead.
    """
    sample_interval = part_size / SAMPLES_PER_PART
    uniform_draw = shiftrightunsigned(xxhash64("position", lit(seed)), 11) / float(
        1 << 53
    )
    weight = greatest("size", lit(sample_interval))
    cumulative_weight = F.sum(weight).over(
        Window.partitionBy("range").orderBy("position")
    )
    sample = positions.filter(uniform_draw * sample_interval < col("size")).withColumn(
        "so_far", cumulative_weight
    )
    quantiles = sample.filter(
        ceil(col("so_far") / part_size) > ceil((col("so_far") - weight) / part_size)
    )
    key = col("position.key")
    tiebreak = col("position.tiebreak")
    side = col("side")
    splitter = when(col("one_key"), _sort_position(key, tiebreak, 0, side)).otherwise(
        _sort_position(key, tiebreak, side)
    )
    return quantiles.withColumn("side", explode(lit([-1, 1]))).select(
        splitter.alias("position")
    )


def _assign_ranges_to_shards(
    range_stats: DataFrame, n_shards: int, total_size: int
) -> DataFrame:
    """Assign each range to the shard containing its midpoint, and compute its first slot in that shard."""
    midpoint = F.sum("size").over(Window.orderBy("range")) - col("size") / 2
    assigned = range_stats.withColumn(
        "shard",
        least(floor(midpoint / total_size * n_shards), lit(n_shards - 1)).cast("int"),
    )
    first_slot = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("n_rows")
    return assigned.select("range", "shard", first_slot.alias("first_slot"))
