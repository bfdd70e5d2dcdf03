"""Task sizing and partitioning for compute-heavy steps."""

import gc
import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession

_MALLOC_WARMUP_BYTES = 31 << 20


def task_count(spark: SparkSession, total_work: int, least: int, most: int) -> int:
    """Return a task count that caps work per task at `most`, using idle cores while each task still gets `least`."""
    n_cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(total_work / most)
    full_wave_tasks = math.ceil(min_tasks / n_cores) * n_cores
    # Spark reshuffles the inputs of a cogroup that has a single partition, so two tasks cost less than one.
    return max(min(full_wave_tasks, math.ceil(total_work / least)), min_tasks, 2)


def by_task(rows: DataFrame, column: str, n_tasks: int) -> GroupedData:
    """Repartition and group by an integer task ID, avoiding the hash collisions that would leave cores idle."""
    return rows.repartitionById(n_tasks, column).groupBy(column)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int | None = None
) -> list:
    """Run the Spark jobs of independent steps concurrently and return the results in input order."""
    with ThreadPoolExecutor(max_workers or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_values_concurrently(
    spark: SparkSession, inputs: Mapping, func: Callable[[Any], Any]
) -> dict:
    """Apply `func` to the values of a mapping concurrently, preserving their keys."""
    return dict(
        zip(
            inputs,
            run_concurrently(
                spark, *(partial(func, value) for value in inputs.values())
            ),
        )
    )


def freeze_gc() -> None:
    """Exclude existing objects from garbage collection.

    Python workers run the collector after every task, and scanning loaded libraries can take longer than a short task.
    """
    if gc.get_freeze_count() < 10_000:
        gc.freeze()


def raise_malloc_trim_threshold() -> None:
    """Raise glibc's trim threshold so temporary arrays reuse freed memory instead of requesting new pages from the OS.

    glibc retains free memory up to twice the largest allocation freed so far, provided it was under 32 MB.
    """
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)
