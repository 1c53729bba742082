"""Helpers that increase parallelism for small inputs and for jobs with multiple outputs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Spark's minimum input split size. Even this much stored JSON takes seconds to rewrite.
SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
SPREAD_TASK_BYTES = 512 * 1024


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(rows: DataFrame, unique_key: Sequence[str]) -> DataFrame:
    """Repartition stored documents when the input is too small to give every core a split.

    Larger inputs are returned unchanged, so this never shuffles a large table.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    num_partitions = min(cores, estimated_bytes // SPREAD_TASK_BYTES)
    if num_partitions < 2 or estimated_bytes >= cores * SMALLEST_SPLIT_BYTES:
        return rows
    return rows.repartition(num_partitions, *unique_key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent writes concurrently, wait for all of them, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), step)
            for step in steps
        ]
    return [future.result() for future in futures]
