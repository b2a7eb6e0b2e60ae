"""Helpers that increase parallelism through concurrent actions and repartitioning."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_THREADS = 8


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    max_workers: int | None = None,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order. Exceptions propagate."""
    with ThreadPoolExecutor(max_workers or _MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_if_few_splits(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by a unique key before expensive per-row work if the input has too few file splits.

    Splits are based on compressed size, so a table can be slow to parse or score and still be a single split.
    Large tables already have enough splits and are not shuffled.
    """
    has_enough_partitions = (
        df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism
    )
    return df if has_enough_partitions else df.repartition(*keys)
