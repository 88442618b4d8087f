"""Helpers for running Spark actions concurrently, sizing partitions and broadcasting models."""

import math
import pickle
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

ROWS_PER_TASK = 1_000_000


def compute_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a multiple of the core count giving at most `ROWS_PER_TASK` rows per task on average."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(n_rows / (cores * ROWS_PER_TASK)))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run `actions` in threads and return their results in order.

    All actions finish before any exception is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def broadcast[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast an object along with its class, which need not be installed on the executors."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
