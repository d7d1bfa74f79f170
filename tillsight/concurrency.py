"""Run independent Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run the jobs concurrently and return their results in order.

    Overlapping the jobs keeps the cluster busy during each job's short final stages.
    All jobs finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
