"""Simulate executor loss by dropping shuffle output from running jobs, forcing stage retries."""

from __future__ import annotations

import random
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

# With two cores, tasks run in waves, so some tasks in a stage read the original shuffle output and others the recomputed output.
TWO_CORE_MASTER = "local[2]"
# By default, Spark aborts a stage after four consecutive failed attempts.
STAGE_RETRY_SETTINGS = {"spark.stage.maxConsecutiveAttempts": "1000"}


@contextmanager
def losing_shuffles(spark: SparkSession, mean_seconds: float) -> Iterator[None]:
    """Unregister all map output of a local session at random intervals, some long enough for any job to finish."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    rng, stop_event = random.Random(0), Event()

    def drop_map_outputs() -> None:
        while not stop_event.wait(rng.expovariate(1 / mean_seconds)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield
        finally:
            stop_event.set()
            future.result()
