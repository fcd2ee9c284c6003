"""SparkSession setup, tuned configuration defaults and concurrent job submission."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

COMMON_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets a streaming query's session reuse the code compiled for the main session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Lets AQE avoid sorting by using a shuffled hash join when no partition of one side exceeds this size.
HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

LOCAL_CONF = {
    **HASH_JOIN_CONF,
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "6g",
    # Listing a few hundred local date partitions on the driver is far faster than a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.ui.showConsoleProgress": "false",
}

_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = Lock()


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession: local if `cores` is set, otherwise on spark-submit's master."""
    builder = SparkSession.builder.appName("careloom").config(map=COMMON_CONF)
    if cores is not None:
        builder = (
            builder.master(f"local[{cores}]")
            .config(map=LOCAL_CONF)
            .config("spark.sql.shuffle.partitions", cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings` to unset config keys until the last context using each key exits."""
    with _conf_lock:
        acquired_keys = [
            (spark, name)
            for name in settings
            if _conf_ref_counts[spark, name] or spark.conf.get(name, None) is None
        ]
        _conf_ref_counts.update(acquired_keys)
        for _, name in acquired_keys:
            spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        with _conf_lock:
            _conf_ref_counts.subtract(acquired_keys)
            for _, name in acquired_keys:
                if not _conf_ref_counts[spark, name]:
                    del _conf_ref_counts[spark, name]
                    spark.conf.unset(name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all steps, then returns their results in order or raises the first failed step's error.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
