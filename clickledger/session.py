"""SparkSession configuration and concurrent execution of independent actions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The daily run alone compiles more than the default 100 classes, which would thrash the cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    The session defaults do not affect job results, so jobs can also run on a custom session.
    """
    builder = SparkSession.builder.appName("clickledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def default_options(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply the config options that are not already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(options[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def using_all_cores(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower AQE's minimum partition size so even a 1 MB shuffle uses all cores.

    Spark would otherwise coalesce it into one partition, which is slow when a small input is
    expensive to process, such as rows about to be exploded or written to hundreds of files.
    """
    return default_options(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small jobs can use otherwise idle cores.

    Actions inherit the caller's job group and tags. Results are returned in input order;
    a failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
