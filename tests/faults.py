"""Fault injection helpers that simulate a crash at a chosen point or executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession


@contextmanager
def stopping_after(owner: object, name: str, calls: int = 1) -> Iterator[None]:
    """Patch ``owner.name`` to raise after ``calls`` completed calls; expect the block to fail."""
    original = getattr(owner, name)
    remaining_calls = calls

    def call_then_fail(*args: object, **kwargs: object) -> object:
        nonlocal remaining_calls
        result = original(*args, **kwargs)
        remaining_calls -= 1
        if remaining_calls == 0:
            raise RuntimeError("stopped on purpose")
        return result

    with patch.object(owner, name, call_then_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by discarding all shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
