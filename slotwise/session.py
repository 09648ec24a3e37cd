"""Spark session configuration and job submission helpers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Split skewed join partitions, even if that requires an extra shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Performance tuning only. Results are the same in any session, regardless of time zone or ANSI mode.
RECOMMENDED_SETTINGS = {
    **SKEW_SETTINGS,
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The reports share most of their stages, but the default codegen cache is too small for them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # There are no session-specific classes, and looking them up slows all code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("slotwise")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle.

    Actions inherit the caller's job group and tags. Errors propagate only after all actions finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
