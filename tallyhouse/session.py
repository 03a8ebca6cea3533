"""Spark session setup and helpers for running independent actions concurrently."""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every Column operation dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A stream or a full ETL run reuses more generated classes than the 100 cached by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. Its settings do not affect job results."""
    options = {**_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("tallyhouse").config(map=options).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Apply ``action`` to each item with ``run_concurrently`` and return results keyed by item."""
    results = run_concurrently(spark, (partial(action, item) for item in items))
    return dict(zip(items, results, strict=True))
