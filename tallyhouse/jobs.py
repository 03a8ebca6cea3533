"""Registry of the jobs that can be run from the command line."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("plans", "analytics", "models", "streaming")

_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function that takes ``(spark, data_dir)`` as a job entry point.

    ``data_dir`` contains the input tables. A job that writes tables also takes ``output_dir``,
    which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    for name in _PACKAGES:
        package = importlib.import_module(f"tallyhouse.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
