"""Materialization of intermediate results on shared storage, so they survive executor loss."""

import tempfile
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.files import ScratchFolder

_scratch_scope: ContextVar[list[ScratchFolder]] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, by default in the same session.

    This truncates the lineage, gives the optimizer accurate size statistics, and allows column
    pruning in later scans.
    """
    spark = reader or rows.sparkSession
    folder = ScratchFolder(spark, f"{get_checkpoint_dir(spark)}/tallyhouse/scratch")
    _scratch_scope.get([]).append(folder)
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_measured(
    rows: DataFrame, agg_expr: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and also return a SQL aggregate observed during the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, expr(agg_expr).alias("value"))
    )
    return materialized_df, observation.get["value"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data materialized inside a block or decorated function when it exits.

    Use this for work that persists all its results. Data materialized outside a scope is retained
    until the application ends.
    """
    scratch_folders: list[ScratchFolder] = []
    token = _scratch_scope.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scratch_folders:
            folder.discard()


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate data."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, compute())


class IterationCheckpoints:
    """Loop checkpoints that keep only the latest ``max_retained`` iterations on disk."""

    def __init__(self, max_retained: int = 1):
        self._kept = max_retained
        self._complete: deque[list[ScratchFolder]] = deque()

    @contextmanager
    def another(self) -> Iterator[None]:
        """Track one iteration's data and, on success, evict the oldest if over the limit."""
        scratch_folders: list[ScratchFolder] = []
        token = _scratch_scope.set(scratch_folders)
        try:
            yield
        finally:
            _scratch_scope.reset(token)
            _scratch_scope.get([]).extend(scratch_folders)
        self._complete.append(scratch_folders)
        if len(self._complete) > self._kept:
            for folder in self._complete.popleft():
                folder.discard()
