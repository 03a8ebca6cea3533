"""Access to the tables in a job's output directory."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

from tallyhouse.scratch import get_checkpoint_dir
from tallyhouse.sources.tables import SavedTable
from tallyhouse.sources.warehouse import Warehouse


class Outputs:
    """A directory of output tables. Defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder or f"{get_checkpoint_dir(spark)}/tallyhouse/output/{uuid4().hex}"
        )

    def table(self, name: str, key: Sequence[str] = ()) -> SavedTable:
        return SavedTable(self.spark, f"{self.folder}/{name}", key)

    def warehouse(self, name: str = "warehouse") -> Warehouse:
        return Warehouse(self.spark, f"{self.folder}/{name}")
