"""The five-table warehouse on shared storage."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import FACTS, WAREHOUSE_TABLES, TableSpec
from tallyhouse.session import map_concurrently
from tallyhouse.sources.inputs import read_stored
from tallyhouse.sources.tables import StagedWrite, SavedTable


class Warehouse:
    """Four dimension tables and the fact table, plus quarantine tables for rejected rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.load_quarantine = SavedTable(spark, f"{folder}/load_quarantine")
        self.feed_quarantine = SavedTable(
            spark, f"{folder}/feed_quarantine", ["feed_row"]
        )

    def __getitem__(self, table: TableSpec) -> SavedTable:
        return SavedTable(self.spark, f"{self.folder}/{table.name}", [table.key])

    def read(self) -> dict[TableSpec, DataFrame]:
        return {table: self[table].read() for table in WAREHOUSE_TABLES}

    def publish(self, staged_writes: Mapping[TableSpec, StagedWrite]) -> None:
        """Publish the staged tables, dimensions first. This is fast because no data is copied."""
        for table in sorted(staged_writes, key=WAREHOUSE_TABLES.index):
            self[table].publish(staged_writes[table])

    def start_from_export(self, data_dir: str) -> "Warehouse":
        """Initialize the warehouse from an export, unless it is already populated."""

        def stage_table(table: TableSpec) -> StagedWrite:
            return self[table].draft(read_stored(self.spark, data_dir, table))

        if not self[FACTS].exists():
            self.publish(map_concurrently(self.spark, stage_table, WAREHOUSE_TABLES))
        return self


def row_counts(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return each table's name (``tbl``) and row count (``cnt``)."""
    count_dfs = (
        df.selectExpr(f"'{t.name}' AS tbl", "count(*) AS cnt")
        for t, df in tables.items()
    )
    return reduce(DataFrame.union, count_dfs)
