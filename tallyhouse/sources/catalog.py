"""Registration of the warehouse tables in Spark's catalog, for use by downstream views."""

import re
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallyhouse.files import Folder
from tallyhouse.schemas import WAREHOUSE_TABLES
from tallyhouse.sources.warehouse import Warehouse


class CatalogDatabase:
    """An existing catalog database. The five tables are external, so dropping them keeps the files."""

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"{name!r} is not a plain database name")
        self.spark = spark
        self.name = f"{spark.catalog.currentCatalog()}.{name}".lower()

    def require_external(self) -> None:
        """Raise if a warehouse table is not external, since dropping it could delete its files."""
        catalog = self.spark.catalog
        for name in (f"{self.name}.{table.name}" for table in WAREHOUSE_TABLES):
            if (
                catalog.tableExists(name)
                and catalog.getTable(name).tableType != "EXTERNAL"
            ):
                raise ValueError(
                    f"{name} is not an external table, so it is not replaced"
                )

    def attach(self, warehouse: Warehouse) -> None:
        """Drop the five tables and their dependent views, then re-register the tables."""
        self.require_external()
        view_dependencies = self._sources_of_views()
        for name in (
            f"{self.name}.{table.name}" for table in reversed(WAREHOUSE_TABLES)
        ):
            for view in (
                view for view, sources in view_dependencies.items() if name in sources
            ):
                self.spark.sql(f"DROP VIEW IF EXISTS {view}")
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        for table in WAREHOUSE_TABLES:
            name, folder = f"{self.name}.{table.name}", Folder(
                self.spark, warehouse[table].path
            )
            self.spark.catalog.createTable(
                name, folder.full_path(), "parquet", table.schema
            )

    def _sources_of_views(self) -> dict[str, set[str]]:
        """Map permanent views in all databases to their sources, following views and subqueries."""
        view_dependencies = {}
        for database in self.spark.catalog.listDatabases():
            for view in self.spark.sql(f"SHOW VIEWS IN `{database.name}`").collect():
                name = f"`{database.name}`.`{view.viewName}`"
                # Skip temporary and already broken views, which fail to resolve.
                with suppress(AnalysisException):
                    plan = (
                        self.spark.table(name)
                        ._jdf.queryExecution()
                        .analyzed()
                        .toString()
                    )
                    view_dependencies[name] = set(
                        re.findall(r"- subqueryalias (\S+)", plan.lower())
                    )
        return view_dependencies
