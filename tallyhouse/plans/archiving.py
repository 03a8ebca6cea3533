"""Move old facts from the live warehouse to an archive that can be queried independently."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tallyhouse.functions import measures
from tallyhouse.jobs import job
from tallyhouse.schemas import FACTS, WAREHOUSE_TABLES, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.warehouse import Warehouse

ARCHIVE_CUTOFF_DATE = date(2023, 7, 1)


def archive_facts(live: Warehouse, archive: Warehouse, before: date) -> None:
    """Archive facts dated earlier than ``before``, and copy the dimension rows they reference.

    Rows are upserted into the archive, parent tables first, before the facts are deleted from the
    live table. An interrupted or repeated run therefore never loses or duplicates a fact.
    """

    def upsert_with_parents(table: TableSpec, df: DataFrame) -> None:
        def copy_referenced_rows(parent: TableSpec) -> None:
            foreign_keys_df = df.select(parent.key).distinct()
            upsert_with_parents(
                parent,
                live[parent].read().join(foreign_keys_df, parent.key, "left_semi"),
            )

        run_concurrently(
            live.spark,
            [partial(copy_referenced_rows, parent) for parent in table.parents],
        )
        archive[table].upsert(df)

    facts_df = live[FACTS].read()
    is_before_cutoff = col("transaction_date") < lit(before)
    upsert_with_parents(FACTS, facts_df.where(is_before_cutoff))
    if not facts_df.where(is_before_cutoff).isEmpty():
        live[FACTS].replace(
            facts_df.where(~is_before_cutoff | isnull("transaction_date"))
        )


def count_live_and_archived_rows(live: Warehouse, archive: Warehouse) -> DataFrame:
    """Count the ``live_rows`` and ``archived_rows`` for each key of each table."""
    key_dfs = (
        warehouse[table]
        .read()
        .selectExpr(
            f"'{table.stored_as}' AS tbl",
            f"string({table.key}) AS row_key",
            f"{int(warehouse is live)} AS live_rows",
            f"{int(warehouse is archive)} AS archived_rows",
        )
        for table in WAREHOUSE_TABLES
        for warehouse in (live, archive)
    )
    counts = measures.sums("live_rows", "archived_rows")
    return reduce(DataFrame.union, key_dfs).groupBy("tbl", "row_key").agg(*counts)


@job
def warehouse_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: date = ARCHIVE_CUTOFF_DATE,
) -> DataFrame:
    """Move old facts to a self-contained archive, and return live and archived counts per key."""
    outputs = Outputs(spark, output_dir)
    live = outputs.warehouse().start_from_export(data_dir)
    archive = outputs.warehouse("archive")
    archive_facts(live, archive, before)
    return count_live_and_archived_rows(live, archive)
