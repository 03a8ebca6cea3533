"""Full loads of the warehouse, on shared storage or in a database, and their verification."""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, lit

from tallyhouse.functions.money import money_total
from tallyhouse.jobs import job
from tallyhouse.operators import cleaning, constraints, profiling, star
from tallyhouse.operators.joins import lookup_each
from tallyhouse.plans.datasets import read_clean_rows, read_loadable_rows
from tallyhouse.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    LOCATIONS,
    MERCHANTS,
    MONEY_TOTAL,
    TableSpec,
)
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import map_concurrently, run_concurrently
from tallyhouse.sources.catalog import CatalogDatabase
from tallyhouse.sources.database import Connection, Database, trial_database
from tallyhouse.sources.inputs import read_raw, read_stored, read_stored_warehouse
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.tables import StagedWrite
from tallyhouse.sources.warehouse import Warehouse, row_counts


@scratch_scope()
def load_warehouse(clean: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the warehouse from materialized clean rows, and return the row counts read back.

    Rows that violate a constraint are quarantined. All tables are staged and their keys validated
    before any is published, so a failure or interruption before publishing changes no table. A load
    interrupted after that point can simply be rerun.
    """
    staged_tables, staged_quarantine = run_concurrently(
        warehouse.spark,
        [
            lambda: _stage_tables(
                constraints.filter_loadable(clean), warehouse, DIMENSIONS
            ),
            lambda: warehouse.load_quarantine.draft(
                constraints.filter_unloadable(clean)
            ),
        ],
    )
    constraints.require_integrity(
        {table: staged.rows for table, staged in staged_tables.items()}
    )
    warehouse.load_quarantine.publish(staged_quarantine)
    warehouse.publish(staged_tables)
    return row_counts(warehouse.read())


def load_all_or_nothing(clean: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load only if no row violates a constraint; return violations per rule and the load status."""
    violation_counts = materialize(constraints.count_violations_per_rule(clean))
    is_loadable = violation_counts.where("violations > 0").isEmpty()
    if is_loadable:
        load_warehouse(materialize(clean), warehouse)
    fact_table = warehouse[FACTS]
    fact_count = lit(fact_table.read().count() if fact_table.exists() else 0).cast(
        "bigint"
    )
    return violation_counts.withColumns(
        {"loaded": lit(is_loadable), "fact_rows": fact_count}
    )


@scratch_scope()
def refresh_catalog(
    clean: DataFrame, warehouse: Warehouse, catalog: CatalogDatabase
) -> bool:
    """Rebuild the warehouse and its catalog tables, unless a row violates a constraint.

    Returns whether the rebuild ran. Views on the old tables are dropped, because the surrogate keys
    they may rely on are regenerated.
    """
    catalog.require_external()
    materialized_df = materialize(clean)
    if not constraints.filter_unloadable(materialized_df).isEmpty():
        return False
    load_warehouse(materialized_df, warehouse)
    catalog.attach(warehouse)
    return True


@scratch_scope()
def load_database(clean: DataFrame, database: Database) -> DataFrame:
    """Rebuild the warehouse in a database from materialized clean rows, and return its row counts.

    Raises ``IntegrityError`` if the database row counts differ from the number of rows sent, which
    can happen when an executor is lost just after committing.
    """
    loadable_df = constraints.filter_loadable(clean)
    occurrences = star.sightings(loadable_df)

    def build_dimension(dimension: TableSpec) -> DataFrame:
        return materialize(star.build_dimension_rows(occurrences[dimension], dimension))

    dimension_dfs = map_concurrently(database.spark, build_dimension, DIMENSIONS)
    database.recreate_tables()
    for dimension, dimension_df in dimension_dfs.items():
        database.append(dimension, dimension_df)
    database.append(
        FACTS,
        star.build_fact_rows(
            loadable_df, database.read(MERCHANTS), database.read(LOCATIONS)
        ),
    )

    counts = database.row_counts()
    actual = dict(counts.collect())
    expected = dict(row_counts({**dimension_dfs, FACTS: loadable_df}).collect())
    if actual != expected:
        raise constraints.IntegrityError(
            f"The database holds {actual}, but {expected} were sent"
        )
    return counts


def read_denormalized_facts(database: Database) -> DataFrame:
    """Read all facts from the database, joined to the account, merchant and location dimensions."""
    tables = map_concurrently(database.spark, database.read, [FACTS, *FACTS.parents])
    lookups = [(tables[parent], [parent.key]) for parent in FACTS.parents]
    dimension_columns = (column for table in FACTS.parents for column in table.columns)
    return lookup_each(tables[FACTS], lookups, spread_by=FACTS.key).select(
        "transaction_id", "timestamp", "amount_ngn", *dimension_columns
    )


def build_verification_report(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct key count, orphaned row count and total amount."""

    def summarize_table(table: TableSpec) -> DataFrame:
        parent_lookups = [
            (tables[p].selectExpr(p.key, f"true AS has_{p.key}").distinct(), [p.key])
            for p in table.parents
        ]
        orphan_conditions = [
            f"({p.key} IS NOT NULL AND has_{p.key} IS NULL)" for p in table.parents
        ]
        total = (
            money_total("amount_ngn") if table is FACTS else lit(None).cast(MONEY_TOTAL)
        )
        return lookup_each(tables[table], parent_lookups, spread_by=table.key).agg(
            lit(table.name).alias("tbl"),
            count("*").alias("cnt"),
            count_distinct(table.key).alias("distinct_keys"),
            expr(f"count_if({' OR '.join(orphan_conditions) or 'false'}) AS orphans"),
            total.alias("total_ngn"),
        )

    return reduce(DataFrame.union, map(summarize_table, tables))


def _stage_tables(
    loadable_df: DataFrame, warehouse: Warehouse, dimensions: Sequence[TableSpec]
) -> dict[TableSpec, StagedWrite]:
    """Stage the dimensions, then the facts that reference them, from materialized loadable rows."""
    occurrences = star.sightings(loadable_df, dimensions)

    def stage_dimension(dimension: TableSpec) -> StagedWrite:
        return warehouse[dimension].draft(
            star.build_dimension_rows(occurrences[dimension], dimension)
        )

    staged = map_concurrently(warehouse.spark, stage_dimension, dimensions)
    facts_df = star.build_fact_rows(
        loadable_df, staged[MERCHANTS].rows, staged[LOCATIONS].rows, occurrences
    )
    return {**staged, FACTS: warehouse[FACTS].draft(facts_df)}


@scratch_scope()
def _save_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None, dimension: TableSpec
) -> DataFrame:
    occurrences = star.sightings(read_loadable_rows(spark, data_dir), [dimension])
    dimension_df = star.build_dimension_rows(occurrences[dimension], dimension)
    return Outputs(spark, output_dir).warehouse()[dimension].replace(dimension_df)


@job
@scratch_scope()
def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the five warehouse tables from the clean transactions and count their rows."""
    clean_df = materialize(read_clean_rows(spark, data_dir))
    return load_warehouse(clean_df, Outputs(spark, output_dir).warehouse())


@job
def warehouse_load_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the stored warehouse only if every row is valid, and report violations per rule."""
    warehouse = Outputs(spark, output_dir).warehouse().start_from_export(data_dir)
    return load_all_or_nothing(read_clean_rows(spark, data_dir), warehouse)


@job
def database_load(
    spark: SparkSession, data_dir: str, connection: Connection | None = None
) -> DataFrame:
    """Load the warehouse into a database and read back the denormalized facts.

    Uses ``connection`` if given, then the ``spark.tallyhouse.jdbc.*`` settings. Without either it
    falls back to an in-memory Derby database, which only a single-process session can use.
    """
    connection = connection or Connection.from_session(spark)
    db_context = (
        nullcontext(Database(spark, connection))
        if connection
        else trial_database(spark)
    )
    with db_context as database:
        load_database(materialize(read_clean_rows(spark, data_dir)), database)
        return read_denormalized_facts(database)


@job
def load_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the clean rows that violate a warehouse key, length or precision constraint."""
    quarantine = Outputs(spark, output_dir).warehouse().load_quarantine
    quarantined_df = quarantine.replace(
        constraints.filter_unloadable(read_clean_rows(spark, data_dir))
    )
    return quarantined_df.select("transaction_id", "source_row", "broken_rules")


@job
def dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension from the distinct customer ids, without normalizing them."""
    return _save_dimension(spark, data_dir, output_dir, CUSTOMERS)


@job
def dim_account(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the account dimension, assigning each account to the first customer seen on it."""
    return _save_dimension(spark, data_dir, output_dir, ACCOUNTS)


@job
def dim_merchant(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the merchant dimension, assigning keys to (name, code) pairs in first-seen order."""
    return _save_dimension(spark, data_dir, output_dir, MERCHANTS)


@job
def dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the location dimension, assigning keys to (LGA, state) pairs in first-seen order."""
    return _save_dimension(spark, data_dir, output_dir, LOCATIONS)


@job
@scratch_scope()
def fact_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table and the two dimensions that supply its surrogate keys."""
    loadable_df = materialize(read_loadable_rows(spark, data_dir))
    warehouse = Outputs(spark, output_dir).warehouse()
    warehouse.publish(_stage_tables(loadable_df, warehouse, [MERCHANTS, LOCATIONS]))
    return warehouse[FACTS].read()


@job
def load_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile monthly source row counts and naira totals against the loaded fact table.

    The warehouse is loaded first if the output directory has none.
    """
    raw_df = read_raw(spark, data_dir)
    clean_df = materialize(cleaning.clean(raw_df))
    warehouse = Outputs(spark, output_dir).warehouse()
    if not warehouse[FACTS].exists():
        load_warehouse(clean_df, warehouse)
    quarantined_df = constraints.filter_unloadable(clean_df)
    return profiling.monthly_control_totals(
        raw_df, clean_df, quarantined_df, warehouse[FACTS].read()
    )


@job
def stored_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each clean transaction's merchant and location keys, if any, in the stored warehouse."""
    clean_df = read_clean_rows(spark, data_dir).select(
        FACTS.key, *MERCHANTS.pair, *LOCATIONS.pair
    )
    merchants_df, locations_df = (
        star.deduplicate_dimension(read_stored(spark, data_dir, t), t)
        for t in (MERCHANTS, LOCATIONS)
    )
    keyed_df = star.with_surrogate_keys(
        materialize(clean_df), merchants_df, locations_df
    )
    return keyed_df.select(FACTS.key, MERCHANTS.key, LOCATIONS.key)


@job
def stored_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored warehouse for invalid keys, duplicate natural keys, orphans and overlong text."""
    tables = read_stored_warehouse(spark, data_dir)
    file_names = {table.name: table.stored_as for table in tables}
    return constraints.count_table_violations(tables).replace(file_names, subset="tbl")
