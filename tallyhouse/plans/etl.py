"""The end-to-end ETL pipeline: extract, clean, report, load."""

import logging
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.jobs import job
from tallyhouse.operators import cleaning, constraints, profiling, reports
from tallyhouse.operators.cleaning import EXTRACT_RULES, CleaningRules
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.sampling import SAMPLE_FRACTION, SEED
from tallyhouse.plans.cleaning import (
    CLEAN_SNAPSHOT,
    CLEANING_AUDIT,
    save_clean_snapshot,
)
from tallyhouse.plans.ingest import (
    EXTRACT_SHAPES,
    FULL_SNAPSHOT,
    SAMPLE_SNAPSHOT,
    save_extract,
)
from tallyhouse.plans.loading import load_database, load_warehouse
from tallyhouse.schemas import WAREHOUSE_TABLES
from tallyhouse.scratch import get_checkpoint_dir
from tallyhouse.sources.catalog import CatalogDatabase
from tallyhouse.sources.database import Connection, Database
from tallyhouse.sources.inputs import read_raw
from tallyhouse.sources.outputs import Outputs

OUTPUT_DIR_ENV_VAR = "OUTPUT_DIR"
DEFAULT_FOLDER = "data"
SNAPSHOTS = {
    "full_snapshot": FULL_SNAPSHOT,
    "sample_snapshot": SAMPLE_SNAPSHOT,
    "clean_snapshot": CLEAN_SNAPSHOT,
}

_log = logging.getLogger(__name__)


class SnapshotNotFoundError(FileNotFoundError):
    """Raised when the extract is skipped and no complete snapshot exists to resume from."""


@dataclass(frozen=True)
class EtlOptions:
    """Options for an ETL run. With ``strict``, a row that violates a warehouse constraint fails the
    load instead of being quarantined. If ``database`` is set, the warehouse is loaded there.
    Otherwise its tables are registered in ``catalog_database``, if set."""

    skip_extract: bool = False
    skip_load: bool = False
    strict: bool = False
    sample_fraction: float = SAMPLE_FRACTION
    seed: int = SEED
    rules: CleaningRules = EXTRACT_RULES
    database: Connection | None = None
    catalog_database: str | None = None


@dataclass(frozen=True)
class EtlResult:
    """The outputs of an ETL run. ``started_from`` is source, clean or full; ``row_counts`` is None
    when the load was skipped."""

    started_from: str
    clean: DataFrame
    reports: DataFrame
    row_counts: DataFrame | None


def resolve_etl_outputs(spark: SparkSession, output_dir: str | None = None) -> Outputs:
    """Resolve a location that is stable across runs: the argument, OUTPUT_DIR or a shared default."""
    configured_dir = output_dir or os.environ.get(OUTPUT_DIR_ENV_VAR)
    return Outputs(
        spark, configured_dir or f"{get_checkpoint_dir(spark)}/{DEFAULT_FOLDER}"
    )


def run_etl(
    source_df: DataFrame | None, outputs: Outputs, options: EtlOptions
) -> EtlResult:
    """Run the stages in order, each reading the saved output of the previous stage.

    ``source_df`` is not needed when the extract is skipped. The run then resumes from the clean
    snapshot, which it re-cleans and overwrites, or falls back to the full snapshot. The cleaning
    audit always describes the extract, so re-cleaning does not update it.
    """
    if options.skip_extract:
        started_from, raw_df = _read_resume_snapshot(outputs)
    else:
        started_from = "source"
        raw_df = save_extract(source_df, outputs, options.sample_fraction, options.seed)
    _log.info("Cleaning the %s rows into %s", started_from, outputs.folder)
    if started_from == "clean":
        clean_df = outputs.table(CLEAN_SNAPSHOT).replace(
            cleaning.clean(raw_df, options.rules)
        )
    else:
        clean_df = save_clean_snapshot(raw_df, outputs, options.rules)
    reports_df = outputs.table("reports").replace(reports.build_all_reports(clean_df))
    row_counts = None if options.skip_load else _load(clean_df, outputs, options)
    return EtlResult(started_from, clean_df, reports_df, row_counts)


def summarize_published_snapshots(outputs: Outputs, extract_df: DataFrame) -> DataFrame:
    """Read each snapshot as plain Parquet and count rows, columns and rows not in ``extract_df``."""
    join_keys = ["source_row", "transaction_id"]
    current_keys_df = extract_df.selectExpr(*join_keys, "true AS is_current")

    def summarize_snapshot(name: str) -> DataFrame:
        df = outputs.spark.read.parquet(f"{outputs.folder}/{name}")
        return null_safe_join(
            df.select(join_keys), current_keys_df, join_keys, "left"
        ).selectExpr(
            f"'{name}' AS snapshot",
            "count(*) AS n_rows",
            f"{len(df.columns)} AS n_columns",
            "count_if(is_current IS NULL) AS stale_rows",
        )

    return reduce(DataFrame.union, map(summarize_snapshot, SNAPSHOTS.values()))


def _read_resume_snapshot(outputs: Outputs) -> tuple[str, DataFrame]:
    for label, name in (("clean", CLEAN_SNAPSHOT), ("full", FULL_SNAPSHOT)):
        if outputs.table(name).exists():
            return label, outputs.table(name).read()
    raise SnapshotNotFoundError(
        f"{outputs.folder} holds no complete snapshot; run the extract first"
    )


def _load(clean_df: DataFrame, outputs: Outputs, options: EtlOptions) -> DataFrame:
    _log.info("Loading the warehouse")
    if options.strict:
        constraints.require_loadable(clean_df)
    warehouse = outputs.warehouse()
    if options.database is None:
        row_counts = load_warehouse(clean_df, warehouse)
        if options.catalog_database:
            CatalogDatabase(outputs.spark, options.catalog_database).attach(warehouse)
        return row_counts
    warehouse.load_quarantine.replace(constraints.filter_unloadable(clean_df))
    return load_database(clean_df, Database(outputs.spark, options.database))


def _get_snapshot_shapes(outputs: Outputs, result: EtlResult) -> DataFrame:
    """Return the row and column counts of each snapshot that a run saved.

    Reuses the counts recorded by the extract and the cleaning audit. Only a re-cleaned snapshot is
    counted here, because it has no audit of its own.
    """
    if result.started_from == "clean":
        return profiling.count_rows_and_columns({"clean_snapshot": result.clean})
    audit_df = outputs.table(CLEANING_AUDIT).read()
    n_columns = len(result.clean.columns)
    clean_shape = audit_df.selectExpr(
        "'clean_snapshot' AS output", "rows_kept AS n_rows", f"{n_columns} AS n_columns"
    )
    if result.started_from == "full":
        return clean_shape
    labels = {name: label for label, name in SNAPSHOTS.items()}
    return (
        outputs.table(EXTRACT_SHAPES)
        .read()
        .replace(labels, subset="output")
        .union(clean_shape)
    )


@job
def etl_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    skip_extract: bool = False,
    skip_load: bool = False,
) -> DataFrame:
    """Extract, clean, report and load in one run; return the shape of each saved table.

    ``output_dir`` defaults to the OUTPUT_DIR environment variable, if set.
    The warehouse is loaded into the database configured by ``spark.tallyhouse.jdbc.*``, if any.
    """
    outputs = Outputs(spark, output_dir or os.environ.get(OUTPUT_DIR_ENV_VAR))
    source_df = None if skip_extract else read_raw(spark, data_dir)
    options = EtlOptions(
        skip_extract, skip_load, database=Connection.from_session(spark)
    )
    result = run_etl(source_df, outputs, options)

    snapshot_shapes = _get_snapshot_shapes(outputs, result)
    if skip_load:
        return snapshot_shapes
    column_counts = (
        when(col("tbl") == table.name, len(table.columns)) for table in WAREHOUSE_TABLES
    )
    return snapshot_shapes.union(
        result.row_counts.select("*", coalesce(*column_counts))
    )
